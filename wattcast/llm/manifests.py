"""A Merkle manifest of a dataset, and the check of documents against it.

Each language has a tree over its documents by doc_id, and one tree joins those
of all languages. A document's place in its tree is the number of smaller ids,
which bitmaps of the ids answer: no documents are sorted. Digests are put into
arrays by their place, and each array is reduced by several levels at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattcast.llm.staging import staged
from wattcast.plans.common import bounded_broadcast

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Levels that one array of digests is reduced by.
LEVELS = 10
# An id has 6 bits within its bitmap, and the bitmap's number the other 58. Counts
# of ids are kept for ranges of 2^15 bitmaps, for ranges of 2^15 of these, and so on.
WORD = 6
RANGE = 15
SMALLEST_ID = -(1 << 63)


def _keys() -> tuple[Column, Column]:
    """A document's tree, which sorts like lang with null first, and its id there."""
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    return tree.alias("tree"), F.coalesce("doc_id", F.lit(SMALLEST_ID)).alias("id")


def leaf_digest() -> Column:
    """The digest of a document: of each field its length in UTF-8 bytes, a
    colon and the value, or a dash for null."""
    parts = []
    for name in FIELDS:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _smaller_ids(parts: DataFrame, bits: int = 64 - WORD) -> DataFrame:
    """``parts`` (tree, part, ids, ...), numbered ranges with their count of ids,
    and the ids in smaller ranges (``before``). No window holds more than 2^15 rows."""
    last = bits <= RANGE
    parts = parts.withColumn("_above", F.lit(0).cast("long") if last else F.shiftright("part", RANGE))
    earlier = Window.partitionBy("tree", "_above").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    found = parts.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    if last:
        return found.drop("_above")
    above = _smaller_ids(parts.groupBy("tree", F.col("_above").alias("part")).agg(F.sum("ids").alias("ids")), bits - RANGE)
    above = above.select("tree", F.col("part").alias("_above"), F.col("before").alias("_more"))
    return found.join(above, ["tree", "_above"]).withColumn("before", F.col("before") + F.col("_more")).drop("_above", "_more")


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, ...), all different in these two, with the number of smaller
    ids in the tree (``place``) and of all its ids (``n``)."""
    ones = lambda start: F.call_function("shiftleft", F.lit(start).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    leaves = leaves.withColumn("part", F.shiftright("id", WORD))
    maps = leaves.groupBy("tree", "part").agg(F.bit_or(ones(1)).alias("map")).withColumn("ids", F.bit_count("map").cast("long"))
    maps = staged(maps, "id-bitmaps")
    totals = bounded_broadcast(maps.groupBy("tree").agg(F.sum("ids").alias("n")))
    maps = _smaller_ids(maps).join(totals, "tree").drop("ids")
    place = F.col("before") + F.bit_count(F.col("map").bitwiseAND(F.bitwise_not(ones(-1))))
    return leaves.join(maps, ["tree", "part"]).withColumn("place", place).drop("part", "map", "before")


def _reduce(rows: pa.Table, levels: int) -> pa.Table:
    """The siblings of each digest of an array, and what the array becomes.
    Siblings are marked with the side where they stand; no sibling is empty text."""
    place = rows["place"].to_numpy() % (1 << levels)
    digests = [""] * len(place)
    for at, digest in zip(place, rows["digest"].to_pylist(), strict=True):
        digests[at] = digest
    proofs = [[] for _ in digests]
    for level in range(min(levels, (rows["n"][0].as_py() - 1).bit_length())):
        for at, proof in enumerate(proofs):
            pair = (at >> level) ^ 1
            proof.append("<>"[pair & 1] + digests[pair] if pair < len(digests) else "")
        digests = [hashlib.sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
    found = {"proof": pa.array(proofs, pa.list_(pa.string())).take(pa.array(place)), "top": pa.array(np.full(len(place), digests[0]), pa.string())}
    for name, values in found.items():
        rows = rows.append_column(name, values)
    return rows


def reduced(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, place, n, digest, ...), the n digests of each tree by place,
    with the siblings on the way up (``proof``) and what remains of the tree (``top``)."""
    array = F.shiftright("place", levels)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + ", proof array<string>, top string"
    below = staged(nodes.groupBy("tree", array).applyInArrow(lambda rows: _reduce(rows, levels), schema), "tree-levels")
    if below.filter(F.col("n") > 1 << levels).isEmpty():
        return below
    above = below.filter(F.col("place") % (1 << levels) == 0).select(
        "tree", array.alias("place"), F.ceil(F.col("n") / (1 << levels)).alias("n"), F.col("top").alias("digest")
    )
    above = reduced(above, levels).select("tree", F.col("place").alias("_array"), F.col("proof").alias("_more"), F.col("top").alias("_top"))
    joined = below.withColumn("_array", array).join(above, ["tree", "_array"])
    return joined.withColumns({"proof": F.concat("proof", "_more"), "top": F.col("_top")}).drop("_array", "_more", "_top")


def manifest(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(doc_id, lang, leaf, subroot, root, proof) for each document of ``docs``
    (doc_id, source, lang, n_chars, text).

    While a tree has several nodes, every two neighbours are replaced by the digest
    of both, and the last one, if alone, by that of its own. What remains is a
    language's ``subroot``; those of all languages, null first, make the ``root`` in
    the same way. ``proof`` has a document's siblings from its leaf to the root, each
    after ``<`` or ``>`` for the side on which it stands, or empty text for none.

    Null fields have a mark of their own. A null doc_id comes first in its
    tree. Rows that repeat doc_id and lang make one leaf: that with the smallest
    digest. Other columns are ignored, and without documents there are no rows.
    """
    leaves = docs.select(*_keys(), "doc_id", "lang", leaf_digest().alias("digest"))
    named = leaves.groupBy("tree", "id").agg(F.min(F.struct("digest", "doc_id", "lang")).alias("leaf")).select("tree", "id", "leaf.*")
    trees = reduced(placed(staged(named, "leaves")), levels)
    # Languages are few: one task puts their roots in order.
    everything = Window.partitionBy()
    subroots = trees.filter("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("digest"),
        (F.row_number().over(everything.orderBy("tree")) - 1).cast("long").alias("place"), F.count("*").over(everything).alias("n"),
    )
    joined = bounded_broadcast(reduced(subroots, levels).select(F.col("of").alias("tree"), F.col("proof").alias("_more"), F.col("top").alias("root")))
    return trees.join(joined, "tree").select(
        "doc_id", "lang", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("proof", "_more").alias("proof")
    )


@F.arrow_udf(StringType())
def folded(leaf: pa.Array, proof: pa.Array) -> pa.Array:
    """The root that a leaf and its siblings lead to."""
    roots = []
    for digest, siblings in zip(leaf.to_pylist(), proof.to_pylist(), strict=True):
        for sibling in siblings:
            pair = sibling[1:] + digest if sibling.startswith("<") else digest + sibling[1:]
            digest = hashlib.sha256(pair.encode()).hexdigest()
        roots.append(digest)
    return pa.array(roots, pa.string())


def verified(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Every row of ``docs`` held against the manifest ``listed``: what that says of
    it, the hash of its siblings (``proof_sha256``), the root that its present
    content leads to (``folded_root``) and whether it is the manifest's.

    A row whose doc_id and lang the manifest lacks has nulls and isn't verified.
    """
    now = docs.select("doc_id", *_keys(), leaf_digest().alias("_now"))
    listed = listed.select(*_keys(), "leaf", "subroot", "root", "proof")
    siblings = F.array_join(F.transform("proof", lambda s: F.substring(s, 2, 64)), "")
    found = now.join(listed, ["tree", "id"], "left").withColumn("_folded", folded("_now", F.coalesce("proof", F.array().cast("array<string>"))))
    root = F.when(F.col("root").isNotNull(), F.col("_folded"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), root.alias("folded_root"),
        F.coalesce(root == F.col("root"), F.lit(False)).alias("verified"),
    )
