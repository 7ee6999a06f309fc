"""Near-duplicate documents by weighted MinHash signatures.

Every run of five words sends arrivals at a rate of how often the text holds
it; each arrival goes to one register of the text's signature, which keeps the
earliest. No more arrivals are drawn once they would come too late for all
registers. Two texts agree in a register with the probability of their
probability Jaccard similarity. A text that repeats some of its runs has a second
signature in which each run counts once: there texts agree with the probability
of the share of distinct runs that links are defined by, however often one of
them repeats a line. Texts that agree in all registers of a band form families,
in which exact similarities decide what is linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from wattcast.llm.linking import components, links_within
from wattcast.llm.staging import staged
from wattcast.llm.text_hashing import mix, shingles, steps, utf8
from wattcast.plans.common import bounded_broadcast
from wattcast.sources.tables import read_table

SIMILARITY = 0.8
# Pairs at the least similarity miss all bands once in ten thousand times.
BANDS, ROWS = 40, 7
SLAB = 2048


def counted(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct elements of each text, their texts, and how often they occur there."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)])
    return hashes[new], text[new], np.diff(new, append=len(hashes)).astype(float)


def signatures(hashes: np.ndarray, text: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """The hash of the earliest arrival in each register, a row for each text.

    ``hashes`` are the distinct elements of each text, and ``text`` the number
    of each one's text.
    """
    earliest, winner = np.full(n_texts * size, np.inf), np.zeros(n_texts * size, np.uint64)
    time, state, element = np.zeros(len(hashes)), hashes.copy(), hashes
    while len(time):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        register = text * size + (mix(state) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = time == earliest[register]
        winner[register[won]] = element[won]
        early = time < earliest.reshape(n_texts, size).max(axis=1)[text]
        time, state, element, text, weight = (x[early] for x in (time, state, element, text, weight))
    return winner.reshape(n_texts, size)


@F.arrow_udf(ArrayType(LongType()))
def band_keys(texts: pa.Array) -> pa.Array:
    """A key for each band of a text's signatures; null for texts without words.

    Both signatures draw the same arrivals, so that of a text without repeats
    stands for both.
    """
    data, starts = utf8(texts)
    keys, some = np.zeros((len(texts), 2, BANDS), np.uint64), np.zeros((len(texts), 2), bool)
    factor = mix(np.arange(1, ROWS + 1, dtype=np.uint64))
    for first, last in steps(starts):
        at = starts[first : last + 1]
        hashes, text = shingles(data[at[0] : at[-1]], at - at[0])
        hashes, text, weight = counted(hashes, text)
        repeats = np.isin(text, text[weight > 1])
        for which, own, weights in ((0, slice(None), weight), (1, repeats, np.ones(len(weight)))):
            found, number = np.unique(text[own], return_inverse=True)
            if len(found):
                bands = signatures(hashes[own], number, weights[own], len(found), BANDS * ROWS).reshape(len(found), BANDS, ROWS)
                keys[first + found, which] = mix((bands * factor).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
                some[first + found, which] = True
    offsets = pa.array(np.append(0, np.cumsum(some.sum(axis=1) * BANDS)).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(keys[some].ravel().view(np.int64)), mask=pa.array(~some[:, 0]))


@F.arrow_udf(BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct shingle hashes of each text, as bytes."""
    data, starts = utf8(texts)
    return pa.array(
        [np.unique(shingles(data[a:b], np.array([0, b - a]))[0]).tobytes() for a, b in zip(starts, starts[1:], strict=False)],
        pa.binary(),
    )


def _similar(key: dict, rows: pa.Table) -> np.ndarray:
    """Which pairs of texts share enough of their shingles, all counted."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count > 1
    column, row = (np.cumsum(several) - 1)[column[several[column]]], row[several[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(several.sum()), SLAB):
        a, b = np.searchsorted(column, (start, start + SLAB))
        held = np.zeros((len(sets), SLAB), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    return shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-3


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their texts are equal, or share 80% of their
    distinct runs of five words or more; a text of fewer words counts as one
    run. A component holds all that links connect and is named by its smallest
    doc_id, which is the document that is kept. Null texts are linked to none.
    Rows that share a doc_id count as one document; a row without one is kept
    and has no component.
    """
    found = docs.select("doc_id", F.md5("text").alias("content"), band_keys(F.col("text")).alias("bands"))
    found = staged(found, "signatures")
    first = found.filter("content is not null and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("first"))
    first = staged(first, "distinct-texts")
    rows = found.join(first, (found.doc_id == first["first"]) & (found.content == first.content)).select(
        F.col("first").alias("id"), F.explode("bands").alias("band")
    )
    shared = rows.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).filter("a < last").drop("last")
    families = components(rows.join(shared, "band").select("a", F.col("id").alias("b")))
    families = bounded_broadcast(families)  # spares the texts a shuffle while few are alike
    texts = docs.select("doc_id", "text").join(families, F.col("doc_id") == F.col("node"))
    members = texts.dropDuplicates(["doc_id"]).select(
        F.col("component").alias("family"), F.col("node").alias("id"), F.lit(1).alias("copies"), shingle_set(F.col("text")).alias("shingles")
    )
    links = links_within(staged(members, "families"), ["family"], _similar).select(F.col("id").alias("a"), F.col("root").alias("b"))
    # Rows that share a doc_id, or a text, are one document too.
    same = found.join(first, "content").filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    joined = components(links.union(same))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        docs.select("doc_id")
        .join(joined, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, all columns as they are.

    Of rows that repeat both doc_id and text one stays; rows without a doc_id all do.
    """
    gone = staged(duplicate_groups(docs).filter("not kept").select("doc_id").distinct(), "duplicates")
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    several = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id")
    several = bounded_broadcast(staged(several, "repeated-ids"))
    once = kept.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(several, "doc_id", "left_anti").select(*docs.columns).union(once.select(*docs.columns))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return duplicate_groups(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
