"""A trie of the turns that conversations share from their start.

Each node of the trie is a run of first turns, as one or more conversations
have it. Conversations lie in containers below a node, as the turns that follow
it. A container with too many turns bursts: its conversations move to new
containers, one for each next turn. What is left is small enough to be sorted
and swept into nodes by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.staging import staged
from wattcast.plans.common import bounded_broadcast

# Turns from which a container of more than one conversation bursts.
TURNS = 10_000
# Neighbouring conv_ids that are joined to text together, as a power of two.
NEIGHBOURS = 12
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Nodes handed to Spark at once.
BATCH = 10_000


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence from its sorted parts, with the hash of all ids."""
    rows = (row for batch in batches for row in batch.to_pylist())
    done = []
    for _, parts in groupby(rows, key=lambda row: row["sequence"]):
        first = next(parts)
        digest, n_convs = hashlib.sha256(first["ids"].encode()), first["n_convs"]
        for part in parts:
            digest.update(b"," + part["ids"].encode())
            n_convs += part["n_convs"]
        done.append({"path": first["path"], "conv_id": first["conv_id"], "n_convs": n_convs, "ends": digest.hexdigest()})
        if len(done) == BATCH:
            yield pa.RecordBatch.from_pylist(done, _SEQUENCES)
            done = []
    yield pa.RecordBatch.from_pylist(done, _SEQUENCES)


_TURN = pa.struct([("id", pa.string()), ("size", pa.int64())])
_SEQUENCES = pa.schema([("path", pa.list_(_TURN)), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])


def sequences(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """(path, conv_id, n_convs, ends) for each distinct sequence of turns: the
    hash and size of each turn, the smallest conversation with just these
    turns, their number, and the hash of their ids."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn", role.alias("role"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.octet_length(text).cast("long").alias("size"),
    )
    paths = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("path"))
    paths = paths.withColumn("path", F.transform("path", lambda t: F.struct(t.id.alias("id"), t.size.alias("size"))))
    if conv_ids is not None:
        paths = conv_ids.select("conv_id").filter(F.col("conv_id").isNotNull()).distinct().join(paths, "conv_id", "full")
        paths = paths.withColumn("path", F.coalesce("path", F.expr("array()").cast(paths.schema["path"].dataType)))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = paths.groupBy(
        F.md5(F.array_join("path.id", "")).alias("sequence"), F.shiftright("conv_id", NEIGHBOURS).alias("part")
    ).agg(F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ids.alias("ids"))
    parts = parts.repartition("sequence").sortWithinPartitions("sequence", "part")
    return parts.mapInArrow(_hash_ids, "path array<struct<id: string, size: long>>, conv_id long, n_convs long, ends string")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each container, its head included, from its sorted conversations."""
    rows = (row for batch in batches for row in batch.to_pylist())
    done = []
    for _, container in groupby(rows, key=lambda row: row["key"]):
        nodes, line, before = [], [], []
        for row in container:
            if not nodes:
                head = row
                nodes, line = [_node(None, row["depth"], row["size"])], [0]
            path = row["path"]
            shared = 0
            while shared < min(len(path), len(before)) and path[shared]["id"] == before[shared]["id"]:
                shared += 1
            del line[shared + 1 :]
            for turn in path[shared:]:
                nodes.append(_node(line[-1], nodes[line[-1]]["depth"] + 1, turn["size"]))
                line.append(len(nodes) - 1)
            nodes[line[-1]] |= {"conv_id": row["conv_id"], "n_convs": row["n_convs"], "ends_sha256": row["ends"]}
            before = path
        for node in reversed(nodes):  # children stand behind their parents
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("size")
            if node["parent"] is not None:
                above = nodes[node["parent"]]
                above["conv_id"] = min(node["conv_id"], above["conv_id"] if above["n_convs"] else node["conv_id"])
                above["n_children"] += 1
                for total in ("n_convs", "n_leaves", "saved_tokens"):
                    above[total] += node[total]
        for node in nodes:
            parent = node.pop("parent")
            node["parent_conv_id"] = head["parent_conv_id"] if parent is None else nodes[parent]["conv_id"]
        nodes[0]["above"] = head["above"]
        done += nodes
        if len(done) >= BATCH:
            yield pa.RecordBatch.from_pylist(done, _SWEPT)
            done = []
    yield pa.RecordBatch.from_pylist(done, _SWEPT)


def _node(parent: int | None, depth: int, size: int) -> dict:
    totals = dict.fromkeys(("n_convs", "n_children", "n_leaves", "saved_tokens"), 0)
    return {"parent": parent, "depth": depth, "size": size, "conv_id": None, "ends_sha256": None, "above": None} | totals


_SWEPT = pa.schema(
    [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in NODES.split(", "))] + [("above", pa.string())]
)


def _burst(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The containers of ``rows`` that burst, one row each with the turns that
    all their conversations share first, and ``rows`` with that number
    (``shared``, null where the container stays)."""
    whole = F.min(F.struct("path", "ends"))
    totals = rows.groupBy("key").agg(
        F.sum(F.size("path") + 1).alias("turns"), F.count("*").alias("rows"), whole.alias("low"), F.max("path").alias("high"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("above", "parent_conv_id", "depth", "size")],
    )
    same = F.zip_with("low.path", "high", lambda a, b: a.id.eqNullSafe(b.id))
    large = totals.filter((F.col("rows") > 1) & (F.col("turns") > limit)).withColumn("shared", F.array_position(same, False).cast("int") - 1)
    large = staged(
        large.select(
            "key", "above", "parent_conv_id", "depth", "conv_id", "n_convs", "shared",
            F.concat(F.array("size"), F.slice("low.path.size", F.lit(1), F.col("shared"))).alias("sizes"),
            F.when(F.size("low.path") == F.col("shared"), F.col("low.ends")).alias("ends"),
        ),
        "burst-containers",
    )
    bursting = bounded_broadcast(large.select("key", "shared", F.col("conv_id").alias("head_conv_id")))
    return large, rows.join(bursting, "key", "left")


def _heads(large: DataFrame, tops: DataFrame) -> DataFrame:
    """Burst containers with the totals of what lies below them."""
    below = tops.groupBy(F.col("above").alias("key")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below")
    )
    saved = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size) * (F.col("n_convs") - 1)
    return staged(large.join(below, "key").withColumn("saved_tokens", F.col("below") + saved), "trie-heads")


def _head_nodes(heads: DataFrame) -> DataFrame:
    """The nodes of burst containers: the head and the turns that all share after it."""
    each = heads.select("*", F.posexplode("sizes").alias("at", "own_size"))
    first, last = F.col("at") == 0, F.col("at") == F.col("shared")
    passed = F.aggregate(F.slice("sizes", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda total, size: total + size)
    return each.select(
        "conv_id", (F.col("depth") + F.col("at")).alias("depth"),
        F.when(first, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved_tokens") - passed * (F.col("n_convs") - 1)).alias("saved_tokens"),
        F.when(last, F.col("ends")).alias("ends_sha256"),
    )


def shared_turns(turns: DataFrame, conv_ids: DataFrame | None = None, limit: int = TURNS) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest conversation and its depth. It has the
    parent's smallest conversation (null at the root), the numbers of its
    conversations, of its children and of the nodes without children below it or
    itself; what storing each turn below and at it once saves, in UTF-8 bytes; and
    the SHA-256 of the ids of the conversations that end here, ascending and joined
    by commas.

    Turns are ordered by ``turn``, null first; those that tie by role, then by
    hash. A null role or text is an empty one, and a repeated row a further turn. Turns
    without a conv_id are left out. ``conv_ids`` may add conversations that have no
    turns; they end at the root. Without conversations there are no nodes. Other
    columns are ignored. The hashes of one conversation's turns must fit in memory.
    """
    found = sequences(turns, conv_ids).withColumns(
        {"key": F.lit(""), "above": F.lit(None).cast("string"), "parent_conv_id": F.lit(None).cast("long")}
        | {c: F.lit(0).cast("long") for c in ("depth", "size")}
    )
    rows = staged(found, "conversation-paths")
    kept = rows.columns
    bursts, containers = [], []
    while True:
        large, marked = _burst(rows, limit)
        containers.append(marked.filter(F.col("shared").isNull()).select(*kept))
        if large.isEmpty():
            break
        bursts.append(large)
        turn = F.col("path")[F.col("shared")]
        moved = marked.filter(F.size("path") > F.col("shared")).select(
            F.slice("path", F.col("shared") + 2, F.size("path")).alias("path"), "conv_id", "n_convs", "ends",
            F.md5(F.concat("key", turn.id)).alias("key"), F.col("key").alias("above"), F.col("head_conv_id").alias("parent_conv_id"),
            (F.col("depth") + F.col("shared") + 1).alias("depth"), turn.size.alias("size"),
        )
        rows = staged(moved, "conversation-paths")
    held = reduce(DataFrame.unionByName, containers).repartition("key").sortWithinPartitions("key", "path")
    swept = staged(held.mapInArrow(_sweep, NODES + ", above string"), "trie-nodes")
    nodes = [swept.drop("above")]
    tops = swept.filter(F.col("above").isNotNull()).select("above", "n_leaves", "saved_tokens")
    for large in reversed(bursts):
        heads = _heads(large, tops)
        nodes.append(_head_nodes(heads))
        tops = tops.unionByName(heads.select("above", "n_leaves", "saved_tokens"))
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    return reduce(DataFrame.unionByName, nodes).withColumn("ends_sha256", ends)
