"""Finding links within groups that may be large, and what they connect."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.staging import staged
from wattcast.plans.common import bounded_broadcast

# Members of a group that one task compares with as many others at most.
CHUNK = 1000
LINKS = "id long, root long, n_links long"


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is
    named by its smallest node.

    Each round moves all neighbours of a node to the smallest one, first the
    larger neighbours, then the smaller ones, until only stars are left.
    """
    edges = staged(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while state != (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        state = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = staged(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(moved.union(low).distinct(), "links")
    return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")


def stars(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that it reaches."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            front = np.array([start])
            root[start] = start
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = start
    return root


def links_within(
    members: DataFrame, group: list[str], compare: Callable[[dict, pa.Table], np.ndarray], chunk: int = CHUNK
) -> DataFrame:
    """Links between the ``members`` (group columns, id, copies, ...) of each
    group, as (id, root, n_links).

    ``compare`` gets the group's key and the rows of a task, and returns which
    pairs of rows are linked. Groups of more than ``chunk`` members are split, and a
    task gets every pair of parts, so each pair of members is judged once. A
    member with links gives a row for each task: the number of rows behind the
    members that it is linked to there, and one that it is connected to.
    """
    counts = members.groupBy(*group).count().filter(F.col("count") > chunk)
    large = bounded_broadcast(staged(counts.withColumn("_parts", F.ceil(F.col("count") / chunk)).drop("count"), "large-groups"))
    parts = F.coalesce("_parts", F.lit(1)).cast("int")
    split = members.join(large, group, "left").withColumn("_parts", parts)
    split = split.withColumn("_part", F.pmod(F.xxhash64("id"), "_parts").cast("int"))
    split = split.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    split = split.withColumns({"_low": F.least("_part", "_other"), "_high": F.greatest("_part", "_other")})

    def judged(key: tuple, rows: pa.Table) -> pa.Table:
        linked = compare(dict(zip(group, (k.as_py() for k in key), strict=False)), rows)
        part = rows["_part"].to_numpy()
        if rows["_low"][0] != rows["_high"][0]:
            linked &= part[:, None] != part  # pairs within a part are another task's
        np.fill_diagonal(linked, False)
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        found = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(found, found)]
        n_links = linked.astype(np.float64) @ copies[found]
        own = {"id": ids[found], "root": ids[found][stars(linked)], "n_links": n_links.astype(np.int64)}
        return pa.table({k: pa.array(v, pa.int64()) for k, v in own.items()})

    return split.drop("_parts", "_other").groupBy(*group, "_low", "_high").applyInArrow(judged, LINKS)
