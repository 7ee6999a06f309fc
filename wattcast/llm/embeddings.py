"""Near-duplicate embeddings through an index of pivot permutations.

A vector is described by the reference points nearest to it, in order. Each of
these has a list of the vectors that name it. Vectors that meet there and share
enough reference points are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.linking import components, links_within
from wattcast.llm.staging import staged
from wattcast.sources.tables import read_table

COSINE = 0.98
PIVOTS = 256
# Reference points in a description, and how many two vectors must share.
NEAREST = 10
SHARED = 3
# Vectors that reference points are chosen from; points lie at least so far apart.
SAMPLE = 4096
APART = 0.8


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, size: int = PIVOTS) -> np.ndarray:
    """Up to ``size`` unit vectors from a sample of bounded size, by hash, none
    close to another. Those of the most common length count."""
    sample = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).collect()
    lengths = np.array([len(r[0]) for r in sample])
    if not len(lengths):
        return np.zeros((0, 1))
    rows = _unit(np.array([r[0] for r in sample if len(r[0]) == np.bincount(lengths).argmax()], float))
    chosen = rows[:1]
    for row in rows[1:]:
        if len(chosen) < size and (chosen @ row).max() < APART:
            chosen = np.vstack([chosen, row])
    return chosen


def nearest_pivots(pivots: np.ndarray):
    """A column function from a vector to its nearest pivots, nearest first.
    Vectors of other lengths are cut, or filled up with zeros, for this."""

    def describe(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        fitted = np.zeros((len(vectors), pivots.shape[1]))
        for n in np.unique(lengths):
            own = np.flatnonzero(lengths == n)
            values = vectors.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(len(own), n)
            fitted[own, : min(n, fitted.shape[1])] = values[:, : fitted.shape[1]]
        order = np.argsort(-(fitted @ pivots.T), axis=1, kind="stable")[:, :NEAREST]
        offsets = pa.array(np.arange(len(order) + 1, dtype=np.int32) * order.shape[1])
        return pa.ListArray.from_arrays(offsets, pa.array(order.ravel().astype(np.int32)))

    return F.arrow_udf(describe, "array<int>")


def _close(key: dict, rows: pa.Table) -> np.ndarray:
    """Pairs with enough cosine that share enough pivots, and none before this
    list's, where they have met already."""
    n = rows.num_rows
    named = rows["pivots"].combine_chunks().flatten().to_numpy().reshape(n, -1)
    held = np.zeros((n, PIVOTS), np.float32)
    held[np.arange(n)[:, None], named] = 1
    before = held[:, : key["pivot"]]
    vectors = _unit(rows["embedding"].combine_chunks().flatten().to_numpy().astype(float).reshape(n, -1))
    # Few pivots, as for few vectors, are all shared.
    enough = held @ held.T >= min(SHARED, named.shape[1])
    return enough & (before @ before.T == 0) & (vectors @ vectors.T >= COSINE)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_embeddings(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``
    (vec_id, embedding, label).

    Vectors of one label and length are linked from a cosine of 0.98. Null and
    zero vectors, those with null or non-finite components, and those without
    a label are linked to none. Equal vectors are compared as one, so copies
    cost nothing. Rows that share a vec_id count as one vector.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = vectors.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    same = ["label", "embedding"]
    distinct = staged(usable.groupBy(*same).agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "distinct-vectors")
    described = distinct.withColumn("pivots", nearest_pivots(choose_pivots(distinct))(F.col("embedding")))
    listed = described.select("*", F.size("embedding").alias("length"), F.explode("pivots").alias("pivot"))
    links = staged(links_within(listed, ["label", "length", "pivot"], _close), "vector-links")
    degree = links.groupBy("id").agg(F.sum("n_links").alias("others"))
    joined = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    judged = distinct.join(degree, "id", "left").join(joined, F.col("id") == F.col("node"), "left").select(
        *same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return (
        vectors.join(staged(judged, "judged-vectors"), same, "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return linked_embeddings(read_table(spark, sf_dir, "embeddings"))
