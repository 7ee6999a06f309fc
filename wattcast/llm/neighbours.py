"""Nearest neighbours by cosine, through an inverted multi-index.

Both halves of a vector are quantised on their own, and a vector is listed under
the pair of its centroids. A query visits the pairs in the order of their summed
distance, and all vectors listed there are compared exactly. How many vectors a
query has to see is measured on a few queries that are held against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.llm.embeddings import _usable
from wattcast.llm.staging import staged
from wattcast.sources.tables import read_table

CENTROIDS = 64
# Vectors that centroids are fitted to, and queries that the reach is measured on.
SAMPLE = 20_000
PROBES = 200
# The share of these queries' nearest vectors that must lie within reach.
RECALL = 0.97
# Vectors, and queries, that a task compares at most; and queries in one step of it.
BLOCK = 10_000
STEP = 500
SCORES = "query_id long, vec_id long, score double"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width, shorter vectors filled up with zeros, and none large
    enough to overflow when squared. Scaling by powers of two loses no digits."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class MultiIndex:
    """Centroids for both halves of unit vectors."""

    def __init__(self, vectors: np.ndarray, size: int = CENTROIDS):
        self.width = vectors.shape[1]
        self.size = max(1, min(size, len(vectors) // 8))
        self.halves = [self._fit(half) for half in self._split(_unit(vectors))]

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, : self.width // 2], rows[:, self.width // 2 :]

    def _fit(self, rows: np.ndarray, steps: int = 10) -> np.ndarray:
        centroids = rows[: self.size]
        for _ in range(steps):
            own = _distances(rows, centroids).argmin(axis=1)
            centroids = np.array([rows[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)])
        return centroids

    def distances(self, rows: np.ndarray) -> list[np.ndarray]:
        """Of each row's halves to their centroids."""
        return [_distances(half, centroids) for half, centroids in zip(self._split(_unit(rows)), self.halves, strict=True)]

    def pairs(self, vectors: pa.Array) -> np.ndarray:
        """The pair of nearest centroids of each vector, as one number."""
        first, second = (d.argmin(axis=1) for d in self.distances(_matrix(vectors, self.width)))
        return first * self.size + second


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(axis=1)[:, None] - 2 * rows @ centroids.T + (centroids * centroids).sum(axis=1)


def traverse(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of places in the two lists of distances, nearest sum first."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        _, i, j = heappop(heap)
        yield int(a[i]), int(b[j])
        if j == 0 and i + 1 < len(a):  # so each pair is reached from one side only
            heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
        if j + 1 < len(b):
            heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))


def _nearest(queries: np.ndarray, vectors: np.ndarray, cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and exact cosine of the k greatest ``cosines`` of each
    query, more where they tie."""
    least = np.partition(cosines, -k, axis=1)[:, -k] if cosines.shape[1] > k else np.full(len(cosines), -2.0)
    q, v = np.nonzero(cosines >= np.maximum(least - 1e-12, -2)[:, None])
    norms = [np.sqrt((rows * rows).sum(axis=1)) for rows in (queries, vectors)]
    return q, v, (queries[q] * vectors[v]).sum(axis=1) / (norms[0][q] * norms[1][v])


def _best(scores: DataFrame, k: int) -> DataFrame:
    """The k best of each query, ranked, without itself."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return scores.filter("query_id <> vec_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def reach(index: MultiIndex, listed: DataFrame, queries: DataFrame, counts: np.ndarray, k: int) -> int:
    """How many vectors a query must see, so that enough of the nearest are among them."""
    probes = queries.orderBy(F.xxhash64("vec_id")).limit(PROBES).select("vec_id", "embedding").toArrow()
    ids, rows = probes["vec_id"].to_numpy(), _matrix(probes["embedding"].combine_chunks(), index.width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["embedding"], index.width)
            q, v, score = _nearest(rows, vectors, _unit(rows) @ _unit(vectors).T, k + 1)
            found = {"query_id": ids[q], "vec_id": batch["vec_id"].to_numpy()[v], "score": score, "pair": batch["pair"].to_numpy()[v]}
            yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in found.items()})

    nearest = _best(listed.select("vec_id", "embedding", "pair").mapInArrow(compare, SCORES + ", pair long"), k).toArrow()
    seen = []
    wanted = nearest.to_pandas().groupby("query_id")["pair"].agg(list)
    for query, first, second in zip(ids, *index.distances(rows), strict=True):
        left, total = list(wanted.get(query, [])), 0
        for a, b in traverse(first, second):
            if not left:
                break
            pair = a * index.size + b
            total += counts[pair]
            seen += [total] * left.count(pair)
            left = [p for p in left if p != pair]
    return int(np.quantile(seen, RECALL, method="higher")) if seen else 0


def _visits(index: MultiIndex, counts: np.ndarray, enough: int):
    """For each query the lists to search, by the first half's centroid."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts, seconds = [], [], []
            for row, (first, second) in enumerate(zip(*index.distances(_matrix(batch["embedding"], index.width)), strict=True)):
                lists, total = {}, 0
                for a, b in traverse(first, second):
                    if total >= enough:
                        break
                    if held := counts[a * index.size + b]:
                        lists.setdefault(a, []).append(b)
                        total += held
                rows += [row] * len(lists)
                firsts += lists.keys()
                seconds += lists.values()
            found = batch.select(["vec_id", "embedding"]).take(pa.array(rows, pa.int64()))
            columns = [*found.columns, pa.array(firsts, pa.int64()), pa.array(seconds, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "first", "seconds"])

    return visit


def _search(rows: pa.Table, width: int, k: int) -> pa.Table:
    """The best vectors of a block for each of its queries, from the lists that
    the query visits."""
    sides = [rows.filter(pa.compute.equal(rows["is_query"], side)) for side in (True, False)]
    (query_ids, queries), (ids, vectors) = ((t["vec_id"].to_numpy(), _matrix(t["embedding"].combine_chunks(), width)) for t in sides)
    second = pa.compute.list_flatten(sides[1]["seconds"]).to_numpy()
    visited = sides[0]["seconds"].to_pylist()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(queries) if len(vectors) else 0, STEP):
        step = queries[start : start + STEP]
        cosines = np.full((len(step), len(vectors)), -np.inf)
        wanted = np.zeros((len(step), second.max() + 1), bool)
        for i, lists in enumerate(visited[start : start + STEP]):
            wanted[i, [b for b in lists if b < wanted.shape[1]]] = True
        for b in np.unique(second):
            own, members = np.flatnonzero(wanted[:, b]), np.flatnonzero(second == b)
            cosines[np.ix_(own, members)] = _unit(step[own]) @ _unit(vectors[members]).T
        q, v, score = _nearest(step, vectors, cosines, k + 1)
        found.append((query_ids[start + q], ids[v], score))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` the k nearest of
    ``vectors`` that the index finds, itself left out. Both have vec_id and embedding.

    ``score`` is the cosine in double precision; ties go to the smaller vec_id. Null
    and zero vectors, those with null or non-finite components and those without a
    vec_id take no part. Of different lengths, the shorter vector counts as filled up
    with zeros. A repeated row counts once. Other columns are ignored.

    Of equal vectors only the k + 1 with the smallest ids are listed, as no others can
    be among the k nearest. So a vector with many copies makes no long list.
    """
    usable = [df.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).distinct() for df in (vectors, queries)]
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    listed = usable[0].withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    listed, queries = staged(listed, "listed-vectors"), staged(usable[1], "query-vectors")
    width = listed.unionByName(queries).agg(F.max(F.size("embedding"))).first()[0]
    sample = listed.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").toArrow()
    if not sample.num_rows:
        return listed.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    index = MultiIndex(_matrix(sample["embedding"].combine_chunks(), width))
    pair = F.arrow_udf(lambda v: pa.array(index.pairs(v), pa.int64()), "long")
    listed = staged(listed.withColumn("pair", pair("embedding")), "indexed-vectors")
    counts = np.zeros(index.size**2, np.int64)
    for row in listed.groupBy("pair").count().collect():
        counts[row["pair"]] = row["count"]
    visits = _visits(index, counts, reach(index, listed, queries, counts, k))
    kind = listed.schema["embedding"].dataType.simpleString()
    spread = queries.repartition(max(1, queries.count() // STEP), "vec_id")  # few bytes, but much work
    visits = staged(spread.mapInArrow(visits, f"vec_id long, embedding {kind}, first long, seconds array<long>"), "query-visits")

    # Lists of one first centroid make a block. Large ones, and those with many
    # queries, are split, and each part of the one meets each part of the other.
    parts = np.ones((2, index.size), np.int64)
    parts[0] = np.maximum(1, -(-counts.reshape(index.size, -1).sum(axis=1) // BLOCK))
    for row in visits.groupBy("first").count().collect():
        parts[1, row["first"]] = -(-row["count"] // BLOCK)
    entries = listed.select(
        "vec_id", "embedding", F.floor(F.col("pair") / index.size).alias("first"), F.array(F.col("pair") % index.size).alias("seconds")
    )
    sides = []
    for own, (side, is_query) in enumerate(((entries, False), (visits, True))):
        n_own, n_other = (F.element_at(F.lit(parts[i].tolist()), F.col("first").cast("int") + 1) for i in (own, 1 - own))
        part, other = F.pmod(F.xxhash64("vec_id"), n_own), F.explode(F.sequence(F.lit(0).cast("long"), n_other - 1))
        names = ["vector_part", "query_part"][:: -1 if is_query else 1]
        sides.append(side.select("*", F.lit(is_query).alias("is_query"), part.alias(names[0]), other.alias(names[1])))
    blocks = sides[0].unionByName(sides[1]).groupBy("first", "vector_part", "query_part")
    return _best(blocks.applyInArrow(lambda rows: _search(rows, width, k), SCORES), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
