"""Nearest neighbours against brute force."""

import os

import numpy as np
import pytest

from wattcast.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors: dict[int, np.ndarray], queries, k=5):
    ids = np.array(sorted(vectors))
    rows = np.array([vectors[i] for i in ids], float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    found = {}
    for q in queries:
        cosines = rows @ rows[np.searchsorted(ids, q)]
        order = [i for i in np.lexsort((ids, -cosines.round(12))) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), cosines[i]) for i in order]
    return found


def held(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def recall(found, expected):
    hits = sum(len({v for v, _ in found.get(q, [])} & {v for v, _ in nearest}) for q, nearest in expected.items())
    return hits / sum(map(len, expected.values()))


def test_pairs_are_visited_by_summed_distance():
    rng = np.random.default_rng(1)
    first, second = rng.random(9), rng.random(7)
    pairs = list(neighbours.traverse(first, second))
    sums = [first[a] + second[b] for a, b in pairs]
    assert sums == sorted(sums) and len(set(pairs)) == 63


@pytest.mark.parametrize("clusters", [20, None])
def test_finds_most_of_the_nearest(spark, monkeypatch, clusters):
    monkeypatch.setattr(neighbours, "BLOCK", 60)  # so that blocks are split
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(3000, 16))
    if clusters:
        rows = rng.normal(size=(clusters, 16))[rng.integers(0, clusters, 3000)] + 0.1 * rows
    rows = rows.astype(np.float32)
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], SCHEMA)
    found = held(neighbours.nearest_vectors(df, df.filter("vec_id % 50 = 0")).collect())
    expected = brute_force(dict(enumerate(rows)), range(0, 3000, 50))
    assert recall(found, expected) >= 0.9
    assert all(len(nearest) == 5 for nearest in found.values())
    for q, nearest in found.items():
        for v, score in nearest:
            a, b = rows[q].astype(float), rows[v].astype(float)
            assert abs(score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12


def test_recall_on_embeddings(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: r.embedding for r in df.collect()}
    found = held(neighbours.nearest_vectors(df, df.filter("vec_id % 50 = 0")).collect())
    assert recall(found, brute_force(vectors, [i for i in vectors if i % 50 == 0])) >= 0.9


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0, 0.0], [1.0, None], [inf, 1.0], [nan, 1.0]]
    usable = {10: [1.0, 0.0], 11: [3e38, 0.0], 12: [1.0, 1.0], 13: [-1.0], 14: [0.0, 1.0, 0.0], **dict.fromkeys(range(20, 60), [1.0, 2.0])}
    rows = [*enumerate(odd), *usable.items(), (12, [1.0, 1.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", rank string")
    found = held(neighbours.nearest_vectors(df, df).collect())
    padded = {i: np.pad(v, (0, 3 - len(v))) / max(map(abs, v)) for i, v in usable.items()}
    expected = brute_force(padded, usable)
    assert {q: [v for v, _ in n] for q, n in found.items()} == {q: [v for v, _ in n] for q, n in expected.items()}
    assert neighbours.nearest_vectors(df.limit(0), df.limit(0)).count() == 0
    few = df.filter("vec_id in (10, 12)")
    assert {q: [v for v, _ in n] for q, n in held(neighbours.nearest_vectors(few, few).collect()).items()} == {10: [12], 12: [10]}
