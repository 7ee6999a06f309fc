"""Manifests against trees built one level at a time."""

import hashlib
import random
from collections import defaultdict

import pytest

from wattcast.llm import manifests

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves):
    """What remains of the leaves, and each one's siblings on the way."""
    siblings, groups, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        for i, members in enumerate(groups):
            if i ^ 1 < len(level):
                for m in members:
                    siblings[m].append(level[i ^ 1])
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
    return level[0], siblings


def plain_manifest(rows):
    """leaf, subroot, root and hash of the siblings by doc_id."""
    langs = defaultdict(list)
    for row in sorted(rows):
        langs[row[2]].append(row)
    order = sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([plain_leaf(r) for r in langs[lang]]) for lang in order}
    root, above = plain_tree([trees[lang][0] for lang in order])
    found = {}
    for lang, more in zip(order, above, strict=True):
        subroot, siblings = trees[lang]
        for row, own in zip(langs[lang], siblings, strict=True):
            found[row[0]] = (plain_leaf(row), subroot, root, sha(*own, *more))
    return found


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_manifest_equals_plain_trees(spark, levels):
    rng = random.Random(levels)
    near = rng.sample(range(3000), 300)
    far = [rng.randrange(-(1 << 62), 1 << 62) for _ in range(60)]
    rows = [(i, None if i % 5 == 0 else "web", rng.choice(["en", "en", "de", "éo", "", None]), i % 9 or None, rng.choice([None, "", "ü\n", "text"])) for i in near + far]
    rows.append((-5, "web", "alone", 1, "é" * 500_000))
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", place int")
    expected = plain_manifest(rows)
    found = manifests.verified(docs, manifests.manifest(docs, levels)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:5] for r in found} == expected
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_documents_are_found(spark):
    docs = spark.createDataFrame([(i, "web", "en" if i % 3 else "fr", i, "text") for i in range(50)], SCHEMA)
    listed = manifests.manifest(docs)
    other = docs.selectExpr("doc_id", "source", "lang", "n_chars", "if(doc_id = 7, 'other', text) AS text")
    other = other.union(spark.createDataFrame([(99, "web", "en", 1, "new")], SCHEMA))
    found = {r.doc_id: r for r in manifests.verified(other, listed).collect()}
    assert {i for i, r in found.items() if not r.verified} == {7, 99}
    assert found[7].folded_root != found[7].root and found[99].root is None


def test_odd_documents(spark):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "a", None, 2, "x"), (2, "a", "de", 1, "one"), (2, "a", "de", 1, "two")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifests.verified(docs, manifests.manifest(docs)).collect()
    assert len(found) == 5 and sum(r.verified for r in found) == 4
    none = docs.limit(0)
    assert manifests.verified(none, manifests.manifest(none)).count() == 0
