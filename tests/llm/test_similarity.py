"""Near-duplicates, repeated passages and suffix sorting against brute force."""

import hashlib
import random
import tracemalloc

import numpy as np

from wattcast.llm import embeddings, near_duplicates, repeated_text, suffix_sorting


def _components(ids, linked):
    root = {i: i for i in ids}
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _texts():
    """Made-up texts: a base with light and heavy edits, copies and odd ones."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(150)]
    texts = [" ".join(base)]
    for edits in [1, 1, 2, 2, 3, 3, 4, 5, 6, 8, 12] * 3:
        words = base.copy()
        for _ in range(edits):
            words[draw.randrange(150)] = f"n{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts + [texts[5], None, None, "", "", "one two", "one  two", "é " * 400, "x" * 5000, "x" * 5000 + "y"]


def test_near_duplicates_equal_brute_force(spark):
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame([*texts.items(), (None, "one two")], "doc_id long, text string")
    shingles = {}
    for i, text in texts.items():
        words = (text or "").split()
        shingles[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    alike = lambda a, b: texts[a] is not None and (texts[a] == texts[b] or len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]) > 0)
    expected = _components(texts, [(a, b) for a in texts for b in texts if a < b and alike(a, b)])
    found = {r.doc_id: r for r in near_duplicates.duplicate_groups(docs).collect()}
    assert {i: found[i].component_id for i in texts} == expected
    assert found[None].kept and found[None].component_id is None
    assert near_duplicates.without_duplicates(docs).count() == len(set(expected.values())) + 1
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_a_repeated_line_hides_no_near_duplicates(spark):
    # Made-up texts, each beside itself with one of its lines 60 times more.
    texts = []
    for i in range(20):
        lines = [" ".join(f"t{i}w{k}" for k in range(j, j + 10)) for j in range(0, 300, 10)]
        texts += ["\n".join(lines), "\n".join(lines[:15] + [lines[15]] * 60 + lines[15:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.duplicate_groups(docs).collect()}
    assert found == {i: i - i % 2 for i in range(40)}


def test_rows_that_repeat_id_and_text_stay_once(spark):
    rows = [("a", 1, "one two"), ("a", 1, "one two"), ("a", 1, "three"), ("a", 2, None), ("a", 2, None), ("a", None, "four"), ("a", None, "four")]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    kept = near_duplicates.without_duplicates(docs).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[2], rows[3], *rows[5:]]))


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    center = draw.normal(size=16)
    rows = [(i, (center + draw.normal(size=16) * s).tolist(), 1) for i, s in enumerate(np.repeat([0.05, 0.15, 0.3, 2.0], 30))]
    rows += [(200, rows[3][1], 1), (201, rows[3][1], 2), (202, rows[3][1], None), (203, None, 1), (204, [0.0] * 16, 1)]
    rows += [(205, [float("nan")] * 16, 1), (206, [None] * 16, 1), (207, [1.0, 2.0], 1), (208, [2.0, 4.0], 1), (209, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, l in rows if l == 1 and v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a in usable for b in usable if a < b and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.98]
    found = {r.vec_id: r for r in embeddings.linked_embeddings(vectors).collect()}
    assert {i: r.component_id for i, r in found.items()} == _components([r[0] for r in rows], links)
    assert all(r.n_links == sum(i in link for link in links) for i, r in found.items())
    assert embeddings.linked_embeddings(vectors.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    texts = _texts() + ["a" * 49, "a" * 50, "a" * 300, "ü" * 60]
    first, expected = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = True
        rest = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int(np.count_nonzero(np.diff(np.append(0, gone).astype(int)) == 1))
        expected[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest())
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")
    for most in (repeated_text.COMMON, 5):
        found = repeated_text.remove_repeats(docs.repartition(3), most).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_a_common_line_is_sent_once_for_each_chunk(spark):
    # Made-up texts that share one line, with another character beside it in each.
    line = " ".join(f"shared{k}" for k in range(12))
    own = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    docs = spark.createDataFrame([(i, f"{own(i)}{chr(48 + i)}{line}{chr(48 + i)}{own(-1 - i)}") for i in range(70)], "doc_id long, text string")
    chunks = docs.coalesce(1).mapInArrow(repeated_text._chunks, "chunk string, rows binary").localCheckpoint()
    sent = lambda most: sum(len(r["size"]) for r in repeated_text.shared_stretches(chunks, most).filter("bucket >= 0").collect())
    # The line has 48 passages; around it are as many stretches as texts, or more.
    assert 0 < sent(2) <= 48 < 70 < sent(repeated_text.COMMON)


def test_fingerprints_need_little_memory():
    # Made-up bytes in 400 texts, some of which repeat.
    texts = [np.random.default_rng(i % 300).integers(97, 123, 5000, np.uint8) for i in range(400)]
    data, starts, none = np.concatenate(texts), np.arange(401) * 5000, np.zeros(0, np.uint64)
    tracemalloc.start()
    first, size, key = repeated_text._stretches(data, starts, none)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(data)
    assert size.sum() == 400 * (5000 - repeated_text.PASSAGE + 1) and (np.diff(first) > 0).all()
    own = [key[np.searchsorted(first, i * 5000) : np.searchsorted(first, i * 5000 + 5000)] for i in (0, 300)]
    assert np.array_equal(*own)


def test_suffixes_are_in_order_also_from_disk(monkeypatch):
    draw = random.Random(5)
    for limit in (1 << 22, 5):
        monkeypatch.setattr(suffix_sorting, "IN_MEMORY", limit)
        for _ in range(200):
            texts = [bytes(draw.choices(b"abc", k=draw.randint(1, 30))) for _ in range(draw.randint(1, 6))]
            data = b"".join(t + b"\0" for t in texts)
            at, shared = suffix_sorting.sorted_suffixes(np.frombuffer(data, np.uint8), 8)
            keys = [data[i : i + 8].ljust(8, b"\0") for i in at]
            assert sorted(at.tolist()) == list(range(len(data) - 1)) and keys == sorted(keys, reverse=True)
            for a, b, n in zip(keys, keys[1:], shared[1:].tolist(), strict=False):
                common = next((k for k in range(8) if a[k] != b[k]), 8)
                assert n == common or 0 <= a[:common].find(b"\0") <= n
