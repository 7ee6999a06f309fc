"""The conversation trie against one built from plain prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from wattcast.llm.conversation_tries import shared_turns

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        children = sum(len(p) == len(path) + 1 for p in below)
        rows.add((min(convs), len(path), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def as_rows(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("limit", [4, 30, 10_000])
def test_trie_equals_plain_prefixes(spark, limit):
    # Made-up chat turns.
    rng = random.Random(limit)
    lead = [("system", "Sois bref. é"), ("user", "hi"), ("assistant", "hello")]
    found = {}
    for conv_id in rng.sample(range(50_000), 120):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", ""])) for _ in range(rng.randrange(5))]
        found[conv_id] = (lead + turns) if rng.random() < 0.6 else turns
    found |= {c: lead + [("user", "same")] for c in range(60_000, 60_040)}
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    got = shared_turns(spark.createDataFrame(as_rows(found), SCHEMA), ids, limit).select(*COLUMNS).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain_trie(found)


def test_odd_rows(spark):
    # Made-up chat turns: null turn, role, text and conv_id, ties and a repeated row, and a clashing column.
    long_text = "word " * 300_000
    rows = [
        (1, 5, "user", "last"), (1, None, None, None), (2, None, "", ""), (2, 0, "user", "b"), (2, 0, "assistant", "z"),
        (3, 0, "user", long_text), (3, 0, "user", long_text), (None, 0, "user", "lost"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", key string")
    plain = {
        1: [("", ""), ("user", "last")], 2: [("", ""), ("assistant", "z"), ("user", "b")], 3: [("user", long_text)] * 2,
    }
    assert {tuple(r) for r in shared_turns(turns).select(*COLUMNS).collect()} == plain_trie(plain)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shared_turns(none).count() == 0
    assert shared_turns(none, none).count() == 0
    alone = shared_turns(none, spark.createDataFrame([(7,)], "conv_id long")).select(*COLUMNS).collect()
    assert {tuple(r) for r in alone} == plain_trie({7: []})
