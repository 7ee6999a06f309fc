"""Piece encoding and co-trained quality scores."""

import os
import random

import numpy as np

from wattcast.llm import cotraining, pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def test_paths_have_the_best_score_and_texts_come_back(spark):
    vocabulary = pieces.load_vocabulary(MODEL)
    score = {}
    for _, scores, ids in vocabulary.tables:
        score |= {vocabulary.bytes_of[i].decode(): s for s, i in zip(scores, ids, strict=True)}
    texts = ["Hello  world, the thing", "日本語 and \U0001f600", "x" * 60, "a ▁ b"]
    for text in texts:
        text = " " + text
        best = [0.0]
        for end in range(1, len(text) + 1):
            parts = [(text[a:end], best[a]) for a in range(max(0, end - len(vocabulary.tables)), end)]
            best.append(max(s + score.get(p, vocabulary.unknown_score if len(p) == 1 else -np.inf) for p, s in parts))
        ids, sizes = pieces._best_paths(pieces._codes([text]), vocabulary)
        at, total = len(text), 0.0
        while at:
            total += score.get(text[at - sizes[at, 0] : at], vocabulary.unknown_score)
            at -= sizes[at, 0]
        assert np.isclose(total, best[-1])
    texts += [None, "", " ", "\n\n a\r\n", "long " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    found = {r.doc_id: r for r in pieces.encoded(docs, MODEL).collect()}
    assert all(found[i].restored is (None if t is None else True) for i, t in enumerate(texts))
    assert found[5].pieces == [] and pieces.encoded(docs.limit(0), MODEL).count() == 0


def test_held_out_documents_are_told_apart(spark):
    """Made-up documents: plain ones, and shouting ones with other words."""
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        good = i % 2
        words = [f"{'calm' if good else 'loud'}{draw.randrange(40)}" for _ in range(30)]
        text = " ".join(words)
        rows.append((i, text if good else text.upper() + "!!!", "en", "s"))
        if i < 200:
            labels.append((i, good))
    rows.append((400, None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame([*labels, (401, 1), (3, None)], "doc_id long, quality int")
    found = {r.doc_id: r.quality_score for r in cotraining.score_quality(docs, known).collect()}
    assert len(found) == 401
    right = sum((found[i] > 0.5) == bool(i % 2) for i in range(200, 400))
    assert right >= 190
    unknown = cotraining.score_quality(docs, known.limit(0)).collect()
    assert len(unknown) == 401 and {r.quality_score for r in unknown} == {None}

    # Few labels do, those of one kind do not.
    few = cotraining.score_quality(docs, known.filter("doc_id in (1, 4)")).collect()
    assert len(few) == 401 and all(0 <= r.quality_score <= 1 for r in few)
    one_kind = cotraining.score_quality(docs, known.filter("quality = 1")).collect()
    assert {r.quality_score for r in one_kind} == {None}


def test_all_unlabelled_documents_are_judged(spark, monkeypatch):
    # Made-up documents. At a threshold of one half, a model is sure of each.
    docs = spark.createDataFrame([(i, f"{'calm' if i % 2 else 'loud'} w{i}", "en", "s") for i in range(1000)], "doc_id long, text string, lang string, source string")
    labelled = cotraining.with_views(docs.filter("doc_id < 100")).selectExpr("doc_id", "cast(doc_id % 2 AS double) AS label", *cotraining.VIEWS)
    seen = []
    monkeypatch.setattr(cotraining, "_some", lambda df, most, salt: (seen.append(df.count()), df)[1])
    cotraining.CoTrained(labelled, docs, labelled.select("doc_id"), rounds=1, sure=0.5)
    assert seen == [900, 900]
