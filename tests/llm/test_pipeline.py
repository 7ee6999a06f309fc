"""Every stage of the corpus pipeline on odd rows and on an empty table."""

from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_clean_documents(spark):
    clean = "the old mill of the town is a house for the people who came to work in it and it was built with care"
    other = "in a valley to the north the river is wide and the boats that go for fish are on it as the day ends"
    rows = [(1, clean, "en", "a", 1), (2, clean, "en", "a", 1), (3, other, "en", None, None), (4, None, None, None, None), (5, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in STAGES[:-1]:
        each = stage(spark, docs, "")
        assert each.columns == docs.columns and stage(spark, docs.limit(0), "").count() == 0
    kept = STAGES[0][1](spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert sorted(r.doc_id for r in STAGES[1][1](spark, kept, "").collect()) == [1, 3]
    cut = {r.doc_id: (r.text, r.n_chars) for r in STAGES[2][1](spark, docs, "").collect()}
    assert cut == {1: (clean, len(clean)), 2: ("", 0), 3: (other, len(other)), 4: (None, None), 5: ("", 0)}
    assert all(r.restored is not False for r in STAGES[-1][1](spark, docs, "").collect())
