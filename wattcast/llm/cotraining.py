"""A quality classifier trained on two views of each document.

One model reads the words of the text, the other what is known about the page
without reading them. Over some rounds each labels the unlabelled documents
that it is sure of for the other one. Both are then calibrated on labelled
documents that neither was fitted to, and score every document together.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.llm.staging import staged, words
from wattcast.plans.common import bounded_broadcast
from wattcast.sources.tables import read_table

ROUNDS = 2
SURE = 0.95
# About so many labelled documents are fitted to at most, and as many of those that
# a model has labelled for the other one in a round.
FITTED = 5_000
# Of each label, labelled documents from which a fifth is kept for calibration.
ENOUGH = 10
VIEWS = {"content": 1 << 15, "page": 1 << 10}


def _content(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.lower(w))


def _page(docs: DataFrame) -> Column:
    """Language, source, length and layout of a page as tokens."""
    text = F.coalesce("text", F.lit(""))
    length = F.length(text)
    bits = lambda n: F.length(F.bin(n.cast("long"))).cast("string")
    tenths = lambda n: F.coalesce(F.ceil(F.try_divide(n * 10, length)).cast("string"), F.lit("none"))
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    token = lambda name, value: F.concat(F.lit(name + "="), F.coalesce(value.cast("string"), F.lit("null")))
    return F.array(
        token("lang", F.col("lang")),
        token("source", F.col("source")),
        token("chars", bits(length)),
        token("lines", bits(F.size(F.split(text, "\n")))),
        token("capitals", tenths(kept(r"[^\p{Lu}]+"))),
        token("marks", tenths(kept(r"[\p{L}\p{N}\s]+"))),
        token("digits", tenths(kept(r"[^0-9]+"))),
    )


def with_views(docs: DataFrame) -> DataFrame:
    """``docs`` (text, lang, source, ...) with a feature vector for each view."""
    tokens = docs.withColumns({"content_tokens": _content(F.col("text")), "page_tokens": _page(docs)})
    for view, size in VIEWS.items():
        tokens = HashingTF(numFeatures=size, binary=True, inputCol=f"{view}_tokens", outputCol=view).transform(tokens)
    return tokens.drop("content_tokens", "page_tokens")


def _some(docs: DataFrame, most: int, salt: int) -> DataFrame:
    """About ``most`` of the documents, all if there are no more; which ones
    depends on their ids alone."""
    share = min(1.0, most / max(1, docs.count()))
    return docs.filter(F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def _fit(rows: DataFrame, features: str, regularised: float = 0.01) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol=features, labelCol="label", regParam=regularised, maxIter=12,
        rawPredictionCol=f"{features}_raw", probabilityCol=f"{features}_p", predictionCol=f"{features}_label",
    ).fit(rows)


def _second(vector: str) -> Column:
    return vector_to_array(vector)[1]


class CoTrained:
    """The models of both views, their calibrations and the one that combines them."""

    def __init__(self, labelled: DataFrame, docs: DataFrame, known_ids: DataFrame, rounds: int = ROUNDS, sure: float = SURE, fitted: int = FITTED):
        """``labelled`` has both views and labels of 0.0 and 1.0. A fifth of each is
        kept for calibration; where there are too few for that, all serve both ends.
        Each round, both models judge all ``docs`` (doc_id, text, lang, source), and
        learn from those whose label isn't known (``known_ids``)."""
        place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
        labelled = staged(labelled.withColumn("apart", place % 5 == 0), "calibration-parts")
        few = labelled.groupBy("label").count().agg(F.min("count")).first()[0] < ENOUGH
        known = labelled.filter(F.lit(few) | ~F.col("apart")).select("label", *VIEWS)
        self.views = {view: _fit(known, view) for view in VIEWS}
        for _ in range(rounds):
            taught = self._lessons(docs, known_ids, sure, fitted)
            self.views = {view: _fit(known.union(taught.filter(F.col("learner") == view).select("label", *VIEWS)), view) for view in VIEWS}
        held = self._margins(labelled.filter(F.lit(few) | F.col("apart")))
        self.calibrations = {view: _fit(held, f"{view}_margin", 0.001) for view in VIEWS}
        self.both = _fit(self._calibrated(held), "odds", 0.001)

    def _lessons(self, docs: DataFrame, known_ids: DataFrame, sure: float, fitted: int) -> DataFrame:
        """What each model is sure of among all unlabelled documents, for the other one
        to learn (``learner``). All are judged; about ``fitted`` a learner are returned."""
        judged = with_views(docs)
        for model in self.views.values():
            judged = model.transform(judged)
        said = []
        for learner, teacher in zip(VIEWS, reversed(VIEWS), strict=True):
            p = _second(f"{teacher}_p")
            label = F.when(p >= sure, 1.0).when(p <= 1 - sure, 0.0)
            said.append(F.struct(F.lit(learner).alias("learner"), label.alias("label")))
        judged = judged.select("doc_id", F.explode(F.array(*said)).alias("said")).select("doc_id", "said.*")
        # Known documents leave here, and not before, as no texts are exchanged then.
        judged = staged(judged.filter(F.col("label").isNotNull()).join(known_ids, "doc_id", "left_anti"), "sure-labels")
        chosen = [_some(judged.filter(F.col("learner") == view), fitted, 2) for view in VIEWS]
        lessons = docs.join(bounded_broadcast(chosen[0].union(chosen[1])), "doc_id")
        return staged(with_views(lessons).select("learner", "label", *VIEWS), "lessons")

    def _margins(self, rows: DataFrame) -> DataFrame:
        for view, model in self.views.items():
            rows = model.transform(rows).withColumn(f"{view}_odds", _second(f"{view}_raw"))
            rows = VectorAssembler(inputCols=[f"{view}_odds"], outputCol=f"{view}_margin").transform(rows)
        return rows

    def _calibrated(self, rows: DataFrame) -> DataFrame:
        for view, model in self.calibrations.items():
            rows = model.transform(rows).withColumn(f"{view}_calibrated", _second(f"{view}_margin_raw"))
        return VectorAssembler(inputCols=[f"{view}_calibrated" for view in VIEWS], outputCol="odds").transform(rows)

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the probability of good quality by each view and by both."""
        scored = self.both.transform(self._calibrated(self._margins(rows)))
        return scored.withColumns(
            {f"{view}_score": _second(f"{view}_margin_p") for view in VIEWS} | {"quality_score": _second("odds_p")}
        )


def score_quality(docs: DataFrame, labels: DataFrame, fitted: int = FITTED) -> DataFrame:
    """Scores all ``docs`` (doc_id, text, lang, source) after co-training on
    ``labels`` (doc_id, quality).

    At most about ``fitted`` labelled documents are fitted to, chosen by id, and as many
    that the models have labelled. Null texts count as empty, null labels as missing. All
    scores are null unless there are labels of both kinds.
    """
    names = ["doc_id", "text", "lang", "source"]
    labels = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    docs = docs.select(*names)
    chosen = staged(with_views(docs.join(_some(labels, fitted, 1), "doc_id")).select("doc_id", "label", *VIEWS), "labelled")
    scores = ["content_score", "page_score", "quality_score"]
    if chosen.select("label").distinct().count() < 2:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(s) for s in scores))
    return CoTrained(chosen, docs, labels.select("doc_id"), fitted=fitted).score(with_views(docs)).select("doc_id", *scores)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return score_quality(docs, labels)
