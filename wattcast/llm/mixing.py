"""Mixing sources to target weights by repeating and thinning documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.llm.staging import set_apart, staged, words
from wattcast.plans.common import bounded_broadcast
from wattcast.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row per document (source, size). Sources in code point
    order, null last, get the weights in turn and share the size of the whole
    corpus. A target stops at ``most`` times its source's size; the others
    share the excess by weight. The windows see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double")
    limit = F.col("source_size") * float(most)
    # Sources reach their limit in the order of limit / weight. Words per unit
    # of weight that are left for the rest rise until the last one has done so.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    used = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        totals.withColumns({"weight": weight, "limit": limit})
        .withColumn("level", (F.sum("source_size").over(everything) - used) / open_weight)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _draw(seed: int, *keys: str) -> Column:
    """A number in [0, 1) that depends on the seed and the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) * F.lit(2.0**-53)


def _long_documents(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Whether each document that holds a 10,000th of its source or more is
    taken once more, so at most 10,000 for each source.

    From the largest on, each is drawn with the share of words that its source
    still lacks among those that are left. On average over seeds that is the
    fraction of the rate for every one, but a large document that comes in, or
    stays out, is made up for by the smaller ones.
    """
    long = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .filter((F.col("size") > 0) & (F.col("size") * 10_000 >= F.col("source_size")))
        .groupBy("source", "doc_id", "source_size", "part")
        .agg(F.sum("size").alias("size"))
        .withColumn("draw", _draw(seed, "doc_id"))
    )

    def drawn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        left = rows["source_size"][0].as_py()
        lacking, more = left * rows["part"][0].as_py(), []
        for size, draw in zip(rows["size"].to_pylist(), rows["draw"].to_pylist(), strict=True):
            more.append(draw * left < lacking)
            left, lacking = left - size, lacking - size * more[-1]
        return rows.select(["source", "doc_id", "size"]).append_column("more", pa.array(more))

    kinds = {f.name: f.dataType.simpleString() for f in sizes.schema}
    return long.groupBy("source").applyInArrow(drawn, f"source {kinds['source']}, doc_id {kinds['doc_id']}, size long, more boolean")


def repetitions(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = SEED
) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with size, source_size, target and
    copies.

    A source's repetition rate is its target over its size. Every document is
    taken floor(rate) times, and once more with the probability of the
    fraction, drawn from a hash of seed and doc_id. Long documents, which could
    carry a source far from its target, are drawn first, and the probability of
    the others makes up for what these leave over. Null texts have size 0; a
    source without words keeps each document once. Repeated rows draw alike.
    Columns already called like the four new ones are replaced.
    """
    docs, named = set_apart(docs.drop("size", "source_size", "target", "copies"), "doc_id", "text", "source")
    sized = docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))
    sizes = staged(sized.select("doc_id", "source", "size"), "document-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = source_targets(sizes, weights, most).withColumns({"whole": F.floor(rate), "part": rate - F.floor(rate)})
    targets = staged(targets.withColumnRenamed("source", "target_source"), "source-targets")
    long = staged(_long_documents(sizes, bounded_broadcast(targets), seed), "long-documents")
    drawn = long.groupBy(F.col("source").alias("drawn_source")).agg(
        F.sum("size").alias("drawn"), F.sum(F.when(F.col("more"), F.col("size")).otherwise(0)).alias("taken")
    )
    lacking = F.col("part") * F.col("source_size") - F.coalesce("taken", F.lit(0))
    rest = F.coalesce(F.try_divide(lacking, F.col("source_size") - F.coalesce("drawn", F.lit(0))), "part")
    targets = targets.join(drawn, F.col("target_source").eqNullSafe(F.col("drawn_source")), "left").withColumn("rest", rest)
    long = long.select(F.col("doc_id").alias("long_id"), F.col("source").alias("long_source"), "more")
    same = F.col("doc_id").eqNullSafe(F.col("long_id")) & F.col("source").eqNullSafe(F.col("long_source"))
    more = F.coalesce("more", _draw(seed, "doc_id") < F.col("rest"))
    return named(
        sized.join(bounded_broadcast(targets), F.col("source").eqNullSafe(F.col("target_source")))
        .join(bounded_broadcast(long), same, "left")
        .withColumn("copies", F.col("whole") + more.cast("long"))
        .select(*docs.columns, "size", "source_size", "target", "copies")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """Every document as many times as :func:`repetitions` says."""
    names = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies")]
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return repetitions(docs, **options).select(*names, copies.alias("copies")).drop("copies")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of every document, and its source's target."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return repetitions(docs).select("doc_id", "source", "size", "source_size", "target", "copies", taken)
