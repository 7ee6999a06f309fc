"""Adding the current season to the stored training features."""

from __future__ import annotations

from datetime import UTC

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.operators.series import keep_first
from wattcast.plans.common import job_dir, open_tables, write_parquet
from wattcast.plans.features import FEATURE_COLUMNS, LAG_HOURS, STAT_COLUMNS, build_features, season_rows, training_features
from wattcast.plans.feed import merged_history
from wattcast.plans.runs import run_as_of
from wattcast.plans.weather import to_date_zone_weather
from wattcast.sources.stations import station_roster

SERIES = ["zone", "ts_local", "ts_utc", "load", "year", "month"]


def season_load(history: DataFrame, year: int) -> DataFrame:
    """The season's hours of the merged history, the earliest instant of each wall clock."""
    rows = history.select("zone", "ts_local", "ts_utc", "load", *[f("ts_local").alias(f.__name__) for f in (F.year, F.month)])
    return keep_first(season_rows(rows, [year]), ["zone", "ts_local"], ["ts_utc"]).select(*SERIES)


def added_season(stored: DataFrame, load: DataFrame, zone_weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features of a season's ``load`` as the continuation of the ``stored`` features
    of earlier seasons, and every zone's statistics over all of them.

    Lags and rolling windows reach back 168 rows at most, so only so many of each
    zone are carried over.
    """
    newest = Window.partitionBy("zone").orderBy(F.col("ts_local").desc())
    tail = stored.select(*SERIES).withColumn("_back", F.row_number().over(newest)).filter(F.col("_back") <= LAG_HOURS).drop("_back")
    loads = stored.select("zone", "load").unionByName(load.select("zone", "load"))
    measures = (F.avg, F.stddev_samp, F.min, F.max)
    stats = loads.groupBy("zone").agg(*[f("load").alias(c) for f, c in zip(measures, STAT_COLUMNS, strict=True)])
    feats = build_features(tail.unionByName(load), zone_weather).drop(*STAT_COLUMNS)
    added = feats.join(load.select("year").distinct(), "year", "left_semi").join(stats, "zone").select(*FEATURE_COLUMNS)
    return added, stats.filter(F.col("load_mean").isNotNull())


# Jobs: (spark, data_dir) -> DataFrame


def season_rollover_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the season of the latest forecast run to the stored features, which are
    built first where there are none, and renews the zone statistics. Adding it again
    replaces its rows. Rows of earlier seasons are not rewritten: they keep the
    statistics of their time."""
    t = open_tables(spark, data_dir)
    run = run_as_of(t.forecast_runs)
    year = run.as_of.astimezone(UTC).year
    store = job_dir(spark, data_dir, "feature_store")
    try:
        stored = spark.read.parquet(store + "/features")
    except AnalysisException:
        stored = training_features(spark, data_dir)
    runs = t.forecast_runs.filter(F.col("run_id") == run.run_id)
    weather = to_date_zone_weather(t.weather_payloads, station_roster(t.anchor_stations), runs).drop("run_id")
    load = season_load(merged_history(t), year).checkpoint()
    added, stats = added_season(stored.filter(F.col("year") < year), load, weather)
    added = added.checkpoint()
    stats = stats.checkpoint()
    added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(store + "/features")
    write_parquet(stats, store + "/zone_stats")
    return added
