"""Weather stations per load area and the weather requests they imply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def station_roster(stations: DataFrame) -> DataFrame:
    """Usable stations with equal weights per load area.

    Coordinates are cast leniently (text that is not a number is null); rows
    without an area or coordinates are dropped; each area's weights sum to 1.
    """
    rows = stations.select(
        F.col("load_area").alias("zone"),
        F.col("airport_code"),
        F.concat(F.coalesce(F.col("airport_code"), F.lit("")), F.lit(" - "), F.coalesce(F.col("airport_name"), F.lit(""))).alias("station"),
        F.col("lat").cast("string").try_cast("double").alias("lat"),
        F.col("lon").cast("string").try_cast("double").alias("lon"),
    ).filter(F.col("zone").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    per_zone = Window.partitionBy("zone")
    return rows.withColumn("weight", F.lit(1.0) / F.count(F.lit(1)).over(per_zone))


def request_periods(runs: DataFrame, archive_years=(2019, 2022, 2023, 2024), season_month: int = 11) -> DataFrame:
    """Request periods: each archived season (the whole month), the current
    season from its first day to the latest run's UTC date, and a three-day
    forecast from each run's UTC date."""
    spark = runs.sparkSession
    seasons = spark.createDataFrame([(int(y),) for y in archive_years], "year int").select(
        F.lit("archive").alias("endpoint"),
        F.make_date("year", F.lit(season_month), F.lit(1)).alias("start_date"),
        F.last_day(F.make_date("year", F.lit(season_month), F.lit(1))).alias("end_date"),
    )
    run_day = F.to_date(F.col("as_of"))
    latest = runs.agg(F.max(run_day).alias("end_date")).select(
        F.lit("archive").alias("endpoint"),
        F.make_date(F.year("end_date"), F.lit(season_month), F.lit(1)).alias("start_date"),
        "end_date",
    )
    forecasts = runs.select(
        F.lit("forecast").alias("endpoint"),
        run_day.alias("start_date"),
        F.date_add(run_day, 2).alias("end_date"),
    ).distinct()
    return seasons.unionByName(latest).unionByName(forecasts)


def round_half_up(c, scale: int):
    """Rounds half away from zero at ``scale`` decimals, exactly, via decimal."""
    return F.round(c.cast("decimal(20,10)"), scale).cast("double")


def weather_request_plan(roster: DataFrame, runs: DataFrame) -> DataFrame:
    """One request per usable station and period (coordinates to 4 decimals)."""
    # The period list is folded into one array row (its size is bounded by the
    # number of runs) and joined to every station, then exploded.
    periods = request_periods(runs).agg(F.collect_list(F.struct("endpoint", "start_date", "end_date")).alias("periods"))
    return roster.join(F.broadcast(periods), how="inner").select(
        "zone", "airport_code", "lat", "lon", F.explode("periods").alias("p")
    ).select(
        "zone", "airport_code", "p.endpoint", "p.start_date", "p.end_date",
        "lat", "lon",
    ).select(
        "zone", "airport_code", "endpoint", "start_date", "end_date",
        round_half_up(F.col("lat"), 4).alias("latitude"),
        round_half_up(F.col("lon"), 4).alias("longitude"),
    )
