"""Training features for the November seasons and the reports built on them:
daily peak summaries, peak-day labels, row counts, null profile, usable
features, eligible zones and the one-week persistence baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.functions.calendar import with_calendar, with_interactions
from wattcast.functions.metrics import error_columns, zero_count
from wattcast.operators.series import keep_first, peak_of, rank_top, rolling_columns
from wattcast.plans.common import job_dir, open_tables, write_parquet
from wattcast.plans.weather import SEASON_MONTH, SEASON_YEARS, history_zone_weather
from wattcast.sources.archive import clean_archive
from wattcast.sources.stations import station_roster

TRAIN_YEARS = (2019, 2022, 2023)
TEST_YEARS = (2024,)

WEATHER_COLUMNS = ["temp_mean", "temp_max", "temp_range", "rh_mean", "precip_in", "wind_mph", "CDH_mean", "HDH_mean"]
STAT_COLUMNS = ["load_mean", "load_sd", "load_min", "load_max"]

FEATURE_COLUMNS = [
    "zone", "ts_local", "ts_utc", "load", "year", "month", *WEATHER_COLUMNS,
    "hour", "day_of_week", "day_of_month", "is_weekend", "is_holiday", "hour_category",
    "load_lag168", "load_roll_mean_24", "load_roll_max_24",
    "temp_hour", "CDH_hour", "HDH_hour", "temp_weekend", "hour_dow",
    "date", "year_month", *STAT_COLUMNS,
]

# Candidate predictors of the hourly load model, in model order.
HOURLY_FEATURES = [
    "hour", "day_of_week", "day_of_month", "is_weekend", "is_holiday",
    "temp_mean", "temp_max", "temp_range", "rh_mean", "precip_in", "wind_mph", "CDH_mean", "HDH_mean",
    "load_lag168", "load_roll_mean_24", "load_roll_max_24",
    "temp_hour", "CDH_hour", "HDH_hour", "temp_weekend", "hour_dow",
]

DAILY_COLUMNS = [
    "zone", "date", "year", "peak_hour", "max_load", "mean_load", "mean_temp", "max_temp", "min_temp",
    "mean_CDH", "mean_HDH", "day_of_week", "is_weekend", "is_holiday",
]

LAG_HOURS = 168
ROLL_HOURS = 24


def season_rows(clean: DataFrame, years: Sequence[int] = SEASON_YEARS, month: int = SEASON_MONTH) -> DataFrame:
    return clean.filter(F.col("year").isin(*years) & (F.col("month") == month))


def archived_seasons(lines: DataFrame, years: Sequence[int] = SEASON_YEARS, month: int = SEASON_MONTH) -> DataFrame:
    """Clean load of ``month`` in the ``years``, from archive lines. Parsing times takes
    longest, so lines whose text can't name the month are left out before."""
    named = lines.filter(F.col("datetime_beginning_ept").contains(f"{month}/"))
    return season_rows(clean_archive(named), years, month)


def one_per_wall_clock(zone_weather: DataFrame) -> DataFrame:
    """Zone weather with one row per (zone, ts_local): the earliest instant,
    so the repeated autumn hour cannot fan out a join."""
    return keep_first(zone_weather.select("zone", "ts_local", "ts_utc", *WEATHER_COLUMNS), ["zone", "ts_local"], ["ts_utc"]).drop("ts_utc")


def build_features(load: DataFrame, zone_weather: DataFrame | None) -> DataFrame:
    """Hourly training features with per-zone load statistics.

    Lags and rolling windows count rows of each zone's series ordered by local
    time across seasons; all window columns share one partitioning by zone.
    """
    rows = load.select("zone", "ts_local", "ts_utc", "load", "year", "month")
    if zone_weather is None:
        joined = rows.withColumns({c: F.lit(None).cast("double") for c in WEATHER_COLUMNS})
    else:
        joined = rows.join(one_per_wall_clock(zone_weather), ["zone", "ts_local"], "left")
    cal = with_calendar(joined, "ts_local")
    roll = rolling_columns(["zone"], "ts_local", "load", ROLL_HOURS)
    series = Window.partitionBy("zone").orderBy("ts_local")
    whole = Window.partitionBy("zone")
    feats = cal.withColumns(
        {
            "load_lag168": F.lag("load", LAG_HOURS).over(series),
            "load_roll_mean_24": roll["mean"],
            "load_roll_max_24": roll["max"],
            "load_mean": F.avg("load").over(whole),
            "load_sd": F.stddev_samp("load").over(whole),
            "load_min": F.min("load").over(whole),
            "load_max": F.max("load").over(whole),
        }
    )
    return with_interactions(feats).select(*FEATURE_COLUMNS)


def zone_statistics(features: DataFrame) -> DataFrame:
    """The per-zone load statistics carried by the features (zones with load)."""
    return features.groupBy("zone").agg(*[F.first(c).alias(c) for c in STAT_COLUMNS]).filter(F.col("load_mean").isNotNull())


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and share per column (NaN is not null)."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    long = counts.selectExpr("_rows AS rows", f"stack({len(df.columns)}, {pairs}) AS (column, nulls)")
    return long.select("column", "rows", "nulls", (F.lit(100.0) * F.try_divide(F.col("nulls"), F.col("rows"))).alias("pct"))


def daily_summary(features: DataFrame) -> DataFrame:
    """Per zone and local day, over rows with load and temperature."""
    rows = features.filter(F.col("load").isNotNull() & F.col("temp_mean").isNotNull())
    first = F.min_by(F.struct("day_of_week", "is_weekend", "is_holiday"), F.col("ts_local"))
    agg = rows.groupBy("zone", "date").agg(
        peak_of("load", "hour", "ts_local").alias("peak_hour"),
        F.max("load").alias("max_load"),
        F.avg("load").alias("mean_load"),
        F.avg("temp_mean").alias("mean_temp"),
        F.max("temp_max").alias("max_temp"),
        F.min("temp_mean").alias("min_temp"),
        F.avg("CDH_mean").alias("mean_CDH"),
        F.avg("HDH_mean").alias("mean_HDH"),
        first.alias("_first"),
    )
    return agg.select(
        "zone", "date", F.year("date").cast("int").alias("year"), "peak_hour", "max_load", "mean_load",
        "mean_temp", "max_temp", "min_temp", "mean_CDH", "mean_HDH",
        F.col("_first.day_of_week").alias("day_of_week"),
        F.col("_first.is_weekend").alias("is_weekend"),
        F.col("_first.is_holiday").alias("is_holiday"),
    )


def finite(c) -> F.Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def label_peak_days(daily: DataFrame, k: int = 2) -> DataFrame:
    """Ranks valid days per (zone, year) by max load (earlier date first on
    ties) and flags the top ``k`` as peak days."""
    valid = daily.filter(finite("max_temp") & F.col("mean_temp").isNotNull() & F.col("max_load").isNotNull())
    ranked = rank_top(valid, ["zone", "year"], [F.col("max_load").desc(), F.col("date").asc()], "rank_in_year")
    return ranked.withColumn("rank_in_year", F.col("rank_in_year").cast("int")).withColumn(
        "is_peak_day", (F.col("rank_in_year") <= k).cast("int")
    ).select(*DAILY_COLUMNS, "rank_in_year", "is_peak_day")


def row_counts(features: DataFrame) -> DataFrame:
    return features.groupBy("zone", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("temp_mean").alias("with_weather"),
        F.count("load_lag168").alias("with_lag"),
    )


def usable_features(features: DataFrame, candidates: Sequence[str] = HOURLY_FEATURES) -> DataFrame:
    """Candidates with at least one value among rows past the lag warm-up."""
    rows = features.filter(F.col("load_lag168").isNotNull())
    counts = rows.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(candidates)])
    pairs = ", ".join(f"'{c}', {i + 1}, n{i}" for i, c in enumerate(candidates))
    long = counts.selectExpr(f"stack({len(candidates)}, {pairs}) AS (feature, position, non_null)")
    return long.select("feature", F.col("position").cast("int"), F.col("non_null").cast("long"), (F.col("non_null") > 0).alias("usable"))


def usable_list(usable: DataFrame) -> list[str]:
    """The usable feature names in model order (a list bounded by the candidates)."""
    return [r.feature for r in usable.filter("usable").orderBy("position").collect()]


def complete_flag(features: Sequence[str], label: str = "load") -> F.Column:
    cond = F.col(label).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return cond


def eligibility(features: DataFrame, used: Sequence[str], min_rows: int = 100,
                train_years: Sequence[int] = TRAIN_YEARS, test_years: Sequence[int] = TEST_YEARS) -> DataFrame:
    """Per zone: complete rows, training and test rows, and why a model cannot be trained."""
    ok = complete_flag(used)
    agg = features.groupBy("zone").agg(
        F.count_if(ok).alias("complete"),
        F.count_if(ok & F.col("year").isin(*train_years)).alias("train_n"),
        F.count_if(ok & F.col("year").isin(*test_years)).alias("test_n"),
    )
    reason = F.when(F.col("complete") < min_rows, F.lit("too_few_rows")).when(F.col("train_n") == 0, F.lit("no_training_rows"))
    return agg.withColumn("reason", reason).withColumn("eligible", F.col("reason").isNull())


def persistence_scores(features: DataFrame, test_years: Sequence[int] = TEST_YEARS) -> DataFrame:
    """The one-week lag scored as a forecast of hourly load per zone."""
    rows = features.filter(F.col("year").isin(*test_years) & F.col("load").isNotNull() & F.col("load_lag168").isNotNull())
    e = F.col("load_lag168") - F.col("load")
    return rows.groupBy("zone").agg(
        F.count(F.lit(1)).alias("test_n"), *error_columns(e, F.col("load")), zero_count("load").alias("zero_loads")
    )


def macro_average(scores: DataFrame, cols: Sequence[str] = ("rmse", "mae", "mape")) -> DataFrame:
    return scores.agg(F.count(F.lit(1)).alias("zones"), *[F.avg(c).alias(c) for c in cols])


def features_from_tables(t) -> DataFrame:
    """Training features from the landed tables (archive, weather, stations);
    without the weather columns' values where no weather has landed."""
    return build_features(archived_seasons(t.load_archive), season_weather(t))


def season_weather(t) -> DataFrame | None:
    payloads, stations = t.find("weather_payloads"), t.find("anchor_stations")
    return None if payloads is None or stations is None else history_zone_weather(payloads, station_roster(stations))


# Jobs: (spark, data_dir) -> DataFrame


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes features partitioned by year, the zone statistics table and the
    null profile; returns the written features."""
    t = open_tables(spark, data_dir)
    out = job_dir(spark, data_dir, "feature_store")
    feats = write_parquet(features_from_tables(t), out + "/features", ["year"])
    write_parquet(zone_statistics(feats), out + "/zone_stats")
    write_parquet(null_profile(feats), out + "/null_profile")
    return feats


def daily_peak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_summary(features_from_tables(open_tables(spark, data_dir)))


def peak_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_peak_days(daily_summary(features_from_tables(open_tables(spark, data_dir))))


def zone_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_counts(features_from_tables(open_tables(spark, data_dir)))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(features_from_tables(open_tables(spark, data_dir)))


def usable_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_features(features_from_tables(open_tables(spark, data_dir)))


def eligible_training_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features_from_tables(open_tables(spark, data_dir)).checkpoint()
    return eligibility(feats, usable_list(usable_features(feats)))


def persistence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistence_scores(features_from_tables(open_tables(spark, data_dir)))


def persistence_macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro_average(persistence_scores(features_from_tables(open_tables(spark, data_dir))))


def feature_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes features (partitioned by year) and zone statistics, reads both
    back and checks they equal what was written; overwrites on re-run."""
    t = open_tables(spark, data_dir)
    feats = features_from_tables(t).checkpoint()
    stats = zone_statistics(feats)
    out = job_dir(spark, data_dir, "feature_store_roundtrip")
    back = write_parquet(feats, out + "/features", ["year"])
    back_stats = write_parquet(stats, out + "/zone_stats")
    for a, b, name in ((feats, back, "features"), (stats, back_stats, "zone statistics")):
        if a.schema != b.schema:
            raise AssertionError(f"{name} changed type on the round trip")
        if not a.exceptAll(b).isEmpty() or not b.exceptAll(a).isEmpty():
            raise AssertionError(f"{name} changed rows on the round trip")
    return back.select("zone", "ts_local", "load", "year")
