"""The load history as it was known at a past moment, and reports beside it."""

import datetime as dt

from pyspark.sql import functions as F

from wattcast.plans import common, feed, features, weather
from wattcast.streaming.feed_stream import feed_stream_quarantine

UTC = dt.timezone.utc


def test_last_versions_are_the_merged_history(spark, sf0001):
    columns = ["zone", "ts_utc", "ts_local", "load", "is_verified"]
    versions = feed.load_history_versions(spark, sf0001)
    last = versions.filter("known_to IS NULL").select(*columns)
    merged = feed.merged_history(common.open_tables(spark, sf0001)).select(*columns)
    assert last.count() == merged.count() > 0 and last.exceptAll(merged).isEmpty()
    assert versions.filter("version > 1").count() == versions.filter("known_to IS NOT NULL").count() > 0


def test_stream_sets_aside_what_the_batch_job_does(spark, sf0001):
    streamed, batch = feed_stream_quarantine(spark, sf0001), feed.feed_page_quarantine(spark, sf0001)
    assert streamed.count() == batch.count() > 0
    assert streamed.select(*batch.columns).exceptAll(batch).isEmpty()


def test_forecast_of_all_runs_holds_each_single_run(spark, sf0001):
    every = weather.zone_weather_forecast_all_runs(spark, sf0001)
    last = every.filter(F.col("run_id") == every.agg(F.max("run_id")).first()[0]).select("zone", "ts_utc", "ts_local")
    single = weather.zone_weather_forecast(spark, sf0001).select("zone", "ts_utc", "ts_local")
    assert last.count() == single.count() > 0 and last.exceptAll(single).isEmpty()


def test_every_roster_station_is_judged_each_season(spark, sf0001):
    gaps = weather.station_weather_gaps(spark, sf0001).cache()
    assert gaps.count() == 4 * weather.station_roster(spark, sf0001).count()
    assert gaps.filter("expected <> 720 OR present NOT BETWEEN 0 AND 720 OR missing <> expected - present").isEmpty()
    assert gaps.agg(F.max("present")).first()[0] > 700


def test_features_without_weather(spark, sf0001):
    load = features.season_rows(features.clean_archive(common.open_tables(spark, sf0001).load_archive))
    used = features.usable_list(features.usable_features(features.build_features(load, None)))
    assert used == ["hour", "day_of_week", "day_of_month", "is_weekend", "is_holiday",
                    "load_lag168", "load_roll_mean_24", "load_roll_max_24", "hour_dow"]
