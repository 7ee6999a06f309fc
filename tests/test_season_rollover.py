"""A season added to stored features equals its part of a full rebuild."""

from pyspark.sql import functions as F

from compare import norm_rows, same_value
from wattcast.plans import common, features, rollover, runs, weather
from wattcast.plans.feed import merged_history
from wattcast.sources.stations import station_roster


def test_added_season_equals_a_full_rebuild(spark, sf0001):
    t = common.open_tables(spark, sf0001)
    roster = station_roster(t.anchor_stations)
    now = weather.to_date_zone_weather(t.weather_payloads, roster, runs.select_run(t.forecast_runs)).drop("run_id")
    load = rollover.season_load(merged_history(t), 2025)
    before = features.season_rows(features.clean_archive(t.load_archive)).select(*rollover.SERIES)
    past = weather.history_zone_weather(t.weather_payloads, roster)
    rebuilt = features.build_features(before.unionByName(load), past.unionByName(now.select(*past.columns))).filter("year = 2025")
    for _ in range(2):  # adding it again leaves no repeats
        added = rollover.season_rollover_features(spark, sf0001)
    assert added.columns == rebuilt.columns
    got, want = (norm_rows(map(tuple, df.collect())) for df in (added, rebuilt))
    assert len(got) == len(want) > 0
    assert all(same_value(a, b) for g, w in zip(got, want) for a, b in zip(g, w))
    store = common.job_dir(spark, sf0001, "feature_store")
    kept = spark.read.parquet(store + "/features")
    assert {r.year for r in kept.select("year").distinct().collect()} == {2019, 2022, 2023, 2024, 2025}
    assert kept.filter("year = 2025").count() == len(want)
    stats = spark.read.parquet(store + "/zone_stats").agg(F.sum("load_max")).first()[0]
    assert same_value(stats, sum(r[0] for r in rebuilt.groupBy("zone").agg(F.max("load_max").alias("m")).select("m").collect()))


def test_features_where_no_weather_has_landed(spark, sf0001, tmp_path):
    (tmp_path / "load_archive.parquet").symlink_to(f"{sf0001}/load_archive.parquet")
    feats = features.training_features(spark, str(tmp_path))
    assert feats.count() == features.training_features(spark, sf0001).count()
    assert feats.agg(*[F.count(c) for c in features.WEATHER_COLUMNS]).first() == (0,) * len(features.WEATHER_COLUMNS)
