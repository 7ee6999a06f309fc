"""Jobs over inputs that land in parts, late, or incomplete."""

import json
import os
import shutil

from pyspark.sql import functions as F

from wattcast.plans import common, feed
from wattcast.sources.csvfiles import write_csv
from wattcast.sources.weather import with_body
from wattcast.streaming.feed_stream import feed_stream_latest_load


def test_history_covers_pages_that_landed_after_an_upsert(spark, sf0001, tmp_path):
    shutil.copy(os.path.join(sf0001, "load_archive.parquet"), tmp_path)
    pages = spark.read.parquet(os.path.join(sf0001, "load_feed_pages.parquet"))
    landed = str(tmp_path / "load_feed_pages.parquet")
    first = pages.agg(F.min("window_end")).first()[0]
    pages.filter(F.col("window_end") == first).write.parquet(landed)
    feed.load_history_upsert(spark, str(tmp_path)).count()
    pages.filter(F.col("window_end") > first).write.mode("append").parquet(landed)
    spark.catalog.refreshByPath(landed)
    late = feed.merged_history(common.open_tables(spark, str(tmp_path)))
    fresh = feed.merged_history(common.open_tables(spark, sf0001))
    assert late.count() == fresh.count() and late.exceptAll(fresh).isEmpty()


def test_stream_reads_tables_of_several_files(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "load_feed_pages.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    pages = spark.read.parquet(os.path.join(sf0001, "load_feed_pages.parquet"))
    pages.repartition(3).write.parquet(str(tmp_path / "load_feed_pages.parquet"))
    parts, whole = (feed_stream_latest_load(spark, d) for d in (str(tmp_path), sf0001))
    assert parts.count() == whole.count() > 0 and parts.exceptAll(whole).isEmpty()


def test_weather_response_without_one_array_is_ragged(spark):
    body = {"hourly": {"time": ["2024-11-01T00:00"], "temperature_2m": [50.0]}}
    row = spark.createDataFrame([(200, json.dumps(body))], "http_status int, body string")
    assert with_body(row).first().problem == "ragged"


def test_csv_keeps_text_and_uris_keep_their_store(spark, tmp_path):
    write_csv(spark.createDataFrame([(" A1 ",)], "zone string"), str(tmp_path / "out"))
    assert spark.read.csv(str(tmp_path / "out"), header=True).first().zone == " A1 "
    here = os.getcwd()
    found = common.job_dir(spark, "s3a://bucket/data", "x")
    os.chdir(tmp_path)
    try:
        assert common.job_dir(spark, "s3a://bucket/data", "x") == found
    finally:
        os.chdir(here)
