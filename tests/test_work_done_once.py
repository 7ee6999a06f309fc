"""Steps that several jobs share do their work once, on no more rows than they need."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from wattcast.plans.features import archived_seasons, season_rows
from wattcast.sources.archive import clean_archive

UTC = dt.timezone.utc
HISTORY = "zone string, ts_local timestamp_ntz, ts_utc timestamp, load double, known_from timestamp, known_to timestamp"


@pytest.fixture(scope="module")
def lines(spark):
    """Two zones' archive lines of five Novembers and the days around them."""
    starts = F.explode(F.array(*[F.lit(f"{y}-10-30").cast("timestamp_ntz") for y in (2019, 2021, 2022, 2023, 2024)])).alias("start")
    hours = spark.range(33 * 24).select("id", starts).select("id", (F.col("start") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("ts"))
    zones = F.explode(F.array(F.lit("A"), F.lit("B"))).alias("load_area")
    text = F.date_format("ts", "M/d/yyyy h:mm:ss a")
    return hours.select(
        "id", "ts", zones, text.alias("datetime_beginning_ept"), text.alias("datetime_beginning_utc"),
        (100.0 + F.col("id") % 24).alias("mw"), F.lit(True).alias("is_verified"), F.lit("made_up.csv").alias("source_file"), F.unix_seconds(F.col("ts").cast("timestamp")).alias("line_no"),
    )


def test_only_lines_that_can_name_the_month_are_parsed(lines):
    found, plain = archived_seasons(lines), season_rows(clean_archive(lines))
    assert found.count() == plain.count() == 4 * 2 * 720 and found.exceptAll(plain).isEmpty()
    assert "Contains(" in found._jdf.queryExecution().optimizedPlan().toString()
