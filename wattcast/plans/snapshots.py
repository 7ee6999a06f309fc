"""The current season's history as the saved CSV snapshots tell it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattcast.functions.timefmt import SNAPSHOT_TIME
from wattcast.plans.common import job_dir, open_tables
from wattcast.plans.features import WEATHER_COLUMNS, one_per_wall_clock
from wattcast.plans.feed import latest_fetch, snapshot
from wattcast.plans.runs import run_as_of
from wattcast.plans.weather import to_date_zone_weather
from wattcast.sources.archive import SYSTEM_TOTAL_AREAS
from wattcast.sources.csvfiles import read_csv, write_csv
from wattcast.sources.stations import station_roster

TIMES = ["ts_local", "ts_utc"]


def save_snapshot(df: DataFrame, path: str) -> StructType:
    """Writes ``df`` as CSV, its times as text, and returns the schema to read it with."""
    write_csv(df.withColumns({c: F.date_format(c, SNAPSHOT_TIME) for c in TIMES}), path)
    return df.schema


def load_with_weather(load: DataFrame, zone_weather: DataFrame) -> DataFrame:
    """Hourly load beside the zone's weather, null where there is none."""
    rows = load.filter(~F.col("zone").isin(*SYSTEM_TOTAL_AREAS)).select("zone", "ts_local", "load")
    joined = rows.join(one_per_wall_clock(zone_weather), ["zone", "ts_local"], "left")
    return joined.select("zone", "ts_local", "load", *WEATHER_COLUMNS)


# Jobs: (spark, data_dir) -> DataFrame


def season_snapshot_history(spark: SparkSession, data_dir: str, fetch=None, run_id: int | None = None) -> DataFrame:
    """Saves one fetch of the load feed and the observed weather up to a run as
    CSV, and joins what these files hold."""
    t = open_tables(spark, data_dir)
    run = run_as_of(t.forecast_runs, run_id)
    fetch = fetch or latest_fetch(t.load_feed_pages)
    runs = t.forecast_runs.filter(F.col("run_id") == run.run_id)
    weather = to_date_zone_weather(t.weather_payloads, station_roster(t.anchor_stations), runs).drop("run_id")
    found = []
    for name, df in (("load", snapshot(t.load_feed_pages, fetch)), ("weather", weather)):
        path = job_dir(spark, data_dir, "season_snapshots", f"fetch_{fetch:%Y%m%d}_run_{run.run_id}", name)
        found.append(read_csv(spark, path, save_snapshot(df, path)))
    return load_with_weather(*found)
