"""Weather responses arriving as a stream, decoded into station-hour readings
where a later response replaces an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.plans.common import job_dir, open_tables
from wattcast.sources import weather as wx
from wattcast.sources.stations import station_roster
from wattcast.sources.store import DatedTable
from wattcast.streaming.source import run_until_caught_up, table_stream

RAW_COLUMNS = ["zone", "airport_code", "ts_utc", "temp_F", "rel_hum", "precip_raw", "wind_mph", "wind_deg"]


def weather_stream_station_hours(spark: SparkSession, data_dir: str, endpoint: str = "archive") -> DataFrame:
    """Observed station hours, merged batch by batch: per (zone, station,
    hour) the latest requested_at, then largest response_id, wins whatever
    the arrival order."""
    t = open_tables(spark, data_dir)
    base = job_dir(spark, data_dir, "weather_stream")
    readings = DatedTable(spark, base + "/readings", ["zone", "airport_code", "ts_utc"], "month")

    def ranked(payloads: DataFrame) -> DataFrame:
        rows = wx.decode_readings(payloads.filter(F.col("endpoint") == endpoint))
        return rows.select(*RAW_COLUMNS, F.struct("requested_at", "response_id").alias("_rank"))

    run_until_caught_up(
        table_stream(spark, data_dir, "weather_payloads"), lambda batch, epoch: readings.merge(ranked(batch)), base + "/checkpoint"
    )
    rows = readings.read()
    return wx.finish_readings(ranked(t.weather_payloads).limit(0) if rows is None else rows, station_roster(t.anchor_stations))
