"""Weather-service responses → hourly station readings → hourly zone weather.

A response body carries parallel arrays under ``hourly``; they are paired by
position with ``arrays_zip`` (nulls stay in place) and expanded into rows on
the executors, one response per task row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from wattcast.functions.timefmt import WEATHER_TIME, parse_instant, to_wall_clock
from wattcast.functions.weather import (
    compass_direction,
    cooling_degree_hours,
    heating_degree_hours,
    value_range,
    weighted_mean,
)
from wattcast.operators.series import keep_first

# Parallel arrays of a response, in the service's names, with our column names.
HOURLY_FIELDS = [
    ("time", StringType(), "time"),
    ("temperature_2m", DoubleType(), "temp_F"),
    ("relative_humidity_2m", DoubleType(), "rel_hum"),
    ("precipitation", DoubleType(), "precip_raw"),
    ("wind_speed_10m", DoubleType(), "wind_mph"),
    ("wind_direction_10m", DoubleType(), "wind_deg"),
]

BODY_SCHEMA = StructType(
    [
        StructField("hourly", StructType([StructField(n, ArrayType(t)) for n, t, _ in HOURLY_FIELDS])),
        StructField("_corrupt", StringType()),
    ]
)
JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt"}

STATION_COLUMNS = [
    "zone", "airport_code", "ts_utc", "ts_local", "temp_F", "rel_hum", "precip_in",
    "wind_mph", "wind_dir", "CDH", "HDH", "weight",
]

ZONE_COLUMNS = [
    "zone", "ts_utc", "ts_local", "temp_mean", "temp_max", "temp_range", "rh_mean",
    "precip_in", "wind_mph", "CDH_mean", "HDH_mean",
]


def with_body(payloads: DataFrame) -> DataFrame:
    """Adds the parsed body ``j`` and a ``problem`` reason (null when usable)."""
    j = F.from_json(F.col("body"), BODY_SCHEMA, JSON_OPTIONS)
    h = F.col("j.hourly")
    sizes = [F.size(h.getField(n)) for n, _, _ in HOURLY_FIELDS]
    same = F.lit(True)
    for s in sizes[1:]:
        same = same & s.eqNullSafe(sizes[0])  # an absent array has no size
    # A body that does not fit the schema lands in ``_corrupt``; only those are
    # parsed a second time to tell text that is not JSON from JSON of another shape.
    not_json = F.col("body").isNull() | (F.col("j._corrupt").isNotNull() & F.try_parse_json(F.col("body")).isNull())
    problem = (
        F.when(F.col("http_status") >= 400, F.lit("http_error"))
        .when(not_json, F.lit("bad_body"))
        .when(h.isNull() | h.getField("time").isNull() | (F.size(h.getField("time")) == 0), F.lit("no_hourly"))
        .when(~same, F.lit("ragged"))
    )
    return payloads.withColumn("j", j).withColumn("problem", problem)


def decode_readings(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Station-hour readings of usable responses, before deduplication.

    Keeps response_id, endpoint, zone (the request's load area), airport_code,
    start_date, requested_at and any ``carry`` columns with each reading.

    Responses take long to parse for their size, so they are spread over the tasks
    first. Others than usable ones give a row without a time, which is dropped
    with the readings that lack one; a filter on them would parse each body again.
    """
    zipped = F.arrays_zip(*[F.col("j.hourly").getField(n).alias(alias) for n, _, alias in HOURLY_FIELDS])
    parsed = with_body(payloads.repartition("response_id")).withColumn("hours", F.when(F.col("problem").isNull(), zipped))
    rows = parsed.select(
        "response_id", "endpoint", F.col("load_area").alias("zone"), "airport_code",
        "start_date", "requested_at", *carry, F.inline_outer("hours"),
    )
    return rows.withColumn("ts_utc", parse_instant("time", WEATHER_TIME)).filter(F.col("ts_utc").isNotNull()).drop("time")


def finish_readings(rows: DataFrame, roster: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Derived measures and station weights for decoded readings."""
    out = rows.select(
        *carry, "zone", "airport_code", "ts_utc",
        to_wall_clock("ts_utc").alias("ts_local"),
        "temp_F", "rel_hum",
        F.coalesce(F.col("precip_raw"), F.lit(0.0)).alias("precip_in"),
        "wind_mph",
        compass_direction("wind_deg").alias("wind_dir"),
        cooling_degree_hours("temp_F").alias("CDH"),
        heating_degree_hours("temp_F").alias("HDH"),
    )
    weights = roster.select("zone", "airport_code", "weight")
    return out.join(weights, ["zone", "airport_code"], "left").select(*carry, *STATION_COLUMNS)


def latest_readings(rows: DataFrame) -> DataFrame:
    """One reading per (zone, airport_code, ts_utc): latest requested_at, then
    largest response_id."""
    return keep_first(rows, ["zone", "airport_code", "ts_utc"], ["requested_at", "response_id"], latest=True)


def station_hours(payloads: DataFrame, roster: DataFrame, endpoint: str = "archive") -> DataFrame:
    """Weighted hourly station readings with degree hours and compass sectors."""
    rows = decode_readings(payloads.filter(F.col("endpoint") == endpoint))
    return finish_readings(latest_readings(rows), roster)


def zone_hours(stations: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Hourly zone weather from weighted station readings.

    Means are weighted with weights renormalised over stations reporting the
    measure; degree hours are averaged per station, never recomputed; the
    maximum precipitation across stations is kept.
    """
    rows = stations.filter(F.col("weight").isNotNull())
    agg = rows.groupBy(*extra_keys, "zone", "ts_utc").agg(
        weighted_mean("temp_F", "weight").alias("temp_mean"),
        F.max("temp_F").alias("temp_max"),
        value_range("temp_F").alias("temp_range"),
        weighted_mean("rel_hum", "weight").alias("rh_mean"),
        F.max("precip_in").alias("precip_in"),
        weighted_mean("wind_mph", "weight").alias("wind_mph"),
        weighted_mean("CDH", "weight").alias("CDH_mean"),
        weighted_mean("HDH", "weight").alias("HDH_mean"),
    )
    return agg.withColumn("ts_local", to_wall_clock("ts_utc")).select(*extra_keys, *ZONE_COLUMNS)


def quarantine(payloads: DataFrame) -> DataFrame:
    """Responses that yield no readings, with a reason and whether a later
    successful retry of the same request exists."""
    bad = with_body(payloads).filter(F.col("problem").isNotNull())
    key = ["endpoint", "load_area", "airport_code", "start_date"]
    good = payloads.filter(F.col("http_status") == 200).groupBy(*key).agg(F.max("requested_at").alias("_last_ok"))
    return bad.join(good, key, "left").select(
        "response_id", "endpoint", "load_area", "airport_code", "start_date",
        F.col("problem").alias("reason"),
        F.coalesce(F.col("_last_ok") > F.col("requested_at"), F.lit(False)).alias("retried"),
    )
