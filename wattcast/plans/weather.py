"""Weather jobs: station roster and request plan, decoded station hours, zone
weather (archived seasons, current season to date, day-ahead forecast), CSV
snapshots, quality reports and forecast error."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.timefmt import SNAPSHOT_TIME, in_years, to_wall_clock
from wattcast.operators.series import complete_grid, fill_carry, fill_linear, keep_first
from wattcast.plans.common import bounded_broadcast, job_dir, open_tables, write_parquet
from wattcast.plans.runs import run_as_of, select_run, target_hours, targets
from wattcast.sources import weather as wx
from wattcast.sources.csvfiles import read_csv, write_csv
from wattcast.sources.stations import station_roster as roster_of
from wattcast.sources.stations import weather_request_plan as plan_of

# Archived November seasons used for training.
SEASON_YEARS = (2019, 2022, 2023, 2024)
SEASON_MONTH = 11

STATION_MEASURES = ["temp_F", "rel_hum", "precip_in", "wind_mph", "CDH", "HDH"]
ZONE_MEASURES = ["temp_mean", "temp_max", "temp_range", "rh_mean", "precip_in", "wind_mph", "CDH_mean", "HDH_mean"]


def history_zone_weather(payloads: DataFrame, roster: DataFrame, years: Sequence[int] = SEASON_YEARS) -> DataFrame:
    """Hourly zone weather for the archived seasons."""
    chosen = payloads.filter(in_years("start_date", years))
    return wx.zone_hours(wx.station_hours(chosen, roster))


def to_date_zone_weather(payloads: DataFrame, roster: DataFrame, runs: DataFrame) -> DataFrame:
    """Hourly zone weather of the current season from its first day up to
    (excluding) each run's as_of, keyed by run_id."""
    season_start = F.make_date(F.year("as_of"), F.lit(SEASON_MONTH), F.lit(1))
    bounds = runs.select("run_id", "as_of", season_start.alias("season_start"))
    rows = wx.latest_readings(wx.decode_readings(payloads.filter(F.col("endpoint") == "archive")))
    # Runs are few (one a day); each reading is matched to the runs of its season.
    dated = rows.join(bounded_broadcast(bounds), rows.start_date == bounds.season_start).filter(
        (F.col("ts_utc") >= F.col("season_start").cast("timestamp")) & (F.col("ts_utc") < F.col("as_of"))
    )
    return wx.zone_hours(wx.finish_readings(dated, roster, ("run_id",)), ("run_id",))


def forecast_station_weather(payloads: DataFrame, roster: DataFrame, runs: DataFrame) -> DataFrame:
    """Gap-filled hourly station forecasts for each run's local target day.

    Per run and station the latest successful response of the run's UTC issue
    day is used; each station present gets a row for every target hour,
    numeric measures are filled linearly and the compass sector carried.
    """
    tgt = targets(runs)
    days = bounded_broadcast(tgt.select("run_id", "issue_day", "start_utc", "end_utc"))
    on_day = F.col("start_date") == F.col("issue_day")
    # Kept, so that only the responses of these days are parsed.
    issued = payloads.filter(F.col("endpoint") == "forecast").join(days, on_day, "left_semi").repartition("response_id").checkpoint()
    usable = wx.with_body(issued).filter(F.col("problem").isNull())
    resp = usable.select("response_id", "load_area", "airport_code", "requested_at", "start_date").join(days, on_day)
    chosen = keep_first(
        resp.drop("start_date", "issue_day"),
        ["run_id", "load_area", "airport_code"],
        ["requested_at", "response_id"],
        latest=True,
    ).select("response_id", "run_id", "start_utc", "end_utc")
    picked = issued.join(chosen, "response_id")
    rows = wx.decode_readings(picked, ("run_id", "start_utc", "end_utc"))
    rows = rows.filter((F.col("ts_utc") >= F.col("start_utc")) & (F.col("ts_utc") < F.col("end_utc")))
    measured = rows.select(
        "run_id", "zone", "airport_code", "ts_utc", "temp_F", "rel_hum",
        F.coalesce(F.col("precip_raw"), F.lit(0.0)).alias("precip_in"), "wind_mph",
        wx.compass_direction("wind_deg").alias("wind_dir"),
        wx.cooling_degree_hours("temp_F").alias("CDH"),
        wx.heating_degree_hours("temp_F").alias("HDH"),
    ).checkpoint()  # read twice for every level that is completed
    keys = ["run_id", "zone", "airport_code"]
    grid = complete_grid(measured, keys, target_hours(tgt), ["run_id"], "ts_utc")
    filled = fill_carry(fill_linear(grid, keys, "ts_utc", STATION_MEASURES), keys, "ts_utc", ["wind_dir"])
    weights = roster.select("zone", "airport_code", "weight")
    return filled.join(weights, ["zone", "airport_code"], "left").select(
        "run_id", "zone", "airport_code", "ts_utc", to_wall_clock("ts_utc").alias("ts_local"),
        "temp_F", "rel_hum", "precip_in", "wind_mph", "wind_dir", "CDH", "HDH", "weight",
    )


def forecast_zone_weather(payloads: DataFrame, roster: DataFrame, runs: DataFrame) -> DataFrame:
    """Gap-filled hourly zone forecasts for each run's local target day."""
    return zones_from_station_forecast(forecast_station_weather(payloads, roster, runs), runs)


def zones_from_station_forecast(stations: DataFrame, runs: DataFrame) -> DataFrame:
    """Station forecasts aggregated to zones, then completed and filled again."""
    zones = wx.zone_hours(stations, ("run_id",)).drop("ts_local")
    grid = complete_grid(zones, ["run_id", "zone"], target_hours(targets(runs)), ["run_id"], "ts_utc")
    filled = fill_linear(grid, ["run_id", "zone"], "ts_utc", ZONE_MEASURES)
    return filled.withColumn("ts_local", to_wall_clock("ts_utc")).select("run_id", *wx.ZONE_COLUMNS)


def forecast_error(forecast: DataFrame, observed: DataFrame) -> DataFrame:
    """Forecast minus observed zone temperature per run and zone."""
    f = forecast.filter(F.col("temp_mean").isNotNull()).select("run_id", "zone", "ts_utc", F.col("temp_mean").alias("fc"))
    o = observed.filter(F.col("temp_mean").isNotNull()).select("zone", "ts_utc", F.col("temp_mean").alias("ob"))
    d = f.join(o, ["zone", "ts_utc"]).withColumn("e", F.col("fc") - F.col("ob"))
    return d.groupBy("run_id", "zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg("e").alias("bias"),
        F.max(F.abs("e")).alias("max_abs"),
    )


def station_hour_counts(stations: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct reporting hours per station (HLL sketches built per
    (station, zone) and merged, so a station serving many zones never lands
    in one task) with the exact number of zones it serves."""
    rows = stations.filter(F.col("temp_F").isNotNull())
    per_pair = rows.groupBy("airport_code", "zone").agg(F.hll_sketch_agg(F.unix_micros("ts_utc"), lg_config_k).alias("s"))
    return per_pair.groupBy("airport_code").agg(
        F.hll_sketch_estimate(F.hll_union_agg("s")).alias("hours"),
        F.count("zone").alias("zones"),
    )


def station_gaps(payloads: DataFrame, roster: DataFrame, years: Sequence[int] = SEASON_YEARS) -> DataFrame:
    """Observed against expected hours per roster station and archived season."""
    ts = F.col("ts_utc")
    readings = wx.latest_readings(wx.decode_readings(payloads.filter(F.col("endpoint") == "archive")))
    hours = readings.filter((F.month(ts) == SEASON_MONTH) & (ts == F.date_trunc("hour", ts)))
    seen = hours.groupBy("zone", "airport_code", F.year(ts).alias("year")).agg(
        F.count("*").alias("present"), F.count_if(F.col("temp_F").isNull()).alias("null_temp")
    )
    seasons = roster.select("zone", "airport_code", "weight", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    first = F.make_date("year", F.lit(SEASON_MONTH), F.lit(1))
    rows = seasons.join(seen, ["zone", "airport_code", "year"], "left").fillna(0, ["present", "null_temp"])
    return rows.withColumn("expected", F.day(F.last_day(first)).cast("long") * 24).select(
        "zone", "airport_code", "year", "weight", "expected", "present",
        (F.col("expected") - F.col("present")).alias("missing"), "null_temp",
        (100 * (F.col("present") - F.col("null_temp")) / F.col("expected")).alias("usable_pct"),
    )


def as_text_times(df: DataFrame, local: str = "ts_local", utc: str = "ts_utc") -> DataFrame:
    """Replaces the time columns by wall-clock text (time_ept) and UTC text (time_utc)."""
    return df.withColumns(
        {"time_ept": F.date_format(local, SNAPSHOT_TIME), "time_utc": F.date_format(utc, SNAPSHOT_TIME)}
    ).drop(local, utc)


def snapshot_tag(years: Sequence[int]) -> str:
    return "years_" + "_".join(str(y) for y in years)


# Jobs: (spark, data_dir) -> DataFrame


def station_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster_of(open_tables(spark, data_dir).anchor_stations)


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return plan_of(roster_of(t.anchor_stations), t.forecast_runs)


def weather_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded observed station hours; also written as CSV with local text times."""
    t = open_tables(spark, data_dir)
    stations = wx.station_hours(t.weather_payloads, roster_of(t.anchor_stations)).checkpoint()
    write_csv(as_text_times(stations), job_dir(spark, data_dir, "weather_station_hours", "csv"))
    return stations


def zone_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone weather of the archived seasons; also written as CSV tagged by years."""
    t = open_tables(spark, data_dir)
    zones = history_zone_weather(t.weather_payloads, roster_of(t.anchor_stations)).checkpoint()
    write_csv(as_text_times(zones), job_dir(spark, data_dir, "zone_weather", snapshot_tag(SEASON_YEARS)))
    return zones


def zone_weather_to_date(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    t = open_tables(spark, data_dir)
    run = run_as_of(t.forecast_runs, run_id)
    if run.as_of.astimezone(UTC).month != SEASON_MONTH:
        raise ValueError(f"run {run.run_id} at {run.as_of} is outside the season month")
    runs = t.forecast_runs.filter(F.col("run_id") == run.run_id)
    return to_date_zone_weather(t.weather_payloads, roster_of(t.anchor_stations), runs).drop("run_id")


def zone_weather_forecast(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Day-ahead zone forecast for one run; station and zone forecasts are
    written as CSV tagged by the run time. Fails without forecast responses."""
    t = open_tables(spark, data_dir)
    run = run_as_of(t.forecast_runs, run_id)
    runs = t.forecast_runs.filter(F.col("run_id") == run.run_id)
    roster = roster_of(t.anchor_stations)
    stations = forecast_station_weather(t.weather_payloads, roster, runs).checkpoint()
    if stations.isEmpty():
        raise ValueError(f"no forecast response for run {run.run_id}")
    zone_fc = zones_from_station_forecast(stations, runs).drop("run_id").checkpoint()
    tag = "run_" + run.as_of.astimezone(UTC).strftime("%Y%m%dT%H%MZ")
    write_csv(as_text_times(stations.drop("run_id")), job_dir(spark, data_dir, "weather_forecast", tag, "stations"))
    write_csv(as_text_times(zone_fc), job_dir(spark, data_dir, "weather_forecast", tag, "zones"))
    return zone_fc


def zone_weather_forecast_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone forecast of every run; runs without any usable response are
    written to a side table."""
    t = open_tables(spark, data_dir)
    out = job_dir(spark, data_dir, "weather_forecast_all_runs")
    found = write_parquet(forecast_zone_weather(t.weather_payloads, roster_of(t.anchor_stations), t.forecast_runs), out + "/zones")
    write_parquet(t.forecast_runs.join(found, "run_id", "left_anti"), out + "/runs_without_forecast")
    return found


def station_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return station_gaps(t.weather_payloads, roster_of(t.anchor_stations))


def weather_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.quarantine(open_tables(spark, data_dir).weather_payloads)


def weather_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes station and zone weather CSV snapshots tagged by the season years
    and returns the zone snapshot as read back from its files."""
    t = open_tables(spark, data_dir)
    roster = roster_of(t.anchor_stations)
    chosen = t.weather_payloads.filter(in_years("start_date", SEASON_YEARS))
    stations = wx.station_hours(chosen, roster).checkpoint()
    tag = snapshot_tag(SEASON_YEARS)
    out = job_dir(spark, data_dir, "weather_snapshot", tag)
    write_csv(as_text_times(stations), out + "/stations")
    write_csv(as_text_times(wx.zone_hours(stations)), out + "/zones")
    back = read_csv(spark, out + "/zones", as_text_times(wx.zone_hours(stations)).schema)
    return back.select("zone", "time_ept", "time_utc", "temp_mean")


def approx_station_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return station_hour_counts(wx.station_hours(t.weather_payloads, roster_of(t.anchor_stations)))


def forecast_weather_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature error of every run's zone forecast against observed zone
    weather up to the latest run."""
    t = open_tables(spark, data_dir)
    roster = roster_of(t.anchor_stations)
    forecast = forecast_zone_weather(t.weather_payloads, roster, t.forecast_runs)
    observed = to_date_zone_weather(t.weather_payloads, roster, select_run(t.forecast_runs)).drop("run_id")
    return forecast_error(forecast, observed)
