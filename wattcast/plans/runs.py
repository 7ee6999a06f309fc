"""Forecast runs: which run a job serves and the local day it forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.timefmt import day_start_instant, local_date
from wattcast.session import EASTERN


def select_run(runs: DataFrame, run_id: int | None = None) -> DataFrame:
    """The requested run, or the latest one (greatest as_of)."""
    if run_id is not None:
        return runs.filter(F.col("run_id") == int(run_id))
    latest = runs.agg(F.max("as_of").alias("as_of"))
    return runs.join(latest, "as_of", "left_semi")


def run_as_of(runs: DataFrame, run_id: int | None = None):
    """(run_id, as_of) of the selected run, read on the driver (one row)."""
    row = select_run(runs, run_id).select("run_id", "as_of").orderBy("run_id").first()
    if row is None:
        raise ValueError(f"no forecast run {run_id!r}")
    return row


def targets(runs: DataFrame, tz: str = EASTERN) -> DataFrame:
    """Per run: its UTC issue day, the local target day (the day after the
    run's local date) and that day's UTC bounds."""
    target_day = F.date_add(local_date("as_of", tz), 1)
    return runs.select(
        "run_id", "as_of",
        F.to_date("as_of").alias("issue_day"),
        target_day.alias("target_day"),
    ).withColumns(
        {
            "start_utc": day_start_instant("target_day", tz),
            "end_utc": day_start_instant(F.date_add("target_day", 1), tz),
        }
    )


def target_hours(tgt: DataFrame) -> DataFrame:
    """(run_id, ts_utc) for every UTC hour of each run's local target day."""
    hours = F.sequence(F.col("start_utc"), F.col("end_utc") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    return tgt.select("run_id", F.explode(hours).alias("ts_utc"))
