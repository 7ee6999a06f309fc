"""Archived metered-load CSV lines → one clean hourly series per load area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.timefmt import ARCHIVE_TIME, parse_instant, parse_wall_clock
from wattcast.operators.series import keep_first

# Load areas that are system totals rather than real areas.
SYSTEM_TOTAL_AREAS = ("RTO",)

CLEAN_COLUMNS = ["zone", "ts_local", "ts_utc", "load", "is_verified", "year", "month"]


def parsed_lines(lines: DataFrame, exclude: Sequence[str] = SYSTEM_TOTAL_AREAS) -> DataFrame:
    """Archive lines of real load areas with parsed times, keeping the line's
    position (source_file, line_no) for ordering. Unparseable local times give
    a null ``ts_local``."""
    rows = lines.filter(F.col("load_area").isNotNull())
    if exclude:
        rows = rows.filter(~F.col("load_area").isin(*exclude))
    return rows.select(
        F.col("load_area").alias("zone"),
        parse_wall_clock("datetime_beginning_ept", ARCHIVE_TIME).alias("ts_local"),
        parse_instant("datetime_beginning_utc", ARCHIVE_TIME).alias("ts_utc"),
        F.col("mw").alias("load"),
        F.col("is_verified"),
        F.col("source_file"),
        F.col("line_no"),
    )


def clean_archive(lines: DataFrame, exclude: Sequence[str] = SYSTEM_TOTAL_AREAS) -> DataFrame:
    """One row per (zone, ts_local): the line earliest in (source_file, line_no)
    wins whole, so repeated lines collapse, later revisions lose, and the
    repeated autumn 1 AM keeps its earlier instant."""
    parsed = parsed_lines(lines, exclude).filter(F.col("ts_local").isNotNull())
    first = keep_first(parsed, ["zone", "ts_local"], ["source_file", "line_no"])
    return first.select(
        "zone", "ts_local", "ts_utc", "load", "is_verified",
        F.year("ts_local").cast("int").alias("year"),
        F.month("ts_local").cast("int").alias("month"),
    )


def unparseable_line_count(lines: DataFrame, exclude: Sequence[str] = SYSTEM_TOTAL_AREAS) -> DataFrame:
    """One row: lines dropped because their local time does not parse."""
    return parsed_lines(lines, exclude).agg(F.count_if(F.col("ts_local").isNull()).alias("unparseable_lines"))


def file_catalog(lines: DataFrame) -> DataFrame:
    """One row per archive member: year from its name, line count, areas
    (system total included), time range and null loads."""
    ept = parse_wall_clock("datetime_beginning_ept", ARCHIVE_TIME)
    year_txt = F.regexp_extract("source_file", r"hrl_load_metered_(\d{4})", 1)
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("load_area").alias("areas"),
        F.min(ept).alias("first_ept"),
        F.max(ept).alias("last_ept"),
        F.count_if(F.col("mw").isNull()).alias("null_mw"),
    ).select(
        "source_file",
        F.when(F.length(year_txt) == 4, year_txt.cast("int")).alias("year_"),
        "lines", "areas", "first_ept", "last_ept", "null_mw",
    ).withColumnRenamed("year_", "year")
