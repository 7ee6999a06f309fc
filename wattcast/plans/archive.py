"""Jobs over the archived metered-load lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.functions.timefmt import ARCHIVE_TIME, local_day_hours, parse_instant
from wattcast.plans.common import job_dir, open_tables, write_parquet
from wattcast.sources.archive import SYSTEM_TOTAL_AREAS, clean_archive, file_catalog, unparseable_line_count
from wattcast.sources.loadfiles import load_files, load_lines


def conflicts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Area-hours (by UTC instant) reported on more than one line.

    Returns (report, losing_lines). Conflicting keys are found first with a
    plain count, so the detailed comparison only touches conflicting lines. Those
    are kept, so that neither result reads the archive again.
    """
    rows = lines.filter(~F.col("load_area").isin(*SYSTEM_TOTAL_AREAS)).withColumn(
        "ts_utc", parse_instant("datetime_beginning_utc", ARCHIVE_TIME)
    )
    key = ["load_area", "ts_utc"]
    multi = rows.groupBy(*key).count().filter(F.col("count") > 1).drop("count")
    hit = rows.join(multi, key, "left_semi").checkpoint()
    content = [c for c in lines.columns if c != "line_no"]
    pos = F.struct("source_file", "line_no")
    report = hit.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("mw").alias("distinct_mw"),
        F.min_by("mw", pos).alias("kept_mw"),
        F.max_by("mw", pos).alias("last_mw"),
        (F.count_distinct(F.struct(*content)) == 1).alias("exact_repeat"),
        F.min(pos).alias("_kept"),
    )
    losers = hit.join(report.select(*key, "_kept"), key).filter(F.struct("source_file", "line_no") != F.col("_kept")).drop("_kept")
    return report.drop("_kept"), losers


def gap_report(clean: DataFrame, month: int = 11) -> DataFrame:
    """Present against expected wall-clock hours per zone and season month."""
    rows = clean.filter(F.col("month") == month)
    present = rows.groupBy("zone", "year").agg(F.count("load").alias("present"))
    years = present.select("year").distinct()
    first = F.make_date("year", F.lit(month), F.lit(1))
    days = years.select("year", F.explode(F.sequence(first, F.last_day(first))).alias("day"))
    # Distinct wall-clock hours: a 25-hour day repeats one hour, a 23-hour day lacks one.
    expected = days.groupBy("year").agg(F.sum(F.least(local_day_hours("day"), F.lit(24))).alias("expected"))
    return present.join(expected, "year").select(
        "zone", "year", F.col("expected").cast("long"), F.col("present").cast("long"),
        (F.col("expected") - F.col("present")).cast("long").alias("missing"),
    )


def verification_report(clean: DataFrame, month: int = 11) -> DataFrame:
    """Hours per zone and season month that were never verified or carry no load."""
    unverified, zero = ~F.col("is_verified"), F.col("load") == 0
    return clean.filter(F.col("month") == month).groupBy("zone", "year").agg(
        F.count("*").alias("hours"),
        F.count_if(unverified).alias("unverified"),
        F.count_if(zero).alias("zero_load"),
        F.count_if(unverified & zero).alias("unverified_zero"),
    )


def summary(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("zone").alias("zones"),
        F.min("ts_local").alias("first_ts"),
        F.max("ts_local").alias("last_ts"),
        F.count_if(F.col("load").isNull()).alias("null_loads"),
    )


def load_percentiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of load per zone; the
    sketch merges across partitions, so no zone is gathered in one place."""
    q = F.percentile_approx("load", [0.5, 0.9, 0.99], accuracy)
    return clean.filter(F.col("load").isNotNull()).groupBy("zone").agg(
        F.count("load").alias("n"), q.alias("q")
    ).select("zone", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def import_load_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The clean hourly series of all load files below ``folder``, which are told
    by their header. Every CSV file found there is listed below ``out`` with
    whether it was taken. Fails where no file has the header of a load file."""
    files = write_parquet(load_files(spark, folder), out + "/files")
    return clean_archive(load_lines(spark, files))


# Jobs: (spark, data_dir) -> DataFrame


def load_archive_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean hourly series partitioned by year, with the count of
    lines dropped for an unparseable time, and returns the written series."""
    t = open_tables(spark, data_dir)
    lines = t.load_archive
    out = job_dir(spark, data_dir, "load_archive_clean")
    write_parquet(unparseable_line_count(lines), out + "/dropped_lines")
    return write_parquet(clean_archive(lines), out + "/series", ["year"])


def load_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_catalog(open_tables(spark, data_dir).load_archive)


def archive_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicting area-hours; the losing lines go to a side table."""
    t = open_tables(spark, data_dir)
    report, losers = conflicts(t.load_archive)
    write_parquet(losers, job_dir(spark, data_dir, "archive_conflicts", "losing_lines"))
    return report


def archive_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_report(clean_archive(open_tables(spark, data_dir).load_archive))


def archive_verification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unverified and zero-load hours, which the cleaning passes unchanged."""
    return verification_report(clean_archive(open_tables(spark, data_dir).load_archive))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary(clean_archive(open_tables(spark, data_dir).load_archive))


def approx_zone_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_percentiles(clean_archive(open_tables(spark, data_dir).load_archive))
