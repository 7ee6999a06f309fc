"""Load-feed jobs: one fetch as a clean snapshot, completeness, paging links,
request windows, rejects, revisions between fetches, the merged load history
and the current season's peak days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.functions.timefmt import SNAPSHOT_TIME, local_day_hours
from wattcast.operators.series import keep_first, peak_of, rank_top
from wattcast.plans.common import job_dir, open_tables, write_parquet
from wattcast.sources import feed as fd
from wattcast.sources.archive import SYSTEM_TOTAL_AREAS, clean_archive
from wattcast.sources.csvfiles import write_csv
from wattcast.sources.store import DatedTable

SNAPSHOT_COLUMNS = ["zone", "ts_local", "ts_utc", "load", "is_verified"]
HISTORY_COLUMNS = ["zone", "ts_utc", "ts_local", "load", "is_verified", "source", "fetched_at"]


def latest_fetch(pages: DataFrame):
    """The greatest window_end (the newest fetch), read on the driver."""
    return pages.agg(F.max("window_end").alias("w")).first().w


def snapshot(pages: DataFrame, fetch) -> DataFrame:
    """Clean, unique hourly load of one fetch (pages with that window_end):
    the first item per (zone, ts_local) in feed order wins whole."""
    rows = fd.feed_rows(pages.filter(F.col("window_end") == F.lit(fetch)))
    return keep_first(rows.select(*SNAPSHOT_COLUMNS, *fd.ITEM_ORDER), ["zone", "ts_local"], fd.ITEM_ORDER).select(*SNAPSHOT_COLUMNS)


def completeness(snap: DataFrame, window_start, window_end) -> DataFrame:
    """Actual against expected rows: zones × hours of the local days requested."""
    days = F.sequence(F.lit(window_start), F.lit(window_end))
    hours = F.aggregate(days, F.lit(0).cast("long"), lambda acc, day: acc + local_day_hours(day))
    counts = snap.agg(F.count_distinct("zone").alias("zones"), F.count(F.lit(1)).alias("actual"))
    return counts.select(
        F.lit(window_start).alias("window_start"), F.lit(window_end).alias("window_end"),
        "zones", hours.alias("hours"), (F.col("zones") * hours).alias("expected"), "actual",
        (F.col("zones") * hours - F.col("actual")).alias("missing"),
    )


def first_per_fetch(pages: DataFrame) -> DataFrame:
    """Clean items of every fetch, the first per (window_end, zone, ts_utc)."""
    rows = fd.feed_rows(pages)
    return keep_first(
        rows.select("window_end", "zone", "ts_utc", "load", "is_verified", *fd.ITEM_ORDER),
        ["window_end", "zone", "ts_utc"], fd.ITEM_ORDER,
    ).drop(*fd.ITEM_ORDER)


def revisions(pages: DataFrame) -> DataFrame:
    """How much successive fetches revise each zone's hours."""
    rows = first_per_fetch(pages)
    per_hour = rows.groupBy("zone", "ts_utc").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("load").alias("values"),
        F.max("load").alias("hi"),
        F.min("load").alias("lo"),
        F.max_by("load", "window_end").alias("latest"),
        F.min_by("is_verified", "window_end").alias("first_verified"),
        F.max_by("is_verified", "window_end").alias("latest_verified"),
    )
    revised = F.col("values") > 1
    rel = F.when(revised & (F.col("latest") != 0), (F.col("hi") - F.col("lo")) / F.abs(F.col("latest")))
    return per_hour.groupBy("zone").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("fetches") > 1).alias("refetched"),
        F.count_if(revised).alias("revised"),
        F.max(rel).alias("max_rel_change"),
        F.count_if((F.col("first_verified") == F.lit(False)) & (F.col("latest_verified") == F.lit(True))).alias("verified_late"),
    )


def history_candidates(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Archive rows and feed items of every successful page, each with a
    merge rank: any feed item beats the archive; among feed items the latest
    fetch wins, then the first in feed order; among archive rows the earliest
    wall clock."""
    wall_clock = (-F.unix_micros(F.col("ts_local").cast("timestamp"))).alias("w")
    archive = clean_archive(lines).filter(F.col("ts_utc").isNotNull()).select(
        "zone", "ts_utc", "ts_local", "load", "is_verified",
        F.lit("archive").alias("source"), F.lit(None).cast("timestamp").alias("fetched_at"),
        F.struct(F.lit(0).alias("p"), F.lit(0).cast("long").alias("f"), *[F.lit(0).cast("long").alias(c) for c in fd.ITEM_ORDER], wall_clock).alias("_rank"),
    )
    items = fd.feed_rows(pages).filter(~F.col("zone").isin(*SYSTEM_TOTAL_AREAS) & F.col("ts_utc").isNotNull())
    feed = items.select(
        "zone", "ts_utc", "ts_local", "load", "is_verified",
        F.lit("feed").alias("source"), "fetched_at",
        F.struct(F.lit(1).alias("p"), F.unix_micros("fetched_at").alias("f"), *[(-F.col(c).cast("long")).alias(c) for c in fd.ITEM_ORDER], wall_clock).alias("_rank"),
    )
    return archive.unionByName(feed)


def history_versions(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Every value the history has held per (zone, ts_utc), with the fetches
    that began and ended it. Archive rows are known before any fetch.

    A window partition holds one row per fetch of one hour.
    """
    rows = keep_first(history_candidates(lines, pages), ["zone", "ts_utc", "fetched_at"], ["_rank"], latest=True)
    hour = Window.partitionBy("zone", "ts_utc").orderBy(F.col("fetched_at").asc_nulls_first())
    value = F.struct("load", "ts_local", "is_verified")
    begun = rows.withColumn("_before", F.lag(value).over(hour)).filter(~F.col("_before").eqNullSafe(value))
    return begun.select(
        "zone", "ts_utc", F.row_number().over(hour).alias("version"), "ts_local", "load", "is_verified",
        F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(hour).alias("known_to"),
    )


def load_history(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """The merged history computed directly (without a persistent table)."""
    return keep_first(history_candidates(lines, pages), ["zone", "ts_utc"], ["_rank"], latest=True).select(*HISTORY_COLUMNS)


def merged_history(t) -> DataFrame:
    """The merged load history of everything that has landed: archive lines and
    all feed fetches, also those that no :func:`load_history_upsert` has seen."""
    return load_history(t.load_archive, t.load_feed_pages)


def daily_peaks(rows: DataFrame) -> DataFrame:
    """Per zone and local date: greatest load, its hour (earliest on ties) and row count."""
    day = rows.withColumn("date", F.to_date("ts_local")).withColumn("hour", F.hour("ts_local").cast("int"))
    return day.groupBy("zone", "date").agg(
        F.max("load").alias("max_load"),
        peak_of("load", "hour", "ts_local").alias("peak_hour"),
        F.count(F.lit(1)).alias("hours"),
    )


def top_days(snap: DataFrame, k: int = 2) -> DataFrame:
    rows = snap.filter(~F.col("zone").isin(*SYSTEM_TOTAL_AREAS) & F.col("load").isNotNull())
    ranked = rank_top(daily_peaks(rows), ["zone"], [F.col("max_load").desc(), F.col("date").asc()], "rank")
    return ranked.filter(F.col("rank") <= k).select("zone", "date", F.col("rank").cast("int"), "max_load", "peak_hour")


# Jobs: (spark, data_dir) -> DataFrame


def current_load_snapshot(spark: SparkSession, data_dir: str, fetch=None) -> DataFrame:
    """One fetch as clean unique load; written as CSV tagged by its date range,
    with its completeness report. Fails when the fetch yields no rows."""
    t = open_tables(spark, data_dir)
    pages = t.load_feed_pages
    fetch = fetch or latest_fetch(pages)
    snap = snapshot(pages, fetch).checkpoint()
    if snap.isEmpty():
        raise ValueError(f"the load feed fetch ending {fetch} yields no rows")
    start = pages.filter(F.col("window_end") == F.lit(fetch)).agg(F.min("window_start").alias("s")).first().s
    out = job_dir(spark, data_dir, "load_snapshot", f"{start:%Y%m%d}_{fetch:%Y%m%d}")
    text = snap.withColumns({"ts_local": F.date_format("ts_local", SNAPSHOT_TIME), "ts_utc": F.date_format("ts_utc", SNAPSHOT_TIME)})
    write_csv(text, out + "/load")
    completeness(snap, start, fetch).write.mode("overwrite").parquet(out + "/completeness")
    return snap


def load_completeness_report(spark: SparkSession, data_dir: str, fetch=None) -> DataFrame:
    t = open_tables(spark, data_dir)
    pages = t.load_feed_pages
    fetch = fetch or latest_fetch(pages)
    start = pages.filter(F.col("window_end") == F.lit(fetch)).agg(F.min("window_start").alias("s")).first().s
    return completeness(snapshot(pages, fetch), start, fetch)


def feed_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.next_links(open_tables(spark, data_dir).load_feed_pages)


def load_fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.fetch_windows(open_tables(spark, data_dir).load_feed_pages)


def feed_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.quarantine(open_tables(spark, data_dir).load_feed_pages)


def feed_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions(open_tables(spark, data_dir).load_feed_pages)


def load_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the archive and every feed fetch into the persistent history table
    keyed by (zone, ts_utc), rewriting only months that change, and returns the table."""
    t = open_tables(spark, data_dir)
    table = DatedTable(spark, job_dir(spark, data_dir, "load_history"), ["zone", "ts_utc"], "month")
    found = history_candidates(t.load_archive, t.load_feed_pages)
    table.merge(found)
    rows = table.read()
    return (found.limit(0) if rows is None else rows).select(*HISTORY_COLUMNS)


def load_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns all versions of the merged history, from which its
    state at any past moment can be restored."""
    t = open_tables(spark, data_dir)
    return write_parquet(history_versions(t.load_archive, t.load_feed_pages), job_dir(spark, data_dir, "load_history_versions"))


def season_peak_days_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    pages = t.load_feed_pages
    return top_days(snapshot(pages, latest_fetch(pages)))
