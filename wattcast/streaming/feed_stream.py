"""Load-feed pages arriving as a stream: the latest value of every area-hour,
rejected pages and items, and each zone's daily peak kept up to date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.plans.common import job_dir, open_tables
from wattcast.plans.feed import daily_peaks
from wattcast.sources import feed as fd
from wattcast.sources.archive import SYSTEM_TOTAL_AREAS
from wattcast.sources.store import DatedTable
from wattcast.streaming.source import run_until_caught_up, table_stream

LATEST_COLUMNS = ["zone", "ts_utc", "ts_local", "load", "is_verified", "fetched_at"]
DAILY_COLUMNS = ["zone", "date", "max_load", "peak_hour", "hours"]


def ranked_items(pages: DataFrame) -> DataFrame:
    """Usable items of a batch of pages with their merge rank: the latest
    fetch wins, then the first in feed order. The rank is a total order, so
    the merged result does not depend on arrival order or batching."""
    items = fd.feed_rows(pages).filter(~F.col("zone").isin(*SYSTEM_TOTAL_AREAS) & F.col("ts_utc").isNotNull())
    rank = F.struct(F.unix_micros("fetched_at").alias("f"), *[(-F.col(c).cast("long")).alias(c) for c in fd.ITEM_ORDER])
    return items.select(*LATEST_COLUMNS, rank.alias("_rank"))


def write_quarantine(batch: DataFrame, path: str, epoch: int) -> None:
    """Rejected pages and items of one batch; a replayed epoch overwrites its own partition."""
    (
        fd.quarantine(batch).withColumn("epoch", F.lit(epoch))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch").parquet(path)
    )


def latest_table(spark: SparkSession, data_dir: str, name: str) -> DatedTable:
    return DatedTable(spark, job_dir(spark, data_dir, name, "latest"), ["zone", "ts_utc"])


def latest_rows(table: DatedTable, pages: DataFrame) -> DataFrame:
    rows = table.read()
    return (ranked_items(pages).limit(0) if rows is None else rows).select(*LATEST_COLUMNS)


def feed_stream_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetched value of every area-hour, maintained as pages stream in.
    A batch reads and writes only the dates of its own items."""
    t = open_tables(spark, data_dir)
    base = job_dir(spark, data_dir, "feed_stream_latest")
    latest = latest_table(spark, data_dir, "feed_stream_latest")

    def handle(batch: DataFrame, epoch: int) -> None:
        write_quarantine(batch, base + "/quarantine", epoch)
        latest.merge(ranked_items(batch))

    run_until_caught_up(table_stream(spark, data_dir, "load_feed_pages"), handle, base + "/checkpoint")
    return latest_rows(latest, t.load_feed_pages)


def feed_stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and items that the latest-load stream has set aside, once it has caught up."""
    feed_stream_latest_load(spark, data_dir)
    return spark.read.parquet(job_dir(spark, data_dir, "feed_stream_latest", "quarantine")).drop("epoch")


def touched_days(changes: DataFrame) -> DataFrame:
    """The zones' local days that changed rows lie in now, or did before: a
    correction can move an hour to another day."""
    both = F.explode(F.array(F.to_date("ts_local"), F.to_date("before.ts_local"))).alias("date")
    return changes.select("zone", both).filter(F.col("date").isNotNull()).distinct()


def peaks_of_days(latest: DatedTable, days: DataFrame) -> DataFrame:
    """Daily peaks of ``days`` (zone, date); a day that has lost all its hours has 0."""
    dates = [r.date for r in days.select("date").distinct().collect()]
    # A local day lies within the UTC dates around it.
    near = {d + timedelta(days=n) for d in dates for n in (-1, 0, 1)}
    fresh = daily_peaks(latest.read(sorted(near))).select(*DAILY_COLUMNS)
    return days.join(fresh, ["zone", "date"], "left").fillna(0, ["hours"]).select(*DAILY_COLUMNS)


def daily_peak_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's daily peak from the latest loads, as pages stream in. The days
    that a batch changes are written to an update log, one partition a batch."""
    t = open_tables(spark, data_dir)
    base = job_dir(spark, data_dir, "daily_peak_stream")
    latest = latest_table(spark, data_dir, "daily_peak_stream")

    def handle(batch: DataFrame, epoch: int) -> None:
        changes = latest.changes(ranked_items(batch))
        touched = f"{base}/touched/batch={epoch}"
        # A batch that is replayed after its merge finds no changes, but its days are here.
        if not changes.isEmpty():
            touched_days(changes).write.mode("overwrite").parquet(touched)
            latest.apply(changes)
        try:
            days = spark.read.parquet(touched)
        except AnalysisException:
            return
        peaks_of_days(latest, days).write.mode("overwrite").parquet(f"{base}/updates/batch={epoch}")

    run_until_caught_up(table_stream(spark, data_dir, "load_feed_pages"), handle, base + "/checkpoint")
    return daily_peaks(latest_rows(latest, t.load_feed_pages)).select(*DAILY_COLUMNS)
