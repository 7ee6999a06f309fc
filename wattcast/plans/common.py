"""Helpers shared by the jobs: data-folder tags, output folders and writers."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.session import prepare, workspace
from wattcast.sources.tables import Tables


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, data_dir)


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable output folder for one job over one data folder, below the
    shared checkpoint folder."""
    absdir = data_dir.rstrip("/")
    if "://" not in absdir:
        absdir = os.path.abspath(absdir)
    tag = os.path.basename(absdir) + "-" + hashlib.sha1(absdir.encode()).hexdigest()[:8]
    return workspace(spark, tag, *parts)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrites ``path`` with ``df`` and returns the table read back, which
    also cuts the lineage of everything upstream."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The written schema is given on read so partition values keep their
    # types (a zone named "123" stays text).
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


# Largest side, in rows, that a job marks for broadcast itself.
BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The rows are counted first (reading at most ``max_rows + 1``); a larger
    input is returned unmarked, so the join falls back to a shuffle join or to
    whatever adaptive execution picks from its measured size.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
