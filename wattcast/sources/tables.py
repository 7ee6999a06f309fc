"""Readers for the landed input tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("anchor_stations", "load_archive", "load_feed_pages", "weather_payloads", "forecast_runs")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads ``<base_dir>/<name>.parquet``; Catalyst prunes columns and pushes
    filters into this scan."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def find(self, name: str) -> DataFrame | None:
        """The table, or None where it has not landed."""
        try:
            return getattr(self, name)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.parquet")
