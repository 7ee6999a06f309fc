"""A keyed table in date partitions, for merges that must survive a stop at any moment.

Every partition has two places. A merge writes the partitions that it changes to the
place not in use, and then appends to a small log which place holds each of them.
Readers follow the log, so what an interrupted merge has written is never read, and is
overwritten by the next one. No partition is ever kept more than twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators.series import keep_first


class DatedTable:
    """One row for each of ``keys``, which include the UTC instant ``time``: that
    with the greatest ``_rank``, a column that every row brings along.

    A partition holds a ``period``: a day suits tables that change all the time, a
    month long histories, whose files would be small otherwise."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], period: str = "day", time: str = "ts_utc"):
        self.spark = spark
        self.keys = list(keys)
        self.day = F.to_date(F.date_trunc(period, time))  # the first one of its period
        self.data_path = path + "/data"
        self.log_path = path + "/commits"

    def places(self) -> dict[dt.date, int]:
        """The place in use of each partition."""
        try:
            log = self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return {}
        return {r.day: r.place for r in log.groupBy("day").agg(F.max_by("place", "version").alias("place")).collect()}

    def read(self, days: Sequence[dt.date] | None = None) -> DataFrame | None:
        """The rows of the partitions that begin with ``days``, or all; None where there are none yet."""
        places = self.places()
        paths = [f"{self.data_path}/_place={places[d]}/_day={d}" for d in (places if days is None else days) if d in places]
        return self.spark.read.parquet(*paths) if paths else None

    def changes(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` that are new or outrank what the table has, each with the
        row that it replaces (``before``, else null)."""
        best = keep_first(rows, self.keys, ["_rank"], latest=True).checkpoint()
        held = self.read(self._days(best))
        if held is None:
            return best.withColumn("before", F.lit(None).cast(rows.schema))
        old = held.select(*self.keys, F.struct(*[F.col(c) for c in rows.columns]).alias("before"))
        joined = best.join(old, self.keys, "left")
        return joined.filter(F.col("before").isNull() | (F.col("_rank") > F.col("before._rank"))).checkpoint()

    def apply(self, changes: DataFrame) -> None:
        """Writes :meth:`changes`, and with them only the partitions that they lie in."""
        days = self._days(changes)
        if not days:
            return
        table, kept, places = changes.drop("before"), self.read(days), self.places()
        if kept is not None:
            table = table.unionByName(kept.join(table, self.keys, "left_anti"))
        new = [(d, 1 - places.get(d, 1)) for d in days]
        place = F.coalesce(self.day.isin([d for d, place in new if place]), F.lit(False)).cast("int")
        (
            table.withColumns({"_place": place, "_day": self.day}).repartition("_day")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_place", "_day").parquet(self.data_path)
        )
        self._log(new)

    def merge(self, rows: DataFrame) -> None:
        """Takes in ``rows``; those that it has taken in before change nothing."""
        self.apply(self.changes(rows))

    def _days(self, rows: DataFrame) -> list[dt.date]:
        return [r.day for r in rows.select(self.day.alias("day")).distinct().collect()]

    def _log(self, places: list[tuple[dt.date, int]]) -> None:
        try:
            version = self.spark.read.parquet(self.log_path).agg(F.max("version")).first()[0] + 1
        except AnalysisException:
            version = 1
        log = self.spark.createDataFrame([(version, *p) for p in places], "version int, day date, place int")
        log.coalesce(1).write.mode("append").parquet(self.log_path)  # one file, which appears at once or not at all
