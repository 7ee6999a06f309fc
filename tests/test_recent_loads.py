"""The latest known loads of series with gaps, against a plain selection."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wattcast.operators.series import keep_first

UTC = dt.timezone.utc
SCHEMA = "zone string, ts_local timestamp_ntz, ts_utc timestamp, load double, known_from timestamp, known_to timestamp"


def test_first_rows_need_a_single_sort(spark):
    rows = spark.createDataFrame([("A", 1, "y"), ("A", 1, "x"), ("A", 0, None), (None, 3, "z"), ("B", 2, None), ("B", 2, "w")], "k string, o int, v string")
    first, last = keep_first(rows, ["k"], ["o"]), keep_first(rows, ["k"], [F.col("o")], latest=True)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan
    assert {tuple(r) for r in first.collect()} == {("A", 0, None), (None, 3, "z"), ("B", 2, None)}
    assert {tuple(r) for r in last.collect()} == {("A", 1, "y"), (None, 3, "z"), ("B", 2, "w")}
