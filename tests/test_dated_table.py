"""Merges rewrite only dates that change, and streams follow corrections."""

import datetime as dt
import json
import os

from wattcast.sources.store import DatedTable
from wattcast.streaming import feed_stream, source

SCHEMA = "zone string, ts_utc timestamp, load double, _rank struct<f: long>"


def hour(day, n=5):
    return dt.datetime(2025, 11, day, n, tzinfo=dt.UTC)


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_merge_rewrites_only_changed_dates(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), ["zone", "ts_utc"])
    held = lambda: {(r.zone, r.ts_utc.day, r.load) for r in table.read().collect()}
    rows = lambda *found: spark.createDataFrame([(z, hour(d), v, (f,)) for z, d, v, f in found], SCHEMA)
    assert table.read() is None
    table.merge(rows(("A", 1, 10.0, 1), ("B", 1, 11.0, 1), ("A", 2, 20.0, 1), ("A", 2, 21.0, 2)))
    assert held() == {("A", 1, 10.0), ("B", 1, 11.0), ("A", 2, 21.0)}
    before = files(tmp_path / "data")
    table.merge(rows(("A", 1, 99.0, 0), ("A", 2, 20.0, 1)))  # nothing that outranks what is there
    assert files(tmp_path / "data") == before
    for f in range(3, 7):
        table.merge(rows(("A", 2, float(f), f)))
    assert held() == {("A", 1, 10.0), ("B", 1, 11.0), ("A", 2, 6.0)}
    assert {f for f in before if "_day=2025-11-01" in f} <= files(tmp_path / "data")
    assert len(files(tmp_path / "data")) == 3  # the first date once, the other in both places

    # A merge that stopped before its log entry is not seen, and the next one replaces it.
    log = table._log
    table._log = lambda places: None
    table.merge(rows(("A", 2, 7.0, 7)))
    assert ("A", 2, 6.0) in held()
    table._log = log
    table.merge(rows(("A", 2, 8.0, 8)))
    assert held() == {("A", 1, 10.0), ("B", 1, 11.0), ("A", 2, 8.0)}


def page(spark, folder, page_id, fetched, *items):
    """One made-up page as a file of its own."""
    body = {"items": [dict(zip(("datetime_beginning_utc", "datetime_beginning_ept", "load_area", "mw"), i)) for i in items]}
    schema = "page_id long, request_id long, page_no int, fetched_at timestamp, http_status int, body string, window_start date, window_end date"
    day = dt.date(2025, 11, 1)
    row = (page_id, page_id, 1, fetched, 200, json.dumps(body), day, day)
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/load_feed_pages.parquet")


def test_a_correction_can_move_an_hour_to_another_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source.table_stream, "__defaults__", (1,))  # one file a batch
    late, early = "2025-11-02T23:00:00", "2025-11-03T00:00:00"
    page(spark, tmp_path, 1, hour(4), ("2025-11-03T04:00:00", late, "A", "5"), ("2025-11-03T06:00:00", "2025-11-03T01:00:00", "A", "4"))
    first = {(r.date.day, r.max_load, r.peak_hour, r.hours) for r in feed_stream.daily_peak_stream(spark, str(tmp_path)).collect()}
    assert first == {(2, 5.0, 23, 1), (3, 4.0, 1, 1)}
    page(spark, tmp_path, 3, hour(6), ("2025-11-03T04:00:00", early, "A", "6"))
    page(spark, tmp_path, 2, hour(5), ("2025-11-03T04:00:00", late, "A", "9"))
    spark.catalog.refreshByPath(str(tmp_path / "load_feed_pages.parquet"))
    found = feed_stream.daily_peak_stream(spark, str(tmp_path))
    assert {(r.date.day, r.max_load, r.peak_hour, r.hours) for r in found.collect()} == {(3, 6.0, 0, 2)}
