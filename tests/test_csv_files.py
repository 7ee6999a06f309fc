"""CSV files give back what was written, and load files are told by their header."""

import datetime as dt

import pytest

from wattcast.plans.archive import import_load_files
from wattcast.sources.csvfiles import read_csv, write_csv


def test_values_come_back(spark, tmp_path):
    rows = [(t, n) for t in (None, "", " outer ", 'a "quote", b', "back\\slash\\", "Zürich", "two\nlines", "NA", "null") for n in (0.1 + 0.2, None)]
    df = spark.createDataFrame(rows, "text string, number double")
    write_csv(df, str(tmp_path / "t"))
    assert sorted(map(repr, read_csv(spark, str(tmp_path / "t"), df.schema).collect())) == sorted(map(repr, df.collect()))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_tasks_share_a_large_file(spark, tmp_path, end):
    (tmp_path / "a.csv").write_bytes(("text,number" + end + "".join(f'"say ""{i}"", twice",{i}{end}' for i in range(20_000))).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_csv(spark, str(tmp_path), spark.createDataFrame([], "text string, number long").schema)
        assert df.rdd.getNumPartitions() > 4
        assert sorted((r.number, r.text) for r in df.collect()) == [(i, f'say "{i}", twice') for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_times_of_several_layouts(spark, tmp_path):
    texts = ["2025-11-02 01:00:00", "2025-11-02 01:00", "11/2/2025 1:00:00 AM", "soon", None]
    write_csv(spark.createDataFrame([(t, t) for t in texts], "wall string, instant string"), str(tmp_path / "t"))
    schema = spark.createDataFrame([], "wall timestamp_ntz, instant timestamp").schema
    found = read_csv(spark, str(tmp_path / "t"), schema).selectExpr("wall", "cast(instant AS timestamp_ntz) AS instant").collect()
    one = dt.datetime(2025, 11, 2, 1)
    assert sorted(map(str, found)) == sorted(f"Row(wall={v!r}, instant={v!r})" for v in [one] * 3 + [None] * 2)


def test_load_files_of_two_layouts(spark, tmp_path):
    # Made-up load files.
    files = {
        "a.csv": "mw,load_area,zone,datetime_beginning_ept\n5.5,AREA,BROAD,11/1/2024 1:00:00 AM\n6,AREA,BROAD,11/1/2024 1:00:00 AM\n",
        "deep/b.csv": "datetime,load,zone\n11/1/2024 2:00:00 AM,,AREA\n11/1/2024 3:00:00 AM,7,RTO\n",
        "c.csv": "airport_code,load_area\nX,AREA\n",
        "d.txt": "zone,load\nAREA,1\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    clean = import_load_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted((r.zone, r.ts_local.hour, r.load) for r in clean.collect()) == [("AREA", 1, 5.5), ("AREA", 2, None)]
    listed = {r.path.rsplit("/", 1)[1]: r.taken for r in spark.read.parquet(str(tmp_path / "out/files")).collect()}
    assert listed == {"a.csv": True, "b.csv": True, "c.csv": False}

    (tmp_path / "none").mkdir()
    (tmp_path / "none/c.csv").write_text(files["c.csv"])
    with pytest.raises(ValueError, match="no file has the header"):
        import_load_files(spark, str(tmp_path / "none"), str(tmp_path / "out2"))
