from wattcast.plans.archive import verification_report


def test_verification_report_counts_null_loads_as_hours_only(spark):
    rows = [("A", 2024, 11, 0.0, False), ("A", 2024, 11, None, False), ("A", 2024, 11, 0.0, True), ("A", 2024, 12, 0.0, False), ("B", 2023, 11, 5.0, True)]
    clean = spark.createDataFrame(rows, "zone string, year int, month int, load double, is_verified boolean")
    found = {tuple(r) for r in verification_report(clean).collect()}
    assert found == {("A", 2024, 3, 2, 2, 1), ("B", 2023, 1, 0, 0, 0)}
