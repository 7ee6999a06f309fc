"""Long texts and long histories are read no more often than needed."""

import datetime as dt
from wattcast.sources.weather import decode_readings

UTC = dt.timezone.utc


def test_weather_bodies_are_parsed_once(spark):
    payloads = spark.createDataFrame(
        [(1, "archive", "A", "X", dt.date(2024, 11, 1), dt.datetime(2024, 12, 1, tzinfo=UTC), 200, "{}")],
        "response_id long, endpoint string, load_area string, airport_code string, start_date date, requested_at timestamp, http_status int, body string",
    )
    plan = decode_readings(payloads)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
