"""Calendar and interaction features over a local wall-clock column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days of month flagged as the holiday week (an approximation of Thanksgiving week).
HOLIDAY_FIRST_DAY = 22
HOLIDAY_LAST_DAY = 28

# Hour-of-day categories: (name, first hour, last hour).
HOUR_CATEGORIES = [
    ("night", 0, 5),
    ("morning", 6, 11),
    ("afternoon", 12, 17),
    ("evening", 18, 23),
]


def day_of_week(ts) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return (F.weekday(ts) + 1).cast("int")


def holiday_flag(ts, first: int = HOLIDAY_FIRST_DAY, last: int = HOLIDAY_LAST_DAY) -> Column:
    return F.dayofmonth(ts).between(first, last)


def hour_category(hour) -> Column:
    h = F.col(hour) if isinstance(hour, str) else hour
    expr = None
    for name, lo, hi in HOUR_CATEGORIES:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_calendar(df: DataFrame, ts: str = "ts_local", category: bool = True, dates: bool = True) -> DataFrame:
    """Adds hour, day_of_week, day_of_month, is_weekend, is_holiday (and optionally
    hour_category, date, year_month) from a local wall-clock column."""
    t = F.col(ts)
    cols = {
        "hour": F.hour(t).cast("int"),
        "day_of_week": day_of_week(t),
        "day_of_month": F.dayofmonth(t).cast("int"),
        "is_weekend": day_of_week(t) >= 6,
        "is_holiday": holiday_flag(t),
    }
    if category:
        cols["hour_category"] = hour_category(F.hour(t))
    if dates:
        cols["date"] = F.to_date(t)
        cols["year_month"] = F.date_format(t, "yyyy-MM")
    return df.withColumns(cols)


def with_interactions(df: DataFrame) -> DataFrame:
    """temp_hour, CDH_hour, HDH_hour (zone weather × hour), temp_weekend and hour_dow."""
    return df.withColumns(
        {
            "temp_hour": F.col("temp_mean") * F.col("hour"),
            "CDH_hour": F.col("CDH_mean") * F.col("hour"),
            "HDH_hour": F.col("HDH_mean") * F.col("hour"),
            "temp_weekend": F.col("temp_mean") * F.col("is_weekend").cast("int"),
            "hour_dow": (F.col("hour") * F.col("day_of_week")).cast("int"),
        }
    )
