"""Pages of the paged load feed → load items, next-page links and rejects.

Each page's JSON body is parsed once on the executors; items keep their page
and position so that "first in feed order" is well defined:
(request_id, page_no, page_id, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wattcast.functions.timefmt import FEED_TIME, parse_instant, parse_wall_clock

ITEM_SCHEMA = StructType(
    [
        StructField("datetime_beginning_ept", StringType()),
        StructField("datetime_beginning_utc", StringType()),
        StructField("load_area", StringType()),
        StructField("zone", StringType()),
        StructField("mw", StringType()),
        StructField("is_verified", StringType()),
    ]
)
LINK_SCHEMA = StructType([StructField("rel", StringType()), StructField("href", StringType())])
BODY_SCHEMA = StructType(
    [
        StructField("items", ArrayType(ITEM_SCHEMA)),
        StructField("links", ArrayType(LINK_SCHEMA)),
        StructField("totalRows", LongType()),
        StructField("_corrupt", StringType()),
    ]
)
JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt"}

PAGE_KEYS = ["page_id", "request_id", "page_no", "fetched_at", "http_status", "window_start", "window_end"]
ITEM_ORDER = ["request_id", "page_no", "page_id", "position"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds the parsed body ``j`` and ``json_ok`` (the body is JSON)."""
    j = F.from_json(F.col("body"), BODY_SCHEMA, JSON_OPTIONS)
    out = pages.withColumn("j", j)
    json_ok = F.col("body").isNotNull() & (F.col("j._corrupt").isNull() | F.try_parse_json(F.col("body")).isNotNull())
    return out.withColumn("json_ok", json_ok)


def raw_items(pages: DataFrame) -> DataFrame:
    """Items of successful pages (status 200, JSON body), with page keys and
    0-based position; failed or empty pages add nothing."""
    ok = parse_pages(pages.filter(F.col("http_status") == 200)).filter(F.col("json_ok"))
    return ok.select(*PAGE_KEYS, F.posexplode("j.items").alias("position", "item")).select(
        *PAGE_KEYS, F.col("position").cast("int").alias("position"), "item.*"
    )


def verified_flag(c) -> F.Column:
    v = F.lower(F.col(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def clean_items(items: DataFrame) -> DataFrame:
    """Lenient casts; items without a local time or load are dropped.
    ``zone`` is the item's load area (the system total is kept)."""
    out = items.select(
        *PAGE_KEYS, "position",
        F.col("load_area").alias("zone"),
        parse_wall_clock("datetime_beginning_ept", FEED_TIME).alias("ts_local"),
        parse_instant("datetime_beginning_utc", FEED_TIME).alias("ts_utc"),
        F.col("mw").try_cast("double").alias("load"),
        verified_flag("is_verified").alias("is_verified"),
    )
    return out.filter(F.col("ts_local").isNotNull() & F.col("load").isNotNull())


def feed_rows(pages: DataFrame) -> DataFrame:
    """Clean items of all successful pages."""
    return clean_items(raw_items(pages))


def next_links(pages: DataFrame) -> DataFrame:
    """Per page, the href of the first link whose rel is 'next' (any case);
    null when absent or empty or when the body is unusable."""
    parsed = parse_pages(pages)
    first_next = F.get(F.filter("j.links", lambda l: F.lower(l.rel) == "next"), 0)
    href = F.when(F.col("json_ok"), F.nullif(first_next.getField("href"), F.lit("")))
    return parsed.select("page_id", "request_id", "page_no", href.alias("next_href")).withColumn(
        "is_last", F.col("next_href").isNull()
    )


def quarantine(pages: DataFrame) -> DataFrame:
    """Failed pages and unusable items, each with a reason."""
    parsed = parse_pages(pages)
    page_reason = (
        F.when(F.col("http_status") >= 400, F.lit("http_error"))
        .when(~F.col("json_ok") | F.col("j.items").isNull(), F.lit("bad_body"))
    )
    with_reason = parsed.withColumn("page_reason", page_reason)
    bad_pages = with_reason.filter(F.col("page_reason").isNotNull()).select(
        "page_id", F.lit(None).cast("int").alias("position"), F.col("page_reason").alias("reason")
    )
    items = with_reason.filter(F.col("page_reason").isNull()).select(
        "page_id", F.posexplode("j.items").alias("position", "item")
    )
    item_reason = (
        F.when(parse_wall_clock("item.datetime_beginning_ept", FEED_TIME).isNull(), F.lit("bad_time"))
        .when(F.col("item.mw").try_cast("double").isNull(), F.lit("bad_mw"))
    )
    bad_items = items.select("page_id", F.col("position").cast("int").alias("position"), item_reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    return bad_pages.unionByName(bad_items)


def fetch_windows(pages: DataFrame, days: int = 30) -> DataFrame:
    """Splits each requested (window_start, window_end) range into request
    windows of at most ``days`` days, naming local midnights."""
    ranges = pages.select("window_start", "window_end").distinct()
    starts = F.sequence(F.col("window_start"), F.col("window_end"), F.expr(f"INTERVAL {int(days)} DAYS"))
    chunks = ranges.select("window_start", "window_end", F.explode(starts).alias("chunk_start"))
    chunk_end = F.least(F.date_add("chunk_start", days - 1), F.col("window_end"))
    return chunks.withColumn("chunk_end", chunk_end).select(
        "window_start", "window_end", "chunk_start", "chunk_end",
        F.concat(F.date_format("chunk_start", "yyyy-MM-dd"), F.lit(" 00:00")).alias("start_ept"),
        F.concat(F.date_format(F.date_add("chunk_end", 1), "yyyy-MM-dd"), F.lit(" 00:00")).alias("end_ept"),
    )
