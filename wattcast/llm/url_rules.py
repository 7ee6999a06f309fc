"""URL filtering by listed rules and by association rules mined from them.

The listed rules settle the hosts they name. Their verdicts label those urls,
FP-growth finds which combinations of url tokens go with blocked ones, and
confident combinations then judge every other url. Everything runs on
DataFrame and ML operators inside the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.staging import set_apart, staged
from wattcast.plans.common import bounded_broadcast
from wattcast.sources.tables import read_table

LISTED = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
SUPPORT = 0.01
CONFIDENCE = 0.8
BLOCKED = "verdict:block"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, PARTS, 2)


def listed_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict. A rule
    fits its host and subdomains where the path starts with the rule's."""
    rule = verdict = F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(action)).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column) -> Column:
    """Distinct tokens: host labels, path segments with a letter, file
    extension and query keys, each marked with its place."""
    url = F.coalesce(url, F.lit(""))
    segments = F.filter(F.split("path", "/"), lambda x: x.rlike("[A-Za-z]"))
    marked = lambda mark, values: F.transform(values, lambda x: F.concat(F.lit(mark), x))
    return F.array_sort(
        F.array_distinct(
            F.concat(
                marked("host:", F.filter(F.split("host", r"\."), lambda x: x != "")),
                marked("path:", segments),
                marked("type:", F.regexp_extract_all("path", F.lit(r"\.([A-Za-z0-9]+)$"), F.lit(1))),
                marked("query:", F.regexp_extract_all(url, F.lit(r"[?&]([^=&#?]+)"), F.lit(1))),
            )
        )
    )


def blocking_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Token combinations (antecedent) that go with the verdict block, each
    posted under its rarest token.

    ``labelled`` has tokens and verdict. Support is the share of labelled urls
    that hold the combination and the verdict, which bounds how many there are.
    """
    baskets = labelled.select(
        F.when(F.col("verdict") == "block", F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent")[0] == BLOCKED)
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    posted = (
        rules.select("antecedent", "confidence", "support", F.explode("antecedent").alias("token"))
        .join(single, "token")
        .groupBy("antecedent")
        .agg(
            F.min_by("token", F.struct("freq", "token")).alias("token"),
            F.first("confidence").alias("confidence"),
            F.first("support").alias("support"),
        )
    )
    return posted


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = LISTED, support: float = SUPPORT, confidence: float = CONFIDENCE
) -> DataFrame:
    """``pages`` (url, ...) with host, path, rule, verdict and mined_rule.

    A url that no listed rule fits is blocked when it holds a mined
    combination, the most confident of which is named, and allowed otherwise.
    So are null urls and, without labelled urls, all the others. Columns
    already called like the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict", "mined_rule")
    pages, named = set_apart(pages.drop(*new), "url")
    host, path = host_and_path(F.col("url"))
    rule, listed = listed_rule(rules)
    parsed = pages.withColumns({"host": host, "path": path}).withColumns(
        {"rule": rule, "_listed": listed, "_tokens": url_tokens(F.col("url"))}
    )
    labelled = parsed.filter("_listed is not null").select(F.col("_tokens").alias("tokens"), F.col("_listed").alias("verdict"))
    mined = bounded_broadcast(staged(blocking_rules(labelled, support, confidence), "url-rules"))
    open_sets = parsed.filter("_listed is null").select("_tokens").distinct()
    matched = (
        open_sets.select("_tokens", F.explode("_tokens").alias("token"))
        .join(mined, "token")
        .filter(F.size(F.array_except("antecedent", "_tokens")) == 0)
        .groupBy("_tokens")
        .agg(F.max_by("antecedent", F.struct("confidence", "support", "antecedent")).alias("mined_rule"))
        .withColumnRenamed("_tokens", "_matched")
    )
    held = F.col("_listed").isNull() & (F.col("_tokens") == F.col("_matched"))
    verdict = F.coalesce("_listed", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow"))
    return named(parsed.join(matched, held, "left").withColumn("verdict", verdict).select(*pages.columns, *new))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allows or blocks every page by its url."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages).drop("url")
