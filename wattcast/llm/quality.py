"""Quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.staging import set_apart, words
from wattcast.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8

# Frequent function words, as running text writes them.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "are", "this"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "qui", "dans", "est", "pour", "par"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "su", "no"),
}


class Rule(NamedTuple):
    """A text passes while ``measure`` lies within the bounds, or is null."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("short_words", "mean_word_chars", least=2.0),
    Rule("long_words", "mean_word_chars", most=15.0),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("few_stop_words", "stop_word_share", least=0.02),
    Rule("repeated_lines", "dup_line_share", most=0.5),
)


def _repeated_words(window_hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the hashes of the
    windows that start at each word."""
    found = F.sort_array(F.transform(window_hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    neighbours = F.arrays_zip(
        F.slice(found, F.lit(1), F.size(found) - 1).alias("a"), F.slice(found, F.lit(2), F.size(found) - 1).alias("b")
    )
    both = F.transform(F.filter(neighbours, lambda x: x.a.h == x.b.h), lambda x: F.array(x.a.i, x.b.i))
    starts = F.sort_array(F.array_distinct(F.flatten(both)))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        starts,
        none,
        lambda seen, i: F.struct(
            (seen.n + i + WINDOW - F.greatest(seen.end, i)).cast("long").alias("n"), (i + WINDOW).alias("end")
        ),
        lambda seen: seen.n,
    )


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with counts and ratios of their whole texts in one struct,
    ``measures``. A null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    base = docs.select(
        "*",
        words(text).alias("_words"),
        lines.alias("_lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("_symbols"),
    )
    # Hashes of 1, 2, 4 and 8 words, each made of two of the step before.
    hashed = base.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        n = F.greatest(F.size("_hashes") - step, F.lit(0))
        left, right = F.slice("_hashes", F.lit(1), n), F.slice("_hashes", F.lit(1 + step), n)
        hashed = hashed.withColumn("_hashes", F.zip_with(left, right, lambda a, b: F.xxhash64(a, b)))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    stop_words = F.lit(None).cast("int")
    for lang, known in STOP_WORDS.items():
        found = F.size(F.filter("_words", lambda w: w.isin(*known)))
        stop_words = F.when(F.col("lang") == lang, found).otherwise(stop_words)
    counts = hashed.select(
        *docs.columns,
        "_chars",
        "_symbols",
        F.size("_words").cast("long").alias("_n"),
        F.size("_lines").alias("_all_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("_dup_lines"),
        F.when(repeats, _repeated_words(F.col("_hashes"))).otherwise(0).cast("long").alias("_repeated"),
        stop_words.alias("_stop_words"),
    )
    measures = F.struct(
        F.col("_n").alias("n_words"),
        F.col("_chars").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"),
        F.col("_dup_lines").alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words"),
        F.try_divide("_chars", "_n").alias("mean_word_chars"),
        F.try_divide("_symbols", "_n").alias("symbols_per_word"),
        F.try_divide("_stop_words", "_n").alias("stop_word_share"),
        F.try_divide("_dup_lines", "_all_lines").alias("dup_line_share"),
    )
    # Spark copies a plain column's expression into each filter on it, and would
    # then measure every text many times; it doesn't copy a generated column.
    return counts.select(*docs.columns, F.explode(F.array(measures)).alias("measures"))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The names of the rules that the measures break, in table order."""
    checks = []
    for r in rules:
        value = F.col(f"measures.{r.measure}")
        low = value < r.least if r.least is not None else F.lit(False)
        high = value > r.most if r.most is not None else F.lit(False)
        checks.append(F.when(low | high, F.lit(r.name)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` (text, lang, ...) with ``measures``, ``broken``, ``base_failed``
    and ``kept``.

    Texts under 20 words, or with over 30% of their words in repeated windows
    of eight, fail whatever the rules say. Stop words are judged only in
    languages with a list. Columns already called like the new ones are replaced.
    """
    docs, named = set_apart(docs.drop("measures", "broken", "base_failed", "kept"), "text", "lang")
    m = lambda name: F.col(f"measures.{name}")
    failed = (m("n_words") < 20) | (100 * m("n_repeat_words") > 30 * m("n_words"))
    judged = measured(docs).withColumns({"broken": broken_rules(rules), "base_failed": failed})
    return named(judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, broken rules and verdict for every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    return judge(docs).select("doc_id", "measures.*", "broken", "base_failed", "kept")
