"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.session import workspace

# What separates words everywhere in this package: the ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def new_folder(df: DataFrame, name: str) -> str:
    """A fresh path below ``spark.checkpoint.dir``; nothing there is reused."""
    return workspace(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back. Later jobs then start from
    these files, also when an executor is lost."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_apart(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with all columns but the ``used`` ones under names that clash with
    none, and a function that gives a result its columns' own names again."""
    own = {f"other column {i}": c for i, c in enumerate(df.columns) if c.lower() not in used}
    apart = {c: name for name, c in own.items()}
    return df.toDF(*[apart.get(c, c) for c in df.columns]), lambda found: found.toDF(*[own.get(c, c) for c in found.columns])
