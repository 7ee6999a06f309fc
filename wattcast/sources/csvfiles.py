"""CSV files that give back what was written to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from wattcast.functions.timefmt import parse_any_wall_clock

# With these, text comes back from CSV files as it was: outer spaces, quotes and line
# breaks in it are kept, and empty text stays apart from null.
CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
NOT_IN_FILES = "\x00null"


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").options(**CSV)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _values_span_lines(spark: SparkSession, paths: str | list[str]) -> bool:
    """Whether a value in any of the files holds a line break: its quotes then are not in pairs on one line."""
    line = F.col("value")
    unpaired = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    return spark.read.text(paths, lineSep="\n").agg(F.bool_or(unpaired | line.rlike(r"\r[\s\S]"))).first()[0] or False


def read_csv(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """CSV files with a header, as :func:`write_csv` or another tool wrote them,
    with the types of ``schema``. Times may have any of the usual layouts.

    Several tasks share a large file, unless its values hold line breaks: such a file
    has to be read from its start. So have those of one column, whose lines may be blank."""
    times = [f for f in schema if isinstance(f.dataType, (TimestampType, TimestampNTZType))]
    text = StructType([StructField(f.name, StringType()) if f in times else f for f in schema])
    whole = len(text) == 1 or _values_span_lines(spark, paths)
    rows = spark.read.schema(text).options(**CSV, multiLine=whole, nullValue=NOT_IN_FILES, enforceSchema=False).csv(paths)
    return rows.withColumns({f.name: parse_any_wall_clock(f.name).cast(f.dataType) for f in times})
