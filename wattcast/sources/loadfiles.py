"""Load files found by their header, whatever their names and layout."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattcast.sources.csvfiles import CSV, read_csv

# Names that a column of the archive's lines may have, the preferred one first.
# A file with load_area has the broad transmission zone in the column "zone".
NAMES = {
    "load_area": ("load_area", "zone"),
    "mw": ("mw", "load"),
    "datetime_beginning_ept": ("datetime_beginning_ept", "datetime"),
    "datetime_beginning_utc": ("datetime_beginning_utc",),
    "is_verified": ("is_verified",),
    "source_file": ("source_file",),
    "line_no": ("line_no",),
}
TYPES = {"mw": "double", "is_verified": "boolean", "line_no": "long"}
LOAD_HEADERS = ({"load_area", "mw"}, {"zone", "load"})
READERS = 8


def load_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, header, taken) for each CSV file below ``folder``: its column
    names, and whether they are those of a load file. Only first lines are read."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.csv").load(folder)
    paths = [r.path for r in files.select("path").orderBy("path").collect()]
    header = lambda path: spark.read.options(**CSV).csv(path).columns
    with ThreadPoolExecutor(READERS) as pool:
        rows = [(p, h, any(names <= set(h) for names in LOAD_HEADERS)) for p, h in zip(paths, pool.map(header, paths), strict=True)]
    return spark.createDataFrame(rows, "path string, header array<string>, taken boolean")


def load_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The lines of all load files among ``files``, with the archive's columns.
    Files of one layout are read together. Columns that a layout lacks are null; a line
    without a place of its own takes that in its file."""
    layouts: dict[tuple[str, ...], list[str]] = {}
    for r in files.filter("taken").collect():
        layouts.setdefault(tuple(r.header), []).append(r.path)
    if not layouts:
        raise ValueError("no file has the header of a load file")
    parts = []
    for header, paths in sorted(layouts.items()):
        lines = read_csv(spark, paths, StructType([StructField(c, StringType()) for c in header]))
        own = {"source_file": F.col("_metadata.file_path"), "line_no": F.monotonically_increasing_id()}
        columns = []
        for name, known in NAMES.items():
            found = next((F.col(f"`{c}`") for c in known if c in header), own.get(name, F.lit(None)))
            columns.append(found.cast(TYPES.get(name, "string")).alias(name))
        parts.append(lines.select(*columns))
    return reduce(DataFrame.unionByName, parts)
