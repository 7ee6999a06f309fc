"""File-stream sources over the landed tables and the run-to-completion trigger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


# Files that one batch takes in at most.
BATCH_FILES = 1000


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = BATCH_FILES) -> DataFrame:
    """Streams the files of table ``name``, a folder of part files or one file,
    as they land in ``base_dir``."""
    path = os.path.join(base_dir, f"{name}.parquet")
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Processes everything available with ``handler(batch, epoch)`` and stops.

    The checkpoint records consumed files, so a restart neither loses nor
    repeats input; handlers must be idempotent per epoch, since an epoch cut
    off before its checkpoint commit is replayed.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
