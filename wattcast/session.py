"""Session conventions shared by every job.

All jobs treat timestamps as UTC instants and local wall clocks as
``TIMESTAMP_NTZ``; parsing text into either relies on the session time zone
being UTC, so each job calls :func:`prepare` first.

Jobs that persist results (feature store, model store, upserted history,
streaming state) write below the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, unlike a
machine-local temporary folder.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

EASTERN = "America/New_York"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, settle the checkpoint folder and return the session."""
    checkpoint_root(spark)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Where the cluster names none, it lies in the session's warehouse folder,
    which executors share too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for a job's persistent output."""
    return os.path.join(checkpoint_root(spark), "wattcast", *parts)
