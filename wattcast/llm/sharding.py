"""Placing rows on named shards through a permutation-filled lookup table.

Every shard visits the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming the next free slot of its order, until
the table is full. Shards then own almost equal numbers of slots, and adding
or removing one moves few keys between the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.sources.tables import read_table

TABLE_SIZE = 65_537


def _number(name: str, salt: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8, person=salt.encode()).digest(), "big")


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of the shard that owns it.

    ``size`` must be prime, so that every stride visits all slots, and at
    least the number of shards; a hundred times as many keeps loads within
    about one percent.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most the table size")
    if size < 3 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size {size} is not a prime above 2")
    at = [_number(s, "start") % size for s in shards]
    stride = [_number(s, "stride") % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while free:
        for k in range(len(shards)):
            while table[at[k]] >= 0:
                at[k] = (at[k] + stride[k]) % size
            table[at[k]] = k
            free -= 1
            if not free:
                break
    return table


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The table as rows (slot, shard); ``size`` bounds them."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    table = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def place(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the ``slot`` and ``shard`` of their keys.

    Rows with equal keys share a shard, also where keys are null; name more
    key columns to spread a key that many rows have. Columns already called
    ``slot`` or ``shard`` are replaced, unless they are keys, which is an error.
    An empty table stays empty.
    """
    if {"slot", "shard"} & {k.lower() for k in keys}:
        raise ValueError("a key column may not be called slot or shard")
    slot = F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")
    return rows.drop("slot", "shard").withColumn("slot", slot).join(
        F.broadcast(lookup_table(rows.sparkSession, shards, size)), "slot", "left"
    ).select(*(rows[c] for c in rows.columns if c.lower() not in ("slot", "shard")), "slot", "shard")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assigns every document to one of 256 training shards."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id")
    return place(docs, ["doc_id"], [f"shard-{i:03d}" for i in range(256)])
