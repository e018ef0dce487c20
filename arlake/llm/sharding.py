"""Placement of documents on shards that hardly changes when a shard comes or goes.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns and each claims its next free slot until all are
taken, so they own equal shares. A key's slot is its hash modulo the table
size, and one look into the broadcast table gives its shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A prime well above a hundred times the number of shards keeps shares within one per cent.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot; ``size`` must be prime and at least the number of shards."""
    if not 0 < len(shards) <= size:
        raise ValueError(f"need 1 to {size} shards, got {len(shards)}")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(d[:8], "little") % size for d in digests]
    step = [int.from_bytes(d[8:], "little") % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            free -= 1
    return table


def assign_shards(docs: DataFrame, key: Column, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """All rows with the column shard, which replaces one of that name; equal keys share a shard, NULL keys too."""
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(fill_table(shards, size))], "slot int, shard string")
    placed = docs.drop("shard").select(F.struct("*").alias("row"), F.pmod(F.xxhash64(key), F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("row.*", "shard")


def shard_report(docs: DataFrame, n_shards: int = 64) -> DataFrame:
    """The shard of every document by its doc_id; documents without one are placed by their text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2(F.coalesce("text", F.lit("")), 256))
    return assign_shards(docs.select("doc_id", key.alias("place_key")), F.col("place_key"),
                         [f"shard-{i:03d}" for i in range(n_shards)]).select("doc_id", "shard")


def write_shards(docs: DataFrame, key: Column, shards: list[str], path: str) -> None:
    """Write the documents as one Parquet folder for each shard."""
    assign_shards(docs, key, shards).write.partitionBy("shard").parquet(path)
