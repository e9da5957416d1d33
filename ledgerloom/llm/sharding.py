"""Shard documents by rendezvous hashing: stable places for records, whatever else the corpus holds.

Every shard draws a number from a record's key, and the lowest draw takes the record. Draws are
exponential with the shard's weight as their rate, so a shard gets its weight's share of the keys.
A shard that is added takes records only into itself, one that is removed or loses weight gives
records up, and no record moves between the others.

Rows are written once, sorted, into one folder per shard. A busy shard is cut into pieces that
several tasks write; a row's slot is its place in its piece plus the rows in the pieces before.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import fresh_work_dir

SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
_SHARD, _PLACE = "_shard", "_place"
#: ``monotonically_increasing_id`` has the number of the partition above this many bits.
_PLACE_BITS = 33


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a record key among ``weights`` (shard number to weight).

    Keys count by their text, so 7 and '7' go to the same shard; null is a key of its own. A shard
    of weight 0 gets nothing.
    """
    if any(not 0 <= w < math.inf for w in weights.values()) or not any(weights.values()):
        raise ValueError("weights must be finite and not negative, and one must be positive")
    text = F.coalesce(key.cast("string"), F.lit("\x00"))
    shards = F.array(*[F.struct(F.lit(int(s)).alias("shard"), F.lit(1.0 / w).alias("mean")) for s, w in sorted(weights.items()) if w])

    def draw(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(text, shard["shard"]), 11) + 0.5) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) * shard["mean"]).alias("draw"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def write_shards(docs: DataFrame, key: str, weights: Mapping[int, float], path: str) -> None:
    """Write all rows of ``docs`` to a new folder ``path``, with a folder for each shard that gets rows.

    Rows are sorted by ``key`` in their shard. Rows of one key share its shard, ordered by their
    content; a frequent key is cut into pieces along it like a busy shard.
    """
    placed = docs.withColumn(_SHARD, shard_of(docs[key], weights))
    order = [_SHARD, key, F.xxhash64(*docs.columns)]
    (placed.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(_PLACE, F.monotonically_increasing_id())
     .write.mode("errorifexists").partitionBy(_SHARD).parquet(path))


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows under ``path``, written with ``schema``, with their ``shard`` and ``slot``: 0, 1, ... in every shard.

    Both names replace columns of the same name.
    """
    rows = spark.read.schema(T.StructType([*schema, T.StructField(_PLACE, T.LongType()), T.StructField(_SHARD, T.IntegerType())])).parquet(path)
    piece = F.shiftright(_PLACE, _PLACE_BITS)
    # One row per piece: about as many as there were tasks and shards.
    pieces = rows.groupBy(F.col(_SHARD).alias("of_shard"), piece.alias("of_piece")).agg(
        F.min(_PLACE).alias("first"), F.count(F.lit(1)).alias("n"))
    before = W.partitionBy("of_shard").orderBy("of_piece").rowsBetween(W.unboundedPreceding, -1)
    offsets = pieces.select("of_shard", "of_piece", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("offset"))
    joined = rows.join(F.broadcast(offsets), (F.col(_SHARD) == F.col("of_shard")) & (piece == F.col("of_piece")))
    own = [F.col(c) for c in rows.columns if c not in (_SHARD, _PLACE, "shard", "slot")]
    return joined.select(*own, F.col(_SHARD).alias("shard"), (F.col(_PLACE) + F.col("offset")).alias("slot"))


def sharded_documents(spark: SparkSession, source_dir: str, shards: int = SHARDS) -> DataFrame:
    """Write the ``documents`` table to equal shards, and list what lies where.

    ``grown_shard`` is the place that each document would have with one more shard. Null texts
    have no bytes. Repeated rows each take a slot.
    """
    path = f"{fresh_work_dir(spark, 'shards')}/documents"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    write_shards(docs, "doc_id", dict.fromkeys(range(shards), 1.0), path)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return read_shards(spark, path, docs.schema).select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), dict.fromkeys(range(shards + 1), 1.0)).alias("grown_shard"))
