"""Joins on a key of which a few values hold a large share of the rows.

A join brings all rows of a value into one task, and Spark splits such a task at runtime only where
neither side was just aggregated or ranked by the same key. Here busy values are found by counting,
their rows are dealt over several pieces, and the few rows that they look up are copied to every piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A value is busy if it has more than this part of what a task gets on average. So there are at most a few
#: busy values per shuffle partition.
BUSY_PART = 0.25
PIECE = "__key_piece"


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size of ``df`` lets it send ``df`` to every task by itself."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= limit


class BusyKeys:
    """Pieces for the busy values of ``counted[key]``, of ``least`` rows or more; values that are not busy have one piece."""

    def __init__(self, counted: DataFrame, key: str, least: int = 1):
        share = BUSY_PART / int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        per = counted.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__busy")).agg(F.count(F.lit(1)).alias("n"))
        total = per.agg(F.sum("n").alias("total"))
        size = F.greatest(F.col("total") * share, F.lit(float(least)))
        self._busy = F.broadcast(per.crossJoin(F.broadcast(total)).where(F.col("n") > size).select("__busy", F.ceil(F.col("n") / size).cast("int").alias("__pieces")))

    def deal(self, rows: DataFrame, key: Column) -> DataFrame:
        """``rows`` with the piece that each belongs to."""
        piece = F.coalesce(F.pmod(F.xxhash64(*rows.columns), F.col("__pieces")).cast("int"), F.lit(0))
        return rows.join(self._busy, key == F.col("__busy"), "left").select(*rows.columns, piece.alias(PIECE))

    def copy(self, lookup: DataFrame, key: Column) -> DataFrame:
        """``lookup`` with its rows of busy values once for every piece."""
        pieces = F.sequence(F.lit(0), F.coalesce("__pieces", F.lit(1)) - 1)
        return lookup.join(self._busy, key == F.col("__busy"), "left").select(*lookup.columns, F.explode(pieces).alias(PIECE))


def join_busy(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", counted: DataFrame | None = None,
              value: Column | None = None, also: Column | None = None) -> DataFrame:
    """``rows`` joined (inner or left) with a ``lookup`` of few rows per value of its column ``key``.

    ``rows`` are matched by their column ``key``, or by ``value`` if given, and on the condition ``also``.
    ``counted`` has ``key`` too and about the same distribution, for rows that are costly to make. The
    columns are those of ``rows``, then those of ``lookup`` without its ``key``. A lookup that Spark
    broadcasts anyway needs no pieces, and streams can't be counted, so these are joined as they are.
    """
    matched = lookup.withColumnRenamed(key, "__matched")
    value = F.col(key) if value is None else value
    same = value == F.col("__matched")
    if also is not None:
        same = same & also
    if rows.isStreaming or will_be_broadcast(lookup):
        return rows.join(matched, same, how).drop("__matched")
    busy = BusyKeys(rows if counted is None else counted, key)
    copies = busy.copy(matched, F.col("__matched")).withColumnRenamed(PIECE, "__matched_piece")
    dealt = busy.deal(rows, value)
    return dealt.join(copies, same & (F.col(PIECE) == F.col("__matched_piece")), how).drop("__matched", "__matched_piece", PIECE)
