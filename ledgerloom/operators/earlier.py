"""Aggregates over the rows before each row of a key, with busy keys spread over many tasks.

A window over a key holds all its rows in one task. Here rows are range-partitioned along the whole
order, so a busy key is cut into pieces, each with its own window; what the pieces before it add is
one row per piece. Only keys that reach over a partition's end have such rows, fewer than there are
partitions, so they are sent to every task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

_PIECE = "__piece"
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
    "min": (F.min, lambda a, b: F.least(a, b)),
}


def with_earlier(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with columns that aggregate the rows before each one, among equal ``keys`` (nulls are equal).

    ``values`` maps a new column to (sum, max or min; column). Without earlier rows it is null.
    Rows that tie in ``order`` come in any order, so it should tell all rows of a key apart.
    """
    checkpoint_root(rows.sparkSession)
    cut = rows.repartitionByRange(*keys, *order).withColumn(_PIECE, F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*keys, _PIECE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = cut.select("*", *[_AGGREGATES[how][0](c).over(before).alias(name) for name, (how, c) in values.items()])

    pieces = cut.groupBy(*keys, _PIECE).agg(*[_AGGREGATES[how][0](c).alias(name) for name, (how, c) in values.items()])
    along = Window.partitionBy(*keys).orderBy(_PIECE)
    ahead = pieces.select(
        *[F.col(k).alias(f"__ahead_{k}") for k in (*keys, _PIECE)],
        *[_AGGREGATES[how][0](name).over(along.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__ahead_{name}")
          for name, (how, _) in values.items()],
        F.row_number().over(along).alias("__nth"),
    ).where("__nth > 1").drop("__nth")
    same = [within[k].eqNullSafe(ahead[f"__ahead_{k}"]) for k in (*keys, _PIECE)]
    joined = within.join(F.broadcast(ahead), same, "left")
    return joined.select(*rows.columns, *[
        _AGGREGATES[how][1](F.col(f"__ahead_{name}"), F.col(name)).alias(name) for name, (how, _) in values.items()])
