"""Latest version per key.

A versioned table keeps every version of a row; readers want one current row per key: the
one with the greatest ``updated_at`` and, on a tie, the greatest row comparing the remaining
columns left to right (nulls lowest, text by code point, which is Spark's binary string
order).

The plan is ``row_number() = 1`` over the key, ordered descending with nulls last. Spark
turns it into a group limit that runs twice: a partial top-1 per key inside every map task
before the shuffle, and the final one after it. A key holding a large share of the rows (a
hot account, a run of exact repeats) therefore reaches the exchange as one row per task, and
no task holds a whole hot group. The sorts compare plain columns in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("updated_at",),
    drop_null_keys: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the greatest by ``order`` then the remaining columns left to right.

    ``drop_null_keys`` lists key columns whose null values are dropped first (default: all keys).
    Output columns keep the input's order and types.
    """
    cols = df.columns
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in cols if c not in keys and c not in order]
    nulls = list(keys if drop_null_keys is None else drop_null_keys)
    src = df
    if nulls:
        cond: Column | None = None
        for k in nulls:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        src = src.where(cond)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order + rest])
    return src.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).select(*cols)


def current_rows(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Current row of each non-null key of a source table that has ``updated_at``."""
    keys = [key] if isinstance(key, str) else list(key)
    return greatest_per_key(df, keys, ("updated_at",))


def greatest_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """For tables without a version column: the greatest stored row per non-null key."""
    return greatest_per_key(df, [key], ())


def one_row_per_key(df: DataFrame, key: str, columns: Sequence[str] = ()) -> DataFrame:
    """One row per non-null key of a table whose rows equal in the key are exact copies.

    Projects the key and ``columns`` and keeps one row per key with the same two-phase group
    limit as ``greatest_per_key``: repeats are dropped inside each map task, and the output is
    hash-partitioned and sorted by the key alone, so a join on the key reuses that exchange
    instead of shuffling the table a second time.
    """
    return greatest_per_key(df.select(key, *columns), [key], ())
