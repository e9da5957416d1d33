"""Changed rows of a relational source table, read into the cluster in parallel.

The extract filter is a literal comparison on ``updated_at``, which Spark's JDBC source
pushes into the database query. The read is split into ``num_partitions`` range queries on a
numeric or date column, so executors fetch slices concurrently instead of one connection
streaming the whole table. Timestamps are read without a zone and money keeps its declared
decimal type, so nothing passes through a binary float.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ntz


def read_changed_rows(
    spark: SparkSession,
    url: str,
    table: str,
    watermark: dt.datetime,
    partition_column: str,
    lower_bound: str | int,
    upper_bound: str | int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    custom_schema: str | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``updated_at`` strictly after ``watermark``.

    ``partition_column`` with its bounds only decides how the read is split; rows outside the
    bounds are still read (by the first and last slice), so the result does not depend on it.
    ``custom_schema`` (e.g. ``"amount DECIMAL(18,2)"``) pins column types the driver would
    otherwise map loosely.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", num_partitions)
        .option("preferTimestampNTZ", True)
        .option("pushDownPredicate", True)
    )
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().where(F.col("updated_at") > ntz(watermark))
