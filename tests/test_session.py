"""Shuffles that follow the number of rows."""

from pyspark.sql import functions as F

from ledgerloom import session
from ledgerloom.operators.current import current_rows

PARTITIONS = "spark.sql.shuffle.partitions"


def test_large_tables_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10_000)
    rows = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.lit(1).alias("updated_at"))
    before = spark.conf.get(PARTITIONS)
    with session.tasks_for_rows(spark, 400_000):
        held = current_rows(rows, "k").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert held < 400_000 / int(before) / 1.5
    assert spark.conf.get(PARTITIONS) == before
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionNum", None) is None


def test_small_tables_keep_the_settings(spark):
    before = spark.conf.get(PARTITIONS)
    with session.tasks_for_rows(spark, 1000):
        assert spark.conf.get(PARTITIONS) == before
