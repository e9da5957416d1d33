"""Session settings and the shared work location.

Jobs that write (warehouse batches, snapshots, stream checkpoints) need a folder that every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; this module reads it
from the session and never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job over the full data set relies on. Shuffle partitions are left to the caller
# (sized to the data) but adaptive execution coalesces small ones and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

#: Wide rows that one task sorts and joins; it holds up to 600 bytes for each.
ROWS_PER_TASK = 250_000


@contextmanager
def tasks_for_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """While it is open, shuffles are dealt over as many tasks as a table of ``rows`` rows needs.

    Ids compress so well that the size of a shuffle says little of the memory that its rows take.
    """
    tasks = rows // ROWS_PER_TASK
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.minPartitionNum")
    before = {name: spark.conf.get(name, None) for name in names}
    if tasks > 1:
        spark.conf.set(names[0], max(tasks, int(before[names[0]])))
        spark.conf.set(names[1], max(tasks, int(before[names[1]] or spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is the one that the cluster names in ``spark.checkpoint.dir``, or else a folder in the
    warehouse of the session, which every executor reaches as well.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/ledgerloom-work")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerloom/{name}-{uuid.uuid4().hex[:12]}"
