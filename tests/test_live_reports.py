"""Live reports equal the batch reports of what has arrived, after every micro-batch."""
from ledgerloom.plans.model import dim_customer, fact_transactions
from ledgerloom.schemas import SOURCE_SCHEMAS
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources
from ledgerloom.streaming.live_reports import KEYS, LiveReports


def test_arrived_rows_are_read_once(spark, sf001):
    rows, read = Sources(spark, sf001).accounts.limit(20).collect(), spark.sparkContext.accumulator(0)
    counted = spark.sparkContext.parallelize(rows, 1).map(lambda row: (read.add(1), row)[1])
    arrived = {t: spark.createDataFrame([], SOURCE_SCHEMAS[t]) for t in KEYS} | {"accounts": spark.createDataFrame(counted, SOURCE_SCHEMAS["accounts"])}
    LiveReports(spark, fresh_work_dir(spark, "live-once"), buckets=2).apply(arrived, 0)
    assert read.value == len(rows)
