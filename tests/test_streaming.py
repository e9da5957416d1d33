"""Streaming jobs end at the batch answers, whatever the arrival order, batching and restarts."""

import datetime as dt
from decimal import Decimal

import pytest
from oracle import rows_of
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ntz
from ledgerloom.operators.versioned import VersionedTable
from ledgerloom.plans import integrity, model, reports
from ledgerloom.plans.warehouse import corrected_transactions
from ledgerloom.schemas import CORRECTIONS_SCHEMA, SOURCE_SCHEMAS
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources
from ledgerloom.streaming import jobs


def _run_in_two_deliveries(spark, df, run):
    """Deliver the rows in two random halves of several files; run after each, then once more."""
    work = fresh_work_dir(spark, "stream-test")
    feed = f"{work}/feed"
    first, second = df.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.mode("append").parquet(feed)
    run(feed, f"{work}/job")
    second.repartition(3).write.mode("append").parquet(feed)
    run(feed, f"{work}/job")
    return run(feed, f"{work}/job")


def _same(a, b):
    assert sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


@pytest.fixture(scope="module")
def src(spark, sf001):
    return Sources(spark, sf001)


def test_fact_upsert(spark, src):
    out = _run_in_two_deliveries(spark, src.transactions,
                                 lambda feed, work: jobs.stream_fact_upsert(spark, feed, src, work, max_files=2))
    _same(out, model.fact_transactions(src))


def test_monthly_volume_retracts_replaced_versions(spark, src):
    out = _run_in_two_deliveries(spark, src.transactions,
                                 lambda feed, work: jobs.stream_monthly_volume(spark, feed, src, work, max_files=2))
    _same(out, reports.monthly_volume_of(model.fact_transactions(src, needed=())))


def test_apply_corrections(spark, src):
    out = _run_in_two_deliveries(spark, src.status_corrections,
                                 lambda feed, work: jobs.stream_apply_corrections(spark, feed, src.transactions, work, max_files=2))
    _same(out, corrected_transactions(src.transactions, src.status_corrections))


def test_fee_alerts_once_per_cashout(spark, src):
    out = _run_in_two_deliveries(spark, src.cashout,
                                 lambda feed, work: jobs.stream_fee_anomaly_alerts(spark, feed, work, max_files=2))
    want = src.cashout.where("fee_amount > cashout_amount").select(
        "cashout_id", "cashout_channel", "fee_amount", "cashout_amount", "cashout_date").distinct()
    _same(out, want)


def test_quarantine(spark, src):
    out = _run_in_two_deliveries(spark, src.transactions,
                                 lambda feed, work: jobs.stream_quarantine_transactions(spark, feed, src, work, max_files=2))
    tables = integrity.source_tables(spark, src.source_dir)
    want = integrity.quarantine_split(tables, fresh_work_dir(spark, "q")).where("table_name = 'transactions'") \
        .select("row_key", "reasons")
    _same(out, want)


def test_hourly_windows_drop_rows_over_a_day_late(spark):
    # Made-up corrections: one on time, one 23 hours after its window closed, one 25 hours
    # after, and a redelivered copy of the first.
    h = dt.datetime(2025, 1, 1, 10, 0, 0)
    rows = [
        (1, "T1", "REVERSED", "r", h + dt.timedelta(minutes=5), h + dt.timedelta(minutes=30)),
        (2, "T2", "SETTLED", "r", h + dt.timedelta(minutes=10), h + dt.timedelta(hours=24)),
        (3, "T3", "REVERSED", "r", h + dt.timedelta(minutes=20), h + dt.timedelta(hours=26)),
        (1, "T1", "REVERSED", "r", h + dt.timedelta(minutes=5), h + dt.timedelta(minutes=30)),
    ]
    df = spark.createDataFrame(rows, CORRECTIONS_SCHEMA)
    out = _run_in_two_deliveries(spark, df, lambda feed, work: jobs.stream_hourly_corrections(spark, feed, work, max_files=1))
    assert [(r.window_start, r.corrections, r.reversals) for r in out.collect()] == [(h, 2, 1)]


def test_closed_windows_equal_the_final_totals(spark, src):
    work = fresh_work_dir(spark, "hourly")
    received = [r.received_at for r in src.status_corrections.select("received_at").orderBy("received_at").collect()]
    bounds = [received[0], received[len(received) // 3], received[2 * len(received) // 3], dt.datetime(2999, 1, 1)]
    for low, high in zip(bounds, bounds[1:]):
        src.status_corrections.where((F.col("received_at") >= ntz(low)) & (F.col("received_at") < ntz(high))) \
            .coalesce(1).write.mode("append").parquet(f"{work}/feed")
        out = jobs.stream_hourly_corrections(spark, f"{work}/feed", f"{work}/job", max_files=1)
    totals = {tuple(r) for r in out.collect()}
    closed = spark.read.option("recursiveFileLookup", True).parquet(f"{work}/job/closed").collect()
    assert closed and {tuple(r) for r in closed} <= totals and len({r.window_start for r in closed}) == len(closed)
    last = received[-1] - dt.timedelta(hours=25)
    assert {r[0] for r in totals if r[0] < last} == {r.window_start for r in closed}


def test_lookups_are_read_anew_by_each_run(spark, src):
    work = fresh_work_dir(spark, "lookups")
    src.transactions.coalesce(1).write.parquet(f"{work}/feed/1")
    none = src.override(accounts=src.accounts.limit(0))
    assert jobs.stream_fact_upsert(spark, f"{work}/feed/*", none, f"{work}/job").count() == 0
    src.transactions.coalesce(1).write.parquet(f"{work}/feed/2")
    _same(jobs.stream_fact_upsert(spark, f"{work}/feed/*", src, f"{work}/job"), model.fact_transactions(src))


def test_replayed_epoch_is_written_once_also_after_compaction(spark):
    schema = SOURCE_SCHEMAS["accounts"]
    t = VersionedTable(spark, fresh_work_dir(spark, "tag"), schema, ["account_id"])
    row = [("A1", "C1", "N1", "CURRENT", "IQD", Decimal("1.00"), "ACTIVE", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))]
    assert t.append(spark.createDataFrame(row, schema), epoch=7).rows == 1
    assert t.append(spark.createDataFrame(row, schema), epoch=7).rows == 0
    t.compact()
    assert t.append(spark.createDataFrame(row, schema), epoch=7).rows == 0
    assert t.read_versions().count() == 1
