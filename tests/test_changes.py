"""Stored results that follow changes of the source, against results built anew."""

import datetime as dt

import pytest
from oracle import assert_same, duck, rows_of
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ntz
from ledgerloom.plans import batch_drift, periods, periods_sql, restatements, restatements_sql
from ledgerloom.plans.input_changes import refresh_from_inputs
from ledgerloom.plans.late_rows import load_late_rows
from ledgerloom.plans.model import fact_transactions
from ledgerloom.plans.warehouse import TARGETS, Warehouse, refresh_warehouse
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources


def _same(a, b):
    assert sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, spark):
    return Sources(spark, request.getfixturevalue("sf001" if request.param == "sf0.001" else "odd"))


def test_input_changes_reach_the_fact(spark, source):
    wh = Warehouse(spark, fresh_work_dir(spark, "warehouse"))
    table = wh.table("fact_transactions")
    table.append(fact_transactions(source))
    moved = F.col("account_type") == "SAVINGS"
    fuel = F.col("merchant_category") == "FUEL"
    now = source.override(accounts=source.accounts.withColumn("customer_id", F.when(moved, "CUS1").otherwise(F.col("customer_id"))),
                          purchase=source.purchase.where(~F.coalesce(fuel, F.lit(False))))
    changed = {"accounts": source.accounts.where(moved), "purchase": source.purchase.where(fuel)}
    found = refresh_from_inputs(wh, now, changed)
    assert {tuple(r.changed_columns) for r in found.select("changed_columns").distinct().collect()} >= {("customer_id",)}
    _same(table.read_current(), fact_transactions(now))
    batches = table.committed_batches()
    assert table.read_versions().where(F.col("_batch_id") == batches[-1]).count() == found.count()
    assert refresh_from_inputs(wh, now, changed).count() == 0 and table.committed_batches() == batches


def test_late_rows_end_as_one_load_would(spark, source):
    wh, whole = (Warehouse(spark, fresh_work_dir(spark, "warehouse")) for _ in range(2))
    # Every third row is late, so that many late rows tie with stored ones.
    early = {t: source[t].where(F.pmod(F.xxhash64(*source[t].columns), F.lit(3)) != 0) for t in ("customers", "accounts", "transactions")}
    refresh_warehouse(wh, source.override(**early), lookups=source)
    assert load_late_rows(wh, source).count() > 100
    refresh_warehouse(whole, source)
    for t in TARGETS:
        _same(wh.table(t).read_current(), whole.table(t).read_current())
        _same(wh.table(t).read_stored(), whole.table(t).read_stored())
    stored = {t: wh.table(t).committed_batches() for t in TARGETS}
    assert load_late_rows(wh, source).count() == 0 and stored == {t: wh.table(t).committed_batches() for t in TARGETS}


def test_late_rows_are_read_by_day(spark, source):
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 5, 9)]
    from ledgerloom.plans.late_rows import _within, days_that_differ

    on = source.transactions.where(F.to_date("updated_at").isin(days))
    found = days_that_differ(source.transactions.where("transaction_id is not null"), source.transactions.where("transaction_id is not null").exceptAll(on), "transaction_id")
    assert set(found) == {r[0] for r in on.where("transaction_id is not null").select(F.to_date("updated_at")).distinct().collect()}
    plan = source.transactions.where(_within(days))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(updated_at,2024-03-01" in plan and "LessThan(updated_at,2024-03-03" in plan


def test_active_customers_of_any_period(spark, source):
    assert_same(periods.active_customers_any_period(spark, source.source_dir), duck(source.source_dir), periods_sql.ACTIVE_CUSTOMERS_ANY_PERIOD_SQL)


def test_one_period(spark):
    months = spark.createDataFrame([(dt.date(2024, m, 1), p and dt.date(2024, p, 1), "18-24", n, n) for m, p, n in [(1, None, 5), (2, 1, 3), (2, None, 1), (4, 1, 2)]],
                                   "month date, previous_month date, age_band string, customers long, transactions long")
    rows = lambda a, b: [tuple(r) for r in periods.active_customers(months, dt.date(2024, a, 9), dt.date(2024, b, 9)).collect()]
    assert rows(1, 4) == [("18-24", 6, 11)] and rows(2, 4) == [("18-24", 6, 6)] and rows(3, 3) == []


def test_restated_reports(spark, source):
    assert_same(restatements.report_restatements(spark, source.source_dir), duck(source.source_dir), restatements_sql.REPORT_RESTATEMENTS_SQL)


def test_batch_drift(spark, source):
    fact = fact_transactions(source, needed=(), owner=False).withColumn("batch", F.date_trunc("quarter", "updated_at").cast("date"))
    fact = fact.withColumn("amount", F.when(F.col("batch") == dt.date(2025, 4, 1), F.col("amount") * 30).otherwise(F.col("amount")))
    groups = {}
    for r in fact.select("batch", "transaction_type", "currency_code", "amount").collect():
        groups.setdefault(tuple(r)[1:3], {}).setdefault(r.batch, []).append(float(r.amount))
    want = {}
    for kind, batches in groups.items():
        before = []
        for batch, amounts in sorted(batches.items()):
            if before:
                share = lambda rows, x: sum(a <= x for a in rows) / len(rows)
                want[batch, *kind] = (len(amounts), len(before), max(abs(share(amounts, x) - share(before, x)) for x in {*amounts, *before}))
            before = before + amounts
    got = batch_drift.judge_batches(batch_drift.summarise_batches(fact)).collect()
    assert {tuple(r)[:3] for r in got} == set(want)
    for r in got:
        n, earlier, distance = want[tuple(r)[:3]]
        assert (r.batch_rows, r.earlier_rows) == (n, earlier) and abs(r.distance - distance) < 0.01
    assert any(r.shifted for r in got if r.batch == dt.date(2025, 4, 1)) and not all(r.shifted for r in got)
