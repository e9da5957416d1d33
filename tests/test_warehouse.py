"""Watermarks, extraction, corrections, versioned storage and the warehouse refresh."""

import datetime as dt
from decimal import Decimal

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from ledgerloom.operators.versioned import VersionedTable
from ledgerloom.plans import warehouse, warehouse_sql
from ledgerloom.schemas import SOURCE_SCHEMAS
from ledgerloom.session import fresh_work_dir

NAMES = [
    "high_watermark", "incremental_extract", "latest_version", "apply_corrections",
    "batch_quality_metrics", "month_partitioned_fact", "initial_warehouse_load",
    "warehouse_full_rebuild", "correction_refresh",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_warehouse_job_matches_reference_sql(spark, request, data, name):
    d = request.getfixturevalue(data)
    job = getattr(warehouse, name)
    assert_same(job(spark, d), duck(d), getattr(warehouse_sql, name.upper() + "_SQL"))


def _txn(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["transactions"])


def _row(tid, ts, status="SETTLED", date=dt.datetime(2024, 1, 1)):
    return (tid, "A1", None, "R" + tid, "PURCHASE", Decimal("1.00"), "IQD", date, ts, status, None)


def test_watermark_edges(spark):
    empty = _txn(spark, [])
    assert warehouse.read_watermark(empty) == dt.datetime(1970, 1, 1)
    old = _txn(spark, [_row("T1", dt.datetime(1970, 6, 1))])
    assert warehouse.read_watermark(old) == dt.datetime(1970, 1, 1)
    frac = _txn(spark, [_row("T1", dt.datetime(2024, 5, 1, 10, 0, 0, 700000))])
    assert warehouse.read_watermark(frac) == dt.datetime(2024, 5, 1, 10, 0, 0)


def test_extract_is_strictly_after(spark):
    w = dt.datetime(2024, 5, 1, 10, 0, 0)
    df = _txn(spark, [_row("T1", w), _row("T2", w + dt.timedelta(microseconds=1))])
    assert [r.transaction_id for r in warehouse.extract_changes(df, w).collect()] == ["T2"]


def test_extract_filter_reaches_parquet_scan(spark, sf001):
    from ledgerloom.sources.tables import Sources

    plan = warehouse.extract_changes(Sources(spark, sf001).transactions, dt.datetime(2025, 1, 1))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in plan


def _versioned(spark):
    schema = SOURCE_SCHEMAS["transactions"]
    return VersionedTable(spark, fresh_work_dir(spark, "vt"), schema, ["transaction_id"])


def test_later_batch_wins_ties_and_empty_batch_leaves_nothing(spark):
    t = _versioned(spark)
    ts = dt.datetime(2024, 1, 1)
    assert t.append(_txn(spark, [_row("T1", ts, "SETTLED")])).rows == 1
    assert t.append(_txn(spark, [_row("T1", ts, "PENDING")])).rows == 1
    res = t.append(_txn(spark, []))
    assert res.rows == 0 and res.batch_id is None
    assert t.committed_batches() == [0, 1]
    assert [r.status for r in t.read_current().collect()] == ["PENDING"]


def test_uncommitted_batch_is_invisible(spark):
    t = _versioned(spark)
    g = t._ensure()
    _txn(spark, [_row("T9", dt.datetime(2030, 1, 1))]).write.parquet(f"{t._gen_dir(g)}/_batch_id=0")
    assert t.read_versions().count() == 0
    t.append(_txn(spark, [_row("T1", dt.datetime(2024, 1, 1))]))
    assert t.committed_batches() == [1]
    assert [r.transaction_id for r in t.read_current().collect()] == ["T1"]


def test_compaction_keeps_old_generation_until_published(spark):
    t = _versioned(spark)
    ts = dt.datetime(2024, 1, 1)
    t.append(_txn(spark, [_row("T1", ts), _row("T2", ts)]))
    t.append(_txn(spark, [_row("T1", ts + dt.timedelta(days=1), "REVERSED")]))
    before = sorted((r.transaction_id, r.status) for r in t.read_current().collect())
    g0 = t.generation()
    t.compact()
    assert t.generation() == g0 + 1
    assert t.read_versions().count() == 2
    assert sorted((r.transaction_id, r.status) for r in t.read_current().collect()) == before


def test_date_change_keeps_two_rows_under_date_and_id_key(spark):
    ts = dt.datetime(2024, 1, 1)
    df = _txn(spark, [_row("T1", ts, date=dt.datetime(2023, 1, 1)),
                      _row("T1", ts + dt.timedelta(hours=1), date=dt.datetime(2023, 1, 2))])
    assert warehouse.latest_version_of(df).count() == 2
    assert warehouse.latest_version_of(df, ["transaction_id"]).count() == 1


def test_rerun_adds_no_visible_duplicates(spark, sf001):
    from ledgerloom.sources.tables import Sources

    wh = warehouse.Warehouse(spark, fresh_work_dir(spark, "wh"))
    src = Sources(spark, sf001)
    warehouse.refresh_warehouse(wh, src)
    first = {r.table_name: r.current_rows for r in warehouse.warehouse_status(wh).collect()}
    again = warehouse.refresh_warehouse(wh, src)
    second = {r.table_name: r.current_rows for r in warehouse.warehouse_status(wh, again).collect()}
    assert first == second
    # Only rows within each target's newest second can be fetched again.
    for r in again:
        fetched = wh.table(r.table_name).read_versions().where(F.col("updated_at") > F.lit(r.watermark_before))
        assert r.rows_written <= fetched.count()


def test_visible_rows_equal_the_model_also_on_ties(spark, odd):
    """Made-up ties of equal time: a null against an empty text, and names that join to the same full name."""
    from ledgerloom.plans import model
    from ledgerloom.sources.tables import Sources

    src, ts = Sources(spark, odd), dt.datetime(2024, 1, 1)
    account = src.accounts.where("account_id is not null").first().account_id
    txn = [("TIE", account, card, "R", "PURCHASE", Decimal("1.00"), "IQD", ts, ts, status, None) for card, status in ((None, "SETTLED"), ("", "FAILED"))]
    people = [("TIE", first, last, mail, phone, None, ts, ts) for first, last, mail, phone in (("Ann", "B C", None, "1"), ("Ann B", "C", "", "0"))]
    src = src.override(transactions=src.transactions.unionByName(_txn(spark, txn)),
                       customers=src.customers.unionByName(spark.createDataFrame(people, SOURCE_SCHEMAS["customers"])))
    wh = warehouse.Warehouse(spark, fresh_work_dir(spark, "ties"))
    warehouse.refresh_warehouse(wh, src)
    known = src.transactions.join(src.accounts.select("account_id").distinct(), "account_id", "left_semi")
    for target, want in (("dim_customer", model.dim_customer(src.customers)), ("dim_account", model.dim_account(src.accounts)),
                         ("fact_transactions", model.fact_transactions(src, transactions=known.select(*src.transactions.columns)))):
        got = wh.table(target).read_current()
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect())), target


def test_full_rebuild_replaces_old_contents(spark, sf001):
    root = fresh_work_dir(spark, "wh")
    wh = warehouse.Warehouse(spark, root)
    wh.table("dim_account").append(spark.createDataFrame(
        [("ACC-GONE", "C", "N", "CURRENT", "IQD", Decimal("1.00"), "ACTIVE", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1))],
        SOURCE_SCHEMAS["accounts"]))
    out = {r.table_name: r for r in warehouse.warehouse_full_rebuild(spark, sf001, root).collect()}
    ids = {r.account_id for r in wh.table("dim_account").read_current().collect()}
    assert "ACC-GONE" not in ids
    assert out["dim_account"].current_rows == len(ids)


def test_drift_repair_makes_the_warehouse_agree_with_the_source(spark, sf001):
    from ledgerloom.plans.drift import expected_rows, repair_drift
    from ledgerloom.sources.tables import Sources

    src = Sources(spark, sf001)
    wh = warehouse.Warehouse(spark, fresh_work_dir(spark, "drift"))
    part = F.pmod(F.xxhash64("transaction_id"), F.lit(10))
    warehouse.refresh_warehouse(wh, src.override(transactions=src.transactions.where(part != 0)))
    # Late rows arrive, others vanish, and some go back to an older state with an older change time.
    older = F.when(part == 2, F.col("updated_at") - F.expr("INTERVAL 9 DAYS")).otherwise(F.col("updated_at"))
    changed = src.override(transactions=src.transactions.where(part != 1).withColumn("updated_at", older))

    def check(now):
        for target in warehouse.TARGETS:
            visible = wh.table(target).read_current()
            want = expected_rows(target, now).select(*visible.columns)
            assert visible.exceptAll(want).count() == want.exceptAll(visible).count() == 0
        counts = {r.table_name: r.current_rows for r in warehouse.warehouse_status(wh).collect()}
        assert counts["fact_transactions"] == expected_rows("fact_transactions", now).count()

    problems = {r.problem for r in repair_drift(wh, changed).collect()}
    assert problems == {"missing", "extra", "stale"}
    check(changed)
    batches = wh.table("fact_transactions").committed_batches()
    assert repair_drift(wh, changed).count() == 0 and wh.table("fact_transactions").committed_batches() == batches
    # Removed rows can return, and compaction keeps what readers see.
    repair_drift(wh, src)
    wh.table("fact_transactions").compact()
    check(src)
