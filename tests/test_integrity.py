"""Integrity checks and change audits against the expected-result SQL, on clean and odd data."""

import datetime as dt
from decimal import Decimal

import pytest
from oracle import assert_same, duck
from ledgerloom.plans import integrity, integrity_sql
from ledgerloom.schemas import SOURCE_SCHEMAS

NAMES = [
    "check_types", "check_not_null", "check_primary_key", "check_unique", "check_foreign_key",
    "check_domain", "check_range", "check_time_order", "check_self_transfer",
    "rule_violation_summary", "quarantine_bad_rows", "source_deduplicate",
    "future_dated_change_audit", "status_transition_history", "late_arrival_profile",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_integrity_matches_reference_sql(spark, request, data, name):
    d = request.getfixturevalue(data)
    job = getattr(integrity, name)
    assert_same(job(spark, d), duck(d), getattr(integrity_sql, name.upper() + "_SQL"))


def test_not_null_covers_52_columns(spark, sf001):
    assert integrity.check_not_null(spark, sf001).count() == 52


def test_summary_has_one_row_per_applicable_rule(spark, sf001):
    # 7 + 7 + 7 tables for types, not-null and keys; 4 unique; 6 references; 5 domains;
    # 5 bounds; 4 time orders; 1 self-transfer.
    assert integrity.rule_violation_summary(spark, sf001).count() == 46


def test_quarantine_split_loses_and_adds_no_row(spark, odd):
    from ledgerloom.session import fresh_work_dir

    tables = integrity.source_tables(spark, odd)
    out = fresh_work_dir(spark, "quarantine-test")
    quarantined = integrity.quarantine_split(tables, out)
    for table, df in tables.items():
        passing = integrity.read_passing(spark, out, table)
        bad = quarantined.where(quarantined.table_name == table).count()
        assert passing.count() + bad == df.count()
        assert passing.exceptAll(df).count() == 0


def test_status_transitions_of_a_transaction_split_over_partitions(spark):
    import datetime as dt
    from decimal import Decimal

    from ledgerloom.schemas import SOURCE_SCHEMAS

    # Made-up versions: one transaction with many versions (a hot key) cycling through three
    # statuses, plus a few ordinary transactions.
    base = dt.datetime(2024, 1, 1)
    statuses = ["PENDING", "SETTLED", "REVERSED"]
    rows = [("HOT", "A1", None, "R", "PURCHASE", Decimal("1.00"), "IQD", base, base + dt.timedelta(seconds=i),
             statuses[i % 3], None) for i in range(2000)]
    rows += [(f"T{i}", "A1", None, "R", "PURCHASE", Decimal("1.00"), "IQD", base, base, "SETTLED", None) for i in range(50)]
    rows += [("T0", "A1", None, "R", "PURCHASE", Decimal("1.00"), "IQD", base, base + dt.timedelta(days=1), "REVERSED", None)]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["transactions"])
    got = {(r.from_status, r.to_status): (r.steps, r.transactions) for r in integrity.status_transitions(df).collect()}
    want = {}
    seq = [statuses[i % 3] for i in range(2000)]
    for a, b in zip(seq, seq[1:]):
        want[(a, b)] = want.get((a, b), 0) + 1
    want = {k: (v, 1) for k, v in want.items()}
    want[("SETTLED", "REVERSED")] = (want[("SETTLED", "REVERSED")][0] + 1, 2)
    assert got == want
