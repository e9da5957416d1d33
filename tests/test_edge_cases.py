"""Hand-made edge cases. Every row here is made up for the test."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions.columns import age_band, full_name, half_up_ratio
from ledgerloom.plans import model, reports, validation
from ledgerloom.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from ledgerloom.sources.tables import Sources
from ledgerloom.operators.current import current_rows

TS = dt.datetime(2024, 3, 5, 10, 0, 0)


def _src(spark, **rows):
    frames = {t: spark.createDataFrame(rows.get(t, []), SOURCE_SCHEMAS[t]) for t in SOURCE_SCHEMAS}
    return Sources(spark, "/unused").override(**frames)


def _txn(tid, acct="A1", card=None, ref=None, ttype="PURCHASE", amount="10.00", status="SETTLED", ts=TS, upd=None):
    return (tid, acct, card, ref or f"R{tid}", ttype, Decimal(amount), "IQD", ts, upd or ts, status, None)


def _acct(aid="A1", cust="C1"):
    return (aid, cust, f"N{aid}", "CURRENT", "IQD", Decimal("1.00"), "ACTIVE", TS, TS)


def test_names_padded_with_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("\tAnn ", " Lee "), ("Ann", None)], "f string, l string")
    got = [r[0] for r in df.select(full_name(F.col("f"), F.col("l"))).collect()]
    assert got == ["Ann Lee", None]


def test_age_band_boundaries(spark):
    births = [dt.date(2001, 7, 1), dt.date(2001, 7, 2), dt.date(2015, 1, 1), dt.date(1961, 7, 1)]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    got = [r[0] for r in df.select(age_band(F.col("b"), dt.date(2026, 7, 1))).collect()]
    assert got == ["25-34", "18-24", "18-24", "65+"]
    leap = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    assert leap.select(age_band(F.col("b"), dt.date(2025, 2, 28))).first()[0] == "18-24"
    assert leap.select(age_band(F.col("b"), dt.date(2025, 3, 1))).first()[0] == "25-34"


def test_topup_without_detail_is_kept_with_empty_details(spark):
    src = _src(spark, transactions=[_txn("T1", ttype="TOPUP")], accounts=[_acct()])
    rows = model.fact_transactions(src).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.merchant_name == "" and r.cashout_channel == "" and r.transfer_method == ""
    assert r.fee_amount == Decimal("0.00") and r.settled_at is None and r.card_id == ""
    got = [(f.name, f.dataType) for f in model.fact_transactions(src).schema.fields]
    assert got == [(f.name, f.dataType) for f in WAREHOUSE_SCHEMAS["fact_transactions"].fields]


def test_newer_reversed_version_leaves_the_monthly_volume(spark):
    src = _src(spark, accounts=[_acct()], transactions=[
        _txn("T1", status="SETTLED"), _txn("T1", status="REVERSED", upd=TS + dt.timedelta(hours=1)),
        _txn("T2", status="SETTLED", amount="5.00")])
    rows = reports.monthly_volume_of(model.fact_transactions(src, needed=())).collect()
    assert [(r.txn_count, r.total_amount) for r in rows] == [(1, Decimal("5.00"))]


def test_average_ticket_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.25"), 2), (Decimal("-0.25"), 2), (Decimal("0.24"), 2), (Decimal("1.00"), 3)],
                               "s decimal(28,2), n bigint")
    got = [r[0] for r in df.select(half_up_ratio(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.12"), Decimal("0.33")]


def test_fee_anomaly_definitions_differ(spark):
    # fee 10, transaction amount 20, cash withdrawn 5
    src = _src(spark, accounts=[_acct()], transactions=[_txn("T1", ttype="CASHOUT", amount="20.00")],
               cashout=[("RT1", "A1", "ATM", Decimal("10.00"), "IQD", Decimal("5.00"), "IQD", TS, None)])
    rev = reports.cashout_fee_revenue_of(model.fact_transactions(src, needed=("cashout",))).collect()
    assert rev[0].anomalies_fee_gt_amount == 0
    assert validation.fee_exceeds_amount_of(src.cashout).first()[0] == 1


def test_top_recipients_break_ties_by_lower_id(spark):
    txns = [_txn(f"T{i:02d}", ttype="TRANSFER", ref=f"R{i:02d}") for i in range(11)]
    transfers = [(f"R{i:02d}", "A1", f"D{i:02d}", "ACH", TS, None) for i in range(11)]
    src = _src(spark, accounts=[_acct()], transactions=txns, transfers=transfers)
    rows = reports.top_transfer_recipients_of(model.fact_transactions(src, needed=("transfers",))).collect()
    assert [r.destination_account_id for r in rows] == [f"D{i:02d}" for i in range(10)]


def test_purchase_card_mismatch_is_null_safe(spark):
    src = _src(spark, transactions=[_txn("T1", card=None), _txn("T2", card="K2")],
               purchase=[("RT1", "K1", "Shop", "FUEL", None, None, None), ("RT2", "K2", "Shop", "FUEL", None, None, None)])
    rows = {r.check_name: r.mismatches for r in validation.subtype_consistency_of(src).collect()}
    assert rows["purchase.card_id <> txn.card_id"] == 1


def test_expiry_cut_off_month_is_not_expired(spark):
    cards = spark.createDataFrame([
        ("K1", "A1", "1", "DEBIT", 6, 2026, "h", "ACTIVE", TS, TS),
        ("K2", "A1", "2", "DEBIT", 7, 2026, "h", "ACTIVE", TS, TS)], SOURCE_SCHEMAS["cards"])
    assert validation.expired_cards_of(cards).first()[0] == 1


def test_hot_key_keeps_only_the_newest_version(spark):
    # One transaction id holding most rows of the table, as a hot key would.
    rows = [_txn("HOT", upd=TS + dt.timedelta(seconds=i), status=f"S{i % 7}") for i in range(3000)]
    rows += [_txn(f"T{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["transactions"]).repartition(8)
    cur = current_rows(df, "transaction_id")
    hot = cur.where(F.col("transaction_id") == "HOT").collect()
    assert len(hot) == 1 and hot[0].updated_at == TS + dt.timedelta(seconds=2999)
    assert cur.count() == 1001
