"""The copy for analysts: pseudonyms as the hmac module gives them, nothing personal, and equal reports."""

import hmac

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import reports
from ledgerloom.plans.model import build_dim_account, build_dim_customer, build_fact_transactions
from ledgerloom.plans.sharing import PERSONAL_COLUMNS, pseudonym, shareable_warehouse_copy

# Secrets made up for the tests.
SECRETS = [b"0123456789abcdef", bytes(range(200, 232)), b"\xff" * 64, b"a long secret " * 9]


@pytest.mark.parametrize("secret", SECRETS)
def test_pseudonyms_are_hmacs(spark, secret):
    ids = ["a", "A", " a", "é😀", "x" * 500]
    rows = spark.createDataFrame([(i,) for i in [*ids, "", None]], "id string").select("id", pseudonym(F.col("id"), "card", secret).alias("p")).collect()
    assert {r.id: r.p for r in rows} == {**{i: hmac.new(secret, b"card:" + i.encode(), "sha256").hexdigest() for i in ids}, "": "", None: None}


def test_short_secrets_are_refused():
    with pytest.raises(ValueError):
        pseudonym(None, "card", b"short")


def test_copy_keeps_joins_and_reports(spark, odd, tmp_path):
    fact = build_fact_transactions(spark, odd)
    copy = shareable_warehouse_copy(spark, odd, SECRETS[0], str(tmp_path / "copy"))
    customers, accounts = (spark.read.parquet(str(tmp_path / "copy" / t)) for t in ("dim_customer", "dim_account"))
    assert copy.columns == fact.columns and copy.count() == fact.count()
    assert not {*customers.columns, *accounts.columns} & set(PERSONAL_COLUMNS)
    assert copy.join(accounts, "account_id").count() == fact.join(build_dim_account(spark, odd), "account_id").count()
    for made in (reports.monthly_volume_of, reports.merchant_category_spend_of, reports.cashout_fee_revenue_of):
        assert sorted(map(repr, made(copy).collect())) == sorted(map(repr, made(fact).collect()))
    ages = [reports.age_band_activity_of(f, c).collect() for f, c in ((copy, customers), (fact, build_dim_customer(spark, odd)))]
    assert sorted(map(repr, ages[0])) == sorted(map(repr, ages[1]))
    real = {v for r in fact.select("transaction_id", "account_id", "customer_id", "destination_account_id").collect() for v in r if v}
    assert not real & {v for r in copy.collect() for v in r if isinstance(v, str) and v}
