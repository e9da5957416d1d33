"""Busy keys spread over many tasks, with the same rows as a plain join. The transactions are made up for the test."""

import datetime as dt
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from ledgerloom.operators.busy_keys import join_busy
from ledgerloom.operators.current import current_rows
from ledgerloom.plans.model import fact_rows, known_accounts
from ledgerloom.schemas import SOURCE_SCHEMAS

PARTITIONS = 16


@contextmanager
def _conf(spark, **settings):
    names = {k.replace("__", "."): v for k, v in settings.items()}
    old = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.fixture
def no_broadcast(spark):
    with _conf(spark, spark__sql__autoBroadcastJoinThreshold="-1", spark__sql__shuffle__partitions=str(PARTITIONS),
               spark__sql__adaptive__coalescePartitions__enabled="false"):
        yield


def _table(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.fixture(scope="module")
def ledger(spark):
    """Transactions of which one account holds half."""
    at = dt.datetime(2024, 1, 1)
    accounts = [{"account_id": f"A{i}", "customer_id": f"C{i}", "status": "CLOSED", "opened_at": at, "updated_at": at} for i in range(200)]
    transactions = [{"transaction_id": f"T{i}", "account_id": "A0" if i % 2 else f"A{i % 211}", "transaction_type": "PURCHASE", "status": "SETTLED",
                     "transaction_date": at + dt.timedelta(hours=i), "updated_at": at} for i in range(4000)]
    return {t: _table(spark, t, rows).cache() for t, rows in {"accounts": accounts, "transactions": transactions, "cards": [], "customers": []}.items()}


def _spread(rows, key="account_id", value="A0"):
    """Tasks that hold rows of the busy account, and the most rows in one of them."""
    tasks = rows.where(F.col(key) == value).groupBy(F.spark_partition_id()).count().collect()
    return len(tasks), max(r["count"] for r in tasks)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_same_rows_as_a_plain_join(spark, ledger, no_broadcast, how):
    t = ledger["transactions"].select("transaction_id", "account_id")
    owners = ledger["accounts"].select("account_id", "customer_id")
    got = join_busy(t, owners, "account_id", how)
    assert got.columns == ["transaction_id", "account_id", "customer_id"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, t.join(owners, "account_id", how).select(got.columns).collect()), key=str)


def test_fact_spreads_a_busy_account(ledger, no_broadcast):
    txn = current_rows(ledger["transactions"], "transaction_id")
    for accounts in (known_accounts(ledger["accounts"]), current_rows(ledger["accounts"], "account_id")):
        tasks, most = _spread(fact_rows(txn, accounts, {}, needed=(), counted=ledger["transactions"]))
        assert tasks >= PARTITIONS * 3 // 4 and most < 2000 / 4
