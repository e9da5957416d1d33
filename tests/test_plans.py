"""Physical plans: no Python in the report paths, unused detail tables never scanned, month
partitions pruned."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import drift, model, reports, warehouse
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_volume", "merchant_category_spend", "cashout_fee_revenue",
                                  "top_transfer_recipients", "age_band_activity"])
def test_reports_run_without_python(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_unused_detail_tables_are_not_scanned(spark, sf001):
    plan = _plan(reports.monthly_volume(spark, sf001))
    assert "transactions.parquet" in plan and "accounts.parquet" in plan
    for table in ("purchase", "cashout", "transfers", "customers", "cards"):
        assert f"{table}.parquet" not in plan


def test_detail_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.merchant_category_spend(spark, sf001))
    assert "ReadSchema: struct<purchase_id:string,merchant_name:string,merchant_category:string,merchant_country:string>" in plan
    assert "auth_code" not in plan and "terminal_id" not in plan


def test_month_partition_is_pruned(spark, sf001):
    path = f"{fresh_work_dir(spark, 'plan-test')}/fact"
    warehouse.write_month_partitioned(model.fact_transactions(Sources(spark, sf001)), path)
    one = spark.read.parquet(path).where(F.col("txn_month") == 202403)
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(txn_month" in plan and "(txn_month" in plan
    expected = model.fact_transactions(Sources(spark, sf001)).where(
        (F.year("transaction_date") == 2024) & (F.month("transaction_date") == 3)).count()
    assert one.count() == expected
    months = [r.txn_month for r in warehouse.month_partitions(spark, path).collect()]
    assert len(months) == len(set(months))


def test_fact_rows_to_compare_stay_with_their_ids(spark, sf001):
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        rows = drift.expected_rows("fact_transactions", Sources(spark, sf001))
        dealt_by = rows._jdf.queryExecution().executedPlan().outputPartitioning().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "transaction_id" in dealt_by and "reference_number" not in dealt_by
