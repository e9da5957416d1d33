"""Reports and the warehouse model against the expected-result SQL, on clean and odd data."""

import pytest
from oracle import assert_same, duck

from ledgerloom.plans import model, model_sql, reports, reports_sql

CASES = [
    ("build_fact_transactions", model.build_fact_transactions, model_sql.FACT_TRANSACTIONS_SQL),
    ("build_dim_customer", model.build_dim_customer, model_sql.DIM_CUSTOMER_SQL),
    ("build_dim_account", model.build_dim_account, model_sql.DIM_ACCOUNT_SQL),
] + [
    (name, getattr(reports, name), getattr(reports_sql, name.upper() + "_SQL"))
    for name in [
        "monthly_volume", "merchant_category_spend", "cashout_fee_revenue",
        "top_transfer_recipients", "age_band_activity", "daily_volume", "merchant_spend",
        "transfer_corridors", "account_net_transfer_flow", "cashout_fee_anomaly_rows",
        "account_activity_summary", "customer_activity_summary", "dormant_active_accounts",
        "age_band_distribution", "currency_mix", "monthly_active_customers",
        "reversal_rate_by_month",
    ]
]
ORDERED = {"monthly_volume", "merchant_category_spend", "cashout_fee_revenue",
           "top_transfer_recipients", "age_band_activity"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, data, name, job, sql):
    d = request.getfixturevalue(data)
    assert_same(job(spark, d), duck(d), sql, ordered=name in ORDERED)
