"""Approximate queries against exact answers: every estimate within 5 % relative."""

import math

import pytest
from oracle import duck

from ledgerloom.plans import approx, reports_sql
from ledgerloom.plans.model_sql import WITH_MODEL


def _close(a, b, rel=0.05):
    return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=0.0) or (float(a) == float(b))


@pytest.mark.parametrize("data", ["sf001", "sf01", "odd"])
def test_approx_age_band_activity(spark, request, data):
    d = request.getfixturevalue(data)
    exact = {r[0]: r for r in duck(d).execute(reports_sql.AGE_BAND_ACTIVITY_SQL).fetchall()}
    got = approx.approx_age_band_activity(spark, d).collect()
    assert {r.age_band for r in got} == set(exact)
    for r in got:
        e = exact[r.age_band]
        assert _close(r.est_active_customers, e[1]) and r.transactions == e[2] and r.total_amount == e[3]


@pytest.mark.parametrize("data", ["sf001", "sf01", "odd"])
def test_approx_monthly_active_accounts(spark, request, data):
    d = request.getfixturevalue(data)
    exact = {r[0]: r for r in duck(d).execute(reports_sql.MONTHLY_ACTIVE_CUSTOMERS_SQL).fetchall()}
    got = approx.approx_monthly_active_accounts(spark, d).collect()
    assert {r.month for r in got} == set(exact)
    for r in got:
        assert _close(r.est_active_customers, exact[r.month][1])
        assert _close(r.est_active_accounts, exact[r.month][2])


EXACT_PERCENTILES = WITH_MODEL + """
, s AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, transaction_type, amount,
               row_number() OVER (PARTITION BY date_trunc('month', transaction_date), transaction_type ORDER BY amount) AS rn,
               count(*) OVER (PARTITION BY date_trunc('month', transaction_date), transaction_type) AS n
        FROM fact WHERE status = 'SETTLED')
SELECT month, transaction_type, max(n),
       min(amount) FILTER (WHERE rn >= ceil(0.5 * n)),
       min(amount) FILTER (WHERE rn >= ceil(0.9 * n)),
       min(amount) FILTER (WHERE rn >= ceil(0.99 * n))
FROM s GROUP BY ALL
"""


@pytest.mark.parametrize("data", ["sf001", "sf01", "odd"])
def test_approx_amount_percentiles(spark, request, data):
    d = request.getfixturevalue(data)
    exact = {(r[0], r[1]): r for r in duck(d).execute(EXACT_PERCENTILES).fetchall()}
    got = approx.approx_amount_percentiles(spark, d).collect()
    assert {(r.month, r.transaction_type) for r in got} == set(exact)
    for r in got:
        e = exact[(r.month, r.transaction_type)]
        assert r.rows == e[2]
        assert _close(r.p50, e[3]) and _close(r.p90, e[4]) and _close(r.p99, e[5])


EXACT_MERCHANTS = WITH_MODEL + """
SELECT merchant_name, count(*) AS n, sum(count(*)) OVER () AS total
FROM fact WHERE transaction_type = 'PURCHASE' AND status = 'SETTLED' GROUP BY 1
"""


@pytest.mark.parametrize("data", ["sf001", "sf01", "odd"])
def test_approx_top_merchants(spark, request, data):
    d = request.getfixturevalue(data)
    exact = {r[0]: (r[1], r[2]) for r in duck(d).execute(EXACT_MERCHANTS).fetchall()}
    got = {r.merchant_name: r.est_purchases for r in approx.approx_top_merchants(spark, d).collect()}
    for m, (n, total) in exact.items():
        if n >= 0.01 * total:
            assert m in got
        if n < 0.005 * total:
            assert m not in got
    for m, est in got.items():
        assert _close(est, exact[m][0])
