"""Expected-result SQL (DuckDB dialect) for customers of any period, counted anew for each."""

from ledgerloom.plans.reports_sql import WITH_MODEL

ACTIVE_CUSTOMERS_ANY_PERIOD_SQL = WITH_MODEL + """
, activity AS MATERIALIZED (SELECT CAST(date_trunc('month', f.transaction_date) AS DATE) AS month, f.customer_id, d.age_band, count(*) AS n
       FROM fact f JOIN dim_customer d ON f.customer_id = d.customer_id GROUP BY ALL),
months AS (SELECT DISTINCT month FROM activity)
SELECT a.month AS first_month, b.month AS last_month, x.age_band, count(DISTINCT x.customer_id) AS active_customers, CAST(sum(x.n) AS BIGINT) AS transactions
FROM months a JOIN months b ON a.month <= b.month JOIN activity x ON x.month BETWEEN a.month AND b.month
GROUP BY ALL
"""
