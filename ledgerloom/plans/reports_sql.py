"""Expected-result SQL (DuckDB dialect) for the reports, written from the report definitions."""

from __future__ import annotations

from ledgerloom.plans.model_sql import WITH_MODEL

_M = "CAST(date_trunc('month', transaction_date) AS DATE)"

MONTHLY_VOLUME_SQL = WITH_MODEL + f"""
SELECT {_M} AS month, transaction_type, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM fact WHERE status = 'SETTLED' GROUP BY ALL ORDER BY month, transaction_type
"""

# Exact half-up average in cents with 128-bit integers.
MERCHANT_CATEGORY_SPEND_SQL = WITH_MODEL + """
SELECT merchant_category, n AS purchases, s AS total_spend,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS avg_ticket
FROM (SELECT merchant_category, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS s,
             CAST(sum(amount) * 100 AS HUGEINT) AS c
      FROM fact WHERE transaction_type = 'PURCHASE' AND status = 'SETTLED' GROUP BY ALL)
ORDER BY total_spend DESC, merchant_category
"""

CASHOUT_FEE_REVENUE_SQL = WITH_MODEL + """
SELECT cashout_channel, count(*) AS cashouts, CAST(sum(fee_amount) AS DECIMAL(28,2)) AS fee_revenue,
       count(*) FILTER (WHERE fee_amount > amount) AS anomalies_fee_gt_amount
FROM fact WHERE transaction_type = 'CASHOUT' GROUP BY ALL
ORDER BY fee_revenue DESC, cashout_channel
"""

TOP_TRANSFER_RECIPIENTS_SQL = WITH_MODEL + """
SELECT destination_account_id, count(*) AS transfers_received,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_received
FROM fact WHERE transaction_type = 'TRANSFER' AND status = 'SETTLED' GROUP BY ALL
ORDER BY total_received DESC, destination_account_id LIMIT 10
"""

AGE_BAND_ACTIVITY_SQL = WITH_MODEL + """
SELECT d.age_band, count(DISTINCT f.customer_id) AS active_customers, count(*) AS transactions,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_amount
FROM fact f JOIN dim_customer d ON f.customer_id = d.customer_id
GROUP BY ALL ORDER BY age_band
"""

DAILY_VOLUME_SQL = WITH_MODEL + """
SELECT CAST(transaction_date AS DATE) AS day, transaction_type, status, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM fact GROUP BY ALL
"""

MERCHANT_SPEND_SQL = WITH_MODEL + """
SELECT merchant_name, count(*) AS purchases, CAST(sum(amount) AS DECIMAL(28,2)) AS total_spend,
       count(DISTINCT CASE WHEN card_id <> '' THEN card_id END) AS cards,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM fact WHERE transaction_type = 'PURCHASE' AND status = 'SETTLED' GROUP BY ALL
"""

TRANSFER_CORRIDORS_SQL = WITH_MODEL + """
SELECT account_id, destination_account_id, count(*) AS transfers,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, max(transaction_date) AS last_at
FROM fact WHERE transaction_type = 'TRANSFER' AND status = 'SETTLED' GROUP BY ALL
"""

ACCOUNT_NET_TRANSFER_FLOW_SQL = WITH_MODEL + """
, t AS (SELECT * FROM fact WHERE transaction_type = 'TRANSFER' AND status = 'SETTLED'),
s AS (SELECT account_id AS a, count(*) AS n, sum(amount) AS v FROM t WHERE account_id <> '' GROUP BY 1),
r AS (SELECT destination_account_id AS a, count(*) AS n, sum(amount) AS v FROM t
      WHERE destination_account_id <> '' GROUP BY 1)
SELECT coalesce(s.a, r.a) AS account_id, coalesce(s.n, 0) AS sent_count,
       CAST(coalesce(s.v, 0) AS DECIMAL(28,2)) AS sent_amount, coalesce(r.n, 0) AS received_count,
       CAST(coalesce(r.v, 0) AS DECIMAL(28,2)) AS received_amount,
       CAST(coalesce(r.v, 0) - coalesce(s.v, 0) AS DECIMAL(29,2)) AS net_amount
FROM s FULL OUTER JOIN r ON s.a = r.a
"""

CASHOUT_FEE_ANOMALY_ROWS_SQL = WITH_MODEL + """
SELECT transaction_id, account_id, cashout_channel, amount, fee_amount, status, transaction_date
FROM fact WHERE transaction_type = 'CASHOUT' AND fee_amount > amount
"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = WITH_MODEL + """
SELECT account_id, count(*) AS transactions,
       count(*) FILTER (WHERE transaction_type = 'PURCHASE') AS purchases,
       count(*) FILTER (WHERE transaction_type = 'CASHOUT') AS cashouts,
       count(*) FILTER (WHERE transaction_type = 'TRANSFER') AS transfers_sent,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'SETTLED'), 0) AS DECIMAL(28,2)) AS settled_amount,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM fact GROUP BY ALL
"""

CUSTOMER_ACTIVITY_SUMMARY_SQL = WITH_MODEL + """
SELECT d.customer_id, d.full_name, d.age_band, count(DISTINCT f.account_id) AS accounts_used,
       count(*) AS transactions, CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_amount,
       max(f.transaction_date) AS last_at
FROM fact f JOIN dim_customer d ON f.customer_id = d.customer_id GROUP BY ALL
"""

DORMANT_ACTIVE_ACCOUNTS_SQL = WITH_MODEL + """
SELECT a.account_id, a.customer_id,
       (SELECT max(transaction_date) FROM fact f WHERE f.account_id = a.account_id
          AND f.transaction_date < TIMESTAMP '2026-01-01 00:00:00') AS last_at
FROM dim_account a
WHERE a.status = 'ACTIVE' AND NOT EXISTS (
  SELECT 1 FROM fact f WHERE f.account_id = a.account_id
    AND f.transaction_date >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 180 DAY
    AND f.transaction_date < TIMESTAMP '2026-01-01 00:00:00')
"""

AGE_BAND_DISTRIBUTION_SQL = WITH_MODEL + """
SELECT age_band, count(*) AS customers FROM dim_customer GROUP BY ALL
"""

CURRENCY_MIX_SQL = WITH_MODEL + """
SELECT currency_code, transaction_type, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM fact GROUP BY ALL
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = WITH_MODEL + f"""
SELECT {_M} AS month, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT account_id) AS active_accounts
FROM fact WHERE status = 'SETTLED' GROUP BY ALL
"""

REVERSAL_RATE_BY_MONTH_SQL = WITH_MODEL + f"""
SELECT {_M} AS month, transaction_type, count(*) AS transactions,
       count(*) FILTER (WHERE status = 'REVERSED') AS reversed,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       (count(*) FILTER (WHERE status = 'REVERSED'))::DOUBLE / count(*) AS reversed_share
FROM fact GROUP BY ALL
"""
