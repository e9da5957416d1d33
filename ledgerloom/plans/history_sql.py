"""Expected-result SQL (DuckDB dialect) for the jobs that read accounts and transactions along time."""

from ledgerloom.plans.model_sql import WITH_MODEL

_VERSIONS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, updated_at ORDER BY customer_id DESC NULLS LAST, account_number DESC NULLS LAST,
    account_type DESC NULLS LAST, currency_code DESC NULLS LAST, balance DESC NULLS LAST, status DESC NULLS LAST, opened_at DESC NULLS LAST) AS rn
  FROM accounts WHERE account_id IS NOT NULL) WHERE rn = 1
"""

DIM_ACCOUNT_HISTORY_SQL = f"""
SELECT account_id, customer_id, account_number, account_type, currency_code, balance, status, opened_at,
       updated_at AS valid_from, lead(updated_at) OVER v AS valid_to, lead(updated_at) OVER v IS NULL AS is_current
FROM ({_VERSIONS}) WINDOW v AS (PARTITION BY account_id ORDER BY updated_at)
"""

ACCOUNT_STATEMENTS_SQL = WITH_MODEL + """,
settled AS (SELECT * FROM fact WHERE status = 'SETTLED'),
lines AS (
  SELECT account_id, currency_code, transaction_id, transaction_date, 'OUT' AS direction, 0 AS place, -amount AS signed_amount, fee_amount
  FROM settled WHERE transaction_type IN ('PURCHASE', 'CASHOUT', 'TRANSFER')
  UNION ALL
  SELECT account_id, currency_code, transaction_id, transaction_date, 'IN', 1, amount, 0 FROM settled WHERE transaction_type IN ('TOPUP', 'DEPOSIT')
  UNION ALL
  SELECT destination_account_id, currency_code, transaction_id, transaction_date, 'IN', 1, amount, 0
  FROM settled WHERE transaction_type = 'TRANSFER' AND destination_account_id <> '')
SELECT account_id, currency_code, row_number() OVER w, transaction_id, transaction_date, direction, signed_amount, fee_amount, sum(signed_amount) OVER w
FROM lines WINDOW w AS (PARTITION BY account_id, currency_code ORDER BY transaction_date, transaction_id, place ROWS UNBOUNDED PRECEDING)
"""

CONTROL_BREACHES_SQL = WITH_MODEL + f""",
history AS ({DIM_ACCOUNT_HISTORY_SQL}),
judged AS (
  SELECT f.transaction_id, f.account_id, f.card_id, f.transaction_date, {{
    'account_not_active': EXISTS (SELECT 1 FROM history h WHERE h.account_id = f.account_id AND h.status <> 'ACTIVE'
      AND f.transaction_date >= h.valid_from AND (h.valid_to IS NULL OR f.transaction_date < h.valid_to)),
    'account_not_open': f.transaction_date < a.opened_at,
    'card_not_issued': f.transaction_date < c.issued_at,
    'card_expired': (c.expiry_year, c.expiry_month) < (year(f.transaction_date), month(f.transaction_date)),
    'card_blocked': c.status = 'BLOCKED' AND f.transaction_date >= c.updated_at,
    'card_of_other_account': c.account_id <> f.account_id}} AS rules
  FROM fact f JOIN dim_account a ON a.account_id = f.account_id LEFT JOIN (SELECT DISTINCT * FROM cards) c ON c.card_id = f.card_id
  WHERE f.status = 'SETTLED')
""" + " UNION ALL ".join(
    f"SELECT transaction_id, '{rule}', account_id, card_id, transaction_date FROM judged WHERE rules.{rule}"
    for rule in ("account_not_active", "account_not_open", "card_not_issued", "card_expired", "card_blocked", "card_of_other_account"))

TRANSACTION_HISTORY_FEATURES_SQL = WITH_MODEL + """,
pairs AS (
  SELECT f.transaction_id, e.amount, e.transaction_date AS earlier, e.transaction_date >= f.transaction_date - INTERVAL 24 HOUR AS day,
         e.transaction_date >= f.transaction_date - INTERVAL 720 HOUR AS month,
         e.merchant_name = f.merchant_name AND e.destination_account_id = f.destination_account_id AS same
  FROM fact f JOIN fact e ON e.account_id = f.account_id AND e.transaction_date < f.transaction_date)
SELECT f.transaction_id, any_value(f.account_id), any_value(f.transaction_date),
       count(*) FILTER (day), coalesce(sum(p.amount) FILTER (day), 0), count(*) FILTER (month), coalesce(sum(p.amount) FILTER (month), 0),
       (epoch_us(any_value(f.transaction_date)) - epoch_us(max(earlier))) // 1000000,
       CASE WHEN any_value(f.merchant_name) <> '' OR any_value(f.destination_account_id) <> '' THEN count(*) FILTER (same) END
FROM fact f LEFT JOIN pairs p ON p.transaction_id = f.transaction_id GROUP BY f.transaction_id
"""
