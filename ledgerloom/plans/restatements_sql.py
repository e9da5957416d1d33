"""Expected-result SQL (DuckDB dialect) for restated reports."""

from ledgerloom.plans import reports_sql as R
from ledgerloom.plans.warehouse_sql import APPLY_CORRECTIONS_SQL

# The reports' own statements, over tables of the same names.
_LINES = f"""
SELECT 'monthly_volume' AS report, strftime(month, '%Y-%m-%d') || '|' || transaction_type AS item, txn_count AS n, total_amount AS amount FROM ({R.MONTHLY_VOLUME_SQL})
UNION ALL SELECT 'merchant_category_spend', merchant_category, purchases, total_spend FROM ({R.MERCHANT_CATEGORY_SPEND_SQL})
UNION ALL SELECT 'cashout_fee_revenue', cashout_channel, cashouts, fee_revenue FROM ({R.CASHOUT_FEE_REVENUE_SQL})
UNION ALL SELECT 'top_transfer_recipients', destination_account_id, transfers_received, total_received FROM ({R.TOP_TRANSFER_RECIPIENTS_SQL})
UNION ALL SELECT 'age_band_activity', age_band, transactions, total_amount FROM ({R.AGE_BAND_ACTIVITY_SQL})
"""
_KNOWN = "<= TIMESTAMP '2025-01-01 00:00:00'"

REPORT_RESTATEMENTS_SQL = f"""
WITH {", ".join(f"known_{t} AS MATERIALIZED (SELECT * FROM {t} WHERE updated_at {_KNOWN})" for t in ("customers", "accounts", "transactions"))},
known_corrections AS MATERIALIZED (SELECT * FROM status_corrections WHERE received_at {_KNOWN}),
corrected_then AS MATERIALIZED (WITH transactions AS (SELECT * FROM known_transactions), status_corrections AS (SELECT * FROM known_corrections)
       SELECT * EXCLUDE (correction_id) FROM ({APPLY_CORRECTIONS_SQL})),
corrected_now AS MATERIALIZED (SELECT * EXCLUDE (correction_id) FROM ({APPLY_CORRECTIONS_SQL})),
lines_then AS MATERIALIZED (WITH customers AS (SELECT * FROM known_customers), accounts AS (SELECT * FROM known_accounts),
       transactions AS (SELECT * FROM corrected_then) SELECT * FROM ({_LINES})),
lines_now AS MATERIALIZED (WITH transactions AS (SELECT * FROM corrected_now) SELECT * FROM ({_LINES}))
SELECT coalesce(a.report, b.report), coalesce(a.item, b.item), a.n, a.amount, b.n, b.amount
FROM lines_then a FULL JOIN lines_now b ON a.report = b.report AND a.item IS NOT DISTINCT FROM b.item
"""
