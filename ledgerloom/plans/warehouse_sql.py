"""Expected-result SQL (DuckDB dialect) for the watermark, extract, correction and warehouse jobs."""

from __future__ import annotations

from ledgerloom.plans.model_sql import CURRENT_ACCOUNTS_SQL, CURRENT_TRANSACTIONS_SQL, FACT_TRANSACTIONS_SQL

EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"


def wm(expr: str) -> str:
    """Load bookmark of a max(updated_at) expression: whole seconds, epoch when absent or pre-1971."""
    return (f"CASE WHEN date_trunc('second', {expr}) >= TIMESTAMP '1971-01-01 00:00:00' "
            f"THEN CAST(date_trunc('second', {expr}) AS TIMESTAMP) ELSE {EPOCH} END")


def fact_of(txn: str) -> str:
    """Fact rows for the transaction rows of a subquery (all of them, versions kept)."""
    return f"""
SELECT t.transaction_id, t.transaction_date, t.account_id, a.customer_id,
       coalesce(t.card_id, '') AS card_id, t.reference_number, t.transaction_type, t.status,
       t.amount, t.currency_code, coalesce(t.description, '') AS description,
       coalesce(p.merchant_name, '') AS merchant_name, coalesce(p.merchant_category, '') AS merchant_category,
       coalesce(p.merchant_country, '') AS merchant_country, coalesce(c.cashout_channel, '') AS cashout_channel,
       coalesce(c.fee_amount, CAST(0 AS DECIMAL(18,2))) AS fee_amount, coalesce(c.location, '') AS cashout_location,
       coalesce(x.transfer_method, '') AS transfer_method,
       coalesce(x.destination_account_id, '') AS destination_account_id, x.settled_at, t.updated_at
FROM ({txn}) t
JOIN ({CURRENT_ACCOUNTS_SQL}) a ON t.account_id = a.account_id
LEFT JOIN (SELECT DISTINCT purchase_id, merchant_name, merchant_category, merchant_country FROM purchase) p
       ON t.reference_number = p.purchase_id
LEFT JOIN (SELECT DISTINCT cashout_id, cashout_channel, fee_amount, location FROM cashout) c
       ON t.reference_number = c.cashout_id
LEFT JOIN (SELECT DISTINCT transfer_id, transfer_method, destination_account_id, settled_at FROM transfers) x
       ON t.reference_number = x.transfer_id
"""


HIGH_WATERMARK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {wm('max(updated_at)')} AS watermark FROM {t}"
    for t in ("customers", "accounts", "cards", "transactions")
)

INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM transactions WHERE updated_at > TIMESTAMP '2025-12-01 00:00:00'
"""

LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_date, transaction_id
  ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, card_id DESC NULLS LAST,
  reference_number DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
  currency_code DESC NULLS LAST, status DESC NULLS LAST, description DESC NULLS LAST) AS rn
FROM transactions WHERE transaction_id IS NOT NULL) WHERE rn = 1
"""

APPLY_CORRECTIONS_SQL = f"""
WITH cur AS ({CURRENT_TRANSACTIONS_SQL}),
app AS (SELECT c.* FROM (SELECT DISTINCT * FROM status_corrections) c
        JOIN cur ON c.transaction_id = cur.transaction_id WHERE c.corrected_at > cur.updated_at),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
        ORDER BY corrected_at DESC, received_at DESC, correction_id DESC) AS rn FROM app) WHERE rn = 1)
SELECT cur.transaction_id, cur.account_id, cur.card_id, cur.reference_number, cur.transaction_type,
       cur.amount, cur.currency_code, cur.transaction_date,
       CASE WHEN w.transaction_id IS NOT NULL THEN w.corrected_at ELSE cur.updated_at END AS updated_at,
       CASE WHEN w.transaction_id IS NOT NULL THEN w.new_status ELSE cur.status END AS status,
       cur.description, w.correction_id
FROM cur LEFT JOIN w ON cur.transaction_id = w.transaction_id
"""

BATCH_QUALITY_METRICS_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE transaction_type = 'CASHOUT' AND fee_amount > amount) AS fee_gt_amount
FROM ({FACT_TRANSACTIONS_SQL})
"""

MONTH_PARTITIONED_FACT_SQL = f"""
SELECT CAST(year(transaction_date) * 100 + month(transaction_date) AS INTEGER) AS txn_month,
       count(*) AS rows, min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY 1
"""

# Rows each target loads from an empty warehouse (every W is the epoch).
_FIRST = {
    "dim_customer": f"SELECT customer_id AS k, updated_at FROM customers WHERE customer_id IS NOT NULL AND updated_at > {EPOCH}",
    "dim_account": f"SELECT account_id AS k, updated_at FROM accounts WHERE account_id IS NOT NULL AND updated_at > {EPOCH}",
    "fact_transactions": f"SELECT transaction_id AS k, updated_at FROM ({fact_of('SELECT * FROM transactions')}) "
                         f"WHERE transaction_id IS NOT NULL AND updated_at > {EPOCH}",
}

INITIAL_WAREHOUSE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(DISTINCT k) AS current_rows, "
    f"{wm('max(updated_at)')} AS watermark FROM ({q})"
    for t, q in _FIRST.items()
)

WAREHOUSE_FULL_REBUILD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT k) AS current_rows, {wm('max(updated_at)')} AS watermark FROM ({q})"
    for t, q in _FIRST.items()
)

_CORRECTED = f"SELECT * EXCLUDE (correction_id) FROM ({APPLY_CORRECTIONS_SQL})"
_SECOND = {
    "dim_customer": "SELECT customer_id AS k, updated_at FROM customers WHERE customer_id IS NOT NULL",
    "dim_account": "SELECT account_id AS k, updated_at FROM accounts WHERE account_id IS NOT NULL",
    "fact_transactions": f"SELECT transaction_id AS k, updated_at FROM ({fact_of(_CORRECTED)}) WHERE transaction_id IS NOT NULL",
}

CORRECTION_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name,
       (SELECT count(*) FROM ({_SECOND[t]}) s WHERE s.updated_at > (SELECT {wm('max(updated_at)')} FROM ({_FIRST[t]}))) AS rows_written,
       (SELECT count(DISTINCT k) FROM (SELECT k FROM ({_FIRST[t]}) UNION ALL
          SELECT k FROM ({_SECOND[t]}) s WHERE s.updated_at > (SELECT {wm('max(updated_at)')} FROM ({_FIRST[t]})))) AS current_rows,
       (SELECT {wm('max(updated_at)')} FROM (SELECT updated_at FROM ({_FIRST[t]}) UNION ALL
          SELECT updated_at FROM ({_SECOND[t]}) s WHERE s.updated_at > (SELECT {wm('max(updated_at)')} FROM ({_FIRST[t]})))) AS watermark"""
    for t in _FIRST
)
