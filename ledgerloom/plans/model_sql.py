"""Expected-result SQL (DuckDB dialect) for the warehouse model, written from the model's rules.

The source tables are views under their own names. Tests run these statements in DuckDB and
compare them with the Spark jobs. ``WITH`` fragments are shared by the report statements.
"""

from __future__ import annotations


def _latest(table: str, key: str, rest: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["updated_at", *rest.split()])
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {order}) AS rn FROM {table} "
        f"WHERE {key} IS NOT NULL) WHERE rn = 1"
    )


CURRENT_TRANSACTIONS_SQL = _latest(
    "transactions", "transaction_id",
    "account_id card_id reference_number transaction_type amount currency_code transaction_date status description",
)
CURRENT_ACCOUNTS_SQL = _latest(
    "accounts", "account_id",
    "customer_id account_number account_type currency_code balance status opened_at",
)
CURRENT_CUSTOMERS_SQL = _latest(
    "customers", "customer_id",
    "first_name last_name email phone_number date_of_birth created_at",
)

# Python str.strip() equivalent: Unicode white space and U+001C..U+001F at both ends.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}\x{001C}-\x{001F}]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


_AGE = (
    "(year(DATE '2026-07-01') - year(date_of_birth) - CASE WHEN 7 * 100 + 1 < "
    "month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END)"
)

DIM_CUSTOMER_SQL = f"""
SELECT customer_id,
       {_strip('first_name')} || ' ' || {_strip('last_name')} AS full_name,
       coalesce(email, '') AS email, phone_number, date_of_birth,
       CASE WHEN date_of_birth IS NULL THEN NULL
            WHEN {_AGE} >= 65 THEN '65+' WHEN {_AGE} >= 55 THEN '55-64'
            WHEN {_AGE} >= 45 THEN '45-54' WHEN {_AGE} >= 35 THEN '35-44'
            WHEN {_AGE} >= 25 THEN '25-34' ELSE '18-24' END AS age_band,
       created_at, updated_at
FROM ({CURRENT_CUSTOMERS_SQL})
"""

DIM_ACCOUNT_SQL = CURRENT_ACCOUNTS_SQL

FACT_TRANSACTIONS_SQL = f"""
SELECT t.transaction_id, t.transaction_date, t.account_id, a.customer_id,
       coalesce(t.card_id, '') AS card_id, t.reference_number, t.transaction_type, t.status,
       t.amount, t.currency_code, coalesce(t.description, '') AS description,
       coalesce(p.merchant_name, '') AS merchant_name,
       coalesce(p.merchant_category, '') AS merchant_category,
       coalesce(p.merchant_country, '') AS merchant_country,
       coalesce(c.cashout_channel, '') AS cashout_channel,
       coalesce(c.fee_amount, CAST(0 AS DECIMAL(18,2))) AS fee_amount,
       coalesce(c.location, '') AS cashout_location,
       coalesce(x.transfer_method, '') AS transfer_method,
       coalesce(x.destination_account_id, '') AS destination_account_id,
       x.settled_at, t.updated_at
FROM ({CURRENT_TRANSACTIONS_SQL}) t
JOIN ({CURRENT_ACCOUNTS_SQL}) a ON t.account_id = a.account_id
LEFT JOIN (SELECT DISTINCT purchase_id, merchant_name, merchant_category, merchant_country FROM purchase) p
       ON t.reference_number = p.purchase_id
LEFT JOIN (SELECT DISTINCT cashout_id, cashout_channel, fee_amount, location FROM cashout) c
       ON t.reference_number = c.cashout_id
LEFT JOIN (SELECT DISTINCT transfer_id, transfer_method, destination_account_id, settled_at FROM transfers) x
       ON t.reference_number = x.transfer_id
"""

# Prefix for statements over the fact and the dimensions.
WITH_MODEL = (
    f"WITH fact AS ({FACT_TRANSACTIONS_SQL}), dim_customer AS ({DIM_CUSTOMER_SQL}), "
    f"dim_account AS ({DIM_ACCOUNT_SQL}) "
)
