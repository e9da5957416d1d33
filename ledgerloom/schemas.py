"""Declared schemas of the source and warehouse tables, and the integrity rule catalog.

The source tables are the operational system's seven tables plus the status-correction
feed. The warehouse holds two dimensions (latest row per key) and one wide fact. The rule
catalog below is the single description of keys, widths, required columns, enumerations,
bounds and references that the integrity checks, the quarantine split and the snapshot gate
all share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

S = T.StringType()
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()
SMALL = T.ShortType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("phone_number", S), ("date_of_birth", DATE), ("created_at", TS), ("updated_at", TS),
    ),
    "accounts": _schema(
        ("account_id", S), ("customer_id", S), ("account_number", S), ("account_type", S),
        ("currency_code", S), ("balance", MONEY), ("status", S), ("opened_at", TS),
        ("updated_at", TS),
    ),
    "cards": _schema(
        ("card_id", S), ("account_id", S), ("card_number", S), ("card_type", S),
        ("expiry_month", SMALL), ("expiry_year", SMALL), ("cvv_hash", S), ("status", S),
        ("issued_at", TS), ("updated_at", TS),
    ),
    "transactions": _schema(
        ("transaction_id", S), ("account_id", S), ("card_id", S), ("reference_number", S),
        ("transaction_type", S), ("amount", MONEY), ("currency_code", S),
        ("transaction_date", TS), ("updated_at", TS), ("status", S), ("description", S),
    ),
    "purchase": _schema(
        ("purchase_id", S), ("card_id", S), ("merchant_name", S), ("merchant_category", S),
        ("merchant_country", S), ("auth_code", S), ("terminal_id", S),
    ),
    "cashout": _schema(
        ("cashout_id", S), ("account_id", S), ("cashout_channel", S), ("fee_amount", MONEY),
        ("fee_currency", S), ("cashout_amount", MONEY), ("cashout_currency", S),
        ("cashout_date", TS), ("location", S),
    ),
    "transfers": _schema(
        ("transfer_id", S), ("source_account_id", S), ("destination_account_id", S),
        ("transfer_method", S), ("settled_at", TS), ("note", S),
    ),
}

CORRECTIONS_SCHEMA = _schema(
    ("correction_id", T.LongType()), ("transaction_id", S), ("new_status", S), ("reason", S),
    ("corrected_at", TS), ("received_at", TS),
)

# The seven tables loaded as one snapshot, parents before children.
SOURCE_TABLES = ("customers", "accounts", "cards", "transactions", "purchase", "cashout", "transfers")
DETAIL_TABLES = ("purchase", "cashout", "transfers")

PRIMARY_KEYS = {t: SOURCE_SCHEMAS[t].fieldNames()[0] for t in SOURCE_TABLES}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _schema(
        ("customer_id", S), ("full_name", S), ("email", S), ("phone_number", S),
        ("date_of_birth", DATE), ("age_band", S), ("created_at", TS), ("updated_at", TS),
    ),
    "dim_account": SOURCE_SCHEMAS["accounts"],
    "fact_transactions": _schema(
        ("transaction_id", S), ("transaction_date", TS), ("account_id", S), ("customer_id", S),
        ("card_id", S), ("reference_number", S), ("transaction_type", S), ("status", S),
        ("amount", MONEY), ("currency_code", S), ("description", S), ("merchant_name", S),
        ("merchant_category", S), ("merchant_country", S), ("cashout_channel", S),
        ("fee_amount", MONEY), ("cashout_location", S), ("transfer_method", S),
        ("destination_account_id", S), ("settled_at", TS), ("updated_at", TS),
    ),
}

WAREHOUSE_KEYS = {
    "dim_customer": ("customer_id",),
    "dim_account": ("account_id",),
    "fact_transactions": ("transaction_id",),
}

# Fixed reporting dates: the age-band and card-expiry reference date.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
EPOCH = dt.datetime(1970, 1, 1)

# ---------------------------------------------------------------------------------------------
# Rule catalog. Values here must equal the operational schema's declarations.

# Maximum text width in characters per column (VARCHAR(n)).
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "customers": {"customer_id": 200, "first_name": 100, "last_name": 100, "email": 255,
                  "phone_number": 30},
    "accounts": {"account_id": 200, "customer_id": 200, "account_number": 34,
                 "account_type": 50, "status": 20},
    "cards": {"card_id": 200, "account_id": 200, "card_number": 19, "card_type": 20,
              "cvv_hash": 255, "status": 20},
    "transactions": {"transaction_id": 200, "account_id": 200, "card_id": 200,
                     "reference_number": 200, "transaction_type": 30, "status": 20,
                     "description": 255},
    "purchase": {"purchase_id": 200, "card_id": 200, "merchant_name": 255,
                 "merchant_category": 100, "merchant_country": 100, "auth_code": 50,
                 "terminal_id": 50},
    "cashout": {"cashout_id": 200, "account_id": 200, "cashout_channel": 30, "location": 255},
    "transfers": {"transfer_id": 200, "source_account_id": 200, "destination_account_id": 200,
                  "transfer_method": 30, "note": 255},
}

# Fixed-width CHAR(3) columns: trailing blanks are padding and do not count.
FIXED_WIDTHS: dict[str, dict[str, int]] = {
    "accounts": {"currency_code": 3},
    "transactions": {"currency_code": 3},
    "cashout": {"fee_currency": 3, "cashout_currency": 3},
}

# Columns that may be null; every other column of the seven tables is required.
NULLABLE: dict[str, tuple[str, ...]] = {
    "customers": ("email",),
    "transactions": ("card_id", "description"),
    "purchase": ("merchant_country", "auth_code", "terminal_id"),
    "cashout": ("location",),
    "transfers": ("note",),
}

# Columns declared unique besides the primary keys; repeated nulls are allowed.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("customers", "email"),
    ("accounts", "account_number"),
    ("cards", "card_number"),
    ("transactions", "reference_number"),
)

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("cards", "account_id", "accounts", "account_id"),
    ("transactions", "account_id", "accounts", "account_id"),
    ("transactions", "card_id", "cards", "card_id"),
    ("purchase", "purchase_id", "transactions", "reference_number"),
    ("purchase", "card_id", "cards", "card_id"),
    ("cashout", "cashout_id", "transactions", "reference_number"),
    ("cashout", "account_id", "accounts", "account_id"),
    ("transfers", "transfer_id", "transactions", "reference_number"),
    ("transfers", "source_account_id", "accounts", "account_id"),
    ("transfers", "destination_account_id", "accounts", "account_id"),
)

# Allowed values of the eight enumerated columns.
DOMAINS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("accounts", "account_type", ("CURRENT", "SAVINGS", "SALARY", "BUSINESS")),
    ("accounts", "status", ("ACTIVE", "SUSPENDED", "DORMANT", "CLOSED")),
    ("cards", "card_type", ("DEBIT", "CREDIT", "PREPAID")),
    ("cards", "status", ("ACTIVE", "BLOCKED", "EXPIRED")),
    ("transactions", "transaction_type", ("PURCHASE", "CASHOUT", "TRANSFER", "TOPUP", "DEPOSIT")),
    ("transactions", "status", ("PENDING", "SETTLED", "FAILED", "REVERSED")),
    ("cashout", "cashout_channel", ("ATM", "AGENT", "BRANCH", "MOBILE_WALLET")),
    ("transfers", "transfer_method", ("INTERNAL", "IBFT", "ACH", "BRANCH", "MOBILE_APP")),
)

# Numeric and date bounds: (table, column, SQL predicate that must not be FALSE).
RANGES: tuple[tuple[str, str, str], ...] = (
    ("customers", "date_of_birth", "date_of_birth > DATE'1900-01-01'"),
    ("accounts", "balance", "balance >= 0"),
    ("cards", "expiry_month", "expiry_month BETWEEN 1 AND 12"),
    ("cards", "expiry_year", "expiry_year BETWEEN 2000 AND 2100"),
    ("transactions", "amount", "amount > 0"),
    ("cashout", "fee_amount", "fee_amount >= 0"),
    ("cashout", "cashout_amount", "cashout_amount > 0"),
)

# Last-change time must not precede the creation time: (table, start column).
TIME_ORDER: tuple[tuple[str, str], ...] = (
    ("customers", "created_at"),
    ("accounts", "opened_at"),
    ("cards", "issued_at"),
    ("transactions", "transaction_date"),
)

RULE_NAMES = (
    "check_types", "check_not_null", "check_primary_key", "check_unique", "check_foreign_key",
    "check_domain", "check_range", "check_time_order", "check_self_transfer",
)


def required_columns(table: str) -> list[str]:
    """Columns of a source table that must not be null, the key included."""
    skip = set(NULLABLE.get(table, ()))
    return [c for c in SOURCE_SCHEMAS[table].fieldNames() if c not in skip]
