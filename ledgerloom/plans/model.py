"""The warehouse model: customer and account dimensions and the wide transaction fact.

Each builder takes source rows (a full table or one refresh batch) and returns the target's
rows. The ``*_current`` helpers apply the latest-version rule first, giving the rows a
reader of the warehouse sees.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import age_band, full_name
from ledgerloom.operators.busy_keys import join_busy
from ledgerloom.operators.current import current_rows, one_row_per_key
from ledgerloom.schemas import DEFAULT_AS_OF, WAREHOUSE_SCHEMAS
from ledgerloom.sources.tables import Sources

# Source values that decide between versions of equal time and that the targets' own columns no
# longer tell: names before they are joined, and whether a text was null before it was filled.
ORDER_COLUMNS = {
    "dim_customer": "first_name string, last_name string, has_email boolean",
    "fact_transactions": "has_card boolean, has_description boolean",
}

FACT_COLUMNS = WAREHOUSE_SCHEMAS["fact_transactions"].fieldNames()
DIM_CUSTOMER_COLUMNS = WAREHOUSE_SCHEMAS["dim_customer"].fieldNames()

# Text columns of the fact that are never null: a missing value is stored as ''.
FILLED_TEXT = (
    "card_id", "description", "merchant_name", "merchant_category", "merchant_country",
    "cashout_channel", "cashout_location", "transfer_method", "destination_account_id",
)

# Detail columns each detail table contributes to the fact, as (source column, fact column).
DETAIL_COLUMNS = {
    "purchase": ("purchase_id", (("merchant_name", "merchant_name"),
                                 ("merchant_category", "merchant_category"),
                                 ("merchant_country", "merchant_country"))),
    "cashout": ("cashout_id", (("cashout_channel", "cashout_channel"),
                               ("fee_amount", "fee_amount"),
                               ("location", "cashout_location"))),
    "transfers": ("transfer_id", (("transfer_method", "transfer_method"),
                                  ("destination_account_id", "destination_account_id"),
                                  ("settled_at", "settled_at"))),
}


def dim_customer_rows(customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF, order_columns: bool = False) -> DataFrame:
    """Customer dimension rows: full name, age band at ``as_of``, a missing email as ''.

    ``order_columns`` adds the source values that a stored table needs to compare versions.
    """
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        F.coalesce(F.col("email"), F.lit("")).alias("email"),
        "phone_number",
        "date_of_birth",
        age_band(F.col("date_of_birth"), as_of).alias("age_band"),
        "created_at",
        "updated_at",
        *(["first_name", "last_name", F.col("email").isNotNull().alias("has_email")] if order_columns else []),
    )


def dim_customer(customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One current row per customer, transformed into the dimension's columns."""
    return dim_customer_rows(current_rows(customers, "customer_id"), as_of)


def dim_account(accounts: DataFrame) -> DataFrame:
    """One current row per account; all nine columns unchanged (balance stays decimal)."""
    return current_rows(accounts, "account_id")


def fact_rows(
    transactions: DataFrame,
    accounts_current: DataFrame,
    details: dict[str, DataFrame],
    needed: Iterable[str] = ("purchase", "cashout", "transfers"),
    owner_join: str = "inner",
    order_columns: bool = False,
    counted: DataFrame | None = None,
    by_id: bool = False,
) -> DataFrame:
    """Fact rows for the given transaction rows (all versions present are kept).

    The owner comes from the account's current row; transactions with no such account are
    left out (inner join). Detail rows join on ``reference_number`` whatever the type, one
    row per detail key. Card numbers and CVV hashes are never read.

    ``needed`` names the detail tables whose columns the caller uses. A left join to a table
    that is unique on its key neither adds nor removes rows, so a skipped detail table only
    changes the columns it would fill, which are then set to their empty values. Jobs that
    use few fact columns thereby avoid shuffling detail tables they do not read.

    ``owner_join="left"`` keeps rows of unknown accounts with a null ``customer_id``, for
    targets that must let such a version replace an older one before it is filtered out.
    Without ``accounts_current`` no account is looked up and all transactions stay; callers that
    aggregate per account check the few accounts afterwards.
    ``order_columns`` adds the source values that a stored table needs to compare versions.
    A few business accounts hold a large share of all transactions; their rows are spread over many
    tasks. ``counted`` tells which they are, where ``transactions`` are costly to read twice.
    ``by_id`` is for transactions with one row per id that are ranked or joined by it before and after: only
    their ids are taken to the accounts and details, and the whole rows stay where they are.
    """
    needed = set(needed)
    whole = transactions.where(F.col("transaction_id").isNotNull())
    t = whole.select("transaction_id", "account_id", "reference_number") if by_id else whole
    if accounts_current is None:
        j = t.withColumn("customer_id", F.lit(None).cast("string"))
    else:
        j = join_busy(t, accounts_current.select("account_id", "customer_id"), "account_id", owner_join, counted)
    for name, (key, cols) in DETAIL_COLUMNS.items():
        if name in needed:
            d = one_row_per_key(details[name], key, [s for s, _ in cols]).select(
                F.col(key).alias(f"__{name}_key"), *[F.col(s).alias(f) for s, f in cols]
            )
            j = j.join(d, j["reference_number"] == d[f"__{name}_key"], "left").drop(f"__{name}_key")
        else:
            j = j.select("*", *[F.lit(None).cast(_fact_type(f)).alias(f) for _, f in cols])
    if by_id:
        found = j.drop("account_id", "reference_number").withColumnRenamed("transaction_id", "__found")
        j = whole.join(found, F.col("transaction_id") == F.col("__found")).drop("__found")
    out = []
    for c in FACT_COLUMNS:
        if c in FILLED_TEXT:
            out.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        elif c == "fee_amount":
            out.append(F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)")).alias(c))
        else:
            out.append(F.col(c))
    if order_columns:
        out += [F.col("card_id").isNotNull().alias("has_card"), F.col("description").isNotNull().alias("has_description")]
    return j.select(*out)


def _fact_type(col: str) -> str:
    return WAREHOUSE_SCHEMAS["fact_transactions"][col].dataType.simpleString()


def known_accounts(accounts: DataFrame) -> DataFrame:
    """Distinct account ids, with no owner: enough to keep exactly the fact's rows."""
    return (accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct()
            .withColumn("customer_id", F.lit(None).cast("string")))


def fact_transactions(src: Sources, needed: Iterable[str] = ("purchase", "cashout", "transfers"),
                      transactions: DataFrame | None = None, owner: bool | None = True) -> DataFrame:
    """The wide fact: one current row per transaction with its owner and details.

    ``owner=False`` is for jobs that never read ``customer_id``: the same rows are kept (a
    transaction stays when its account exists), but the account table is reduced to its
    distinct ids instead of resolving every account's current version, and ``customer_id``
    is left null. ``owner=None`` keeps transactions of unknown accounts too.
    """
    txn = current_rows(src.transactions if transactions is None else transactions, "transaction_id")
    return fact_rows(
        txn,
        None if owner is None else dim_account(src.accounts) if owner else known_accounts(src.accounts),
        {"purchase": src.purchase, "cashout": src.cashout, "transfers": src.transfers},
        needed,
        counted=src.transactions if transactions is None else transactions,
    )


# Jobs over a source snapshot directory.

def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension as a reader of the warehouse sees it."""
    return dim_customer(Sources(spark, source_dir).customers)


def build_dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account dimension as a reader of the warehouse sees it."""
    return dim_account(Sources(spark, source_dir).accounts)


def build_fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide transaction fact as a reader of the warehouse sees it."""
    return fact_transactions(Sources(spark, source_dir))
