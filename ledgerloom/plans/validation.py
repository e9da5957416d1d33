"""Post-load validation queries and audits over the source tables.

These count stored rows as they are (exact repeats and null keys included) unless a query
says it works on distinct units. Every check is a distributed aggregate; only the small
result reaches the caller. Checks that compare two tables pre-aggregate each side by the
join key before joining, so a hot key never produces all pairs of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.current import one_row_per_key
from ledgerloom.schemas import SOURCE_TABLES
from ledgerloom.sources.tables import Sources


def _count(cond=None):
    return (F.count(F.lit(1)) if cond is None else F.count_if(cond)).cast("bigint")


def _labels(spark: SparkSession, name: str, values: list[str]) -> DataFrame:
    """A fixed list of output labels, so that a check with nothing to report still shows 0."""
    return spark.createDataFrame([(v, i) for i, v in enumerate(values)], f"{name} string, __pos int")


def table_row_counts_of(src: Sources, ordered: bool = True) -> DataFrame:
    """Stored rows of each of the seven tables, sorted by table name."""
    parts = [src[t].agg(_count().alias("row_count")).select(F.lit(t).alias("tbl"), "row_count")
             for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("tbl") if ordered else out


def type_distribution_of(transactions: DataFrame) -> DataFrame:
    """Stored transactions per type as written, sorted by type."""
    return transactions.groupBy("transaction_type").agg(_count().alias("row_count")).orderBy("transaction_type")


# Transaction type -> (detail table, detail key).
TYPE_DETAIL = (("PURCHASE", "purchase", "purchase_id"),
               ("CASHOUT", "cashout", "cashout_id"),
               ("TRANSFER", "transfers", "transfer_id"))


def _detail_keys(src: Sources) -> DataFrame:
    """Distinct (reference, detail type) pairs over the three detail tables."""
    out = None
    for ttype, table, key in TYPE_DETAIL:
        k = src[table].select(F.col(key).alias("ref"), F.lit(ttype).alias("dtype"))
        out = k if out is None else out.unionByName(k)
    return out.where(F.col("ref").isNotNull()).distinct()


def missing_subtype_rows_of(src: Sources, ordered: bool = True) -> DataFrame:
    """Per type, stored transactions whose reference has no row in its own detail table."""
    spark = src.spark
    t = src.transactions.where(F.col("transaction_type").isin([x[0] for x in TYPE_DETAIL]))
    keys = _detail_keys(src)
    missing = t.join(
        keys,
        (t["reference_number"] == keys["ref"]) & (t["transaction_type"] == keys["dtype"]),
        "left_anti",
    ).groupBy("transaction_type").agg(_count().alias("missing"))
    names = _labels(spark, "transaction_type", [x[0] for x in TYPE_DETAIL])
    out = names.join(missing, "transaction_type", "left").select(
        F.concat(F.col("transaction_type"), F.lit(" txn missing subtype row")).alias("check_name"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"),
        "__pos",
    )
    return (out.orderBy("__pos") if ordered else out).drop("__pos")


def _pair_mismatches(t: DataFrame, t_val: str, d: DataFrame, d_key: str, d_val: str, null_safe: bool) -> DataFrame:
    """Number of (transaction row, detail row) pairs on equal reference whose values differ.

    Both sides are first counted per (reference, value), so the join multiplies counts
    rather than rows.
    """
    tc = t.groupBy(F.col("reference_number").alias("ref"), F.col(t_val).alias("tv")).agg(_count().alias("tn"))
    dc = d.groupBy(F.col(d_key).alias("ref"), F.col(d_val).alias("dv")).agg(_count().alias("dn"))
    j = tc.join(dc, "ref")
    differ = ~F.col("tv").eqNullSafe(F.col("dv")) if null_safe else (F.col("tv") != F.col("dv"))
    return j.agg(F.coalesce(F.sum(F.when(differ, F.col("tn") * F.col("dn"))), F.lit(0)).cast("bigint").alias("mismatches"))


def subtype_consistency_of(src: Sources, ordered: bool = True) -> DataFrame:
    """Detail rows whose card, account or sender contradicts their parent transaction."""
    t = src.transactions
    checks = [
        ("purchase.card_id <> txn.card_id", _pair_mismatches(t, "card_id", src.purchase, "purchase_id", "card_id", True)),
        ("cashout.account_id <> txn.account_id", _pair_mismatches(t, "account_id", src.cashout, "cashout_id", "account_id", False)),
        ("transfers.source <> txn.account_id", _pair_mismatches(t, "account_id", src.transfers, "transfer_id", "source_account_id", False)),
    ]
    out = None
    for i, (name, df) in enumerate(checks):
        row = df.select(F.lit(name).alias("check_name"), "mismatches", F.lit(i).alias("__pos"))
        out = row if out is None else out.unionByName(row)
    return (out.orderBy("__pos") if ordered else out).drop("__pos")


def fee_exceeds_amount_of(cashout: DataFrame) -> DataFrame:
    """Stored cash-outs whose fee is strictly above the cash withdrawn."""
    return cashout.agg(_count(F.col("fee_amount") > F.col("cashout_amount")).alias("fee_exceeds_amount"))


def expired_predicate(year: int, month: int):
    """Expiry (year, month) strictly before the cut-off month, compared as numbers."""
    y, m = F.col("expiry_year").cast("int"), F.col("expiry_month").cast("int")
    return (y < year) | ((y == year) & (m < month))


def expired_cards_of(cards: DataFrame, year: int = 2026, month: int = 7) -> DataFrame:
    """Stored card rows expired before the cut-off month, whatever their status."""
    return cards.agg(_count(expired_predicate(year, month)).alias("expired_cards"))


def null_card_profile_of(transactions: DataFrame) -> DataFrame:
    """Per type, stored transactions without a card (an empty string is a card value)."""
    return (
        transactions.groupBy("transaction_type")
        .agg(_count(F.col("card_id").isNull()).alias("null_card_id"))
        .orderBy("transaction_type")
    )


def cardless_by_channel_of(transactions: DataFrame, cashout: DataFrame) -> DataFrame:
    """Rows and card-less rows per (transaction type, cash-out channel)."""
    c = one_row_per_key(cashout, "cashout_id", ["cashout_channel"])
    j = transactions.join(c, transactions["reference_number"] == c["cashout_id"], "left")
    return j.groupBy("transaction_type", "cashout_channel").agg(
        _count().alias("n"), _count(F.col("card_id").isNull()).alias("null_cards")
    )


def _card_units(cards: DataFrame) -> DataFrame:
    """One row per distinct card_id (rows equal in card_id are copies)."""
    return cards.where(F.col("card_id").isNotNull()).distinct()


def expired_card_share_of(cards: DataFrame, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Share of distinct cards expired before as_of's month."""
    u = _card_units(cards)
    agg = u.agg(_count(expired_predicate(as_of.year, as_of.month)).alias("expired"), _count().alias("total"))
    return agg.withColumn(
        "share", F.when(F.col("total") > 0, F.col("expired").cast("double") / F.col("total").cast("double"))
    )


def card_expiry_schedule_of(cards: DataFrame) -> DataFrame:
    """Distinct cards falling due per expiry (year, month), and how many are ACTIVE."""
    return _card_units(cards).groupBy("expiry_year", "expiry_month").agg(
        _count().alias("cards"), _count(F.col("status") == "ACTIVE").alias("active_cards")
    )


# Observed-value profile: coded, currency and country columns per table.
PROFILED_COLUMNS = (
    ("accounts", ("account_type", "status", "currency_code")),
    ("cards", ("card_type", "status")),
    ("transactions", ("transaction_type", "status", "currency_code")),
    ("purchase", ("merchant_category", "merchant_country")),
    ("cashout", ("cashout_channel", "fee_currency", "cashout_currency")),
)


def value_domain_profile_of(src: Sources) -> DataFrame:
    """Every observed value (null included) of the profiled columns, with its frequency.

    Each table is scanned once: its profiled columns are unpivoted into (column, value)
    pairs, and one aggregate per table counts them.
    """
    out = None
    for table, cols in PROFILED_COLUMNS:
        pairs = src[table].select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("p")
        ).select("p.*")
        agg = pairs.groupBy("column_name", "value").agg(_count().alias("n")).select(
            F.lit(table).alias("table_name"), "column_name", "value", "n"
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def subtype_exclusivity_of(src: Sources) -> DataFrame:
    """Counts of transactions without, with the wrong, or with several detail rows, and orphan details."""
    spark = src.spark
    units = (
        src.transactions.where(F.col("reference_number").isNotNull())
        .select(F.col("reference_number").alias("ref"), "transaction_type").distinct()
    )
    flags = _detail_keys(src).groupBy("ref").agg(
        F.max((F.col("dtype") == "PURCHASE").cast("int")).alias("p"),
        F.max((F.col("dtype") == "CASHOUT").cast("int")).alias("c"),
        F.max((F.col("dtype") == "TRANSFER").cast("int")).alias("x"),
    )
    j = units.join(flags, "ref", "full_outer")
    p, c, x = (F.coalesce(F.col(k), F.lit(0)) for k in ("p", "c", "x"))
    tt = F.col("transaction_type")
    is_unit = tt.isNotNull()
    own = F.when(tt == "PURCHASE", p).when(tt == "CASHOUT", c).when(tt == "TRANSFER", x).otherwise(0)
    n_details = p + c + x
    counts = j.agg(
        _count(is_unit & tt.isin("PURCHASE", "CASHOUT", "TRANSFER") & (own == 0)).alias("missing"),
        _count(is_unit & (n_details - own > 0)).alias("wrong_type"),
        _count(is_unit & (n_details >= 2)).alias("multiple"),
        F.coalesce(F.sum(F.when(~is_unit, n_details)), F.lit(0)).cast("bigint").alias("orphan_detail"),
    )
    names = ["missing", "wrong_type", "multiple", "orphan_detail"]
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("problem"), F.col(n).alias("count")) for n in names])).alias("r")
    ).select("r.*")


def validation_summary_of(src: Sources) -> DataFrame:
    """All post-load validation results as one long (check_name, item, value) table."""
    t = src.transactions
    # Per-type counts and card-less counts come from one aggregation over transactions.
    per_type = t.groupBy("transaction_type").agg(
        _count().alias("row_count"), _count(F.col("card_id").isNull()).alias("null_card_id")
    ).select(
        F.explode(F.array(
            F.struct(F.lit("type_count").alias("check_name"), F.col("transaction_type").alias("item"), F.col("row_count").alias("value")),
            F.struct(F.lit("null_card_id").alias("check_name"), F.col("transaction_type").alias("item"), F.col("null_card_id").alias("value")),
        )).alias("r")
    ).select("r.*")
    parts = [
        table_row_counts_of(src, ordered=False).select(F.lit("row_count").alias("check_name"), F.col("tbl").alias("item"), F.col("row_count").alias("value")),
        per_type,
        missing_subtype_rows_of(src, ordered=False).select(F.lit("missing_subtype").alias("check_name"), F.col("check_name").alias("item"), F.col("missing").alias("value")),
        subtype_consistency_of(src, ordered=False).select(F.lit("subtype_mismatch").alias("check_name"), F.col("check_name").alias("item"), F.col("mismatches").alias("value")),
        fee_exceeds_amount_of(src.cashout).select(F.lit("fee_exceeds_amount").alias("check_name"), F.lit("").alias("item"), F.col("fee_exceeds_amount").alias("value")),
        expired_cards_of(src.cards).select(F.lit("expired_cards").alias("check_name"), F.lit("").alias("item"), F.col("expired_cards").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected validation results published with the original load, as (check_name, item, expected).
DEFAULT_EXPECTATIONS = (
    ("row_count", "customers", 10000), ("row_count", "accounts", 11000),
    ("row_count", "cards", 16000), ("row_count", "transactions", 225000),
    ("row_count", "purchase", 75000), ("row_count", "cashout", 75000),
    ("row_count", "transfers", 75000),
    ("type_count", "PURCHASE", 75000), ("type_count", "CASHOUT", 75000),
    ("type_count", "TRANSFER", 75000),
    ("fee_exceeds_amount", "", 51), ("expired_cards", "", 2648),
    ("missing_subtype", "PURCHASE txn missing subtype row", 0),
    ("missing_subtype", "CASHOUT txn missing subtype row", 0),
    ("missing_subtype", "TRANSFER txn missing subtype row", 0),
    ("subtype_mismatch", "purchase.card_id <> txn.card_id", 0),
    ("subtype_mismatch", "cashout.account_id <> txn.account_id", 0),
    ("subtype_mismatch", "transfers.source <> txn.account_id", 0),
)


def reconcile_expected_of(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Measured against expected results on (check_name, item), both sides kept."""
    a = actual.select("check_name", "item", F.col("value").alias("actual"))
    e = expected.select("check_name", "item", F.col("expected").cast("bigint"))
    j = e.join(a, (e["check_name"].eqNullSafe(a["check_name"])) & (e["item"].eqNullSafe(a["item"])), "full_outer")
    return j.select(
        F.coalesce(e["check_name"], a["check_name"]).alias("check_name"),
        F.when(e["check_name"].isNotNull(), e["item"]).otherwise(a["item"]).alias("item"),
        F.col("expected"),
        F.col("actual"),
        (F.col("expected").isNotNull() & F.col("actual").isNotNull() & (F.col("expected") == F.col("actual"))).alias("ok"),
    )


def expectations_frame(spark: SparkSession, rows=DEFAULT_EXPECTATIONS) -> DataFrame:
    return spark.createDataFrame(list(rows), "check_name string, item string, expected bigint")


# --------------------------------------------------------------------------------------------
# Jobs over a source snapshot directory.

def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows of each of the seven tables, sorted by table name."""
    return table_row_counts_of(Sources(spark, source_dir))


def type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored transactions per type as written, sorted by type."""
    return type_distribution_of(Sources(spark, source_dir).transactions)


def missing_subtype_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type, stored transactions whose reference has no row in its own detail table."""
    return missing_subtype_rows_of(Sources(spark, source_dir))


def subtype_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows whose card, account or sender contradicts their parent transaction."""
    return subtype_consistency_of(Sources(spark, source_dir))


def fee_exceeds_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored cash-outs whose fee is strictly above the cash withdrawn."""
    return fee_exceeds_amount_of(Sources(spark, source_dir).cashout)


def expired_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored card rows expired before the cut-off month, whatever their status."""
    return expired_cards_of(Sources(spark, source_dir).cards)


def null_card_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type, stored transactions without a card (an empty string is a card value)."""
    return null_card_profile_of(Sources(spark, source_dir).transactions)


def cardless_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and card-less rows per (transaction type, cash-out channel)."""
    src = Sources(spark, source_dir)
    return cardless_by_channel_of(src.transactions, src.cashout)


def expired_card_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of distinct cards expired before as_of's month."""
    return expired_card_share_of(Sources(spark, source_dir).cards)


def card_expiry_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cards falling due per expiry (year, month), and how many are ACTIVE."""
    return card_expiry_schedule_of(Sources(spark, source_dir).cards)


def value_domain_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observed value (null included) of the profiled columns, with its frequency."""
    return value_domain_profile_of(Sources(spark, source_dir))


def subtype_exclusivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of transactions without, with the wrong, or with several detail rows, and orphan details."""
    return subtype_exclusivity_of(Sources(spark, source_dir))


def validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All post-load validation results as one long (check_name, item, value) table."""
    return validation_summary_of(Sources(spark, source_dir))


def reconcile_expected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measured validation results against the expectations published with the original load."""
    return reconcile_expected_of(validation_summary_of(Sources(spark, source_dir)), expectations_frame(spark))
