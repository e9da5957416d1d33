"""Reports over the warehouse fact and dimensions.

Every report reads the current row of each transaction (newest version wins) before it
filters, so a SETTLED version later replaced by a REVERSED one is not counted. Each report
is a pure ``DataFrame -> DataFrame`` transform over the fact; the job functions named after
the reports build the fact from a source snapshot directory and apply them.

Money sums stay exact ``decimal(28,2)``; nothing passes through a binary float except shares
and ratios that are doubles by definition. Aggregations are partial before the shuffle, so a
hot account or merchant is combined per map task first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import half_up_ratio, month_start, ntz
from ledgerloom.plans.model import dim_account, dim_customer, fact_transactions, known_accounts
from ledgerloom.sources.tables import Sources



def _settled():
    return F.col("status") == "SETTLED"


def _zero_money():
    return F.lit(0).cast("decimal(28,2)")


def _is(col: str, value: str):
    return F.col(col) == value


def _count(cond=None):
    return (F.count(F.lit(1)) if cond is None else F.count_if(cond)).cast("bigint")


# --------------------------------------------------------------------------------------------
# Pure transforms over fact rows.

def monthly_volume_of(fact: DataFrame) -> DataFrame:
    """SETTLED count and value per calendar month and type, sorted by month then type."""
    return (
        fact.where(_settled())
        .groupBy(month_start(F.col("transaction_date")).alias("month"), "transaction_type")
        .agg(_count().alias("txn_count"), F.sum("amount").alias("total_amount"))
        .orderBy("month", "transaction_type")
    )


def merchant_category_spend_of(fact: DataFrame) -> DataFrame:
    """SETTLED purchases per category with exact half-up average ticket, highest spend first."""
    agg = (
        fact.where(_is("transaction_type", "PURCHASE") & _settled())
        .groupBy("merchant_category")
        .agg(_count().alias("purchases"), F.sum("amount").alias("total_spend"))
    )
    return agg.select(
        "merchant_category", "purchases", "total_spend",
        half_up_ratio(F.col("total_spend"), F.col("purchases")).alias("avg_ticket"),
    ).orderBy(F.desc("total_spend"), F.asc("merchant_category"))


def cashout_fee_revenue_of(fact: DataFrame) -> DataFrame:
    """Cash-outs of any status per channel: count, fees, and fees above the transaction amount."""
    return (
        fact.where(_is("transaction_type", "CASHOUT"))
        .groupBy("cashout_channel")
        .agg(
            _count().alias("cashouts"),
            F.sum("fee_amount").alias("fee_revenue"),
            _count(F.col("fee_amount") > F.col("amount")).alias("anomalies_fee_gt_amount"),
        )
        .orderBy(F.desc("fee_revenue"), F.asc("cashout_channel"))
    )


def top_transfer_recipients_of(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k recipients of the most money in SETTLED transfers; ties by the lower id."""
    return (
        fact.where(_is("transaction_type", "TRANSFER") & _settled())
        .groupBy("destination_account_id")
        .agg(_count().alias("transfers_received"), F.sum("amount").alias("total_received"))
        .orderBy(F.desc("total_received"), F.asc("destination_account_id"))
        .limit(k)
    )


def age_band_activity_of(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Per age band over every type and status: distinct customers, transactions and value.

    The fact is first reduced to one row per customer (count, sum), so the join to the
    dimension moves one row per customer instead of one per transaction.
    """
    per_customer = fact.groupBy("customer_id").agg(
        _count().alias("n"), F.sum("amount").alias("s")
    )
    return (
        per_customer.join(dim_cust.select("customer_id", "age_band"), "customer_id", "inner")
        .groupBy("age_band")
        .agg(
            _count().alias("active_customers"),
            F.sum("n").cast("bigint").alias("transactions"),
            F.sum("s").cast("decimal(28,2)").alias("total_amount"),
        )
        .orderBy("age_band")
    )


def daily_volume_of(fact: DataFrame) -> DataFrame:
    """Count and value per calendar day, type and status."""
    return fact.groupBy(
        F.to_date("transaction_date").alias("day"), "transaction_type", "status"
    ).agg(_count().alias("txn_count"), F.sum("amount").alias("total_amount"))


def merchant_spend_of(fact: DataFrame) -> DataFrame:
    """SETTLED purchase spend per merchant, distinct paying cards, first and last purchase."""
    return (
        fact.where(_is("transaction_type", "PURCHASE") & _settled())
        .groupBy("merchant_name")
        .agg(
            _count().alias("purchases"),
            F.sum("amount").alias("total_spend"),
            F.count_distinct(F.when(F.col("card_id") != "", F.col("card_id"))).cast("bigint").alias("cards"),
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
        )
    )


def transfer_corridors_of(fact: DataFrame) -> DataFrame:
    """SETTLED transfer flows per (sender, recipient) pair."""
    return (
        fact.where(_is("transaction_type", "TRANSFER") & _settled())
        .groupBy("account_id", "destination_account_id")
        .agg(
            _count().alias("transfers"),
            F.sum("amount").alias("total_amount"),
            F.max("transaction_date").alias("last_at"),
        )
    )


def account_net_transfer_flow_of(fact: DataFrame) -> DataFrame:
    """Per account: money sent and received in SETTLED transfers, and the net flow.

    Each transfer row is emitted once per side (sender, recipient) and aggregated in one
    pass, so the fact is scanned once and shuffled once.
    """
    t = fact.where(_is("transaction_type", "TRANSFER") & _settled())
    sides = t.select(
        F.explode(
            F.array(
                F.struct(F.col("account_id").alias("acct"), F.lit(True).alias("sent"), F.col("amount").alias("amt")),
                F.struct(F.col("destination_account_id").alias("acct"), F.lit(False).alias("sent"), F.col("amount").alias("amt")),
            )
        ).alias("s")
    ).select("s.*").where(F.col("acct") != "")
    agg = sides.groupBy(F.col("acct").alias("account_id")).agg(
        _count(F.col("sent")).alias("sent_count"),
        F.coalesce(F.sum(F.when(F.col("sent"), F.col("amt"))), _zero_money()).alias("sent_amount"),
        _count(~F.col("sent")).alias("received_count"),
        F.coalesce(F.sum(F.when(~F.col("sent"), F.col("amt"))), _zero_money()).alias("received_amount"),
    )
    return agg.withColumn("net_amount", F.col("received_amount") - F.col("sent_amount"))


def cashout_fee_anomaly_rows_of(fact: DataFrame) -> DataFrame:
    """Cash-outs of any status whose fee is above the transaction amount."""
    return fact.where(
        _is("transaction_type", "CASHOUT") & (F.col("fee_amount") > F.col("amount"))
    ).select("transaction_id", "account_id", "cashout_channel", "amount", "fee_amount", "status", "transaction_date")


def account_activity_summary_of(fact: DataFrame) -> DataFrame:
    """Per account: counts by type, total and settled value, first and last activity."""
    return fact.groupBy("account_id").agg(
        _count().alias("transactions"),
        _count(_is("transaction_type", "PURCHASE")).alias("purchases"),
        _count(_is("transaction_type", "CASHOUT")).alias("cashouts"),
        _count(_is("transaction_type", "TRANSFER")).alias("transfers_sent"),
        F.sum("amount").alias("total_amount"),
        F.coalesce(F.sum(F.when(_settled(), F.col("amount"))), _zero_money()).alias("settled_amount"),
        F.min("transaction_date").alias("first_at"),
        F.max("transaction_date").alias("last_at"),
    )


def customer_activity_summary_of(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Per customer with fact rows: name, age band, accounts used, transactions, value, last activity."""
    per_customer = fact.groupBy("customer_id").agg(
        F.count_distinct("account_id").cast("bigint").alias("accounts_used"),
        _count().alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.max("transaction_date").alias("last_at"),
    )
    return per_customer.join(
        dim_cust.select("customer_id", "full_name", "age_band"), "customer_id", "inner"
    ).select("customer_id", "full_name", "age_band", "accounts_used", "transactions", "total_amount", "last_at")


DORMANT_AS_OF = dt.datetime(2026, 1, 1)


def dormant_active_accounts_of(fact: DataFrame, dim_acct: DataFrame, as_of: dt.datetime = DORMANT_AS_OF,
                               days: int = 180) -> DataFrame:
    """ACTIVE accounts with no transaction in [as_of - days, as_of), with their last activity before as_of."""
    start = as_of - dt.timedelta(days=days)
    ts = F.col("transaction_date")
    per_account = fact.where(ts < ntz(as_of)).groupBy("account_id").agg(
        F.max(ts).alias("last_at"),
        F.count_if(ts >= ntz(start)).alias("recent"),
    )
    active = dim_acct.where(_is("status", "ACTIVE")).select("account_id", "customer_id")
    return (
        active.join(per_account, "account_id", "left")
        .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
        .select("account_id", "customer_id", "last_at")
    )


def age_band_distribution_of(dim_cust: DataFrame) -> DataFrame:
    """Customers per age band."""
    return dim_cust.groupBy("age_band").agg(_count().alias("customers"))


def currency_mix_of(fact: DataFrame) -> DataFrame:
    """Transactions and value per currency code and type, never converted."""
    return fact.groupBy("currency_code", "transaction_type").agg(
        _count().alias("transactions"), F.sum("amount").alias("total_amount")
    )


def monthly_active_customers_of(fact: DataFrame) -> DataFrame:
    """Exact distinct customers and accounts with a SETTLED transaction per month."""
    return fact.where(_settled()).groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.count_distinct("customer_id").cast("bigint").alias("active_customers"),
        F.count_distinct("account_id").cast("bigint").alias("active_accounts"),
    )


def reversal_rate_by_month_of(fact: DataFrame) -> DataFrame:
    """Share of transactions ending REVERSED, and FAILED counts, per month and type."""
    agg = fact.groupBy(month_start(F.col("transaction_date")).alias("month"), "transaction_type").agg(
        _count().alias("transactions"),
        _count(_is("status", "REVERSED")).alias("reversed"),
        _count(_is("status", "FAILED")).alias("failed"),
    )
    return agg.withColumn("reversed_share", F.col("reversed").cast("double") / F.col("transactions").cast("double"))


# --------------------------------------------------------------------------------------------
# Jobs over a source snapshot directory. Each builds only the fact columns it reads.

def monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """SETTLED count and value per calendar month and type, sorted by month then type."""
    return monthly_volume_of(fact_transactions(Sources(spark, source_dir), needed=(), owner=False))


def merchant_category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """SETTLED purchases per category with exact half-up average ticket, highest spend first."""
    return merchant_category_spend_of(fact_transactions(Sources(spark, source_dir), needed=("purchase",), owner=False))


def cashout_fee_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash-outs of any status per channel: count, fees, and fees above the transaction amount."""
    return cashout_fee_revenue_of(fact_transactions(Sources(spark, source_dir), needed=("cashout",), owner=False))


def top_transfer_recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k recipients of the most money in SETTLED transfers; ties by the lower id."""
    return top_transfer_recipients_of(fact_transactions(Sources(spark, source_dir), needed=("transfers",), owner=False))


def age_band_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per age band over every type and status: distinct customers, transactions and value."""
    src = Sources(spark, source_dir)
    return age_band_activity_of(fact_transactions(src, needed=()), dim_customer(src.customers))


def daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and value per calendar day, type and status."""
    return daily_volume_of(fact_transactions(Sources(spark, source_dir), needed=(), owner=False))


def merchant_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """SETTLED purchase spend per merchant, distinct paying cards, first and last purchase."""
    return merchant_spend_of(fact_transactions(Sources(spark, source_dir), needed=("purchase",), owner=False))


def transfer_corridors(spark: SparkSession, source_dir: str) -> DataFrame:
    """SETTLED transfer flows per (sender, recipient) pair."""
    return transfer_corridors_of(fact_transactions(Sources(spark, source_dir), needed=("transfers",), owner=False))


def account_net_transfer_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: money sent and received in SETTLED transfers, and the net flow."""
    return account_net_transfer_flow_of(fact_transactions(Sources(spark, source_dir), needed=("transfers",), owner=False))


def cashout_fee_anomaly_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash-outs of any status whose fee is above the transaction amount."""
    return cashout_fee_anomaly_rows_of(fact_transactions(Sources(spark, source_dir), needed=("cashout",), owner=False))


def account_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: counts by type, total and settled value, first and last activity."""
    src = Sources(spark, source_dir)
    # Busy accounts are summed per task before their one row meets the account table.
    return account_activity_summary_of(fact_transactions(src, needed=(), owner=None)).join(
        known_accounts(src.accounts), "account_id", "left_semi")


def customer_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer with fact rows: name, age band, accounts used, transactions, value, last activity."""
    src = Sources(spark, source_dir)
    return customer_activity_summary_of(fact_transactions(src, needed=()), dim_customer(src.customers))


def dormant_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """ACTIVE accounts with no transaction in [as_of - days, as_of), with their last activity before as_of."""
    src = Sources(spark, source_dir)
    return dormant_active_accounts_of(fact_transactions(src, needed=(), owner=None), dim_account(src.accounts))


def age_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per age band."""
    return age_band_distribution_of(dim_customer(Sources(spark, source_dir).customers))


def currency_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and value per currency code and type, never converted."""
    return currency_mix_of(fact_transactions(Sources(spark, source_dir), needed=(), owner=False))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct customers and accounts with a SETTLED transaction per month."""
    return monthly_active_customers_of(fact_transactions(Sources(spark, source_dir), needed=()))


def reversal_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of transactions ending REVERSED, and FAILED counts, per month and type."""
    return reversal_rate_by_month_of(fact_transactions(Sources(spark, source_dir), needed=(), owner=False))
