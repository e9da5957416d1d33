"""Approximate dashboard queries over a large fact.

Distinct counts use HyperLogLog++ sketches and percentiles use mergeable quantile
summaries: both aggregate partially on every task and merge small sketches after the
shuffle, so a hot account or merchant never moves its raw rows to one task. The relative
standard deviation and the quantile accuracy are parameters; the defaults keep every
estimate well inside a 5 % relative error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import month_start
from ledgerloom.plans.model import dim_customer, fact_transactions
from ledgerloom.sources.tables import Sources

DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000


def approx_age_band_activity_of(fact: DataFrame, dim_cust: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Age-band activity with the distinct customer count estimated from a sketch."""
    j = fact.select("customer_id", "amount").join(dim_cust.select("customer_id", "age_band"), "customer_id", "inner")
    return j.groupBy("age_band").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_active_customers"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("amount").alias("total_amount"),
    ).orderBy("age_band")


def approx_monthly_active_accounts_of(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and accounts with a SETTLED transaction per month."""
    return fact.where(F.col("status") == "SETTLED").groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_active_customers"),
        F.approx_count_distinct("account_id", rsd).cast("double").alias("est_active_accounts"),
    )


def approx_amount_percentiles_of(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of SETTLED amounts per month and type (estimated).

    The quantile summary runs on the amount as a double (a summary over decimal input fails
    on some values in this Spark version); the outputs are doubles anyway.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = fact.where(F.col("status") == "SETTLED").groupBy(
        month_start(F.col("transaction_date")).alias("month"), "transaction_type"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q"))
    return agg.select(
        "month", "transaction_type", "rows",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def heavy_hitter_merchants_of(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants taking at least ``share`` of SETTLED purchases, with their purchase counts.

    Counting per merchant is a partial aggregation (one row per merchant per task before the
    shuffle), so the counts are exact at the cost of one small shuffle; the threshold needs
    the total, which comes from the same aggregated rows.
    """
    purchases = fact.where((F.col("transaction_type") == "PURCHASE") & (F.col("status") == "SETTLED"))
    per = purchases.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n").alias("total"))
    return per.crossJoin(total).where(F.col("n") >= F.lit(share) * F.col("total")).select(
        "merchant_name", F.col("n").cast("double").alias("est_purchases")
    )


def approx_age_band_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age-band activity with the distinct customer count estimated from a sketch."""
    src = Sources(spark, source_dir)
    return approx_age_band_activity_of(fact_transactions(src, needed=()), dim_customer(src.customers))


def approx_monthly_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers and accounts with a SETTLED transaction per month."""
    return approx_monthly_active_accounts_of(fact_transactions(Sources(spark, source_dir), needed=()))


def approx_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of SETTLED amounts per month and type (estimated)."""
    return approx_amount_percentiles_of(fact_transactions(Sources(spark, source_dir), needed=(), owner=False))


def approx_top_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants taking at least ``share`` of SETTLED purchases, with their purchase counts."""
    return heavy_hitter_merchants_of(fact_transactions(Sources(spark, source_dir), needed=("purchase",), owner=False))
