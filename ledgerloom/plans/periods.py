"""Exact active customers of any period of whole months, from a small table of months.

A customer counts once in a period however many months they were active in, so monthly counts can't be
added up. What can is the number of customers active in a month whose month of activity before was
a given one: a period's customers are those who were active in one of its months and not before
in the period. That table has a row per pair of months and age band, whatever the number of customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import month_start
from ledgerloom.plans.model import dim_customer, fact_transactions
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources


def monthly_activity(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """(month, previous_month, age_band, customers, transactions) of the fact rows of known ``customers``.

    ``customers`` were active in ``month`` and last before it in ``previous_month`` (null: never).
    """
    per_month = fact.groupBy("customer_id", month_start(F.col("transaction_date")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    # A customer has a row per month at most.
    previous = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    return per_month.withColumn("previous_month", previous).join(customers.select("customer_id", "age_band"), "customer_id").groupBy(
        "month", "previous_month", "age_band").agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("transactions"))


def active_customers(months: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(age_band, active_customers, transactions) from the month of ``first`` to that of ``last``, from a table of ``monthly_activity``."""
    within = months.where(F.col("month").between(first.replace(day=1), last.replace(day=1)))
    return within.groupBy("age_band").agg(_new_since(F.lit(first.replace(day=1))), F.sum("transactions").alias("transactions")).where("active_customers > 0")


def _new_since(first: Column) -> Column:
    new = F.col("previous_month").isNull() | (F.col("previous_month") < first)
    return F.coalesce(F.sum(F.when(new, F.col("customers"))), F.lit(0)).alias("active_customers")


def active_customers_of_all_periods(months: DataFrame) -> DataFrame:
    """(first_month, last_month, age_band, active_customers, transactions) for every period between months with activity."""
    present = F.broadcast(months.agg(F.array_sort(F.collect_set("month")).alias("present")))
    starts = months.join(present).withColumn("first_month", F.explode(F.filter("present", lambda m: m <= F.col("month"))))
    added = starts.groupBy("first_month", "age_band", "month", "present").agg(_new_since(F.col("first_month")), F.sum("transactions").alias("transactions"))
    # A month without news of an age band repeats what the period had before it.
    following = F.lead("month").over(Window.partitionBy("first_month", "age_band").orderBy("month"))
    so_far = Window.partitionBy("first_month", "age_band").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = added.select("first_month", "age_band", "month", "present", following.alias("following"),
                          *[F.sum(c).over(so_far).alias(c) for c in ("active_customers", "transactions")])
    until = F.filter("present", lambda m: (m >= F.col("month")) & (F.col("following").isNull() | (m < F.col("following"))))
    return totals.select("first_month", F.explode(until).alias("last_month"), "age_band", "active_customers", "transactions").where("active_customers > 0")


def active_customers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the table of months, and look up every period in it."""
    src = Sources(spark, source_dir)
    path = f"{fresh_work_dir(spark, 'periods')}/monthly_activity"
    monthly_activity(fact_transactions(src, needed=()), dim_customer(src.customers)).write.parquet(path)
    return active_customers_of_all_periods(spark.read.parquet(path))
