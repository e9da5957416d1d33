"""Repeat the reports as they stood on an earlier date, next to today's figures.

Rows carry two times: when a change took effect in the source, and for corrections when it became
known. Leaving out what came later gives the source as it was known, from which the reports are
built like any others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ntz
from ledgerloom.plans.landing_run import make_reports, report_lines
from ledgerloom.plans.model import dim_customer, fact_transactions
from ledgerloom.plans.warehouse import write_corrected_source
from ledgerloom.schemas import SOURCE_SCHEMAS
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources

DEFAULT_KNOWN_AT = dt.datetime(2025, 1, 1)


def known_source(src: Sources, known_at: dt.datetime) -> Sources:
    """The source as it was known at a time. Details have no change time, so all of theirs count as known."""
    changed = {t: src[t].where(F.col("updated_at") <= ntz(known_at)) for t in ("customers", "accounts", "transactions")}
    return src.override(**changed, status_corrections=src.status_corrections.where(F.col("received_at") <= ntz(known_at)))


def corrected_report_lines(src: Sources, path: str) -> DataFrame:
    """(report, item, transactions, amount) of every row of the five reports, after corrections.

    The fact is written to the new folder ``path`` once, for all reports.
    """
    spark = src.spark
    write_corrected_source(src.transactions, src.status_corrections, f"{path}/transactions.parquet")
    corrected = spark.read.parquet(f"{path}/transactions.parquet").select(*SOURCE_SCHEMAS["transactions"].fieldNames())
    fact_transactions(src, transactions=corrected).write.parquet(f"{path}/fact")
    return report_lines(make_reports(spark.read.parquet(f"{path}/fact"), dim_customer(src.customers)))


def restatements(src: Sources, known_at: dt.datetime = DEFAULT_KNOWN_AT) -> DataFrame:
    """Report rows as known at ``known_at`` (``_then``) and as known now (``_now``); null where a report has no such row."""
    path = fresh_work_dir(src.spark, "restatements")
    sides = {"then": corrected_report_lines(known_source(src, known_at), f"{path}/then"), "now": corrected_report_lines(src, f"{path}/now")}
    both = None
    for side, lines in sides.items():
        rows = lines.select("report", "item", *[
            (F.col(c) if s == side else F.lit(None).cast(lines.schema[c].dataType)).alias(f"{c}_{s}") for s in sides for c in ("transactions", "amount")])
        both = rows if both is None else both.unionByName(rows)
    return both.groupBy("report", "item").agg(*[F.max(f"{c}_{s}").alias(f"{c}_{s}") for s in sides for c in ("transactions", "amount")])


def report_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """What corrections and late postings have changed in the five reports since the default date."""
    return restatements(Sources(spark, source_dir))
