"""Integrity checks, the publish gate, quarantine and de-duplication of source tables,
and audits of how source rows change over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas as C
from ledgerloom.functions.columns import ntz
from ledgerloom.operators import rules
from ledgerloom.operators.current import current_rows, greatest_row_per_key
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources


def source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The seven source tables of a snapshot, by name."""
    src = Sources(spark, source_dir)
    return {t: src[t] for t in C.SOURCE_TABLES}


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per offending cell: (table_name, column_name, row_key, value)."""
    return rules.check_types(source_tables(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per required column with its number of null cells (zeros included)."""
    return rules.check_not_null(source_tables(spark, source_dir))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values stored in two or more rows, plus one row per table with null keys."""
    return rules.check_primary_key(source_tables(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null values of the unique columns stored in two or more rows."""
    return rules.check_unique(source_tables(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference values that resolve to no parent row, with the child rows holding each."""
    return rules.check_foreign_key(source_tables(spark, source_dir))


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded values outside their allowed enumeration, with the rows holding each."""
    return rules.check_domain(source_tables(spark, source_dir))


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each numeric or date bound; one row per bound, zeros included."""
    return rules.check_range(source_tables(spark, source_dir))


def check_time_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows changed before they were created, opened, issued or transacted; four rows always."""
    return rules.check_time_order(source_tables(spark, source_dir))


def check_self_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored transfers whose source and destination are the same account."""
    return rules.check_self_transfer(source_tables(spark, source_dir))


def rule_violation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per (table, rule) over all nine rules, zero counts included."""
    return rules.rule_violation_summary(source_tables(spark, source_dir))


# ------------------------------------------------------------------------------------------
# Quarantine.

def quarantine_split(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table split into passing and quarantined rows; return the quarantined list.

    Each table is evaluated and written in a single pass, partitioned by ``split``
    (``passing`` or ``quarantine``): ``<out_dir>/<table>/split=passing`` holds the unchanged
    rows that break no rule, ``split=quarantine`` the others with their ``reasons``. Every
    stored row lands in exactly one of the two.
    """
    spark = next(iter(tables.values())).sparkSession
    for table, df in tables.items():
        judged = rules.row_reasons(table, df, tables)
        (
            judged.withColumn("split", F.when(F.size("__reasons") > 0, "quarantine").otherwise("passing"))
            .withColumnRenamed("__reasons", "reasons")
            .write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/{table}")
        )
    parts = []
    for table in tables:
        key = C.PRIMARY_KEYS[table]
        q = spark.read.parquet(f"{out_dir}/{table}").where(F.col("split") == "quarantine")
        parts.append(q.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "reasons"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_passing(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The passing rows of one table written by ``quarantine_split``, in their own columns."""
    df = spark.read.parquet(f"{out_dir}/{table}").where(F.col("split") == "passing")
    return df.select(*C.SOURCE_SCHEMAS[table].fieldNames())


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split every source table into passing and quarantined rows; return the quarantined list."""
    return quarantine_split(source_tables(spark, source_dir), fresh_work_dir(spark, "quarantine"))


# ------------------------------------------------------------------------------------------
# De-duplication.

VERSIONED = ("customers", "accounts", "cards", "transactions")


def deduplicate_table(table: str, df: DataFrame) -> DataFrame:
    """One current row per non-null key (first column); exact repeats and older versions dropped."""
    key = C.PRIMARY_KEYS[table]
    return current_rows(df, key) if table in VERSIONED else greatest_row_per_key(df, key)


def deduplicate_sources(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write one de-duplicated table per source table and report rows in and out."""
    spark = next(iter(tables.values())).sparkSession
    stats = []
    for table, df in tables.items():
        key = C.PRIMARY_KEYS[table]
        deduplicate_table(table, df).write.mode("errorifexists").parquet(f"{out_dir}/{table}")
        written = spark.read.parquet(f"{out_dir}/{table}").agg(F.count(F.lit(1)).alias("rows_out"))
        counted = df.agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col(key).isNull()).alias("null_keys")
        )
        stats.append(counted.crossJoin(written).select(
            F.lit(table).alias("table_name"),
            F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint"), F.col("null_keys").cast("bigint"),
        ))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def source_deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one de-duplicated table per source table and report rows in and out."""
    return deduplicate_sources(source_tables(spark, source_dir), fresh_work_dir(spark, "deduplicated"))


# ------------------------------------------------------------------------------------------
# Change audits.

FUTURE_AS_OF = dt.datetime(2026, 3, 1)


def future_dated_changes(tables: dict[str, DataFrame], as_of: dt.datetime = FUTURE_AS_OF) -> DataFrame:
    """Stored rows stamped after ``as_of``; such a row would freeze a refresh watermark."""
    parts = []
    for table in VERSIONED:
        key = C.PRIMARY_KEYS[table]
        parts.append(
            tables[table].where(F.col("updated_at") > ntz(as_of))
            .select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "updated_at")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def future_dated_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows stamped after ``as_of``; such a row would freeze a refresh watermark."""
    return future_dated_changes(source_tables(spark, source_dir))


def status_transitions(transactions: DataFrame) -> DataFrame:
    """Status changes between consecutive distinct stored versions of each transaction.

    Versions are range-partitioned on (transaction_id, version order), so a transaction with
    very many versions is split over several partitions in order. Steps inside each piece
    come from a window over (transaction_id, piece); the step between two adjacent pieces of
    one transaction comes from the last version of the one and the first of the next.
    """
    cols = transactions.columns
    order = ["updated_at"] + [c for c in cols if c not in ("transaction_id", "updated_at")]
    asc = [F.col(c).asc_nulls_first() for c in order]
    versions = transactions.where(F.col("transaction_id").isNotNull()).distinct()
    ranged = versions.repartitionByRange(F.col("transaction_id"), *asc).withColumn("__piece", F.spark_partition_id())
    w = Window.partitionBy("transaction_id", "__piece").orderBy(*asc)
    inner = ranged.select(
        "transaction_id",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("__n"),
    ).where(F.col("__n") > 1).drop("__n")
    packed = F.struct(*[F.col(c) for c in order], F.col("status").alias("__status"))
    ends = ranged.groupBy("transaction_id", "__piece").agg(
        F.min(packed).alias("__first"), F.max(packed).alias("__last"))
    w2 = Window.partitionBy("transaction_id").orderBy("__piece")
    across = ends.select(
        "transaction_id",
        F.lag(F.col("__last.__status")).over(w2).alias("from_status"),
        F.col("__first.__status").alias("to_status"),
        F.row_number().over(w2).alias("__k"),
    ).where(F.col("__k") > 1).drop("__k")
    return inner.unionByName(across).groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("steps"),
        F.count_distinct("transaction_id").cast("bigint").alias("transactions"),
    )


def status_transition_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes between consecutive distinct stored versions of each transaction."""
    return status_transitions(Sources(spark, source_dir).transactions)


def late_arrivals(corrections: DataFrame) -> DataFrame:
    """Per arrival day: corrections received, those over 24 hours late, and the longest delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("corrected_at"), F.col("received_at"))
    return corrections.distinct().groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("received"),
        F.count_if(delay_us > F.lit(86_400_000_000)).cast("bigint").alias("late"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival day: corrections received, those over 24 hours late, and the longest delay."""
    return late_arrivals(Sources(spark, source_dir).status_corrections)
