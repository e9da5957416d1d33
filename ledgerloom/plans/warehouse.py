"""Incremental warehouse refresh: watermarks, extraction, batches, corrections, compaction.

Each warehouse target (customer dimension, account dimension, transaction fact) keeps its own
load bookmark, read from the target's commit markers: the newest ``updated_at`` among its visible
rows, cut to whole seconds. A refresh extracts the source rows changed strictly after it,
transforms them, and appends them as one batch. Readers resolve versions, so a rerun that
fetches the newest second again adds no visible duplicates.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import floor_to_second, ntz, year_month
from ledgerloom.operators.current import current_rows, greatest_per_key
from ledgerloom.operators.versioned import VersionedTable
from ledgerloom.plans.model import ORDER_COLUMNS, dim_account, dim_customer_rows, fact_rows
from ledgerloom.schemas import DEFAULT_AS_OF, EPOCH, SOURCE_SCHEMAS, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources

log = logging.getLogger(__name__)

WATERMARK_FLOOR = dt.datetime(1971, 1, 1)
TARGETS = ("dim_customer", "dim_account", "fact_transactions")
SOURCE_OF = {"dim_customer": "customers", "dim_account": "accounts", "fact_transactions": "transactions"}
SOURCE_KEY = {"customers": "customer_id", "accounts": "account_id", "transactions": "transaction_id"}

# Order of versions: updated_at, then the source row's columns left to right, nulls lowest.
VERSION_ORDER = {
    "dim_customer": ("updated_at", "first_name", "last_name", "has_email", "email", "phone_number", "date_of_birth", "created_at"),
    "dim_account": ("updated_at",),
    "fact_transactions": ("updated_at", "account_id", "has_card", "card_id", "reference_number", "transaction_type",
                          "amount", "currency_code", "transaction_date", "status", "has_description", "description"),
}


# --------------------------------------------------------------------------------------------
# Watermarks and extraction.

def watermark_of(df: DataFrame, col: str = "updated_at") -> DataFrame:
    """One-row frame: the newest ``col`` cut to whole seconds, or the epoch when there is none
    or it is older than 1971."""
    m = floor_to_second(F.max(F.col(col)))
    return df.agg(
        F.when(m >= ntz(WATERMARK_FLOOR), m).otherwise(ntz(EPOCH)).alias("watermark")
    )


def read_watermark(df: DataFrame, col: str = "updated_at") -> dt.datetime:
    """The watermark as a driver-side value, to be used as a literal in the extract filter
    (a literal is pushed down into the Parquet scan or the JDBC query)."""
    return watermark_of(df, col).first()["watermark"]


def extract_changes(df: DataFrame, watermark: dt.datetime, key: str | None = None) -> DataFrame:
    """Rows changed strictly after the watermark; rows at it, or with null times, are not taken."""
    cond = F.col("updated_at") > ntz(watermark)
    if key:
        cond = cond & F.col(key).isNotNull()
    return df.where(cond)


def high_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bookmark of each versioned source table."""
    src = Sources(spark, source_dir)
    parts = [watermark_of(src[t]).select(F.lit(t).alias("table_name"), "watermark")
             for t in ("customers", "accounts", "cards", "transactions")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DEFAULT_EXTRACT_WATERMARK = dt.datetime(2025, 12, 1)


def incremental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions changed strictly after the default watermark, as one refresh batch takes them."""
    return extract_changes(Sources(spark, source_dir).transactions, DEFAULT_EXTRACT_WATERMARK)


def latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions read as a versioned table keyed like the warehouse fact (date and id)."""
    return latest_version_of(Sources(spark, source_dir).transactions)


def latest_version_of(transactions: DataFrame, keys=("transaction_date", "transaction_id")) -> DataFrame:
    return greatest_per_key(transactions, list(keys), ("updated_at",), drop_null_keys=["transaction_id"])


# --------------------------------------------------------------------------------------------
# Corrections.

def corrected_transactions(transactions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Current transactions with the newest applicable correction applied.

    A correction applies when its transaction exists and its ``corrected_at`` is strictly after
    the transaction's current ``updated_at``; the winner has the greatest corrected_at, then
    received_at, then correction_id. Exact repeated corrections count once.
    """
    cur = current_rows(transactions, "transaction_id")
    corr = corrections.distinct()
    stamps = cur.select("transaction_id", F.col("updated_at").alias("__current_at"))
    applicable = corr.join(stamps, "transaction_id").where(F.col("corrected_at") > F.col("__current_at"))
    winners = applicable.groupBy("transaction_id").agg(
        F.max(F.struct("corrected_at", "received_at", "correction_id", "new_status")).alias("w")
    )
    j = cur.join(winners, "transaction_id", "left")
    has = F.col("w").isNotNull()
    cols = []
    for c in SOURCE_SCHEMAS["transactions"].fieldNames():
        if c == "status":
            cols.append(F.when(has, F.col("w.new_status")).otherwise(F.col("status")).alias(c))
        elif c == "updated_at":
            cols.append(F.when(has, F.col("w.corrected_at")).otherwise(F.col("updated_at")).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(F.col("w.correction_id").alias("correction_id"))
    return j.select(*cols)


def write_corrected_source(transactions: DataFrame, corrections: DataFrame, out_path: str) -> None:
    """Write the corrected transactions where the next refresh reads its source."""
    corrected_transactions(transactions, corrections).write.mode("errorifexists").parquet(out_path)


def apply_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the correction feed and write the corrected transactions for the next refresh."""
    src = Sources(spark, source_dir)
    out = f"{fresh_work_dir(spark, 'corrected')}/transactions.parquet"
    write_corrected_source(src.transactions, src.status_corrections, out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------------------------
# The warehouse.

@dataclass
class Warehouse:
    """The three versioned warehouse tables under one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root.rstrip('/')}/{name}", WAREHOUSE_SCHEMAS[name], WAREHOUSE_KEYS[name],
            partition_by="txn_month" if name == "fact_transactions" else None,
            version_order=VERSION_ORDER[name],
            order_columns=T.StructType.fromDDL(ORDER_COLUMNS[name]) if name in ORDER_COLUMNS else None,
            repairable=True,
        )

    def watermark(self, name: str) -> dt.datetime:
        """Where the next extract of a target starts: its newest change time, as ``watermark_of`` cuts it."""
        newest = self.table(name).newest()
        return EPOCH if newest is None or newest < WATERMARK_FLOOR else newest.replace(microsecond=0)

    def reset(self) -> None:
        """Empty all three tables (a new, empty generation each)."""
        for t in TARGETS:
            self.table(t).create_empty()


def fee_above_amount_metric():
    return F.count_if((F.col("transaction_type") == "CASHOUT") & (F.col("fee_amount") > F.col("amount"))).alias("fee_gt_amount")


def target_rows(target: str, batch: DataFrame, lookups: Sources, as_of: dt.date | None = None) -> DataFrame:
    """Transform one target's extracted source rows into the target's columns."""
    if target == "dim_customer":
        return dim_customer_rows(batch, as_of or DEFAULT_AS_OF, order_columns=True)
    if target == "dim_account":
        return batch
    return fact_rows(
        batch, dim_account(lookups.accounts),
        {"purchase": lookups.purchase, "cashout": lookups.cashout, "transfers": lookups.transfers},
        order_columns=True,
    )


@dataclass
class RefreshResult:
    table_name: str
    watermark_before: dt.datetime
    rows_written: int
    metrics: dict


def only_looked_up(batch: DataFrame, lookups: Sources) -> Sources:
    """``lookups`` reduced to the accounts and details that a batch of transactions names.

    The keys of a small batch are sent to the scans of the lookup tables, so that only matching
    rows are shuffled.
    """
    def named(table: str, key: str, by: str) -> DataFrame:
        keys = batch.select(F.col(by).alias("__named")).distinct()
        return lookups[table].join(keys, F.col(key) == F.col("__named"), "left_semi")

    return lookups.override(
        accounts=named("accounts", "account_id", "account_id"), purchase=named("purchase", "purchase_id", "reference_number"),
        cashout=named("cashout", "cashout_id", "reference_number"), transfers=named("transfers", "transfer_id", "reference_number"))


def refresh_warehouse(wh: Warehouse, changes: Sources, lookups: Sources | None = None) -> list[RefreshResult]:
    """One refresh of all three targets, each from its own watermark.

    ``changes`` provides the rows to extract; ``lookups`` the account owners and details the
    fact joins (by default the same snapshot).
    """
    lookups = lookups or changes
    results = []
    for target in TARGETS:
        table = wh.table(target)
        wm = wh.watermark(target)
        source = SOURCE_OF[target]
        batch = extract_changes(changes[source], wm, SOURCE_KEY[source])
        metrics = [fee_above_amount_metric()] if target == "fact_transactions" else []
        later = target == "fact_transactions" and wm > EPOCH
        res = table.append(target_rows(target, batch, only_looked_up(batch, lookups) if later else lookups), metrics)
        quality = res.metrics
        if target == "fact_transactions" and res.rows:
            log.info("fact batch %s: %d rows, %d cash-outs with a fee above the amount",
                     res.batch_id, res.rows, int(quality.get("fee_gt_amount") or 0))
        results.append(RefreshResult(target, wm, res.rows, quality))
    return results


def warehouse_status(wh: Warehouse, results: list[RefreshResult] | None = None) -> DataFrame:
    """Per target: rows written by the last refresh (if given), visible current rows, watermark."""
    spark = wh.spark
    parts = []
    written = {r.table_name: r.rows_written for r in results or []}
    for target in TARGETS:
        table = wh.table(target)
        cur = table.current_keys().agg(
            F.count(F.lit(1)).cast("bigint").alias("current_rows"))
        parts.append(cur.select(
            F.lit(target).alias("table_name"),
            F.lit(written.get(target, 0)).cast("bigint").alias("rows_written"),
            "current_rows", ntz(wh.watermark(target)).alias("watermark"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return spark.createDataFrame(out.collect(), out.schema)


def initial_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First refresh into an empty warehouse: every source row loads into its target."""
    wh = Warehouse(spark, fresh_work_dir(spark, "warehouse"))
    results = refresh_warehouse(wh, Sources(spark, source_dir))
    return warehouse_status(wh, results)


def warehouse_full_rebuild(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Empty the three warehouse tables and reload everything from the source.

    Picks up deletes and detail-only edits that incremental refreshes do not move.
    """
    wh = Warehouse(spark, warehouse_root or fresh_work_dir(spark, "warehouse"))
    wh.reset()
    refresh_warehouse(wh, Sources(spark, source_dir))
    return warehouse_status(wh).drop("rows_written")


def correction_refresh(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Apply the correction feed to the source transactions, then refresh the warehouse.

    Without a warehouse root, a warehouse is first loaded from the source. Only the
    transactions whose corrected ``updated_at`` lies after the fact's watermark move.
    """
    src = Sources(spark, source_dir)
    if warehouse_root is None:
        wh = Warehouse(spark, fresh_work_dir(spark, "warehouse"))
        refresh_warehouse(wh, src)
    else:
        wh = Warehouse(spark, warehouse_root)
    corrected_path = f"{fresh_work_dir(spark, 'source')}/transactions.parquet"
    write_corrected_source(src.transactions, src.status_corrections, corrected_path)
    corrected = spark.read.parquet(corrected_path).select(*SOURCE_SCHEMAS["transactions"].fieldNames())
    results = refresh_warehouse(wh, src.override(transactions=corrected))
    return warehouse_status(wh, results)


# --------------------------------------------------------------------------------------------
# Batches and layout.

def batch_quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact as one batch and report its size and fee anomalies, counted during the write."""
    from ledgerloom.plans.model import fact_transactions

    table = Warehouse(spark, fresh_work_dir(spark, "warehouse")).table("fact_transactions")
    res = table.append(fact_transactions(Sources(spark, source_dir)), [fee_above_amount_metric()])
    return spark.createDataFrame(
        [(res.rows, int(res.metrics.get("fee_gt_amount") or 0))], "rows bigint, fee_gt_amount bigint"
    )


def write_month_partitioned(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by calendar month, ordered by date then id in each partition.

    Range partitioning on (month, date, id) splits a busy month over many tasks and gives
    every file a sorted, non-overlapping slice of its month.
    """
    order = ["txn_month", "transaction_date", "transaction_id"]
    (
        fact.withColumn("txn_month", year_month(F.col("transaction_date")))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .write.mode("errorifexists").partitionBy("txn_month").parquet(path)
    )


def month_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Rows and date range of each month partition of a month-partitioned fact."""
    return spark.read.parquet(path).groupBy("txn_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def month_partitioned_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact by calendar month and report each month's partition."""
    from ledgerloom.plans.model import fact_transactions

    path = f"{fresh_work_dir(spark, 'fact_by_month')}/fact_transactions"
    write_month_partitioned(fact_transactions(Sources(spark, source_dir)), path)
    return month_partitions(spark, path)


COMPACTION_KEYS = ("transaction_date", "transaction_id")


def compact_fact(wh: Warehouse, keys=COMPACTION_KEYS) -> DataFrame:
    """Rewrite the fact keeping the newest version per key, publish it, and return its rows."""
    table = wh.table("fact_transactions")
    table.compact(keys)
    return table.read_versions().drop("_batch_id")


def create_tables(spark: SparkSession, source_root: str, warehouse_root: str) -> None:
    """Create, or reset to empty, the seven source tables and the three warehouse tables.

    Source tables are written as empty typed Parquet datasets in a new snapshot published by
    its marker; warehouse tables get a new, empty generation. Safe to repeat.
    """
    from ledgerloom.operators.versioned import FileStore
    from ledgerloom.schemas import SOURCE_TABLES
    from ledgerloom.sources.snapshot import PUBLISHED, _snapshots

    root = source_root.rstrip("/")
    fs = FileStore(spark, root)
    made, published = _snapshots(fs, root)
    n = max(made + published + [-1]) + 1
    for t in SOURCE_TABLES:
        spark.createDataFrame([], SOURCE_SCHEMAS[t]).write.mode("errorifexists").parquet(f"{root}/snap={n}/{t}.parquet")
    fs.touch(f"{root}/{PUBLISHED}{n}")
    Warehouse(spark, warehouse_root).reset()
