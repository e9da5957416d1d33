"""Structured Streaming jobs over change feeds.

A feed is a folder that producers drop Parquet files into (any order, any batching,
redeliveries allowed). Each job reads its feed with ``readStream``, keeps its progress in a
checkpoint folder, and writes exactly once: micro-batches are appended to versioned tables
with their epoch (a replayed epoch is skipped), and file sinks rely on the sink's own commit log.

Results are order-independent by construction: targets keep every arriving version and
resolve the newest one by a total order on the row, so arrival order, batch sizes and restarts
do not change the final answer. Newest versions of transactions are kept in key buckets, so that a
micro-batch touches only its own; small tables are compacted each time they hold ``COMPACT_AFTER``
batches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import floor_to_hour, month_start
from ledgerloom.operators import rules
from ledgerloom.operators.busy_keys import join_busy
from ledgerloom.operators.current import current_rows, greatest_per_key
from ledgerloom.operators.keyed import KeyedTable
from ledgerloom.operators.versioned import VersionedTable
from ledgerloom.plans.model import ORDER_COLUMNS, dim_account, fact_rows
from ledgerloom.plans.warehouse import VERSION_ORDER, only_looked_up
from ledgerloom.schemas import CORRECTIONS_SCHEMA, SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from ledgerloom.sources.tables import Sources

COMPACT_AFTER = 100

TXN_COLS = SOURCE_SCHEMAS["transactions"].fieldNames()
# Versions of one transaction compare by updated_at, then the remaining columns left to right.
TXN_ORDER = ["updated_at"] + [c for c in TXN_COLS if c not in ("transaction_id", "updated_at")]


def read_feed(spark: SparkSession, feed_dir: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A feed folder of Parquet files as a stream."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(feed_dir)


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; progress is checkpointed."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a static lookup once per run and read it back, so micro-batches do not recompute it."""
    path = f"{path}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _append(table: VersionedTable, rows: DataFrame, epoch: int) -> None:
    """Append a micro-batch once, and compact a table that has grown to many batches."""
    table.append(rows, epoch=epoch)
    if len(table.commits()) >= COMPACT_AFTER:
        table.compact()


# --------------------------------------------------------------------------------------------
# Fact upsert.

def fact_target(spark: SparkSession, root: str) -> KeyedTable:
    """The streamed fact: newest version per transaction, ties by the row itself (not by arrival)."""
    fields = WAREHOUSE_SCHEMAS["fact_transactions"].fields + T.StructType.fromDDL(ORDER_COLUMNS["fact_transactions"]).fields
    return KeyedTable(spark, root, T.StructType(fields), ["transaction_id"], VERSION_ORDER["fact_transactions"])


def stream_fact_upsert(spark: SparkSession, feed_dir: str, lookups: Sources, work_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Keep the fact current from the transactions change feed; returns the target's current rows.

    Each micro-batch looks up only the accounts and details that its transactions name, and rewrites
    only the buckets of the fact that they lie in.
    """
    target = fact_target(spark, f"{work_dir}/fact")

    def merge(batch: DataFrame, epoch: int) -> None:
        # Versions of unknown accounts are kept (null customer) so that they still replace
        # older versions; the read below leaves such transactions out, as the fact does.
        named = only_looked_up(batch, lookups)
        details = {"purchase": named.purchase, "cashout": named.cashout, "transfers": named.transfers}
        target.upsert(fact_rows(batch, dim_account(named.accounts), details, owner_join="left", order_columns=True), epoch)

    run_until_drained(read_feed(spark, feed_dir, SOURCE_SCHEMAS["transactions"], max_files), merge, f"{work_dir}/checkpoint")
    return target.current().where(F.col("customer_id").isNotNull()).select(*WAREHOUSE_SCHEMAS["fact_transactions"].names)


# --------------------------------------------------------------------------------------------
# Monthly volume with retraction of replaced versions.

REPORT_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("transaction_type", T.StringType()),
    T.StructField("txn_count", T.LongType()), T.StructField("total_amount", T.DecimalType(28, 2)),
])


def _volume_changes(before: DataFrame, arrived: DataFrame, order: list[str]) -> DataFrame:
    """Rows to add to the report: each arrived version that is newer than the one before it, and that one taken back."""
    def row(of: str) -> Column:
        return F.struct(*[F.col(f"{of}.{c}") for c in order])

    def volume(of: str, sign: int) -> Column:
        return F.when((F.col(f"{of}.status") == "SETTLED") & F.col(f"{of}.known"), F.struct(
            month_start(F.col(f"{of}.transaction_date")).alias("month"), F.col(f"{of}.transaction_type").alias("transaction_type"),
            F.lit(sign).cast("bigint").alias("txn_count"), (F.col(f"{of}.amount") * sign).cast("decimal(28,2)").alias("total_amount")))

    pairs = arrived.alias("new").join(before.alias("old"), F.col("new.transaction_id") == F.col("old.transaction_id"), "left")
    newer = pairs.where(F.col("old.transaction_id").isNull() | (row("new") > row("old")))
    return newer.select(F.explode(F.array(volume("new", 1), volume("old", -1))).alias("change")).where(F.col("change").isNotNull()).select("change.*")


def stream_monthly_volume(spark: SparkSession, feed_dir: str, lookups: Sources, work_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Maintain the monthly settled-volume report from the transactions feed.

    A table holds each transaction's newest version so far. A micro-batch looks up the stored
    versions of its own transactions, in their buckets only, takes their volume back from the report
    and adds that of the versions that are newest now. Report rows (months x types) are kept in the same
    way. The versions are written first and read back, so the feed's rows are worked through once; a replayed
    micro-batch compares them with the table as it was before, and so finds what it found first.
    """
    owners = _materialize(lookups.accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct(), f"{work_dir}/owners")
    order = [*TXN_ORDER, "known"]
    seen = KeyedTable(spark, f"{work_dir}/versions", T.StructType(SOURCE_SCHEMAS["transactions"].fields + [T.StructField("known", T.BooleanType())]),
                      ["transaction_id"], order)
    report = KeyedTable(spark, f"{work_dir}/report", REPORT_SCHEMA, ["month", "transaction_type"], buckets=1)

    def fold(batch: DataFrame, epoch: int) -> None:
        named = owners.join(batch.select("account_id").distinct(), "account_id", "left_semi")
        arrived = greatest_per_key(join_busy(batch, named.withColumn("known", F.lit(True)), "account_id", "left")
                                   .select(*TXN_COLS, F.coalesce("known", F.lit(False)).alias("known")), ["transaction_id"], order)
        seen.upsert(arrived, epoch)
        if not report.has_epoch(epoch):
            stored = seen.written(epoch)
            changes = _volume_changes(seen.before(epoch).current(among=stored), stored, order)
            changed = report.current().unionByName(changes)
            report.upsert(changed.groupBy("month", "transaction_type").agg(
                F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount")), epoch)

    run_until_drained(read_feed(spark, feed_dir, SOURCE_SCHEMAS["transactions"], max_files), fold, f"{work_dir}/checkpoint")
    return report.current().where(F.col("txn_count") > 0).orderBy("month", "transaction_type")


# --------------------------------------------------------------------------------------------
# Fee anomaly alerts.

def stream_fee_anomaly_alerts(spark: SparkSession, feed_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """One alert per cash-out whose fee exceeds the cash withdrawn, appended to an alert table.

    Cash-out rows equal in ``cashout_id`` are copies, so the first alerting row per id is the
    alert; the stream's de-duplication state remembers alerted ids across restarts.
    """
    alerts = (
        read_feed(spark, feed_dir, SOURCE_SCHEMAS["cashout"], max_files)
        .where(F.col("fee_amount") > F.col("cashout_amount"))
        .dropDuplicates(["cashout_id"])
        .select("cashout_id", "cashout_channel", "fee_amount", "cashout_amount", "cashout_date")
    )
    q = (
        alerts.writeStream.format("parquet").option("path", f"{work_dir}/alerts")
        .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work_dir}/alerts")


# --------------------------------------------------------------------------------------------
# Corrections.

WINNER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("correction_id", T.LongType()),
    T.StructField("new_status", T.StringType()),
])


def stream_apply_corrections(spark: SparkSession, feed_dir: str, transactions: DataFrame, work_dir: str,
                             max_files: int | None = None) -> DataFrame:
    """Apply status corrections continuously; returns the corrected current transactions.

    Each micro-batch upserts its newest correction per transaction into a table ordered by
    (corrected_at, received_at, correction_id), without looking at the transactions. A correction
    applies when it is effective strictly after its transaction's current change time; if the
    newest does not, no older one does, so the rule is checked once, when the result is read.
    """
    newest = VersionedTable(spark, f"{work_dir}/winners", WINNER_SCHEMA, ["transaction_id"],
                            version_order=["updated_at", "received_at", "correction_id", "new_status"],
                            batch_breaks_ties=False)

    def upsert(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("transaction_id", F.col("corrected_at").alias("updated_at"), "received_at", "correction_id", "new_status")
        _append(newest, greatest_per_key(rows, ["transaction_id"], newest.version_order), epoch)

    run_until_drained(read_feed(spark, feed_dir, CORRECTIONS_SCHEMA, max_files), upsert, f"{work_dir}/checkpoint")
    w = newest.read_current().select(
        F.col("transaction_id").alias("__w_id"), F.col("updated_at").alias("__w_at"), F.col("new_status").alias("__w_status"), "correction_id"
    )
    current = current_rows(transactions, "transaction_id")
    j = current.join(w, (F.col("transaction_id") == F.col("__w_id")) & (F.col("__w_at") > F.col("updated_at")), "left")
    has = F.col("__w_at").isNotNull()
    cols = []
    for c in TXN_COLS:
        if c == "status":
            cols.append(F.when(has, F.col("__w_status")).otherwise(F.col("status")).alias(c))
        elif c == "updated_at":
            cols.append(F.when(has, F.col("__w_at")).otherwise(F.col("updated_at")).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols, "correction_id")


# --------------------------------------------------------------------------------------------
# Streaming quarantine.

def stream_quarantine_transactions(spark: SparkSession, feed_dir: str, parents: Sources, work_dir: str,
                                   max_files: int | None = None) -> DataFrame:
    """Judge each arriving transaction by the row-level rules; write passing and quarantined rows.

    References are checked against the whole accounts and cards tables (stream-static joins).
    The file sink's commit log makes the output exactly-once across restarts.
    """
    accounts = _materialize(parents.accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct(),
                            f"{work_dir}/account_keys")
    cards = _materialize(parents.cards.select("card_id").where(F.col("card_id").isNotNull()).distinct(),
                         f"{work_dir}/card_keys")
    stream = read_feed(spark, feed_dir, SOURCE_SCHEMAS["transactions"], max_files)
    judged = rules.row_reasons("transactions", stream, {"accounts": accounts, "cards": cards})
    out = (
        judged.withColumn("split", F.when(F.size("__reasons") > 0, "quarantine").otherwise("passing"))
        .withColumnRenamed("__reasons", "reasons")
    )
    q = (
        out.writeStream.format("parquet").partitionBy("split").option("path", f"{work_dir}/judged")
        .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return (
        spark.read.parquet(f"{work_dir}/judged").where(F.col("split") == "quarantine")
        .select(F.col("transaction_id").alias("row_key"), "reasons")
    )


# --------------------------------------------------------------------------------------------
# Hourly corrections in event-time windows.

def stream_hourly_corrections(spark: SparkSession, feed_dir: str, work_dir: str, max_files: int | None = None,
                              lateness: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Corrections per hour of effect, accepting a row while its window is at most a day closed.

    A row counts in its window [h, h+1h) of ``corrected_at`` when its ``received_at`` is at
    most ``lateness`` after the window's end; later rows are dropped. Redelivered rows count
    once (the stream remembers correction ids). Each micro-batch adds its counts to the table of
    totals, which is small (one row per hour). A window is final, and is written to the
    closed-window table once, when the feed's arrival clock (greatest received_at seen) has passed
    its acceptance deadline. The feed delivers files in the order of arrival.
    """
    late_us = int(lateness.total_seconds() * 1_000_000)
    window_start = floor_to_hour(F.col("corrected_at"))
    deadline = window_start + F.expr(f"INTERVAL {late_us + 3_600_000_000} MICROSECONDS")
    rows = (
        read_feed(spark, feed_dir, CORRECTIONS_SCHEMA, max_files)
        .dropDuplicates(["correction_id"])
        .withColumn("window_start", window_start)
        .withColumn("deadline", deadline)
    )
    window = "window_start timestamp_ntz, corrections bigint, reversals bigint"
    # The clock is kept as the row without a window.
    totals = VersionedTable(spark, f"{work_dir}/totals", T.StructType.fromDDL(f"{window}, clock timestamp_ntz"), ["window_start"])
    closed = VersionedTable(spark, f"{work_dir}/closed", T.StructType.fromDDL(window), ["window_start"])

    def fold(batch: DataFrame, epoch: int) -> None:
        if not totals.has_epoch(epoch):
            counted = F.when(F.col("received_at") <= F.col("deadline"), F.col("window_start"))
            added = batch.select(counted.alias("window_start"), F.lit(1).cast("bigint").alias("corrections"),
                                 F.when(F.col("new_status") == "REVERSED", 1).otherwise(0).cast("bigint").alias("reversals"),
                                 F.col("received_at").alias("clock"))
            clock = added.select(F.lit(None).cast("timestamp_ntz").alias("window_start"), F.lit(0).cast("bigint").alias("corrections"),
                                 F.lit(0).cast("bigint").alias("reversals"), "clock")
            all_rows = totals.read_versions().drop("_batch_id").unionByName(added.where(F.col("window_start").isNotNull())).unionByName(clock)
            totals.replace(all_rows.groupBy("window_start").agg(
                F.sum("corrections").alias("corrections"), F.sum("reversals").alias("reversals"), F.max("clock").alias("clock")), epoch)
        now = totals.read_versions().where(F.col("window_start").isNull()).select(F.col("clock").alias("now"))
        newly_closed = (
            _window_totals(totals).crossJoin(now)
            .where(F.col("window_start") + F.expr(f"INTERVAL {late_us + 3_600_000_000} MICROSECONDS") < F.col("now"))
            .join(closed.read_versions().select("window_start"), "window_start", "left_anti").drop("now")
        )
        _append(closed, newly_closed, epoch)

    run_until_drained(rows, fold, f"{work_dir}/checkpoint")
    return _window_totals(totals)


def _window_totals(totals: VersionedTable) -> DataFrame:
    return totals.read_versions().where(F.col("window_start").isNotNull()).select("window_start", "corrections", "reversals")
