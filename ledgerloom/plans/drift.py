"""Find and repair warehouse rows that disagree with the source.

Incremental refreshes move rows by change time, so they miss late rows with old times, deletes and
edits of detail tables. A full rebuild would find them by writing everything again; this job
compares the visible rows with what the source gives now and writes the differing ones only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.current import current_rows
from ledgerloom.operators.versioned import VersionedTable
from ledgerloom.plans.model import dim_account, dim_customer_rows, fact_rows
from ledgerloom.plans.warehouse import TARGETS, Warehouse
from ledgerloom.schemas import DEFAULT_AS_OF
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources


def expected_rows(target: str, src: Sources, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rows that readers of a target should see for the present source."""
    if target == "dim_customer":
        return dim_customer_rows(current_rows(src.customers, "customer_id"), as_of, order_columns=True)
    if target == "dim_account":
        return dim_account(src.accounts)
    details = {"purchase": src.purchase, "cashout": src.cashout, "transfers": src.transfers}
    return fact_rows(current_rows(src.transactions, "transaction_id"), dim_account(src.accounts), details, order_columns=True,
                     counted=src.transactions, by_id=True)


def replace_differing(table: VersionedTable, have: DataFrame, want: DataFrame, path: str) -> DataFrame:
    """Make the rows that readers see for the keys of ``have`` and ``want`` equal to ``want``; returns what differed.

    ``have`` comes from ``read_latest``. The differences (have_key, have, want_key, want, problem) are written to
    the new folder ``path`` first, as the repair changes what the comparison reads. Rows that agree are not written.
    """
    (key,) = table.keys
    visible = table.schema.names
    pairs = have.select(F.col(key).alias("have_key"), F.struct(*have.columns).alias("have")).join(
        want.select(F.col(key).alias("want_key"), F.struct(*want.columns).alias("want")), F.col("have_key") == F.col("want_key"), "full")
    shown = F.col("have_key").isNotNull() & F.col("have._removed").isNull()
    same = F.struct(*[f"have.{c}" for c in visible]).eqNullSafe(F.struct(*[f"want.{c}" for c in visible]))
    problem = F.when(~shown & F.col("want_key").isNotNull(), "missing").when(shown & F.col("want_key").isNull(), "extra").when(shown & ~same, "stale")
    pairs.withColumn("problem", problem).where("problem is not null").write.parquet(path)
    differing = want.sparkSession.read.parquet(path)

    extra = F.col("problem") == "extra"
    columns = [F.when(extra, F.col(f"have.{c}")).otherwise(F.col(f"want.{c}")).alias(c) for c in want.columns]
    table.append_repairs(differing.select(*columns, F.col("have._outranks").alias("_outranks"), F.when(extra, True).alias("_removed")))
    return differing


def repair_drift(wh: Warehouse, src: Sources, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Make all three targets agree with ``src``; returns (table_name, row_key, problem) of the rows that did not.

    ``problem`` is missing (not in the warehouse), extra (only there) or stale (different). Rows
    that agree are not written, and a second run finds nothing.
    """
    found = None
    for target in TARGETS:
        table = wh.table(target)
        differing = replace_differing(table, table.read_latest(), expected_rows(target, src, as_of), f"{fresh_work_dir(wh.spark, 'drift')}/{target}")
        rows = differing.select(F.lit(target).alias("table_name"), F.coalesce("have_key", "want_key").alias("row_key"), "problem")
        found = rows if found is None else found.unionByName(rows)
    return found
