"""Bring the fact up to date after changes to any of the tables that it joins.

Refreshes by change time see new versions of transactions only. A new owner of an account or an
edited detail changes fact rows whose transactions did not change. Here the changed rows of each input
are joined with the transactions, which gives the fact rows that they can reach; only those are built
again, and only those that came out different are written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.current import current_rows
from ledgerloom.plans.drift import replace_differing
from ledgerloom.plans.model import DETAIL_COLUMNS, dim_account, fact_rows
from ledgerloom.plans.warehouse import Warehouse, only_looked_up
from ledgerloom.session import checkpoint_root, fresh_work_dir
from ledgerloom.sources.tables import Sources


def reached_transactions(transactions: DataFrame, changed: Mapping[str, DataFrame]) -> DataFrame:
    """(transaction_id) of the fact rows that changed source rows can reach.

    ``changed`` maps transactions, accounts, purchase, cashout or transfers to the changed rows, of
    which only the keys count; deleted rows are given as they were.
    """
    reached = []
    if "transactions" in changed:
        reached.append(changed["transactions"].select("transaction_id"))
    if "accounts" in changed:
        reached.append(transactions.join(changed["accounts"].select("account_id"), "account_id", "left_semi").select("transaction_id"))
    details = [changed[t].select(F.col(key).alias("reference_number")) for t, (key, _) in DETAIL_COLUMNS.items() if t in changed]
    if details:
        reached.append(transactions.join(reduce(DataFrame.union, details), "reference_number", "left_semi").select("transaction_id"))
    return reduce(DataFrame.union, reached).where("transaction_id is not null").distinct()


def refresh_from_inputs(wh: Warehouse, src: Sources, changed: Mapping[str, DataFrame]) -> DataFrame:
    """Make the stored fact what ``src`` gives now, after the ``changed`` rows (as in ``reached_transactions``).

    Returns (transaction_id, change, changed_columns) of the fact rows that appeared (insert), vanished
    (delete) or differ (update). Change times play no part. A second run finds and writes nothing.
    """
    checkpoint_root(wh.spark)
    reached = reached_transactions(src.transactions, changed).checkpoint()
    batch = src.transactions.join(reached, "transaction_id", "left_semi")
    named = only_looked_up(batch, src)
    want = fact_rows(current_rows(batch, "transaction_id"), dim_account(named.accounts),
                     {t: named[t] for t in DETAIL_COLUMNS}, order_columns=True, counted=batch)
    table = wh.table("fact_transactions")
    differing = replace_differing(table, table.read_latest(reached), want, f"{fresh_work_dir(wh.spark, 'inputs')}/fact_transactions")
    names = F.array(*[F.when(~F.col(f"have.{c}").eqNullSafe(F.col(f"want.{c}")), F.lit(c)) for c in sorted(table.schema.names)])
    update = F.col("problem") == "stale"
    return differing.select(
        F.coalesce("have_key", "want_key").alias("transaction_id"),
        F.when(update, "update").when(F.col("problem") == "missing", "insert").otherwise("delete").alias("change"),
        F.when(update, F.array_compact(names)).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
