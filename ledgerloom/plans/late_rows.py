"""Load source rows that arrived late, with change times below the watermark.

Refreshes never look below the watermark. Comparing everything would find late rows, at the cost of a
full load. Here source and warehouse are compared by digests of their keys and change times: months
first, then the days of months that differ. Whole rows are read for the days that differ only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import month_start, ntz
from ledgerloom.plans.warehouse import EPOCH, SOURCE_KEY, SOURCE_OF, TARGETS, Warehouse, extract_changes, only_looked_up, target_rows
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources

_AT = "updated_at"


def _digests(rows: DataFrame, key: str, period: Column, accounts: DataFrame | None = None) -> DataFrame:
    """(period, n, low, high): rows per period with two digests of their keys and change times, in any order.

    With ``accounts``, rows of other accounts don't count; rows are summed per account before that is looked up.
    """
    by = [period.alias("period"), *(["account_id"] if accounts is not None else [])]
    out = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(F.hash(key, _AT).cast("long")).alias("low"), F.bit_xor(F.xxhash64(key, _AT)).alias("high"))
    if accounts is None:
        return out
    known = accounts.select("account_id").distinct()
    return out.join(known, "account_id", "left_semi").groupBy("period").agg(F.sum("n").alias("n"), F.sum("low").alias("low"), F.bit_xor("high").alias("high"))


def _differing(a: DataFrame, b: DataFrame) -> list[dt.date]:
    """The periods (one row each, so few) whose digests differ."""
    same = F.struct("a.n", "a.low", "a.high").eqNullSafe(F.struct("b.n", "b.low", "b.high"))
    pairs = a.alias("a").join(b.alias("b"), F.col("a.period") == F.col("b.period"), "full")
    return sorted(r[0] for r in pairs.where(~same).select(F.coalesce("a.period", "b.period")).collect())


def _within(days: list[dt.date]) -> Column:
    """Whether the change time lies on one of ``days``, as ranges that reach the scan."""
    spans: list[list[dt.date]] = []
    for day in days:
        if spans and spans[-1][1] == day:
            spans[-1][1] = day + dt.timedelta(days=1)
        else:
            spans.append([day, day + dt.timedelta(days=1)])
    at = lambda d: ntz(dt.datetime.combine(d, dt.time()))
    return reduce(Column.__or__, [(F.col(_AT) >= at(a)) & (F.col(_AT) < at(b)) for a, b in spans])


def days_that_differ(source: DataFrame, stored: DataFrame, key: str, accounts: DataFrame | None = None) -> list[dt.date]:
    """Days on which ``source`` and ``stored`` hold different keys and change times, found by way of months."""
    months = _differing(_digests(source, key, month_start(F.col(_AT)), accounts), _digests(stored, key, month_start(F.col(_AT))))
    if not months:
        return []
    days = [m + dt.timedelta(days=i) for m in months for i in range(31) if (m + dt.timedelta(days=i)).month == m.month]
    day = F.to_date(_AT)
    return _differing(_digests(source.where(_within(days)), key, day, accounts), _digests(stored.where(_within(days)), key, day))


def load_late_rows(wh: Warehouse, src: Sources) -> DataFrame:
    """Append the rows that a first load of ``src`` would write and the warehouse lacks, repeated ones as often as they lack.

    Returns (table_name, changed_day, rows_before, rows_added) of the days with such rows. Where a late row
    has the same change time as a stored one, the rows decide which is newer, as if they had come together. A second run
    returns and writes nothing.
    """
    reports = []
    for target in TARGETS:
        table, source = wh.table(target), SOURCE_OF[target]
        key = SOURCE_KEY[source]
        fact = target == "fact_transactions"
        rows, stored = extract_changes(src[source], EPOCH, key), table.read_stored()
        days = days_that_differ(rows, stored, key, src.accounts if fact else None)
        if not days:
            continue
        batch = rows.where(_within(days))
        want = target_rows(target, batch, only_looked_up(batch, src) if fact else src)
        there = stored.where(_within(days))
        path = f"{fresh_work_dir(wh.spark, 'late')}/{target}"
        # Written before the append, which changes what is compared.
        want.select(*there.columns).exceptAll(there).write.parquet(f"{path}/rows")
        late = wh.spark.read.parquet(f"{path}/rows")
        day = F.to_date(_AT).alias("changed_day")
        before = there.groupBy(day).agg(F.count(F.lit(1)).alias("rows_before"))
        late.groupBy(day).agg(F.count(F.lit(1)).alias("rows_added")).join(before, "changed_day", "left").select(
            F.lit(target).alias("table_name"), "changed_day", F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
            "rows_added").write.parquet(f"{path}/report")
        # The batch that holds each key's newest version, if it ties with the late row.
        newest = table.read_latest(late.select(key).distinct()).select(F.col(key).alias("of_key"), F.col(_AT).alias("of_at"), F.col("_ranks_as").alias("of_batch"))
        table.append_repairs(late.join(newest, (F.col(key) == F.col("of_key")) & (F.col(_AT) == F.col("of_at")), "left").select(
            *late.columns, F.col("of_batch").cast("int").alias("_ranks_as")))
        reports.append(wh.spark.read.parquet(f"{path}/report"))
    if not reports:
        return wh.spark.createDataFrame([], "table_name string, changed_day date, rows_before long, rows_added long")
    return reduce(DataFrame.unionByName, reports)
