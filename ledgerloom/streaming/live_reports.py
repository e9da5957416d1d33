"""Keep the five reports current while every table that they come from keeps arriving and changing.

The newest row of each source key is kept in key buckets, and so is what each transaction last added to
the reports. A micro-batch finds the transactions that its rows can reach: its own, those of its accounts and
those of its details. It works out what they add now, and moves the reports by the difference. So
replaced versions, former owners and missing details leave the figures they were in.

All that a micro-batch reads is as it was before it, or what it wrote itself, so a replayed one comes to the same.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import age_band, half_up_ratio, month_start
from ledgerloom.operators.keyed import BUCKETS, KeyedTable
from ledgerloom.plans.model import DETAIL_COLUMNS, fact_rows
from ledgerloom.schemas import DEFAULT_AS_OF, SOURCE_SCHEMAS
from ledgerloom.session import checkpoint_root
from ledgerloom.streaming.jobs import read_feed, run_until_drained

#: Source tables and their keys.
KEYS = {"customers": "customer_id", "accounts": "account_id", "transactions": "transaction_id", **{t: key for t, (key, _) in DETAIL_COLUMNS.items()}}
#: Recipients kept ready to move up into the top ten.
RESERVE, TOP = 1000, 10

_MEASURES = "n long, amount decimal(28,2), extra long"
_ADDED = ("transaction_id string, customer_id string, month date, transaction_type string, settled boolean, amount decimal(18,2), "
          "merchant_category string, cashout_channel string, fee_amount decimal(18,2), destination_account_id string")


def _is(kind: str) -> Column:
    return F.coalesce(F.col("transaction_type") == kind, F.lit(False))


def _totals() -> dict[str, tuple[str, Column, Column, Column]]:
    """Per running total: its group, which transactions count, the money and a further count that they add."""
    no = F.lit(0).cast("long")
    return {
        "monthly_volume": ("month date, transaction_type string", F.col("settled"), F.col("amount"), no),
        "merchant_category_spend": ("merchant_category string", _is("PURCHASE") & F.col("settled"), F.col("amount"), no),
        "cashout_fee_revenue": ("cashout_channel string", _is("CASHOUT"), F.col("fee_amount"), (F.col("fee_amount") > F.col("amount")).cast("long")),
        "recipients": ("destination_account_id string", _is("TRANSFER") & F.col("settled"), F.col("amount"), no),
        "customer_totals": ("customer_id string", F.lit(True), F.col("amount"), no),
    }


class LiveReports:
    """The stored state under ``root``, moved on one micro-batch at a time."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS, reserve: int = RESERVE):
        checkpoint_root(spark)
        self.spark, self.reserve = spark, reserve
        ddl = T.StructType.fromDDL

        def table(name: str, schema: T.StructType, keys: list[str], order=(), n: int = buckets, by=None) -> KeyedTable:
            return KeyedTable(spark, f"{root}/{name}", schema, keys, order, buckets=n, look_up_by=by)

        self.sources = {}
        for name, key in KEYS.items():
            columns = SOURCE_SCHEMAS[name].names
            newest = [c for c in ("updated_at",) if c in columns]
            self.sources[name] = table(name, SOURCE_SCHEMAS[name], [key], [*newest, *[c for c in columns if c not in (key, *newest)]])
        # Which transactions have named an account or a detail.
        self.links = table("links", ddl("value string, transaction_id string"), ["value", "transaction_id"], by=["value"])
        self.added = table("added", ddl(_ADDED), ["transaction_id"])
        small = ("monthly_volume", "merchant_category_spend", "cashout_fee_revenue")
        self.totals = {name: table(name, ddl(f"{group}, {_MEASURES}"), ddl(group).names, n=1 if name in small else buckets) for name, (group, *_) in _totals().items()}
        self.bands = table("age_band_activity", ddl(f"age_band string, {_MEASURES}"), ["age_band"], n=1)
        self.leaders = table("top_transfer_recipients", ddl("list string, leaders array<struct<total:decimal(28,2),id:string,n:long>>, whole boolean"), ["list"], n=1)

    def _move(self, table: KeyedTable, changes: DataFrame, epoch: int) -> None:
        """Add ``changes`` (group, n, amount, extra) to a running total."""
        changes = changes.checkpoint()
        sums = table.before(epoch).current(among=changes).unionByName(changes).groupBy(*table.keys).agg(
            *[F.sum(c).cast(t).alias(c) for c, t in (("n", "long"), ("amount", "decimal(28,2)"), ("extra", "long"))])
        table.upsert(sums, epoch)

    def apply(self, arrived: Mapping[str, DataFrame], epoch: int) -> None:
        """Take in a micro-batch of source rows, in any order and from any of the six tables."""
        for name, table in self.sources.items():
            table.upsert(arrived[name], epoch)
        # Reading what arrived again would read all six feeds. Older versions than the newest that came change nothing.
        came = {name: table.written(epoch) for name, table in self.sources.items()}
        own = came["transactions"]
        named = F.array_compact(F.array(F.concat(F.lit("account "), "account_id"), F.concat(F.lit("detail "), "reference_number")))
        self.links.upsert(own.select(F.explode(named).alias("value"), "transaction_id"), epoch)

        values = [came["accounts"].select(F.concat(F.lit("account "), "account_id").alias("value"))]
        values += [came[t].select(F.concat(F.lit("detail "), KEYS[t]).alias("value")) for t in DETAIL_COLUMNS]
        linked = self.links.current(among=reduce(DataFrame.union, values)).select("transaction_id")
        reached = own.select("transaction_id").union(linked).where("transaction_id is not null").distinct().checkpoint()
        self._move_reports(reached, came["customers"].select("customer_id"), epoch)

    def _now(self, reached: DataFrame) -> DataFrame:
        """What the ``reached`` transactions add to the reports now; nothing but an id if they are not in the fact."""
        txn = self.sources["transactions"].current(among=reached).checkpoint()
        details = {t: self.sources[t].current(among=txn.select(F.col("reference_number").alias(KEYS[t]))) for t in DETAIL_COLUMNS}
        fact = fact_rows(txn, self.sources["accounts"].current(among=txn), details)
        shown = fact.withColumns({"month": month_start(F.col("transaction_date")), "settled": F.coalesce(F.col("status") == "SETTLED", F.lit(False))})
        return reached.join(shown.select(*self.added.schema.names), "transaction_id", "left")

    def _move_reports(self, reached: DataFrame, customers: DataFrame, epoch: int) -> None:
        now = self._now(reached).checkpoint()
        before = self.added.before(epoch).current(among=reached)
        both = now.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1))).where("customer_id is not null").checkpoint()
        self.added.upsert(now, epoch)
        for name, (_, counts, money, extra) in _totals().items():
            table = self.totals[name]
            self._move(table, both.where(counts).groupBy(*table.keys).agg(
                F.sum("sign").cast("long").alias("n"), F.sum(money * F.col("sign")).cast("decimal(28,2)").alias("amount"),
                F.sum(extra * F.col("sign")).cast("long").alias("extra")), epoch)

        # Customers whose totals or birth dates may have changed leave their band and join the present one.
        changed = both.select("customer_id").union(customers).where("customer_id is not null").distinct().checkpoint()

        def in_bands(people: KeyedTable, totals: KeyedTable, sign: int) -> DataFrame:
            active = totals.current(among=changed).where("n > 0").join(people.current(among=changed).select("customer_id", "date_of_birth"), "customer_id")
            return active.select(age_band(F.col("date_of_birth"), DEFAULT_AS_OF).alias("age_band"), *[
                (F.col(c) * sign).cast(t).alias(c) for c, t in (("n", "long"), ("amount", "decimal(28,2)"))], F.lit(sign).cast("long").alias("extra"))

        people, totals = self.sources["customers"], self.totals["customer_totals"]
        self._move(self.bands, in_bands(people, totals, 1).unionByName(in_bands(people.before(epoch), totals.before(epoch), -1)), epoch)
        self._rank(both.where(_is("TRANSFER")).select("destination_account_id").distinct(), epoch)

    def _rank(self, changed: DataFrame, epoch: int) -> None:
        """Keep the leading recipients. Those outside the list never rank before its last; if too few stay, all are ranked again."""
        stored = self.leaders.before(epoch).current().first()
        totals = self.totals["recipients"]
        row = F.struct(F.col("amount").alias("total"), F.col("destination_account_id").alias("id"), "n")
        ranked = lambda rows: [tuple(r[0]) for r in rows.where("n > 0").orderBy(F.desc("amount"), "destination_account_id").limit(self.reserve + 1).select(row).collect()]
        rank = lambda leader: (-leader[0], leader[1])
        whole, leaders = (stored.whole, [tuple(x) for x in stored.leaders]) if stored else (True, [])
        now = totals.current(among=changed)
        if not whole:
            total, last, _ = leaders[-1]
            now_leading = now.where((F.col("amount") > total) | ((F.col("amount") == total) & (F.col("destination_account_id") <= last)))
        else:
            now_leading = now
        moved = {r[0] for r in changed.join(self.spark.createDataFrame([(x[1],) for x in leaders], "destination_account_id string"), "destination_account_id").collect()}
        leaders = sorted([x for x in leaders if x[1] not in moved] + ranked(now_leading), key=rank)
        if not whole and len(leaders) < TOP:
            leaders, whole = ranked(totals.current()), True
        if len(leaders) > self.reserve:
            leaders, whole = leaders[: self.reserve], False
        self.leaders.upsert(self.spark.createDataFrame([("top", leaders, whole)], self.leaders.schema), epoch)

    def reports(self) -> dict[str, DataFrame]:
        """The five reports with the columns of their batch versions."""
        of = {name: table.current().where("n > 0") for name, table in (self.totals | {"age_band_activity": self.bands}).items() if name not in ("recipients", "customer_totals")}
        top = self.leaders.current().select(F.explode(F.slice("leaders", 1, TOP)).alias("x")).select(
            F.col("x.id").alias("destination_account_id"), F.col("x.n").alias("transfers_received"), F.col("x.total").alias("total_received"))
        return {
            "monthly_volume": of["monthly_volume"].select("month", "transaction_type", F.col("n").alias("txn_count"), F.col("amount").alias("total_amount")),
            "merchant_category_spend": of["merchant_category_spend"].select(
                "merchant_category", F.col("n").alias("purchases"), F.col("amount").alias("total_spend"), half_up_ratio(F.col("amount"), F.col("n")).alias("avg_ticket")),
            "cashout_fee_revenue": of["cashout_fee_revenue"].select(
                "cashout_channel", F.col("n").alias("cashouts"), F.col("amount").alias("fee_revenue"), F.col("extra").alias("anomalies_fee_gt_amount")),
            "top_transfer_recipients": top,
            "age_band_activity": of["age_band_activity"].select(
                "age_band", F.col("extra").alias("active_customers"), F.col("n").alias("transactions"), F.col("amount").alias("total_amount")),
        }


_FURTHER = {"merchant_category_spend": "avg_ticket", "cashout_fee_revenue": "anomalies_fee_gt_amount", "age_band_activity": "active_customers"}


def stream_live_reports(spark: SparkSession, feeds: Mapping[str, str], work_dir: str, max_files: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Keep the reports current from the feed folder of each source table, until all that is there was taken in.

    Returns (report, item, transactions, amount, other) of every report row. A restart goes on where the last run stopped.
    """
    from ledgerloom.plans.landing_run import SUMMARY_COLUMNS

    live = LiveReports(spark, f"{work_dir}/state", buckets)
    tagged = []
    for name in KEYS:
        own = F.struct(*SOURCE_SCHEMAS[name].names)
        tagged.append(read_feed(spark, feeds[name], SOURCE_SCHEMAS[name], max_files).select(*[
            (own if t == name else F.lit(None).cast(SOURCE_SCHEMAS[t])).alias(t) for t in KEYS]))

    def take_in(batch: DataFrame, epoch: int) -> None:
        live.apply({t: batch.where(F.col(t).isNotNull()).select(f"{t}.*") for t in KEYS}, epoch)

    run_until_drained(reduce(DataFrame.unionByName, tagged), take_in, f"{work_dir}/checkpoint")
    lines = []
    for name, report in live.reports().items():
        item, count, amount = SUMMARY_COLUMNS[name]
        other = F.col(_FURTHER[name]) if name in _FURTHER else F.lit(None)
        lines.append(report.select(F.lit(name).alias("report"), F.expr(item).alias("item"), F.col(count).alias("transactions"),
                                   F.col(amount).cast("decimal(28,2)").alias("amount"), other.cast("decimal(28,2)").alias("other")))
    return reduce(DataFrame.unionByName, lines)
