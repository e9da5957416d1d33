"""Jobs that read accounts and transactions along time: account history, statements, breaches, features.

A few business accounts hold a large share of all transactions, so running values are computed with
``with_earlier``, which cuts a busy account into pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.busy_keys import join_busy
from ledgerloom.operators.current import greatest_per_key, one_row_per_key
from ledgerloom.operators.earlier import with_earlier
from ledgerloom.plans.model import dim_account, fact_transactions
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import Sources

_OUT_TYPES, _IN_TYPES = ("PURCHASE", "CASHOUT", "TRANSFER"), ("TOPUP", "DEPOSIT")
_WINDOWS = {"24h": 24, "30d": 720}


def _present(*values: Column) -> Column:
    return F.filter(F.array(*values), lambda v: v.isNotNull())


def account_history(accounts: DataFrame) -> DataFrame:
    """Every version of every account with the period [valid_from, valid_to) in which it held.

    Of rows with equal times the greatest counts. The newest version has no ``valid_to``.
    """
    versions = greatest_per_key(accounts, ["account_id", "updated_at"], (), drop_null_keys=["account_id"])
    # Newest first, so the earlier rows are the later versions.
    dated = with_earlier(versions, ["account_id"], [F.desc("updated_at")], {"valid_to": ("min", "updated_at")})
    return dated.select(
        *[c for c in accounts.columns if c != "updated_at"], F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def dim_account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the account dimension with its history as a warehouse table, and return its rows."""
    path = f"{fresh_work_dir(spark, 'account_history')}/dim_account_history"
    account_history(Sources(spark, source_dir).accounts).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def statements_of(fact: DataFrame) -> DataFrame:
    """Statement lines of SETTLED transactions per account and currency, with a running total.

    A transfer gives a line on either account; on a self-transfer the outgoing line comes first.
    """
    kind, amount = F.col("transaction_type"), F.col("amount")

    def line(account: str, direction: str, signed: Column, fee: Column) -> Column:
        return F.struct(F.col(account).alias("account_id"), F.lit(direction).alias("direction"),
                        signed.cast("decimal(18,2)").alias("signed_amount"), fee.cast("decimal(18,2)").alias("fee_amount"))

    lines = fact.where(F.col("status") == "SETTLED").select(
        "currency_code", "transaction_id", "transaction_date", F.explode(_present(
            F.when(kind.isin(*_OUT_TYPES), line("account_id", "OUT", -amount, F.col("fee_amount"))),
            F.when(kind.isin(*_IN_TYPES), line("account_id", "IN", amount, F.lit(0))),
            F.when((kind == "TRANSFER") & (F.col("destination_account_id") != ""), line("destination_account_id", "IN", amount, F.lit(0))),
        )).alias("line")).select("*", "line.*", F.lit(1).cast("bigint").alias("one")).drop("line")
    totals = with_earlier(lines, ["account_id", "currency_code"], ["transaction_date", "transaction_id", F.desc("direction")],
                          {"lines_before": ("sum", "one"), "total_before": ("sum", "signed_amount")})
    return totals.select(
        "account_id", "currency_code", (F.coalesce("lines_before", F.lit(0)) + 1).cast("bigint").alias("line_no"),
        "transaction_id", "transaction_date", "direction", "signed_amount", "fee_amount",
        (F.coalesce("total_before", F.lit(0)) + F.col("signed_amount")).cast("decimal(28,2)").alias("running_total"))


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement of every account: each settled movement in or out, in time order, with a running total."""
    return statements_of(fact_transactions(Sources(spark, source_dir), needed=("cashout", "transfers"), owner=False))


def breaches_of(fact: DataFrame, accounts: DataFrame, cards: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """(transaction, breach) for SETTLED transactions that the account's or card's state at the time forbade.

    Transactions of unknown accounts are left out. Rows of unknown or missing cards break no card rule, and times
    before an account's first version no status rule. ``counted`` tells the busy accounts, as in ``join_busy``.
    """
    inactive = account_history(accounts).where(F.col("status") != "ACTIVE").select(
        "account_id", "valid_from", "valid_to")
    opened = dim_account(accounts).select("account_id", "opened_at")
    card = one_row_per_key(cards, "card_id", ["account_id", "issued_at", "expiry_year", "expiry_month", "status", "updated_at"]).select(
        F.col("card_id").alias("known_card"), F.col("account_id").alias("card_account"), "issued_at", "expiry_year", "expiry_month",
        F.col("status").alias("card_status"), F.col("updated_at").alias("card_changed"))
    at = F.col("transaction_date")
    settled = fact.where(F.col("status") == "SETTLED").select("transaction_id", "account_id", "card_id", "transaction_date")
    # Most rows have no card; a key of their own spreads them over all tasks.
    card_key = F.when(F.col("card_id") != "", F.col("card_id")).otherwise(F.concat(F.lit("none-"), F.col("transaction_id")))
    within = (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    counted = settled if counted is None else counted
    known = join_busy(settled, opened, "account_id", counted=counted)
    joined = join_busy(known, inactive, "account_id", "left", counted, also=within).join(
        card, (card_key == F.col("known_card")) & (F.col("card_id") != ""), "left")
    expired = (F.col("expiry_year") < F.year(at)) | ((F.col("expiry_year") == F.year(at)) & (F.col("expiry_month") < F.month(at)))
    rules = {
        "account_not_active": F.col("valid_from").isNotNull(),
        "account_not_open": at < F.col("opened_at"),
        "card_not_issued": at < F.col("issued_at"),
        "card_expired": expired,
        "card_blocked": (F.col("card_status") == "BLOCKED") & (at >= F.col("card_changed")),
        "card_of_other_account": F.col("card_account") != F.col("account_id"),
    }
    return joined.select("transaction_id", F.explode(_present(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])).alias("breach"),
                         "account_id", "card_id", "transaction_date")


def control_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled transactions that controls should have stopped, with the rule that each one broke."""
    src = Sources(spark, source_dir)
    return breaches_of(fact_transactions(src, needed=(), owner=None), src.accounts, src.cards, src.transactions)


def history_features_of(fact: DataFrame) -> DataFrame:
    """What was known of each transaction's account just before it: recent activity and dealings with the counterparty.

    Every transaction looks up running totals at its own time and at the start of each period; a
    count over the period is their difference, so no transaction meets others pair by pair.
    Transactions of the same instant do not see each other.
    """
    at, own = F.col("transaction_date"), (F.col("merchant_name") != "") | (F.col("destination_account_id") != "")
    happened = len(_WINDOWS) + 1  # look-ups come before what happened at the same time

    def event(step: int, time: Column, with_counterparty: bool) -> Column:
        happens = step == happened
        party = lambda c: (F.col(c) if with_counterparty else F.lit(None).cast("string")).alias(c)
        return F.struct(
            party("merchant_name"), party("destination_account_id"), time.alias("at"), F.lit(step).alias("step"),
            F.lit(int(happens)).cast("bigint").alias("n"), (F.col("amount") if happens else F.lit(0).cast("decimal(18,2)")).alias("amount"),
            (at if happens else F.lit(None).cast("timestamp_ntz")).alias("happened_at"))

    starts = [event(i, at - F.make_dt_interval(hours=F.lit(hours)), False) for i, hours in enumerate(_WINDOWS.values(), 1)]
    events = fact.select("transaction_id", "account_id", F.explode(_present(
        event(0, at, False), *starts, event(happened, at, False),
        F.when(own, event(0, at, True)), F.when(own, event(happened, at, True)))).alias("e")).select("transaction_id", "account_id", "e.*")
    seen = with_earlier(events, ["account_id", "merchant_name", "destination_account_id"], ["at", "step", "transaction_id"],
                        {"n_before": ("sum", "n"), "amount_before": ("sum", "amount"), "latest": ("max", "happened_at")})
    whole = F.col("merchant_name").isNull()
    looked_up = lambda c, step, which=whole: F.max(F.when(which & (F.col("step") == step), F.coalesce(F.col(c), F.lit(0))))
    since = F.floor(F.timestamp_diff("MICROSECOND", F.col("latest"), F.col("at")) / F.lit(1_000_000)).cast("bigint")
    periods = [
        column for i, name in enumerate(_WINDOWS, 1) for column in (
            (looked_up("n_before", 0) - looked_up("n_before", i)).cast("bigint").alias(f"count_{name}"),
            (looked_up("amount_before", 0) - looked_up("amount_before", i)).cast("decimal(28,2)").alias(f"amount_{name}"))]
    return seen.where(F.col("step") < happened).groupBy("transaction_id").agg(
        F.max("account_id").alias("account_id"), F.max(F.when(F.col("step") == 0, F.col("at"))).alias("transaction_date"), *periods,
        F.max(F.when(whole & (F.col("step") == 0), since)).alias("seconds_since_previous"),
        looked_up("n_before", 0, ~whole).cast("bigint").alias("same_counterparty"))


def transaction_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction, the account's earlier behaviour as fraud models and rules may use it."""
    return history_features_of(fact_transactions(Sources(spark, source_dir), needed=("purchase", "transfers"), owner=False))
