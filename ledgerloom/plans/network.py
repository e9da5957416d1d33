"""The settled-transfer network between accounts: clusters, money hubs and reach.

Edges are the current fact's SETTLED transfers with a known recipient, from the sender
(``account_id``) to ``destination_account_id``; the weight of an edge is the number of such
transfers. Self-transfers are edges too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.graph import bfs_hops, connected_components, pagerank
from ledgerloom.plans.model import fact_transactions
from ledgerloom.sources.tables import Sources

DEFAULT_SOURCE_ACCOUNT = "ACC000000000000"


def transfer_edges(fact: DataFrame) -> DataFrame:
    """(src, dst, weight) per ordered account pair of SETTLED transfers."""
    t = fact.where(
        (F.col("transaction_type") == "TRANSFER") & (F.col("status") == "SETTLED") & (F.col("destination_account_id") != "")
    )
    return t.groupBy(F.col("account_id").alias("src"), F.col("destination_account_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def _edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfer_edges(fact_transactions(Sources(spark, source_dir), needed=("transfers",), owner=False))


def transfer_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts grouped into clusters linked by settled transfers in either direction."""
    cc = connected_components(_edges(spark, source_dir))
    return cc.select(F.col("node").alias("account_id"), F.col("component").alias("component_id"))


def transfer_account_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of accounts over the settled transfer graph."""
    pr = pagerank(_edges(spark, source_dir))
    return pr.select(F.col("node").alias("account_id"), "rank")


def transfer_reach_from_account(spark: SparkSession, source_dir: str, source: str = DEFAULT_SOURCE_ACCOUNT) -> DataFrame:
    """Fewest settled-transfer hops from a source account to every account it reaches."""
    hops = bfs_hops(_edges(spark, source_dir), source)
    return hops.select(F.col("node").alias("account_id"), F.col("hops").cast("int"))
