"""Read the landing tables of one source snapshot.

A snapshot directory holds one Parquet dataset per table, named ``<table>.parquet``. Reads
are lazy: Catalyst prunes the columns and pushes the filters of each job into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import CORRECTIONS_SCHEMA, SOURCE_SCHEMAS


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source table, columns in declared order."""
    df = spark.read.parquet(table_path(source_dir, table))
    schema = CORRECTIONS_SCHEMA if table == "status_corrections" else SOURCE_SCHEMAS[table]
    return df.select(*schema.fieldNames())


@dataclass
class Sources:
    """Lazy handles on the tables of one source snapshot."""

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.source_dir, table)
        return self._cache[table]

    def override(self, **tables: DataFrame) -> "Sources":
        """The same snapshot with some tables replaced, e.g. corrected transactions."""
        other = Sources(self.spark, self.source_dir, dict(self._cache))
        other._cache.update(tables)
        return other

    customers = property(lambda self: self["customers"])
    accounts = property(lambda self: self["accounts"])
    cards = property(lambda self: self["cards"])
    transactions = property(lambda self: self["transactions"])
    purchase = property(lambda self: self["purchase"])
    cashout = property(lambda self: self["cashout"])
    transfers = property(lambda self: self["transfers"])
    status_corrections = property(lambda self: self["status_corrections"])
