"""Append-only versioned tables on plain Parquet, with atomic visibility.

Layout of one table::

    <root>/gen=<g>/_batch_id=<n>/[txn_month=YYYYMM/]part-*.parquet
    <root>/gen=<g>/_COMMITTED.<n>.<newest>.<epoch> written after the batch's Spark job commits
    <root>/_PUBLISHED_<g>                          marks generation g as the table's content

* A refresh **appends** a batch to the current generation. Readers see only batches that have
  a commit marker, so a job that stops part-way leaves nothing visible. The marker's name holds
  the batch's newest change time in microseconds and the stream epoch that wrote it (both may be
  empty): one listing of the generation gives the batches, the load watermark and the progress.
  A rerun writes a new batch id; it never reuses a directory a stopped run may have touched.
* **Compaction**, **replacement** and **reset** write a new generation and then publish it by
  creating one marker file. The previous generation stays readable until that moment.
* Readers resolve versions with the latest-version rule (greatest ``updated_at``, the later
  batch winning ties), so repeated or superseded rows never show as duplicates.

File-system access goes through the Hadoop FileSystem of the session, so the same code works
on local disk, HDFS or an object store. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.current import greatest_per_key

BATCH_COL = "_batch_id"
COMMIT_PREFIX = "_COMMITTED."
PUBLISH_PREFIX = "_PUBLISHED_"
EPOCH = dt.datetime(1970, 1, 1)
# Stored with the rows of repairable tables: the change time of the version that a repair replaces,
# where it is the later one; whether the row only removes its key from what readers see; and the
# batch that a late row would have come with, which it ties with as if it had.
REPAIR_COLUMNS = T.StructType([T.StructField("_outranks", T.TimestampNTZType()), T.StructField("_removed", T.BooleanType()),
                               T.StructField("_ranks_as", T.IntegerType())])


class FileStore:
    """Thin access to the Hadoop FileSystem behind a path."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def touch(self, path: str) -> None:
        self.fs.create(self._Path(path), False).close()

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._Path(path))

    def names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file that appears whole or not at all."""
        stream = self.fs.create(self._Path(f"{path}.tmp"), True)
        stream.write(text.encode())
        stream.close()
        if not self.fs.rename(self._Path(f"{path}.tmp"), self._Path(path)):
            raise OSError(f"{path} exists")

    def delete(self, path: str) -> None:
        self.fs.delete(self._Path(path), True)


@dataclass(frozen=True)
class Commit:
    """What a commit marker says of its batch."""

    batch_id: int
    newest: dt.datetime | None
    epoch: int | None

    @classmethod
    def parse(cls, name: str) -> Commit:
        batch_id, newest, epoch = name[len(COMMIT_PREFIX):].split(".")
        return cls(int(batch_id), EPOCH + dt.timedelta(microseconds=int(newest)) if newest else None, int(epoch) if epoch else None)

    def name(self) -> str:
        newest = "" if self.newest is None else (self.newest - EPOCH) // dt.timedelta(microseconds=1)
        return f"{COMMIT_PREFIX}{self.batch_id}.{newest}.{'' if self.epoch is None else self.epoch}"


@dataclass
class AppendResult:
    batch_id: int | None
    rows: int
    metrics: dict


class VersionedTable:
    """A warehouse table of appended batches, read as one current row per key.

    ``order_columns`` are stored with the rows to decide between versions of equal time, and are
    left out of what readers get; rows that come without them store nulls there. ``repairable``
    tables can also take back rows and replace newer ones (see ``append_repairs``).
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                 partition_by: str | None = None, version_order: Sequence[str] = ("updated_at",),
                 batch_breaks_ties: bool = True, order_columns: T.StructType | None = None,
                 repairable: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.partition_by = partition_by
        self.version_order = list(version_order)
        self.batch_breaks_ties = batch_breaks_ties
        self.repairable = repairable
        self._stored = T.StructType(schema.fields + (order_columns.fields if order_columns else []) + (REPAIR_COLUMNS.fields if repairable else []))
        self._fs = FileStore(spark, self.root)

    # -- generations ------------------------------------------------------------------------
    def _published(self) -> list[int]:
        return sorted(int(n[len(PUBLISH_PREFIX):]) for n in self._fs.names(self.root) if n.startswith(PUBLISH_PREFIX))

    def generation(self) -> int | None:
        gens = self._published()
        return gens[-1] if gens else None

    def _gen_dir(self, g: int) -> str:
        return f"{self.root}/gen={g}"

    def _all_generations(self) -> list[int]:
        return sorted(int(n[4:]) for n in self._fs.names(self.root) if n.startswith("gen="))

    def _publish(self, g: int) -> None:
        self._fs.touch(f"{self.root}/{PUBLISH_PREFIX}{g}")

    def create_empty(self) -> int:
        """Publish a new, empty generation: the table reads as empty from now on.

        Earlier generations stay on storage (a retention job may remove them) but are no
        longer visible.
        """
        g = max(self._all_generations() + self._published() + [-1]) + 1
        self._fs.mkdirs(self._gen_dir(g))
        self._publish(g)
        return g

    def _ensure(self) -> int:
        g = self.generation()
        return self.create_empty() if g is None else g

    # -- batches ----------------------------------------------------------------------------
    def _batch_ids(self, g: int) -> list[int]:
        prefix = f"{BATCH_COL}="
        return sorted(int(n[len(prefix):]) for n in self._fs.names(self._gen_dir(g)) if n.startswith(prefix))

    def commits(self) -> list[Commit]:
        """The committed batches of the current generation, in the order of their ids."""
        g = self.generation()
        names = [] if g is None else self._fs.names(self._gen_dir(g))
        return sorted((Commit.parse(n) for n in names if n.startswith(COMMIT_PREFIX)), key=lambda c: c.batch_id)

    def committed_batches(self) -> list[int]:
        return [c.batch_id for c in self.commits()]

    def newest(self) -> dt.datetime | None:
        """The greatest ``updated_at`` of the committed rows, from the commit markers."""
        return max((c.newest for c in self.commits() if c.newest), default=None)

    def has_epoch(self, epoch: int) -> bool:
        """Whether the stream's micro-batch ``epoch``, or a later one, is committed."""
        return any(c.epoch is not None and c.epoch >= epoch for c in self.commits())

    def _write(self, df: DataFrame, path: str) -> None:
        w = df.write.mode("errorifexists")
        if self.partition_by:
            w = w.partitionBy(self.partition_by)
        w.parquet(path)

    def layout(self, rows: DataFrame) -> DataFrame:
        """Rows arranged for writing: range-partitioned and sorted when the table is partitioned
        by month, so each file holds a sorted, non-overlapping slice of one month."""
        if self.partition_by != "txn_month":
            return rows
        from ledgerloom.functions.columns import year_month

        with_month = rows.withColumn("txn_month", year_month(F.col("transaction_date")))
        order = ["txn_month", "transaction_date", "transaction_id"]
        return with_month.repartitionByRange(*order).sortWithinPartitions(*order)

    def _write_batch(self, rows: DataFrame, g: int, b: int, metrics: Sequence = ()) -> dict:
        """Write the files of one batch; returns its row count, newest change time and metrics, taken on the way."""
        rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in self._stored])
        newest = F.max("updated_at") if "updated_at" in self._stored.names else F.lit(None).cast("timestamp_ntz")
        obs = Observation(f"batch_{b}_{uuid.uuid4().hex[:8]}")
        self._write(self.layout(rows).observe(obs, F.count(F.lit(1)).alias("rows"), newest.alias("newest"), *metrics),
                    f"{self._gen_dir(g)}/{BATCH_COL}={b}")
        return dict(obs.get)

    def _commit(self, g: int, commit: Commit) -> None:
        self._fs.touch(f"{self._gen_dir(g)}/{commit.name()}")

    def append(self, rows: DataFrame, metrics: Sequence = (), epoch: int | None = None) -> AppendResult:
        """Append one batch; nothing becomes visible unless the whole batch is written.

        The batch is counted while it is written (an observation, no second pass). An empty
        batch leaves no trace: its directory, made by this call, is removed again.

        ``epoch`` makes the append idempotent: stream jobs give each micro-batch's number, which
        only grows, so a micro-batch replayed after a restart is written once.
        """
        if epoch is not None and self.has_epoch(epoch):
            return AppendResult(None, 0, {})
        g = self._ensure()
        b = max(self._batch_ids(g), default=-1) + 1
        got = self._write_batch(rows, g, b, metrics)
        n, newest = int(got.pop("rows") or 0), got.pop("newest")
        if n == 0 and epoch is None:
            self._fs.delete(f"{self._gen_dir(g)}/{BATCH_COL}={b}")
            return AppendResult(None, 0, {k: (v or 0) for k, v in got.items()})
        self._commit(g, Commit(b, newest, epoch))
        return AppendResult(b, n, got)

    # -- reading ----------------------------------------------------------------------------
    def _read_stored(self) -> DataFrame:
        batches = self.committed_batches()
        if not batches:
            return self.spark.createDataFrame([], T.StructType(self._stored.fields + [T.StructField(BATCH_COL, T.IntegerType())]))
        base = self._gen_dir(self.generation())
        df = self.spark.read.option("basePath", base).parquet(*[f"{base}/{BATCH_COL}={b}" for b in batches])
        return df.select(*self._stored.names, F.col(BATCH_COL).cast("int").alias(BATCH_COL))

    def read_versions(self) -> DataFrame:
        """Every stored version in committed batches, with its ``_batch_id``."""
        return self._read_stored().select(*self.schema.names, BATCH_COL)

    def current_keys(self) -> DataFrame:
        """The keys that readers see, without comparing versions unless some were removed."""
        stored = self._read_stored()
        if self.repairable and not stored.where("_removed").isEmpty():
            return self.read_current().select(*self.keys)
        return stored.select(*self.keys).distinct()

    def read_latest(self, among: DataFrame | None = None) -> DataFrame:
        """The deciding row of every key of a repairable table (or those ``among``), removals included, with all stored columns."""
        return self._latest(self.keys, among)

    def read_stored(self) -> DataFrame:
        """Every stored row with the columns that batches bring, those that decide between versions included."""
        return self._read_stored().select(*[c for c in self._stored.names if c not in REPAIR_COLUMNS.names])

    def append_repairs(self, rows: DataFrame) -> AppendResult:
        """Append rows that replace the current ones of their keys whatever their change times.

        They carry ``_outranks``, the one that ``read_latest`` gives for the key (null if there is
        none), and ``_removed``, which is true for keys to be taken from what readers see.
        """
        return self.append(rows)

    def _resolve(self, keys: Sequence[str] | None, among: DataFrame | None = None) -> DataFrame:
        latest = self._latest(list(keys or self.keys), among)
        return latest.where(F.col("_removed").isNull()) if self.repairable else latest

    def _latest(self, keys: list[str], among: DataFrame | None = None) -> DataFrame:
        if self.batch_breaks_ties:
            order = [self.version_order[0], BATCH_COL, *self.version_order[1:]]
        else:
            order = [*self.version_order, BATCH_COL]
        stored = self._read_stored()
        if self.repairable:
            stored = stored.withColumns({"_outranks": F.greatest("_outranks", self.version_order[0]), "_ranks_as": F.coalesce("_ranks_as", BATCH_COL)})
            order = ["_outranks", *["_ranks_as" if c == BATCH_COL else c for c in order[1:]]]
        return greatest_per_key(stored if among is None else stored.join(among, keys, "left_semi"), keys, order)

    def read_current(self, keys: Sequence[str] | None = None, among: DataFrame | None = None) -> DataFrame:
        """One row per key: greatest ``updated_at``, then the later batch unless the rows alone decide.

        ``among`` holds the keys to look up; other rows are dropped before versions are compared.
        """
        return self._resolve(keys, among).select(*self.schema.names)

    def replace(self, rows: DataFrame, epoch: int | None = None) -> int:
        """Make ``rows`` the whole content of the table, in one step; they may derive from it.

        The stream progress of the table is kept, or moved on to ``epoch``.
        """
        if epoch is None:
            epoch = max((c.epoch for c in self.commits() if c.epoch is not None), default=None)
        g = max(self._all_generations() + self._published() + [-1]) + 1
        self._commit(g, Commit(0, self._write_batch(rows, g, 0)["newest"], epoch))
        self._publish(g)
        return g

    def compact(self, keys: Sequence[str] | None = None) -> int:
        """Rewrite the current rows as a new generation and publish it in one step."""
        return self.replace(self._resolve(keys))
