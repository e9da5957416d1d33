"""Newest versions found by key: a table in key buckets, for streams that look up and replace few rows at a time.

Layout of one table::

    <root>/run=<n>/_bucket=<b>/part-*.parquet     rows that one micro-batch or merge wrote
    <root>/state/<e>.json                         what micro-batch e left: the live runs of every bucket

Every micro-batch adds one run with a folder for each bucket of its keys. When a bucket holds
``FANOUT`` runs of a level, they are merged into one of the next level that keeps the newest version
of each key. So a micro-batch reads and rewrites only buckets that it has keys in, a row is rewritten
once per level, and a bucket never has more than ``FANOUT`` runs times the few levels.

State files are found by number, without listing: micro-batches are numbered without gaps. A
micro-batch becomes visible with its state file; a replayed one is skipped. One writer is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.current import greatest_per_key
from ledgerloom.operators.versioned import FileStore

BUCKETS, FANOUT = 64, 4
_BUCKET, _EPOCH, _PIECE = "_bucket", "_epoch", "_piece"


class KeyedTable:
    """One current row per key: the greatest by ``order``, then the one that came last.

    ``buckets`` is fixed when the table is first written; later values are ignored. ``look_up_by`` names
    those of the keys that decide a row's bucket (all by default), by which rows can be looked up too.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str] = (),
                 buckets: int = BUCKETS, fanout: int = FANOUT, look_up_by: Sequence[str] | None = None):
        self.look_up_by = list(look_up_by or keys)
        self.spark, self.root, self.schema, self.keys, self.order, self.fanout = spark, root.rstrip("/"), schema, list(keys), list(order), fanout
        self._stored = T.StructType([*schema.fields, T.StructField(_EPOCH, T.LongType()), T.StructField(_BUCKET, T.IntegerType())])
        self._fs = FileStore(spark, self.root)
        self._last, self._state = self._find_state(buckets)

    def _state_path(self, epoch: int) -> str:
        return f"{self.root}/state/{epoch}.json"

    def _find_state(self, buckets: int) -> tuple[int, dict]:
        """The last micro-batch with a state file, found by doubling and halving, and its state."""
        exists = lambda e: e < 0 or self._fs.exists(self._state_path(e))
        low, step = -1, 1
        while exists(low + step):
            low, step = low + step, step * 2
        while step > 1:
            step //= 2
            low += step if exists(low + step) else 0
        if low < 0:
            return low, {"buckets": buckets, "next_run": 0, "runs": {}}
        return low, json.loads(self._fs.read_text(self._state_path(low)))

    def has_epoch(self, epoch: int) -> bool:
        return epoch <= self._last

    def before(self, epoch: int) -> KeyedTable:
        """The table as it was before micro-batch ``epoch``, for reading; runs are never changed or removed."""
        then = copy(self)
        then._last = min(self._last, epoch - 1)
        if then._last != self._last:
            then._state = json.loads(self._fs.read_text(self._state_path(then._last))) if then._last >= 0 else self._state | {"runs": {}, "next_run": 0}
        return then

    def _bucket_of_row(self) -> Column:
        return F.pmod(F.xxhash64(*self.look_up_by), F.lit(self._state["buckets"])).cast("int")

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """Rows dealt over the tasks by bucket, each in so many pieces that all tasks get some."""
        pieces = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self._state["buckets"])
        return rows.withColumn(_PIECE, F.pmod(F.hash(*self.keys), F.lit(pieces))).repartition(_BUCKET, _PIECE)

    def _write(self, rows: DataFrame, run: int) -> list[str]:
        """Write rows, dealt by bucket, as a run; returns the buckets that got any."""
        # A folder that a stopped run left is replaced; it was never visible.
        rows.select(*self._stored.names).write.mode("overwrite").partitionBy(_BUCKET).parquet(f"{self.root}/run={run}")
        return self._buckets_of(run)

    def _buckets_of(self, run: int) -> list[str]:
        return [n.removeprefix(f"{_BUCKET}=") for n in self._fs.names(f"{self.root}/run={run}") if n.startswith(f"{_BUCKET}=")]

    def _read(self, folders: Sequence[tuple[int, str]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self._stored)
        paths = [f"{self.root}/run={run}/{_BUCKET}={b}" for run, b in folders]
        return self.spark.read.schema(self._stored).option("basePath", self.root).parquet(*paths).select(*self._stored.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return greatest_per_key(rows, self.keys, [*self.order, _EPOCH])

    def upsert(self, rows: DataFrame, epoch: int) -> None:
        """Add the rows of micro-batch ``epoch``, the one after the last (0 at first); a replayed one is skipped."""
        if self.has_epoch(epoch):
            return
        if epoch != self._last + 1:
            raise ValueError(f"micro-batch {epoch} does not follow {self._last}")
        state = json.loads(json.dumps(self._state))
        run = state["next_run"]
        newest = self._newest(rows.select(*self.schema.names).withColumns({_EPOCH: F.lit(epoch).cast("long"), _BUCKET: self._bucket_of_row()}))
        touched = self._write(self._by_bucket(newest).sortWithinPartitions(_BUCKET, *self.keys), run)
        for b in touched:
            state["runs"].setdefault(b, []).append([0, run])
        run, level = run + 1, 0
        while full := {b: own for b in touched if len(own := [r for at, r in state["runs"][b] if at == level]) >= self.fanout}:
            # A key has one row per run, so rows can be compared where they are written.
            merged = self._by_bucket(self._read([(r, b) for b, own in full.items() for r in own]))
            self._write(greatest_per_key(merged, [_BUCKET, _PIECE, *self.keys], [*self.order, _EPOCH]), run)
            for b in full:
                state["runs"][b] = [x for x in state["runs"][b] if x[0] != level] + [[level + 1, run]]
            run, level = run + 1, level + 1
        state["next_run"] = run
        self._fs.write_text(self._state_path(epoch), json.dumps(state))
        self._last, self._state = epoch, state

    def written(self, epoch: int) -> DataFrame:
        """The rows that micro-batch ``epoch`` brought, the newest of each key."""
        run = self.before(epoch)._state["next_run"]
        return self._read([(run, b) for b in self._buckets_of(run)]).select(*self.schema.names)

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """The current rows, or those that ``among`` has the ``look_up_by`` columns of; only their buckets are read."""
        runs = self._state["runs"]
        if among is None:
            return self._newest(self._read([(r, b) for b, own in runs.items() for _, r in own])).select(*self.schema.names)
        wanted = among.select(*self.look_up_by).distinct()
        buckets = [str(r[0]) for r in wanted.select(self._bucket_of_row()).distinct().collect()]
        stored = self._read([(r, b) for b in buckets for _, r in runs.get(b, [])])
        return self._newest(stored.join(wanted, self.look_up_by, "left_semi")).select(*self.schema.names)

    def folders(self) -> int:
        """Folders that hold the table's rows now."""
        return sum(map(len, self._state["runs"].values()))
