"""The keyed table against a dictionary, over many small batches."""

import random

import pytest
from pyspark.sql import types as T

from ledgerloom.operators.keyed import KeyedTable
from ledgerloom.session import fresh_work_dir

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("at", T.IntegerType()), T.StructField("v", T.StringType())])


def test_batches_against_a_dictionary(spark):
    rng, root, want = random.Random(2), fresh_work_dir(spark, "keyed"), {}
    open_table = lambda: KeyedTable(spark, root, SCHEMA, ["k"], ["at"], buckets=4, fanout=2)
    table = open_table()
    assert table.current().count() == 0
    for epoch in range(11):
        rows = [(rng.randrange(40), rng.randrange(5), f"{epoch}-{i}") for i in range(rng.choice([0, 1, 12]))]
        best = {}
        for k, at, v in rows:
            best[k] = max(best.get(k, (at, v)), (at, v))
        for k, (at, v) in best.items():
            if k not in want or at >= want[k][0]:
                want[k] = (at, v)
        frame = spark.createDataFrame(rows, SCHEMA)
        table.upsert(frame, epoch)
        table.upsert(frame, epoch)  # a replayed batch
        if epoch % 4 == 3:
            table = open_table()
    assert {r.k: (r.at, r.v) for r in table.current().collect()} == want
    some = spark.createDataFrame([(1, "x"), (7, "x"), (999, "x"), (None, "x")], "k long, other string")
    assert {r.k: (r.at, r.v) for r in table.current(among=some).collect()} == {k: v for k, v in want.items() if k in (1, 7)}
    assert table.folders() <= 4 * 2 * 5
    with pytest.raises(ValueError):
        table.upsert(some.selectExpr("k", "1 at", "other v"), 99)


def test_a_batch_touches_only_its_buckets(spark):
    root = fresh_work_dir(spark, "keyed")
    table = KeyedTable(spark, root, SCHEMA, ["k"], ["at"], buckets=16, fanout=2)
    table.upsert(spark.range(1000).selectExpr("id k", "0 at", "'old' v"), 0)
    one = spark.createDataFrame([(5, 1, "new")], SCHEMA)
    read = table.current(among=one)
    assert len({f.split("_bucket=")[1].split("/")[0] for f in read.inputFiles()}) == 1
    table.upsert(one, 1)
    # The second run of the bucket made it merge; the others were not written again.
    untouched = {b: runs for b, runs in table._state["runs"].items() if runs == [[0, 0]]}
    assert len(untouched) == 15 and table.folders() == 16
    assert table.current().where("v = 'new'").count() == 1 and table.current().count() == 1000


def test_rows_of_one_batch(spark):
    table = KeyedTable(spark, fresh_work_dir(spark, "keyed"), SCHEMA, ["k"], ["at"], buckets=4, fanout=2)
    for epoch in range(4):
        table.upsert(spark.createDataFrame([(epoch, 0, "old"), (epoch, 1, "new"), (9, epoch, "x")], SCHEMA), epoch)
    for epoch in range(4):
        assert sorted(table.written(epoch).collect()) == [(epoch, 1, "new"), (9, epoch, "x")]


def test_merging_moves_rows_once(spark, monkeypatch):
    plans = []
    write = KeyedTable._write
    monkeypatch.setattr(KeyedTable, "_write", lambda self, rows, run: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or write(self, rows, run))
    table = KeyedTable(spark, fresh_work_dir(spark, "keyed"), SCHEMA, ["k"], ["at"], buckets=4, fanout=2)
    for epoch in range(2):
        table.upsert(spark.range(100).selectExpr("id k", f"{epoch} at", "'x' v"), epoch)
    assert len(plans) == 3 and plans[2].count("Exchange") == 1
