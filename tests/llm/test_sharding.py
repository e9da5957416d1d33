"""Shards against the laws of rendezvous hashing, and written rows against those that went in."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.sharding import read_shards, shard_of, sharded_documents, write_shards
from ledgerloom.session import fresh_work_dir


def _placed(spark, weights, n=20_000):
    return dict(spark.range(n).select("id", shard_of(F.col("id"), weights)).collect())


def test_weights_and_moves(spark):
    weights = {0: 1.0, 1: 1.0, 2: 2.0, 5: 0.0, 7: 4.0}
    before = _placed(spark, weights)
    share = Counter(before.values())
    assert set(share) == {0, 1, 2, 7}
    for shard, n in share.items():
        assert abs(n / len(before) - weights[shard] / 8) < 0.02

    grown = _placed(spark, weights | {9: 2.0})
    moved = [k for k in before if before[k] != grown[k]]
    assert {grown[k] for k in moved} == {9} and abs(len(moved) / len(before) - 0.2) < 0.02
    shrunk = _placed(spark, {k: w for k, w in weights.items() if k != 2})
    assert {before[k] for k in before if before[k] != shrunk[k]} == {2}
    lighter = _placed(spark, weights | {7: 1.0})
    assert {before[k] for k in before if before[k] != lighter[k]} == {7}


def test_keys_count_by_their_text(spark):
    even = dict.fromkeys(range(9), 1.0)
    rows = spark.range(99).select(shard_of(F.col("id"), even).alias("a"), shard_of(F.col("id").cast("string"), even).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    for wrong in ({}, {0: 0.0}, {0: -1.0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            shard_of(F.col("id"), wrong)


def test_written_rows_and_slots(spark):
    rows = [(i, f"text {i}", i % 3, -1) for i in range(500)] + [(7, None, None, 5), (None, "", 1, 1), (None, None, 1, 1)]
    # One key holds a third of the rows, half of them equal.
    rows += [(3, f"v{i}", 0, 0) for i in range(125)] + [(3, "same", 0, 0)] * 125
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, slot int")
    path = fresh_work_dir(spark, "shards-test")
    write_shards(docs.repartition(5), "doc_id", dict.fromkeys(range(4), 1.0), path)
    got = read_shards(spark, path, docs.schema).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    places = {}
    for r in got:
        places.setdefault(r.shard, []).append(r)
    for held in places.values():
        held.sort(key=lambda r: r.slot)
        assert [r.slot for r in held] == list(range(len(held)))
        ids = [-1 if r.doc_id is None else r.doc_id for r in held]
        assert ids == sorted(ids)
    assert len({r.shard for r in got if r.doc_id == 3}) == 1


def test_empty_table(spark):
    path = fresh_work_dir(spark, "shards-test")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    assert sharded_documents(spark, path).count() == 0


def test_documents(spark, odd):
    given = spark.read.parquet(f"{odd}/documents.parquet").collect()
    got = sharded_documents(spark, odd).collect()
    size = lambda t: len((t or "").encode()) + 16
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (r.doc_id, size(r.text), zlib.crc32((r.text or "").encode())) for r in given)
    assert all(r.grown_shard in (r.shard, 40) for r in got) and any(r.grown_shard == 40 for r in got)
    assert {r.shard for r in got} == set(range(40))
