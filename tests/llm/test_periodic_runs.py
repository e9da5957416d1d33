"""Runs against a comparison of all periods. The repetitive texts are made up for the tests."""

import hashlib
import random

import numpy as np

from ledgerloom.llm.periodic_runs import block_distances, periodic_runs, summary


def plain_runs(words):
    """Every maximal stretch of each period, unless a shorter period explains it."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            stretch = words[i : j + q]
            if length >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def made_up(rng):
    words = []
    while len(words) < rng.choice([5, 40, 300]):
        phrase = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 31]))]
        words += (phrase * 9)[: int(len(phrase) * rng.choice([1, 3.9, 4, 4.5, 6]))]
        words += rng.choices([str(i) for i in range(50)], k=rng.choice([0, 0, 1, 9]))
    return words


def test_runs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "a\x0ba\ta  a\na\x0ca ", "é é é é é é b", "a a " * 6, "x " * 30_000, "lorem ipsum " * 20_000]
    texts += [" ".join(made_up(rng)) for _ in range(400)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[5], 1), (5, texts[5], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows)
    n = 0
    for r in got:
        words = (texts[5 if r.doc_id is None else r.doc_id] or "").encode().split()
        words = [w.decode() for w in words]
        want = [(0, len(words), len(set(words)))] if len(words) > 20_000 else plain_runs(words)
        assert [tuple(x) for x in r.runs] == want, r.doc_id
        short = " ".join(words[: want[0][2]]) if len(words) > 20_000 else plain_collapsed(words, want)
        assert r.collapsed == short
        n += len(want)
    assert n > 500


def test_summary(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c"), (2, None)], "doc_id long, text string")
    one, two = (tuple(r) for r in summary(periodic_runs(docs)).orderBy("doc_id").collect())
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert one == (1, 2, 6, 8, 2, 4000, digest("0,6,1\n6,8,2\n"), digest("a b c"))
    assert two == (2, 0, None, None, None, None, digest(""), digest(""))
    assert summary(periodic_runs(docs.limit(0))).count() == 0


def test_block_distances():
    rng = np.random.default_rng(1)
    for size in (2, 4, 8, 64):
        ids = rng.integers(0, 2 if size < 9 else 1, 500).astype(np.int32)
        ids[rng.integers(0, 500, 20)] = rng.integers(0, 10**9, 20)
        ids = np.concatenate([ids, [-1]]).astype(np.int32)
        starts = np.arange(0, 400, size // 2)
        for a, d in zip(starts, block_distances(ids, starts, size)):
            want = next((t for t in range(1, size + 1) if a + t + size <= len(ids) and (ids[a + t : a + t + size] == ids[a : a + size]).all()), 0)
            assert d == want
