"""Term fingerprints: edited copies stay alike, other texts do not, and edits are made as described."""

import hashlib
import os
import random

from pyspark.sql import functions as F

from ledgerloom.llm.imatch import PARTS, SIZES, SMALLER, edited_fingerprints, fingerprints, following, lexicon


def test_edited_copies_of_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = dict(docs.select("doc_id", "text").collect())
    rows = edited_fingerprints(docs).collect()
    order = sorted(texts)
    after = dict(zip(order, order[1:] + order[:1]))
    seen = {}
    for r in rows:
        text, following_text = texts[r.doc_id] or "", texts[after[r.doc_id]] or ""
        edited = text[: len(text) - len(text) // 4] + following_text[: len(text) // 4]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert seen.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert len(rows) == len(texts)
    mean = lambda values: sum(values) / len(rows)
    print(mean(r.near_edited for r in rows), mean(r.near_next for r in rows), mean(r.near_edited > r.near_next for r in rows))
    assert mean(r.near_edited > r.near_next for r in rows) > 0.9


def test_every_term_counts(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(900)]
    texts = {i: rng.sample(vocabulary, rng.choice([1, 30, 800])) for i in range(40)}
    docs = spark.createDataFrame([(i, " ".join(t + t[:3])) for i, t in texts.items()], "doc_id long, text string")
    numbers = {r.w: (r.h, r.drawn) for r in spark.createDataFrame([(w,) for w in vocabulary], "w string").select(
        "w", F.xxhash64("w").alias("h")).select("w", "h", F.array(*[F.xxhash64("h", F.lit(i)) for i in range(SIZES)]).alias("drawn")).collect()}
    band = {w for w in vocabulary if 2 <= sum(w in t for t in texts.values()) <= 12}
    terms = spark.createDataFrame([(numbers[w][0],) for w in band], "term long")
    got = {r.doc_id: r.parts for r in fingerprints(docs, ["doc_id"], terms).collect()}
    seen = {}
    for i, text in texts.items():
        used = set(text) & band or set(text)
        for size in range(SIZES):
            for part in range(PARTS):
                own = frozenset(w for w in used if numbers[w][1][size] % (PARTS * SMALLER**size) == part)
                mark = got[i][size * PARTS + part]
                assert (mark == "----") == (not own) and seen.setdefault((size, part, own), mark) == mark
        # Without any one of its terms a text has another fingerprint.
        assert set().union(*[{w for w in used if numbers[w][1][0] % PARTS == p} for p in range(PARTS)]) == used
    assert len(set(seen.values())) > 0.95 * len([k for k in seen if k[2]])


def test_odd_texts(spark):
    texts = [None, "", "?", "One", "one", "a b", "word " * 50_000, "é" * 7]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, term string")
    rows = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    assert rows[0].fingerprint == rows[1].fingerprint == rows[2].fingerprint == "-" * 4 * PARTS * SIZES
    assert rows[3].fingerprint == rows[4].fingerprint != rows[5].fingerprint
    assert rows[0].near_next == 1 and rows[3].near_next == 1 and rows[5].near_next == 0
    assert edited_fingerprints(docs.limit(1)).count() == 1 and edited_fingerprints(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(1, "one a"), (1, "one a"), (1, "one b"), (None, "none c"), (None, None), (2, "two d"), (2, "two d")]
    got = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, r.n_chars) for r in got) == [(1, 5), (1, 5), (1, 5), (2, 5), (2, 5), (9, 0), (9, 6)]
    before_missing = next(r for r in got if r.doc_id == 2)
    assert before_missing.edited_sha256 in {hashlib.sha256(t.encode()).hexdigest() for t in ("two n", "two ")}


def test_next_ids_and_lexicon(spark):
    ids = random.Random(1).sample(range(10_000), 700)
    order = sorted(ids)
    df = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    assert dict(following(df.repartition(5)).collect()) == dict(zip(order, order[1:] + order[:1]))
    docs = spark.createDataFrame([(f"all w{i % 20} only{i}",) for i in range(100)], "text string")
    assert lexicon(docs, 0.02, 0.5).count() == 20
