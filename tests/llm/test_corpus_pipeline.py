"""The whole corpus pipeline over made-up documents, odd rows included."""

import random

import pytest

from ledgerloom.llm import decontamination, pieces, simhash

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    plain = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        words = plain(80).split()
        for _ in range(4 if toxic else 0):
            words.insert(rng.randrange(80), "nastyword")
        docs.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, 1, int(toxic)))
    item = plain(30)
    extra = [(1000, plain(60), "en", "s", 0), (1001, plain(20) + " " + item + " " + plain(20), "en", "s", 0), (1003, None, None, None, None),
             (1004, "", "en", "s", 0), (1005, plain(40) + " ann@mail.example.com " + plain(40), "en", "s", 0)]
    extra += [(1002, extra[0][1].upper(), "en", "s", 0), extra[0], (None, plain(50), "en", "s", 0)]
    spark.createDataFrame(docs + extra, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*labels, (1000, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r.doc_id: r.text for r in got.select("doc_id", pieces.decode(got.pieces, pieces.default_model()).alias("text")).collect()}
    assert len(texts) == got.count()
    clean = {i for i in range(600) if i % 5}
    assert set(texts) & set(range(600)) == clean
    assert {1000, None} <= set(texts) and not {1001, 1002, 1004} & set(texts)
    assert "[EMAIL]" in texts[1005] and "@" not in texts[1005]


def test_texts_that_share_an_id_or_have_none_stay(spark):
    rng = random.Random(3)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))
    a, b, c, d, e, leak = (text() for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d.upper()), (8, d), (9, e), (None, leak), (7, leak + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs)
    found = [(r.doc_id, r.text.lower()) for r in kept.collect()]
    assert len(found) == 6 and {(None, a), (None, b), (7, c), (7, d), (9, e)} < set(found)
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, leak)], "item_id long, text string"))
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.limit(8).collect()))
