"""Benchmark passages against a search of every window in every document."""

import random
import re

import pytest

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import contamination, find_passages, item_windows, write_index
from ledgerloom.session import fresh_work_dir


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(docs, items, size=10):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            n = min(size, len(own))
            for i in range(len(own) - n + 1 if own else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == own[i : i + n]:
                        hit.update(range(at, at + n))
                        found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_counts_match_a_search_of_every_window(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["the", "of", "Ünï", "x1", "日本"] + [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([30, 12, 10, 14, 25, 10])]
    items += [(90, "only three words"), (91, ""), (92, None), (93, "?!"), (0, "w1 w2 the"), (94, "w1 " * 20)]
    docs = [(1, ""), (2, None), (3, "Only, THREE-words only three words"), (3, "w1 " * 50), (None, "w1 w2 the"), (5, "w1")]
    for i in range(60):
        parts = []
        for _ in range(rng.randint(0, 6)):
            own = words_of(rng.choice(items[:6])[1])
            a = rng.randint(0, len(own) - 8)
            parts += own[a : a + rng.randint(5, 20)] + rng.choices(vocabulary, k=rng.randint(0, 9))
        docs.append((100 + i, rng.choice([" ", "\n", ", "]).join(parts)))
    docs.append(docs[-1])
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item_id string").repartition(3)
    it = spark.createDataFrame(items, "item_id int, text string")
    for selected, at_once in ((10**6, 10**6), (0, 20)):
        monkeypatch.setattr(decontamination, "SELECTED_TERMS", selected)
        monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
        got = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in contamination(df, it).collect()), key=repr)
        assert got == plain(docs, items)
    assert contamination(df.limit(0), it).count() == 0
    assert {r.n_hit for r in contamination(df, it.limit(0)).collect()} == {0}


@pytest.mark.parametrize("slop,found", [(0, False), (1, True)])
def test_proximity_allows_an_inserted_word(spark, slop, found):
    docs = spark.createDataFrame([(1, "say a b c d e NEW f g h i j end")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a b c d e f g h i j")], "item_id string, text string")
    index = write_index(docs, fresh_work_dir(spark, "test"))
    assert (find_passages(index, item_windows(items), slop).count() > 0) == found
