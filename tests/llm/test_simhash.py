"""SimHash groups against a brute-force comparison of all fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from ledgerloom.llm.simhash import fingerprint, near_duplicates, near_links


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(values, k=3):
    """Union by comparing every pair."""
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    items = sorted(parent)
    for i, a in enumerate(items):
        for b in items[:i]:
            if (a ^ b).bit_count() <= k:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {v: root(v) for v in values}


TEXTS = ["", None, " \n\t", "One", "one", "ONE two", "one two three four", "É é x ÀB", "a b a b a b a b", "word " * 5000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_of_odd_texts(text):
    assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_groups_of_edited_copies(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = list(TEXTS)
    for _ in range(25):
        own = rng.choices(vocabulary, k=300)
        for _ in range(rng.randint(1, 6)):
            own = own[:]
            own[rng.randrange(300)] = rng.choice(vocabulary)
            texts.append(" ".join(own))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [rows[12], rows[0]]
    bits = {i: plain_fingerprint(t) for i, t, _ in rows}
    group = groups_of(set(bits.values()))
    smallest = {}
    for i in sorted(bits):
        smallest.setdefault(group[bits[i]], i)
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (i, f"{bits[i]:016x}", smallest[group[bits[i]]]) for i, _, _ in rows)
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [3, 40, 10_000])
@pytest.mark.parametrize("k", [0, 1, 3, 5])
def test_links_join_what_the_distance_joins(spark, most, k):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**64, 6, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (150, 4)).astype(np.uint64)
    values = np.unique(rng.choice(centres, 150) ^ np.bitwise_xor.reduce(flips, axis=1))
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "bits long")
    links = [(a % 2**64, b % 2**64) for a, b in near_links(df, k, most).collect()]
    want = groups_of({int(v) for v in values}, k)
    parent = {v: v for v in want}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {v: root(v) for v in want} == want
