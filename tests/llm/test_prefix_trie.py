"""Trie nodes against plain dictionaries of prefixes. All conversations are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgerloom.llm.prefix_trie import pack, prefix_nodes, turn_lists


def plain_nodes(conversations):
    """Nodes of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [out[c] for c in children[node]]
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(b[5] for b in below) or 1, sum(b[6] for b in below) + (len(members[node]) - 1) * words, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("shard_turns", [1, 7, 1 << 18])
def test_nodes(spark, shard_turns):
    rng = random.Random(shard_turns)
    says = [("user", "hi"), ("user", "hi there"), ("assistant", "hi"), ("", ""), ("user", "one two  three\n"), ("a", "b")]
    given = {c: rng.choices(says[: rng.choice([1, 2, 6])], k=rng.choice([1, 1, 2, 3, 5, 9])) for c in range(120)}
    given |= {c: [("user", "hi")] * 4 for c in range(200, 260)}  # many copies
    given[500] = [("user", f"turn {i}") for i in range(400)]
    rows = [(c, t, *turn, c) for c, turns in given.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    found = turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, keys long").repartition(4))
    assert sorted((tuple(r) for r in prefix_nodes(found, shard_turns).collect()), key=str) == plain_nodes(given)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 3, None, None), (1, 3, "b", "x"), (1, 3, "b", "x"), (1, 3, "a", "y"), (2, 0, "user", "first"), (None, 0, "user", "first")]
    given = {1: [("user", "first"), ("", ""), ("a", "y"), ("b", "x"), ("b", "x")], 2: [("user", "first")]}
    lists = turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((tuple(r) for r in prefix_nodes(lists).collect()), key=str) == plain_nodes(given)
    # A conversation without turns ends at the root.
    bare = lists.selectExpr("conv_id", "slice(keys, 1, 0) keys", "slice(words, 1, 0) words")
    assert [tuple(r) for r in prefix_nodes(bare).collect()] == plain_nodes({1: [], 2: []})
    assert prefix_nodes(lists.limit(0)).count() == 0


def test_double_array():
    rng = random.Random(3)
    sequences = sorted({tuple(rng.choices(range(30), k=rng.randint(0, 8))) for _ in range(3000)})
    base, check = pack([list(s) for s in sequences])
    states = {}
    for s in sequences:
        state = 0
        for i, c in enumerate(s):
            assert check[base[state] + c] == state
            state = base[state] + c
            assert states.setdefault(state, s[: i + 1]) == s[: i + 1]
    assert len(states) == sum(c >= 0 for c in check) > 0.8 * len(check)
