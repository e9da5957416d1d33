"""Transfer-graph jobs against brute-force computations on the same edges."""

from collections import defaultdict, deque

import numpy as np
import pytest
from oracle import duck

from ledgerloom.operators.graph import bfs_hops, connected_components
from ledgerloom.plans import network
from ledgerloom.plans.model_sql import WITH_MODEL

EDGES_SQL = WITH_MODEL + """
SELECT account_id, destination_account_id, count(*) FROM fact
WHERE transaction_type = 'TRANSFER' AND status = 'SETTLED' AND destination_account_id <> ''
GROUP BY ALL
"""


def _edges(d):
    return duck(d).execute(EDGES_SQL).fetchall()


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_components_match_union_find(spark, request, data):
    d = request.getfixturevalue(data)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in _edges(d):
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    want = {x: min(ms) for ms in members.values() for x in ms}
    got = {r.account_id: r.component_id for r in network.transfer_components(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_reach_matches_breadth_first_search(spark, request, data):
    d = request.getfixturevalue(data)
    adj = defaultdict(set)
    for a, b, _ in _edges(d):
        adj[a].add(b)
    source = network.DEFAULT_SOURCE_ACCOUNT
    want = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in want:
                want[v] = want[u] + 1
                q.append(v)
    got = {r.account_id: r.hops for r in network.transfer_reach_from_account(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_rank_matches_power_iteration(spark, request, data):
    d = request.getfixturevalue(data)
    edges = _edges(d)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        nxt = 0.15 / n + 0.85 * (m @ spread + r[out == 0].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.account_id: row.rank for row in network.transfer_account_rank(spark, d).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) <= 1e-3 * r[idx[x]]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1500)]
    star = [(5000, i) for i in range(5001, 5300)]
    edges = spark.createDataFrame(chain + star + [(9000, 9000), (None, 3)], "src long, dst long")
    got = dict(connected_components(edges).collect())
    assert got == {**{i: 0 for i in range(1501)}, **{i: 5000 for i in range(5000, 5300)}, 9000: 9000}


def test_hops_go_on_to_the_end_of_a_chain(spark):
    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(40)], "src string, dst string")
    assert dict(bfs_hops(edges, "n0").collect()) == {f"n{i}": i for i in range(41)}
