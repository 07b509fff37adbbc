"""Graph measures on hand-checkable graphs and against plain-Python versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskgraph.operators import graph as G
from tests.helpers import graph_tables

# Nine nodes with a cycle, a repeated link, a self-link, sinks, a source and an isolated node.
NINE_LINKS = [(0, 1), (0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 4), (4, 5), (7, 6)]
NINE_EXPECTED = {
    # node: (component, pagerank, in, out, degree)
    0: (0, 1.262327, 1, 3, 4),
    1: (0, 1.189316, 2, 1, 3),
    2: (0, 1.854552, 2, 2, 4),
    3: (0, 1.262327, 1, 0, 1),
    4: (4, 0.814585, 1, 2, 3),
    5: (4, 0.814585, 1, 0, 1),
    6: (6, 0.866043, 1, 0, 1),
    7: (6, 0.468132, 0, 1, 1),
    8: (8, 0.468132, 0, 0, 0),
}


def _graph(spark, nodes, links):
    b, ln = graph_tables(spark, nodes, links)
    return G.Graph.from_tables(b, ln)


def test_nine_node_graph_features(spark):
    g = _graph(spark, range(9), NINE_LINKS)
    rows = {r.node_id: r for r in G.graph_features(spark, g).collect()}
    assert set(rows) == set(NINE_EXPECTED)
    for n, (comp, pr, i, o, d) in NINE_EXPECTED.items():
        r = rows[n]
        assert (r.component, r.in_degree, r.out_degree, r.degree) == (comp, i, o, d)
        assert r.pagerank == pytest.approx(pr, abs=1e-6)
    assert sum(r.pagerank for r in rows.values()) == pytest.approx(9.0)


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in links:
        if s in parent and d in parent:
            a, b = find(s), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def _pagerank_by_hand(nodes, links, rounds=10, reset=0.15):
    known = set(nodes)
    edges = [(s, d) for s, d in links if s in known and d in known]
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    r = {n: 1.0 for n in nodes}
    for _ in range(rounds):
        acc = {n: 0.0 for n in nodes}
        for s, d in edges:
            acc[d] += r[s] / out[s]
        r = {n: reset + (1 - reset) * acc[n] for n in nodes}
    total = sum(r.values())
    return {n: v * len(nodes) / total for n, v in r.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_and_pagerank_match_plain_python(spark, seed):
    rnd = random.Random(seed)
    # Sparse ids with a block above 2^31, a long path, a hub and dangling ends.
    nodes = sorted(set(rnd.sample(range(1, 400), 120)) | {2**33 + i for i in range(15)})
    links = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    links += [(nodes[i], nodes[i + 1]) for i in range(40, 70)]          # long path
    links += [(n, nodes[3]) for n in nodes[80:110]]                      # hub
    links += [(nodes[0], 10**12), (10**12 + 1, nodes[1])]                # dangling ends
    g = _graph(spark, nodes, links)
    comps = {r.node_id: r.component for r in G.connected_components(spark, g).collect()}
    assert comps == _union_find(nodes, links)
    ranks = {r.node_id: r.pagerank for r in G.pagerank(spark, g).collect()}
    want = _pagerank_by_hand(nodes, links)
    assert ranks.keys() == want.keys()
    for n in nodes:
        assert ranks[n] == pytest.approx(want[n], rel=1e-9)


def test_components_are_partition_independent(spark):
    nodes = list(range(60))
    links = [(i, i + 1) for i in range(0, 58, 2)] + [(5, 40), (41, 2)]
    b, ln = graph_tables(spark, nodes, links)
    a = G.connected_components(spark, G.Graph.from_tables(b, ln)).collect()
    c = G.connected_components(spark, G.Graph.from_tables(b.repartition(7), ln.repartition(5))).collect()
    assert sorted(a) == sorted(c)


def test_no_edges_and_null_ends(spark):
    b, ln = graph_tables(spark, [1, 2, 3], [])
    g = G.Graph.from_tables(b, ln)
    assert sorted(G.connected_components(spark, g).collect()) == [(1, 1), (2, 2), (3, 3)]
    assert [round(r.pagerank, 9) for r in G.pagerank(spark, g).orderBy("node_id").collect()] == [1.0] * 3
    nulls = ln.sparkSession.createDataFrame([(None, 2, 0, 1, None), (1, None, 0, 1, None)], ln.schema)
    g2 = G.Graph.from_tables(b, nulls)
    assert g2.pairs.count() == 0


def test_components_by_cut_run_independently(spark):
    # Two graphs side by side: day 1 links 2-1, 3-2 and a self-link; day 2 only 3-1.
    pairs = spark.createDataFrame([(1, 2, 1, 1), (1, 3, 2, 1), (2, 3, 1, 1), (1, 2, 2, 1)],
                                  "day int, src long, dst long, n long")
    stars = G.component_edges(spark, pairs.select("day", "src", "dst", "n"), by=("day",))
    got = sorted((r.day, r.x, r.y) for r in stars.collect())
    assert got == [(1, 2, 1), (1, 3, 1), (2, 3, 1)]


@pytest.mark.parametrize("few_edges", [0, 20])
def test_contraction_keeps_components(spark, few_edges):
    # Per day a chain, a hub and a few circles; day 2 has only the links of even sources.
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(k, 200 + (k + 1) % 5) for k in range(200, 205)]
    rows = [(day, a, b) for day in (1, 2) for a, b in links if day == 1 or a % 2 == 0]
    pairs = spark.createDataFrame(rows, "day int, src long, dst long")
    found = lambda few: sorted(G.component_edges(spark, pairs, by=("day",), few_edges=few).collect())
    contracted = found(few_edges)
    assert contracted == found(1000)
    assert {(r.x, r.y) for r in contracted if r.day == 1} == (
        {(k, 0) for k in range(1, 41)} | {(k, 100) for k in range(101, 130)} | {(k, 200) for k in range(201, 205)})


def test_degrees_sum_to_edge_count(spark, small_dir):
    from riskgraph.plans.graph_jobs import load_graph
    _, g = load_graph(spark, small_dir)
    d = G.zero_filled_degrees(g).agg(F.sum("in_degree"), F.sum("out_degree"), F.sum("degree")).first()
    e = g.pairs.agg(F.sum("n")).first()[0]
    assert (d[0], d[1], d[2]) == (e, e, 2 * e)


def test_pagerank_with_a_heavy_source(spark):
    # One source names most nodes, so its links exceed a partition's fair share.
    nodes = list(range(400))
    links = [(5, d) for d in range(400) if d != 5] + [(i, (i * 7) % 400) for i in range(0, 400, 3)]
    g = _graph(spark, nodes, links)
    ranks = {r.node_id: r.pagerank for r in G.pagerank(spark, g, min_heavy=10).collect()}
    want = _pagerank_by_hand(nodes, links)
    for n in nodes:
        assert ranks[n] == pytest.approx(want[n], rel=1e-9)


def _proximity_by_hand(nodes, links, seeds, rounds=10, reset=0.15):
    known = set(nodes)
    edges = [(s, d) for s, d in links if s in known and d in known]
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    share = 1.0 / len(seeds)
    r = {n: (share if n in seeds else 0.0) for n in nodes}
    for _ in range(rounds):
        acc = {n: 0.0 for n in nodes}
        for s, d in edges:
            acc[d] += r[s] / out[s]
        r = {n: (reset * share if n in seeds else 0.0) + (1 - reset) * acc[n] for n in nodes}
    return r


def test_fraud_proximity_matches_plain_python(spark):
    seeds = {0, 4}
    g = _graph(spark, range(9), NINE_LINKS)
    seed_df = spark.createDataFrame([(s,) for s in seeds], "node_id long")
    got = {r.node_id: r.score for r in G.fraud_proximity(spark, g, seed_df).collect()}
    want = _proximity_by_hand(range(9), NINE_LINKS, seeds)
    for n in range(9):
        assert got[n] == pytest.approx(want[n], abs=1e-12)
    heavy = {r.node_id: r.score for r in G.fraud_proximity(spark, g, seed_df, min_heavy=1).collect()}
    assert all(heavy[n] == pytest.approx(want[n], abs=1e-12) for n in range(9))
    none = G.fraud_proximity(spark, g, seed_df.limit(0)).agg(F.max("score")).first()[0]
    assert none == 0.0
