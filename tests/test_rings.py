"""Circles, component growth, threshold curves and model choice against plain Python."""

from __future__ import annotations

import random

import pytest

from riskgraph.functions.metrics import threshold_curve
from riskgraph.operators import circles
from riskgraph.operators import graph as G
from tests.helpers import graph_tables


def _circles_by_hand(nodes, links):
    after = {n: set() for n in nodes}
    for s, d in links:
        if s in after and d in after:
            after[s].add(d)

    def reached(n):
        seen, waiting = {n}, [n]
        while waiting:
            for m in after[waiting.pop()] - seen:
                seen.add(m)
                waiting.append(m)
        return seen

    reach = {n: reached(n) for n in nodes}
    groups = {n: [m for m in reach[n] if n in reach[m]] for n in nodes}
    return {n: (min(g), len(g)) for n, g in groups.items()}


def test_circles_match_plain_python(spark):
    rnd = random.Random(5)
    nodes = list(range(1, 90))
    links = [(rnd.randrange(1, 50), rnd.randrange(1, 50)) for _ in range(70)]
    links += [(60, 61), (61, 62), (62, 60), (62, 70), (70, 71), (71, 70), (3, 60)]     # a circle that leads to another
    links += [(80, 81), (81, 82), (82, 83), (80, 80), (85, 85), (86, 500), (500, 86)]  # a chain, self-links, unknown ends
    want = _circles_by_hand(nodes, links)
    for given in (links, [(d, s) for s, d in links]):
        graph = G.Graph.from_tables(*graph_tables(spark, nodes, given))
        got = {r.node_id: (r.circle, r.members) for r in circles.naming_circles(spark, graph).collect()}
        assert got == want
    none = G.Graph.from_tables(*graph_tables(spark, [1, 2], []))
    assert sorted(circles.naming_circles(spark, none).collect()) == [(1, 1, 1), (2, 2, 1)]


def test_threshold_curve_counts(spark):
    scored = [(0.9, 1), (0.9, 0), (0.5, 1), (0.2, 0), (0.2, 0), (0.1, 1)]
    rows = {r.threshold: r for r in threshold_curve(spark.createDataFrame(scored, "score double, label int")).collect()}
    assert rows.keys() == {s for s, _ in scored}
    for t, r in rows.items():
        flagged = [label for s, label in scored if s >= t]
        assert (r.flagged, r.caught) == (len(flagged), sum(flagged))
        assert (r.precision, r.recall) == (pytest.approx(sum(flagged) / len(flagged)), pytest.approx(sum(flagged) / 3))
    assert threshold_curve(spark.createDataFrame([(0.3, 0)], "score double, label int")).first().recall is None
