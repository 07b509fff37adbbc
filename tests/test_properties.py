"""Property checks over generated small inputs (Hypothesis)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskgraph.operators import graph as G
from riskgraph.operators import ranking, sampling
from tests.helpers import graph_tables

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.integers(min_value=0, max_value=2**40)


@SLOW
@given(nodes=st.sets(ids, min_size=1, max_size=40),
       extra=st.lists(st.tuples(ids, ids), max_size=10),
       picks=st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39)), max_size=80))
def test_degrees_sum_to_links(spark, nodes, extra, picks):
    nodes = sorted(nodes)
    links = [(nodes[a % len(nodes)], nodes[b % len(nodes)]) for a, b in picks] + extra
    b, ln = graph_tables(spark, nodes, links)
    g = G.Graph.from_tables(b, ln)
    d = G.zero_filled_degrees(g)
    known = set(nodes)
    usable = [(s, t) for s, t in links if s in known and t in known]
    row = d.agg(F.count(F.lit(1)), F.sum("in_degree"), F.sum("out_degree"), F.sum("degree")).first()
    assert row[0] == len(nodes)
    assert (row[1] or 0, row[2] or 0, row[3] or 0) == (len(usable), len(usable), 2 * len(usable))


@SLOW
@given(fg=st.integers(0, 300), bg=st.integers(0, 300), fraction=st.floats(0.0, 1.0),
       seed=st.integers(0, 2**31))
def test_sample_quotas_are_exact(spark, fg, bg, fraction, seed):
    rows = [(i, "foreground") for i in range(fg)] + [(10_000 + i, "background") for i in range(bg)]
    strata = spark.createDataFrame(rows, "node_id long, stratum string")
    got = {r.stratum: r["count"]
           for r in sampling.stratified_sample(strata, fraction, seed).groupBy("stratum").count().collect()}
    want = {s: math.floor(n * fraction) for s, n in (("foreground", fg), ("background", bg))}
    assert {s: got.get(s, 0) for s in want} == want


@SLOW
@given(values=st.lists(st.integers(-2**62, 2**62), min_size=1, max_size=60, unique=True),
       per_bucket=st.integers(1, 20))
def test_dense_rank_is_order_preserving(spark, values, per_bucket):
    df = spark.createDataFrame([(v,) for v in values], "node_id long")
    got = {r.node_id: r.new_id for r in ranking.dense_rank(df, "node_id", rows_per_bucket=per_bucket).collect()}
    assert got == {v: i for i, v in enumerate(sorted(values))}
