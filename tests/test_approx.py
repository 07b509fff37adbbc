"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskgraph.operators import graph as G
from riskgraph.plans import approx_jobs, distribution_jobs
from riskgraph.plans.graph_jobs import load_graph
from riskgraph.sources import tables


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_contacts(spark, mid_dir):
    links = tables.read_contact_links(spark, mid_dir).where(F.col("src").isNotNull())
    exact = links.groupBy("src").agg(F.count_distinct("dst").alias("e"))
    est = approx_jobs.approx_distinct_contacts(spark, mid_dir)
    j = est.join(exact, "src", "full")
    assert j.where(F.col("e").isNull() | F.col("contacts").isNull()).count() == 0
    bad = j.where(F.abs(F.col("contacts") - F.col("e"))
                  > F.greatest(F.col("e") * 0.05, F.when(F.col("e") < 20, 1).otherwise(0)))
    assert bad.count() == 0


def test_distinct_endpoints(spark, mid_dir):
    links = tables.read_contact_links(spark, mid_dir)
    e = links.agg(F.count_distinct("src"), F.count_distinct("dst")).first()
    any_ids = links.select(F.explode(F.array("src", "dst")).alias("v")).agg(F.count_distinct("v")).first()[0]
    got = approx_jobs.approx_distinct_endpoints(spark, mid_dir).first()
    for est, exact in ((got.src_ids, e[0]), (got.dst_ids, e[1]), (got.any_ids, any_ids)):
        assert abs(est - exact) <= 0.02 * exact


def test_hot_contacts(spark, mid_dir):
    links = tables.read_contact_links(spark, mid_dir)
    m = links.count()
    freq = {r.dst: r["count"] for r in links.where(F.col("dst").isNotNull()).groupBy("dst").count().collect()}
    got = {r.dst: r.links for r in approx_jobs.approx_hot_contacts(spark, mid_dir).collect()}
    assert 7 in got
    assert all(x in got for x, f in freq.items() if f >= 0.001 * m)
    assert all(freq[x] >= 0.0005 * m and abs(c - freq[x]) <= 0.0001 * m for x, c in got.items())


def _check_quantile(values, q, v, n, tol=0.001):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    assert v in set(values)
    assert below <= (q + tol) * n and at_or_below >= (q - tol) * n


def test_degree_quantiles(spark, mid_dir):
    _, g = load_graph(spark, mid_dir)
    long = distribution_jobs.degree_long(G.zero_filled_degrees(g)).collect()
    by_measure = {}
    for r in long:
        by_measure.setdefault(r.measure, []).append(r.value)
    for r in approx_jobs.approx_degree_quantiles(spark, mid_dir).collect():
        vals = by_measure[r.measure]
        _check_quantile(vals, r.q, r.value, len(vals))


def test_pagerank_quantiles(spark, mid_dir):
    _, g = load_graph(spark, mid_dir)
    ranks = [float(f"{r.pagerank:.9g}") for r in G.pagerank(spark, g).collect()]
    got = approx_jobs.approx_pagerank_quantiles(spark, mid_dir).collect()
    assert sorted(r.q for r in got) == [0.01, 0.1, 0.5, 0.9, 0.99, 0.999]
    for r in got:
        _check_quantile(ranks, r.q, float(f"{r.value:.9g}"), len(ranks))
