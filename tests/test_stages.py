"""The chained stages: tables written and registered, reruns idempotent, laws kept."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riskgraph.operators import graph as G
from riskgraph.operators import sampling
from riskgraph.plans import stages
from riskgraph.sources import tables


def test_graph_ingest_registers_and_reruns(spark, small_dir):
    first = stages.graph_ingest(spark, small_dir).first()
    assert first.node_rows == tables.read_borrowers(spark, small_dir).count()
    assert first.edge_rows == tables.read_contact_links(spark, small_dir).count()
    assert stages.graph_ingest(spark, small_dir).first() == first
    assert spark.table("riskgraph.edges").count() == first.edge_rows


def test_sampled_ingest_quotas_and_map(spark, small_dir):
    nodes = stages.sampled_graph_ingest(spark, small_dir)
    strata = sampling.strata(tables.read_borrowers(spark, small_dir),
                             tables.read_split_masks(spark, small_dir))
    sizes = {r.stratum: r["count"] for r in strata.groupBy("stratum").count().collect()}
    assert nodes.count() == sum(math.floor(n * 0.1) for n in sizes.values())
    ids = sorted(r.node_id for r in nodes.collect())
    assert ids == list(range(len(ids)))
    order = [r.old_node_id for r in nodes.orderBy("node_id").collect()]
    assert order == sorted(order)
    edges = spark.table("riskgraph.sampled_edges")
    assert edges.join(nodes.select(F.col("node_id").alias("src")), "src", "left_anti").count() == 0


def test_feature_merge_keeps_labelled_rows(spark, small_dir):
    merged = stages.feature_merge(spark, small_dir)
    labelled = tables.read_borrowers(spark, small_dir).where(F.col("label").isin(0, 1)).count()
    assert merged.count() == labelled
    assert merged.where(F.col("pagerank").isNull() | F.col("degree").isNull()).count() == 0


def test_full_run_report_laws(spark, small_dir):
    r = stages.fraud_risk_run(spark, small_dir).first()
    assert r.tp + r.fp + r.tn + r.fn == r.test_rows
    assert r.accuracy == (r.tp + r.tn) / r.test_rows
    assert (r.feature_count, r.num_trees, r.max_depth) == (22, 50, 10)
    written = {row.output: row.rows for row in stages.graph_profile(spark, small_dir).collect()}
    assert written["top_components"] == 20
    assert written["pagerank_histogram"] == 51 and written["degree_histograms"] == 153
    assert written["pagerank_density"] in (0, 200)


def test_refreshed_features_equal_a_full_rebuild(spark, small_dir):
    changed = stages.graph_feature_refresh(spark, small_dir)
    borrowers, links = tables.read_borrowers(spark, small_dir), tables.read_contact_links(spark, small_dir)
    late = F.col("loaded_at") >= F.lit(stages.REFRESH_SINCE).cast("timestamp")
    rows = lambda features: {r.node_id: r for r in features.collect()}
    rebuilt = rows(G.graph_features(spark, G.Graph.from_tables(borrowers, links)))
    before = rows(G.graph_features(spark, G.Graph.from_tables(borrowers, links.where(~late))))
    refreshed = rows(spark.table("riskgraph.current_graph_features"))
    exact = lambda r: (r.component, r.in_degree, r.out_degree)
    assert refreshed.keys() == rebuilt.keys()
    for node, r in refreshed.items():
        assert exact(r) == exact(rebuilt[node]) and math.isclose(r.pagerank, rebuilt[node].pagerank, rel_tol=1e-9)
    got = rows(changed)
    assert got.keys() == {n for n in rebuilt if exact(rebuilt[n]) != exact(before[n])} != set()
    assert all((r.old_component, r.old_in_degree, r.old_out_degree) == exact(before[n]) for n, r in got.items())
    assert sum(r.in_degree - r.old_in_degree for r in got.values()) == G.topology(borrowers, links.where(late)).count()
