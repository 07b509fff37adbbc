"""Streaming jobs: results after restarts equal the batch answers.

The link table is cut into files in arrival order and fed to each stream in
two sessions of the same checkpoint: the first sees half the files, the
second resumes after the rest have landed.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskgraph.operators import graph as G
from riskgraph.operators.validation import check_links
from riskgraph.sources import tables
from riskgraph.streaming import components, contact_pairs, daily_links, degree_counts, link_ingest
from riskgraph.streaming.common import link_stream, run_available
from tests.conftest import duck_for
from tests.helpers import rows_of

PARTS = 4


@pytest.fixture(scope="module")
def arrival(spark, small_dir, tmp_path_factory):
    """Link files in arrival order, and a function that lands the first k of them."""
    links = tables.read_contact_links(spark, small_dir).orderBy("loaded_at")
    staged = str(tmp_path_factory.mktemp("staged"))
    links.repartitionByRange(PARTS, "loaded_at").write.mode("overwrite").parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = str(tmp_path_factory.mktemp("landing"))

    def land(k: int) -> str:
        for i, f in enumerate(files[:k]):
            target = os.path.join(landing, f"part-{i:03d}.parquet")
            if not os.path.exists(target):
                with open(os.path.join(staged, f), "rb") as src, open(target, "wb") as dst:
                    dst.write(src.read())
        return landing
    return land


def _two_sessions(arrival, run):
    run(arrival(PARTS // 2))
    run(arrival(PARTS))


def test_link_ingest_resumes_exactly_once(spark, small_dir, arrival, tmp_path):
    borrowers = tables.read_borrowers(spark, small_dir)
    root = str(tmp_path)

    def run(source):
        q = link_ingest.start(link_stream(spark, source, files_per_trigger=1), borrowers,
                              f"{root}/edges", f"{root}/quarantine", f"{root}/ck")
        run_available(q)
    _two_sessions(arrival, run)
    run(arrival(PARTS))
    got = sorted(link_ingest.edge_table(spark, f"{root}/edges").collect())
    checked = check_links(tables.read_contact_links(spark, small_dir), borrowers)
    want = sorted(checked.where(F.col("reason").isNull()).drop("reason").collect())
    assert got == want


def test_degree_counts_match_batch(spark, small_dir, arrival, tmp_path):
    borrowers = tables.read_borrowers(spark, small_dir)
    root = str(tmp_path)

    def run(source):
        run_available(degree_counts.start(link_stream(spark, source, files_per_trigger=1),
                                          borrowers, f"{root}/out", f"{root}/ck"))
    _two_sessions(arrival, run)
    got = sorted(degree_counts.current_degrees(spark, f"{root}/out").collect())
    graph = G.Graph.from_tables(borrowers, tables.read_contact_links(spark, small_dir))
    want = sorted(G.degree_table(graph.pairs).select("node_id", "in_degree", "out_degree").collect())
    assert got == want


def test_contact_pairs_match_batch(spark, small_dir, arrival, tmp_path):
    borrowers = tables.read_borrowers(spark, small_dir)
    root = str(tmp_path)

    def run(source):
        run_available(contact_pairs.start(link_stream(spark, source, files_per_trigger=1), borrowers,
                                          f"{root}/out", f"{root}/ck"))
    _two_sessions(arrival, run)
    got = contact_pairs.current_pairs(spark, f"{root}/out").collect()
    want = duck_for(small_dir).sql(contact_pairs.STREAMING_CONTACT_PAIRS_SQL).fetchall()
    assert rows_of(got) == rows_of(want)


def test_daily_links_match_rule(spark, small_dir, arrival, tmp_path):
    root = str(tmp_path)

    def run(source):
        run_available(daily_links.start(link_stream(spark, source, files_per_trigger=1), root))
    _two_sessions(arrival, run)
    got = sorted(daily_links.current_counts(spark, root)
                 .select("edge_timestamp", "accepted_rows", "late_rows").collect())
    marked = daily_links.with_verdict(tables.read_contact_links(spark, small_dir))
    want = sorted(marked.groupBy("edge_timestamp").agg(
        F.sum("accepted").cast("long").alias("a"),
        F.sum(1 - F.col("accepted")).cast("long").alias("l")).collect())
    assert got == want
    late = daily_links.late_records(spark, root).count()
    assert late == sum(r[2] for r in want)
    closed = {r[0]: r[1:] for r in daily_links.closed_days(spark, root).collect()}
    assert closed and all(closed[r[0]] == r[1:] for r in want if r[0] in closed)


def test_daily_links_count_files_in_any_order(spark, small_dir, tmp_path):
    links = tables.read_contact_links(spark, small_dir)
    middle = links.selectExpr("timestamp_micros(cast(avg(unix_micros(loaded_at)) as bigint))").first()[0]
    root, landing = str(tmp_path / "state"), str(tmp_path / "landing")
    for newer in (True, False):
        part = links.where((F.col("loaded_at") >= middle) == F.lit(newer))
        part.coalesce(1).write.mode("append").parquet(landing)
        run_available(daily_links.start(link_stream(spark, landing), root))
    totals = daily_links.current_counts(spark, root).agg(F.sum("accepted_rows"), F.sum("late_rows")).first()
    assert sum(totals) == links.where("edge_timestamp IS NOT NULL").count()


def test_components_match_batch(spark, small_dir, arrival, tmp_path):
    borrowers = tables.read_borrowers(spark, small_dir)
    root = str(tmp_path)

    def run(source):
        run_available(components.start(link_stream(spark, source, files_per_trigger=1),
                                       borrowers, root))
    _two_sessions(arrival, run)
    got = sorted(components.current_components(spark, borrowers, root).collect())
    graph = G.Graph.from_tables(borrowers, tables.read_contact_links(spark, small_dir))
    want = sorted(G.connected_components(spark, graph).collect())
    assert got == want
