"""Row checks with one made-up row per rule, and the catalog/Parquet round trips."""

from __future__ import annotations

import math

import pytest

from riskgraph.operators import validation
from riskgraph.plans import table_jobs
from riskgraph.sources.tables import BORROWERS_SCHEMA, CONTACT_LINKS_SCHEMA, SPLIT_MASKS_SCHEMA

GOOD = [0.5] * 17


def test_node_rules_in_order(spark):
    # Borrower rows made up for the test, one per rule plus legal odd values.
    rows = [
        (1, None, 0), (2, [0.5] * 16, 0), (3, [0.5] * 16 + [None], 0),
        (4, [0.5] * 16 + [float("nan")], 0), (5, GOOD, None), (6, GOOD, 7),
        (7, [-1.0] * 17, 2), (8, GOOD, 3), (9, [0.5] * 18, None),
    ]
    df = spark.createDataFrame(rows, BORROWERS_SCHEMA)
    got = {r.node_id: (r.reason, r.width) for r in validation.check_nodes(df).collect()}
    assert got == {1: ("null_features", None), 2: ("bad_width", 16), 3: ("null_value", 17),
                   4: ("nan_value", 17), 5: ("null_label", 17), 6: ("bad_label", 17),
                   7: (None, 17), 8: (None, 17), 9: ("bad_width", 18)}


def test_link_rules_in_order(spark):
    # Made-up borrowers and links, one link per rule plus a legal repeated self-link.
    nodes = spark.createDataFrame([(1, GOOD, 0), (2, GOOD, 0)], BORROWERS_SCHEMA)
    rows = [(None, 1, 0, 1), (3, 1, 0, 1), (1, 3, 0, 1), (1, 2, 12, 1), (1, 2, None, 1),
            (1, 2, 0, 0), (1, 2, 0, None), (1, 1, 11, 821), (1, 1, 11, 821)]
    links = spark.createDataFrame([(*r, None) for r in rows], CONTACT_LINKS_SCHEMA)
    got = [r.reason for r in validation.check_links(links, nodes).collect()]
    assert sorted(got, key=str) == sorted(["null_end", "dangling_src", "dangling_dst", "bad_type",
                                           "bad_type", "bad_day", "bad_day", None, None], key=str)


def test_mask_rules(spark):
    # Made-up mask entries: unknown id, background borrower, two masks, a repeat, a clean one.
    nodes = spark.createDataFrame([(1, GOOD, 0), (2, GOOD, -1), (3, GOOD, 1), (4, GOOD, 1)],
                                  BORROWERS_SCHEMA)
    masks = spark.createDataFrame([(9, "train"), (2, "test"), (3, "train"), (3, "valid"),
                                   (4, "test"), (4, "test"), (1, "train")], SPLIT_MASKS_SCHEMA)
    got = {(r.node_id, r.mask): (r.entries, r.reason)
           for r in validation.check_masks(masks, nodes).collect()}
    assert got == {(9, "train"): (1, "unknown_node"), (2, "test"): (1, "unlabelled"),
                   (3, "train"): (1, "multi_mask"), (3, "valid"): (1, "multi_mask"),
                   (4, "test"): (2, "repeated"), (1, "train"): (1, None)}


def test_parquet_roundtrip_keeps_odd_values(spark, tmp_path):
    rows = [(1, None, None), (2, [float("nan"), None, 1.0], 3), (2**40, [], -1)]
    df = spark.createDataFrame(rows, BORROWERS_SCHEMA)
    folder = str(tmp_path / "nodes")
    table_jobs.replace_parquet(df.limit(1), folder)
    back = sorted(table_jobs.replace_parquet(df, folder).collect(), key=lambda r: r.node_id)
    assert len(back) == 3
    assert back[0].features is None and back[0].label is None
    assert math.isnan(back[1].features[0]) and back[1].features[1] is None
    assert back[2].features == [] and back[2].node_id == 2**40


def test_day_profile_spreads_by_number_of_rows(spark, monkeypatch):
    from riskgraph.operators import profiles
    monkeypatch.setattr(profiles, "ROWS_PER_TASK", 10)
    links = spark.createDataFrame([(k % 50 or None, k % 3 or None) for k in range(600)], "src long, edge_timestamp int")
    borrowers = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(50)], "node_id long, label int")
    assert profiles._evenly(links, "src").rdd.getNumPartitions() == 60
    got = {r.edge_timestamp: tuple(r)[1:] for r in profiles.edge_day_profile(links, borrowers).collect()}
    days = {d or None: [k % 50 for k in range(600) if k % 3 == d] for d in range(3)}
    assert got == {d: (len(of), len(set(of) - {0}), sum(s % 10 == 0 and s > 0 for s in of)) for d, of in days.items()}


def test_links_of_a_much_named_contact_are_shared_out(spark, monkeypatch):
    from pyspark.sql import functions as F
    from riskgraph.operators import profiles
    monkeypatch.setattr(profiles, "ROWS_PER_TASK", 100)
    # Half of the links name contact 7, a tenth name nobody.
    named = [7 if k % 2 else None if k % 10 == 0 else k for k in range(2000)]
    links = spark.createDataFrame([(k, dst, k % 3) for k, dst in enumerate(named)], "src long, dst long, edge_type int")
    ids = spark.createDataFrame([(k, True) for k in range(1000)], "dst long, known boolean")
    joined = profiles.join_evenly(links, ids, "dst")
    assert sorted((r.src, r.dst, r.known) for r in joined.collect()) == [
        (k, dst, True if dst is not None and dst < 1000 else None) for k, dst in enumerate(named)]
    sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 400
    borrowers = spark.createDataFrame([(k, int(k == 7)) for k in range(2000)], "node_id long, label int")
    got = {r.edge_type: tuple(r)[1:] for r in profiles.edge_type_profile(links.unionByName(links), borrowers).collect()}
    of = {t: [(k, dst) for k, dst in enumerate(named) if k % 3 == t] for t in range(3)}
    assert got == {t: (2 * len(x), sum(d is not None for _, d in x), 2 * sum(s == d for s, d in x), 2 * sum(7 in p for p in x))
                   for t, x in of.items()}
