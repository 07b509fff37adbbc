"""Naming circles: groups in which links lead from every member to every other and back.

These are the strongly connected components of the directed contact graph.  Links
that cannot lie on a circle are dropped first.  Then every node learns the smallest
id among the nodes that lead to it.  A node that keeps its own id is the smallest of
its circle, and its circle is what leads back to it among the nodes that learnt its
id.  Found circles are set aside and the rest is searched again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.operators.graph import Graph
from riskgraph.session import Materializer

log = logging.getLogger(__name__)

# Links followed between writes of what the nodes have learnt.
STEPS_PER_WRITE = 4


def _on_both_sides(store: Materializer, edges: DataFrame) -> tuple[DataFrame, int]:
    """Links whose ends both name and are named, repeated until all that are left do."""
    edges, path = store.write(edges, "links")
    left = edges.count()
    while left:
        named = edges.select(F.col("dst").alias("_named")).distinct()
        naming = edges.select(F.col("src").alias("_naming")).distinct()
        fewer, fewer_path = store.write(
            edges.join(named, F.col("src") == F.col("_named"), "left_semi")
            .join(naming, F.col("dst") == F.col("_naming"), "left_semi"), "links")
        before, left = left, fewer.count()
        store.release(path)
        edges, path = fewer, fewer_path
        if left == before:
            break
    return edges, left


def _lowest_leading_to(store: Materializer, edges: DataFrame, start: DataFrame) -> DataFrame:
    """``(v, value)``: the lowest starting value among ``v`` and the nodes that lead to it."""
    own = start.select(F.col("v").alias("src"), F.col("v").alias("dst"))
    arrows, arrows_path = store.write(edges.select("src", "dst").unionByName(own), "arrows")
    state, path = store.write(start.select("v", "value"), "values")
    while True:
        step = state
        for _ in range(STEPS_PER_WRITE):
            passed = arrows.join(step.select("v", "value"), F.col("src") == F.col("v"))
            step = passed.groupBy(F.col("dst").alias("v")).agg(
                F.min("value").alias("value"), F.max(F.when(F.col("src") == F.col("dst"), F.col("value"))).alias("before"))
        state, new_path = store.write(step, "values")
        store.release(path)
        path = new_path
        if state.where("value < before").isEmpty():
            store.release(arrows_path)
            return state.select("v", "value")


def naming_circles(spark: SparkSession, graph: Graph) -> DataFrame:
    """``(node_id, circle, members)``: the smallest id of each node's circle, and its size.

    A node on no circle with others is one by itself.  The search ends only when no
    link is left, so the answer is always whole; the number of rounds grows with the
    longest chain of links.
    """
    store = Materializer(spark, "circles")
    edges, found = graph.pairs.where("src <> dst").select("src", "dst"), []
    while True:
        edges, left = _on_both_sides(store, edges)
        log.info("circles: %d links left after %d searches", left, len(found))
        if not left:
            break
        nodes = edges.select(F.col("src").alias("v")).distinct()
        lowest = _lowest_leading_to(store, edges, nodes.withColumn("value", F.col("v")))
        of_src = lowest.select(F.col("v").alias("src"), F.col("value").alias("_a"))
        of_dst = lowest.select(F.col("v").alias("dst"), F.col("value").alias("_b"))
        inside = edges.join(of_src, "src").join(of_dst, "dst").where("_a = _b").select("src", "dst")
        back = _lowest_leading_to(store, inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                                  lowest.select("v", (F.col("v") != F.col("value")).cast("int").alias("value")))
        circle = (back.where("value = 0").select("v")
                  .join(lowest, "v").select(F.col("v").alias("node_id"), F.col("value").alias("circle")))
        members, _ = store.write(circle, "found")
        found.append(members)
        done = members.select(F.col("node_id").alias("_done"))
        edges = (inside.join(done, F.col("src") == F.col("_done"), "left_anti")
                 .join(done, F.col("dst") == F.col("_done"), "left_anti"))
    own = F.col("node_id").alias("circle")
    circles = graph.nodes.select("node_id", own)
    if found:
        joint = found[0]
        for more in found[1:]:
            joint = joint.unionByName(more)
        circles = (graph.nodes.join(joint, "node_id", "left")
                   .select("node_id", F.coalesce("circle", "node_id").alias("circle")))
    sizes = circles.groupBy("circle").agg(F.count(F.lit(1)).alias("members"))
    return circles.join(sizes, "circle").select("node_id", "circle", "members")
