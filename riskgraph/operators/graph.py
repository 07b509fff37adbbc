"""The borrower-contact graph and its per-node measures.

A graph is a pair of DataFrames: ``nodes(node_id)`` and the contact links
whose two ends are both known, non-NULL node ids.  Links form a directed
multigraph: repeats, parallel links and self-links all count.

Most measures only need how often each ordered pair occurs, so the links are
first reduced to ``pairs(src, dst, n)`` with a map-side combined aggregation;
that is the table the iterative algorithms loop over.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.session import Materializer

log = logging.getLogger(__name__)

RESET_PROBABILITY = 0.15
PAGERANK_ROUNDS = 10
MAX_COMPONENT_ROUNDS = 200
# Graphs with more edges are contracted before components are looked for.
FEW_EDGES = 1 << 20
# Star rounds between convergence checks; a round on converged stars changes nothing.
ROUNDS_PER_CHECK = 2
# PageRank rounds between writes of the rank state.
PAGERANK_ROUNDS_PER_WRITE = 5
# Fewer links than this never make a partition a straggler on their own.
MIN_HEAVY_SOURCE_LINKS = 1 << 17


def known_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Links whose src and dst are both non-NULL node ids (a bag, columns kept).

    Two semi joins against the node ids; a hot contact id only skews the
    streamed side, which adaptive execution splits.
    """
    ids = nodes.select(F.col("node_id").alias("_known_id"))
    kept = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    kept = kept.join(ids, kept["src"] == ids["_known_id"], "left_semi")
    kept = kept.join(ids, kept["dst"] == ids["_known_id"], "left_semi")
    return kept


def topology(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The directed multigraph as a bag of (src, dst) rows."""
    return known_links(nodes, links.select("src", "dst"))


def pair_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(src, dst, n)``: how many qualifying links join each ordered pair.

    The aggregation runs before the semi joins so that they see distinct
    pairs only; partial aggregation combines repeats map-side.
    """
    pairs = (links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    return known_links(nodes, pairs)


@dataclass
class Graph:
    """Node ids plus qualifying link multiplicities."""

    nodes: DataFrame   # node_id
    pairs: DataFrame   # src, dst, n

    @classmethod
    def from_tables(cls, borrowers: DataFrame, links: DataFrame) -> "Graph":
        nodes = borrowers.select("node_id").where(F.col("node_id").isNotNull())
        return cls(nodes, pair_counts(nodes, links))

    def persist(self) -> "Graph":
        self.pairs = self.pairs.persist()
        return self


# ---------------------------------------------------------------- degrees

def degree_table(pairs: DataFrame) -> DataFrame:
    """``(node_id, in_degree, out_degree)`` for nodes touching at least one link.

    One aggregation over both ends of every pair; a self-link adds one to each
    side.
    """
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("src").alias("node_id"), F.lit(0).cast("long").alias("i"),
                 F.col("n").alias("o")),
        F.struct(F.col("dst").alias("node_id"), F.col("n").alias("i"),
                 F.lit(0).cast("long").alias("o")),
    )).alias("e")).select("e.*")
    return ends.groupBy("node_id").agg(
        F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))


def in_degrees(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(F.col("dst").alias("node_id")).agg(F.sum("n").alias("in_degree"))


def out_degrees(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(F.col("src").alias("node_id")).agg(F.sum("n").alias("out_degree"))


def total_degrees(pairs: DataFrame) -> DataFrame:
    return (degree_table(pairs)
            .select("node_id", (F.col("in_degree") + F.col("out_degree")).alias("degree")))


def zero_filled_degrees(graph: Graph) -> DataFrame:
    """In-, out- and total degree of every node, 0 for unlinked nodes."""
    degs = degree_table(graph.pairs)
    joined = graph.nodes.join(degs, "node_id", "left")
    in_d = F.coalesce(F.col("in_degree"), F.lit(0).cast("long"))
    out_d = F.coalesce(F.col("out_degree"), F.lit(0).cast("long"))
    return joined.select("node_id", in_d.alias("in_degree"), out_d.alias("out_degree"),
                         (in_d + out_d).alias("degree"))


# ---------------------------------------------------------------- components
#
# Components use the large-star / small-star scheme (Kiveris et al., SoCC
# 2014) on undirected edges oriented from the larger end ``x`` to the smaller
# end ``y``.  As each round handles every edge, a large graph is contracted first:
# every node joins the neighbour that is first in a random order, and each group so
# formed becomes one node.  Nodes fall by a constant factor a round whatever the
# graph's shape.  All steps are aggregations and equi-joins, so hub nodes combine
# map-side.  Optional ``by`` columns run independent graphs side by side
# (for example one graph per cut-off day) in the same jobs.

def _undirected_edges(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct undirected edges oriented large end ``x`` to small end ``y``."""
    return (pairs.where(F.col("src") != F.col("dst"))
            .select(*by, F.greatest("src", "dst").alias("x"), F.least("src", "dst").alias("y"))
            .distinct())


def _smallest_below(edges: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``(by, c, m)``: each large end's smallest neighbour."""
    return edges.groupBy(*by, F.col("x").alias("c")).agg(F.min("y").alias("m"))


def _dedupe(edges: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Distinct edges.  The shuffle is left to the planner, so a hub that owns a
    large share of the edges is split by adaptive execution rather than pinned
    to one partition."""
    return edges.dropDuplicates([*by, "x", "y"])


def _large_star(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    smallest = _smallest_below(edges, by).withColumnRenamed("c", "y")
    joined = edges.join(smallest, [*by, "y"], "left")
    return _dedupe(joined.select(*by, "x", F.coalesce("m", "y").alias("y")), by)


def _small_star(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = _smallest_below(edges, by).withColumnRenamed("c", "x")
    joined = edges.join(smallest, [*by, "x"], "inner")
    moved = joined.select(*by, F.explode(F.array(
        F.struct(F.col("x").alias("x"), F.col("m").alias("y")),
        F.struct(F.col("y").alias("x"), F.col("m").alias("y")),
    )).alias("e")).select(*by, "e.*")
    return _dedupe(moved.where(F.col("x") != F.col("y")), by)


def _star_forest_violations(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Nodes that keep the edge set from being stars centred on their minima.

    In the final state every edge is (member, centre): a centre never appears
    as a large end, and a member appears exactly once.
    """
    ends = edges.select(*by, F.explode(F.array(
        F.struct(F.col("x").alias("v"), F.lit(1).alias("large"), F.lit(0).alias("small")),
        F.struct(F.col("y").alias("v"), F.lit(0).alias("large"), F.lit(1).alias("small")),
    )).alias("e")).select(*by, "e.*")
    per_node = ends.groupBy(*by, "v").agg(F.sum("large").alias("large"), F.sum("small").alias("small"))
    return per_node.where((F.col("large") > 1) | ((F.col("large") > 0) & (F.col("small") > 0)))


def _leads(edges: DataFrame, by: tuple[str, ...], seed: int) -> DataFrame:
    """``(by, v, lead)``: which of a node and its neighbours is first in the order drawn by ``seed``."""
    # No two ids have the same place: the hash maps 64-bit numbers one to one.
    place = lambda node: F.xxhash64(F.lit(seed), node)
    ends = edges.select(*by, F.explode(F.array(
        F.struct(F.col("x").alias("v"), F.col("y").alias("w")),
        F.struct(F.col("y").alias("v"), F.col("x").alias("w")),
    )).alias("e")).select(*by, "e.*")
    first = ends.groupBy(*by, "v").agg(F.min_by("w", place(F.col("w"))).alias("w"))
    return first.select(*by, "v", F.when(place(F.col("w")) < place(F.col("v")), F.col("w")).otherwise(F.col("v")).alias("lead"))


def _groups(leads: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``(by, v, group)``: nodes with the same lead form a group, named by the smallest of them."""
    names = leads.groupBy(*by, "lead").agg(F.min("v").alias("group"))
    return leads.join(names, [*by, "lead"]).select(*by, "v", "group")


def _between_groups(edges: DataFrame, groups: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The distinct edges that are left between groups, as ``src`` and ``dst`` for ``_undirected_edges``."""
    for end, new in (("x", "src"), ("y", "dst")):
        edges = edges.join(groups.select(*by, F.col("v").alias(end), F.col("group").alias(new)), [*by, end]).drop(end)
    return _undirected_edges(edges, by)


class ComponentsNotConverged(RuntimeError):
    """Raised instead of returning a partial component assignment."""


def component_edges(spark: SparkSession, pairs: DataFrame, by: tuple[str, ...] = (),
                    max_rounds: int = MAX_COMPONENT_ROUNDS, few_edges: int = FEW_EDGES) -> DataFrame:
    """Contract the graph to ``few_edges``, turn what is left into stars, and name each node's group by them.

    Each round is written to the checkpoint folder, so the plan never grows and a
    lost executor recomputes one round at most.  Returns ``(by, x, y)`` edges from
    every non-minimal node ``x`` to its component's smallest id ``y``; nodes without
    edges do not appear.  Only that last table stays on disk.
    """
    store = Materializer(spark, "components")
    edges, path = store.write(_undirected_edges(pairs, by), "edges")
    rounds = []
    while edges.count() > few_edges:
        log.info("components: contracted %d times", len(rounds))
        rounds.append(store.write(_groups(_leads(edges, by, len(rounds)), by), "groups"))
        nxt, nxt_path = store.write(_between_groups(edges, rounds[-1][0], by), "edges")
        store.release(path)
        edges, path = nxt, nxt_path
    stars, path = _stars(store, edges, path, by, max_rounds)
    while rounds:
        groups, groups_path = rounds.pop()
        centre = stars.select(*by, F.col("x").alias("group"), F.col("y").alias("_centre"))
        named = groups.join(centre, [*by, "group"], "left").select(
            *by, F.col("v").alias("x"), F.coalesce("_centre", "group").alias("y"))
        stars, named_path = store.write(named.where("x != y"), "named")
        store.release(groups_path)
        store.release(path)
        path = named_path
    return stars


def _stars(store: Materializer, edges: DataFrame, path: str, by: tuple[str, ...],
           max_rounds: int) -> tuple[DataFrame, str]:
    """Alternate large-star and small-star steps until the edges form stars; also their path."""
    for done in range(0, max_rounds, ROUNDS_PER_CHECK):
        log.info("components: %d star rounds done", done)
        step = edges
        for _ in range(ROUNDS_PER_CHECK):
            step = _small_star(_large_star(step, by), by)
        nxt, nxt_path = store.write(step, "round")
        store.release(path)
        edges, path = nxt, nxt_path
        if _star_forest_violations(edges, by).isEmpty():
            return edges, path
    store.close()
    raise ComponentsNotConverged(
        f"connected components did not converge within {max_rounds} rounds")


def connected_components(spark: SparkSession, graph: Graph) -> DataFrame:
    """``(node_id, component)``: the smallest node id of each weakly connected component."""
    stars = component_edges(spark, graph.pairs)
    centre = stars.select(F.col("x").alias("node_id"), F.col("y").alias("component"))
    return (graph.nodes.join(centre, "node_id", "left")
            .select("node_id", F.coalesce("component", "node_id").alias("component")))


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def merge_into_components(spark: SparkSession, assignment: DataFrame,
                          new_pairs: DataFrame) -> DataFrame:
    """Component assignment after adding links ``new_pairs(src, dst)``.

    ``assignment(node_id, component)`` lists every node with a link so far,
    each under its component's smallest id.  The new links are lifted onto
    the components of their ends; the few components they join are merged
    with the star algorithm on that small graph, and only then are members
    relabelled.  Nodes first linked here join the assignment.
    """
    comp = assignment.select("node_id", "component")
    ends = new_pairs.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    a = comp.select(F.col("node_id").alias("src"), F.col("component").alias("ca"))
    b = comp.select(F.col("node_id").alias("dst"), F.col("component").alias("cb"))
    lifted = (ends.join(a, "src", "left").join(b, "dst", "left")
              .select(F.coalesce("ca", "src").alias("src"), F.coalesce("cb", "dst").alias("dst"),
                      F.lit(1).alias("n"))
              .where(F.col("src") != F.col("dst")))
    stars = component_edges(spark, lifted)
    moved = stars.select(F.col("x").alias("component"), F.col("y").alias("_to"))
    touched = ends.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct()
    members = comp.unionByName(
        touched.join(comp.select("node_id"), "node_id", "left_anti")
        .select("node_id", F.col("node_id").alias("component")))
    return (members.join(moved, "component", "left")
            .select("node_id", F.coalesce("_to", "component").alias("component")))


# ---------------------------------------------------------------- pagerank

def _split_by_source_load(weights: DataFrame, partitions: int,
                          min_heavy: int) -> tuple[DataFrame, DataFrame]:
    """Separate links of heavy sources from the rest.

    A source with more links than a fair share of one partition (and at
    least ``min_heavy``) would make the partition holding it a straggler.
    Heavy sources number at most ``4 * partitions`` (their links add up to no
    more than all links), so their ranks can be broadcast each round; their
    links stay spread evenly.
    """
    total = weights.count()
    limit = max(min_heavy, total // (4 * partitions), 1)
    per_src = weights.groupBy("src").agg(F.count(F.lit(1)).alias("_links"))
    heavy = per_src.where(F.col("_links") > limit).select("src")
    # At most 4 * partitions rows by the argument above.
    heavy = F.broadcast(heavy.withColumn("_heavy", F.lit(True)))
    marked = weights.join(heavy, "src", "left")
    normal = marked.where(F.col("_heavy").isNull()).drop("_heavy")
    hot = marked.where(F.col("_heavy")).drop("_heavy")
    # Sorted once, so that no round sorts the links for its join again.
    return (normal.repartition(partitions, "src").sortWithinPartitions("src").persist(),
            hot.repartition(partitions).persist())


@dataclass
class _LinkWeights:
    """Per-link share ``w = n / outdeg(src)``, split by source load (see above)."""

    normal: DataFrame
    hot: DataFrame
    hot_sources: DataFrame
    has_hot: bool

    @classmethod
    def of(cls, spark: SparkSession, graph: Graph, min_heavy: int) -> "_LinkWeights":
        out_deg = graph.pairs.groupBy("src").agg(F.sum("n").alias("out_n"))
        weights = (graph.pairs.join(out_deg, "src")
                   .select("src", "dst", (F.col("n") / F.col("out_n")).alias("w")))
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        normal, hot = _split_by_source_load(weights, partitions, min_heavy)
        hot_sources = hot.select("src").distinct().persist()
        return cls(normal, hot, hot_sources, not hot_sources.isEmpty())

    def spread(self, state: DataFrame, rank_of_source: F.Column, how: str) -> DataFrame:
        """``(dst, c)``: each link's contribution ``w * rank_of_source``.

        ``state`` holds ``(v, s)`` per source node; ``rank_of_source`` is an
        expression over ``s`` (NULL when a source has no state row).
        """
        joined = self.normal.join(state, self.normal["src"] == state["v"], how)
        contrib = joined.select("dst", (F.col("w") * rank_of_source).alias("c"))
        if self.has_hot:
            hot_state = state.join(self.hot_sources, state["v"] == self.hot_sources["src"], "left_semi")
            # One row per heavy source: bounded as in _split_by_source_load.
            concentrated = self.hot.join(F.broadcast(hot_state), self.hot["src"] == hot_state["v"], how)
            contrib = contrib.unionByName(
                concentrated.select("dst", (F.col("w") * rank_of_source).alias("c")))
        return contrib

    def write_every(self) -> int:
        # With heavy sources the state feeds two joins; writing it every round
        # keeps each round's plan from recomputing the previous ones.
        return 1 if self.has_hot else PAGERANK_ROUNDS_PER_WRITE

    def release(self) -> None:
        for df in (self.normal, self.hot, self.hot_sources):
            df.unpersist()


def pagerank(spark: SparkSession, graph: Graph, rounds: int = PAGERANK_ROUNDS,
             reset: float = RESET_PROBABILITY, min_heavy: int = MIN_HEAVY_SOURCE_LINKS) -> DataFrame:
    """Fixed-round PageRank scaled so that ranks sum to the node count.

    r0 = 1; r(k+1)(v) = reset + (1 - reset) * sum over links u->v of r(k)(u) / outdeg(u);
    rank reaching a node without out-links is not passed on and the final
    rescale restores the total.  Repeated links and self-links count in the
    sums and in outdeg.

    The loop state is ``s(v)``, the incoming sum of nodes that receive links;
    every other node sits at ``reset``.  Link weights are computed once and
    kept hash-partitioned by ``src``, so each round shuffles only the
    node-sized state and the per-destination partial sums, never the links.
    Links of heavy sources are kept apart and meet a broadcast of their few
    sources' ranks.  The state is written out every few rounds to bound the
    plan and the work a lost executor has to redo.
    """
    damping = 1.0 - reset
    links = _LinkWeights.of(spark, graph, min_heavy)
    store = Materializer(spark, "pagerank")
    try:
        # Round 1: every rank is 1.
        sums = links.normal.unionByName(links.hot).groupBy(F.col("dst").alias("v")).agg(
            F.sum("w").alias("s"))
        path = None
        rank_u = F.lit(reset) + F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))
        for k in range(2, rounds + 1):
            contrib = links.spread(sums, rank_u, "left")
            sums = contrib.groupBy(F.col("dst").alias("v")).agg(F.sum("c").alias("s"))
            if k % links.write_every() == 0 and k < rounds:
                sums, nxt_path = store.write(sums, f"round{k:02d}")
                store.release(path)
                path = nxt_path
        raw = (graph.nodes.join(sums, graph.nodes["node_id"] == sums["v"], "left")
               .select("node_id", (F.lit(reset) + F.lit(damping)
                                   * F.coalesce(F.col("s"), F.lit(0.0))).alias("r")))
        raw, _ = store.write(raw, "final")
        store.release(path)
    finally:
        links.release()
    stats = raw.agg(F.struct(F.sum("r").alias("t"), F.count(F.lit(1)).alias("n"))).scalar()
    return raw.select("node_id", (F.col("r") * stats.getField("n") / stats.getField("t"))
                      .alias("pagerank"))


def fraud_proximity(spark: SparkSession, graph: Graph, seeds: DataFrame,
                    rounds: int = PAGERANK_ROUNDS, reset: float = RESET_PROBABILITY,
                    min_heavy: int = MIN_HEAVY_SOURCE_LINKS) -> DataFrame:
    """Personalised PageRank that restarts at the seed nodes (guilt by association).

    r0 = 1/S on each of the S seeds, 0 elsewhere;
    r(k+1)(v) = reset * [v is a seed] / S + (1 - reset) * sum over links u->v of r(k)(u) / outdeg(u).
    Scores are returned as they are (rank reaching a node without out-links
    is not passed on), so they sum to at most 1; nodes no seed reaches score
    0, and every score is 0 when there are no seeds.  Runs on the same link
    weights and round structure as ``pagerank``.
    """
    damping = 1.0 - reset
    links = _LinkWeights.of(spark, graph, min_heavy)
    seed_ids = seeds.select(F.col("node_id").alias("v")).distinct()
    share = F.try_divide(F.lit(1.0), seed_ids.agg(F.count(F.lit(1))).scalar())
    restart = seed_ids.select("v", (F.lit(reset) * share).alias("s"))
    store = Materializer(spark, "fraud_proximity")
    try:
        state = seed_ids.select("v", share.alias("s"))
        path = None
        for k in range(1, rounds + 1):
            contrib = links.spread(state, F.col("s"), "inner")
            moved = contrib.groupBy(F.col("dst").alias("v")).agg(
                (F.lit(damping) * F.sum("c")).alias("s"))
            state = moved.unionByName(restart).groupBy("v").agg(F.sum("s").alias("s"))
            if k % links.write_every() == 0 or k == rounds:
                state, nxt_path = store.write(state, f"round{k:02d}")
                store.release(path)
                path = nxt_path
    finally:
        links.release()
    return (graph.nodes.join(state, graph.nodes["node_id"] == state["v"], "left")
            .select("node_id", F.coalesce("s", F.lit(0.0)).alias("score")))


# ---------------------------------------------------------------- features

def graph_features(spark: SparkSession, graph: Graph) -> DataFrame:
    """One row per node: component, pagerank and the three zero-filled degrees."""
    comps = connected_components(spark, graph)
    ranks = pagerank(spark, graph)
    degs = zero_filled_degrees(graph)
    return (comps.join(ranks, "node_id").join(degs, "node_id")
            .select("node_id", "component", "pagerank", "in_degree", "out_degree", "degree"))
