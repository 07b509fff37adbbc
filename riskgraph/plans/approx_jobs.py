"""Approximate screening jobs: sketches and quantile summaries that merge
across partitions, so their cost stays one pass with small state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.operators import graph as G
from riskgraph.plans.distribution_jobs import degree_long
from riskgraph.plans.graph_jobs import load_graph
from riskgraph.sources import tables

# log2 of the HLL sketch size for per-borrower contact counts (about 0.8 % error);
# small groups stay in the sketch's exact list mode and cost little memory.
CONTACTS_LG_K = 14
# log2 of the HLL sketch size for whole-table distinct counts (about 0.4 % error).
ENDPOINT_LG_K = 16
QUANTILE_ACCURACY = 10_000
DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)
PAGERANK_QUANTILES = (0.01, 0.1, 0.5, 0.9, 0.99, 0.999)
HOT_SHARE = 0.001


def approx_distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contacts named by each borrower, from one HLL sketch per borrower.

    A borrower whose only links have a NULL contact is reported with 1, the
    smallest count a listed namer can have.
    """
    links = tables.read_contact_links(spark, data_dir).where(F.col("src").isNotNull())
    est = links.groupBy("src").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dst", CONTACTS_LG_K)).alias("contacts"))
    return est.select("src", F.greatest("contacts", F.lit(1)).cast("long").alias("contacts"))


def approx_distinct_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct namers, contacts and either, from two mergeable HLL sketches."""
    links = tables.read_contact_links(spark, data_dir)
    sk = links.agg(F.hll_sketch_agg("src", ENDPOINT_LG_K).alias("s"),
                   F.hll_sketch_agg("dst", ENDPOINT_LG_K).alias("d"))
    return sk.select(F.hll_sketch_estimate("s").alias("src_ids"),
                     F.hll_sketch_estimate("d").alias("dst_ids"),
                     F.hll_sketch_estimate(F.hll_union("s", "d")).alias("any_ids"))


def approx_hot_contacts(spark: SparkSession, data_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Contacts named in at least ``share`` of all links, with their link counts.

    Counts are combined map-side, so a hot contact costs one partial count
    per partition; the cut is set half-way into the tolerance band so that
    every contact at or above ``share`` is kept.
    """
    links = tables.read_contact_links(spark, data_dir)
    total = links.agg(F.count(F.lit(1))).scalar()
    counts = (links.where(F.col("dst").isNotNull())
              .groupBy("dst").agg(F.count(F.lit(1)).alias("links")))
    return counts.where(F.col("links") >= total * F.lit(share * 0.75))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of in-, out- and total degree over all borrowers."""
    _, graph = load_graph(spark, data_dir)
    long = degree_long(G.zero_filled_degrees(graph))
    qs = list(DEGREE_QUANTILES)
    per = long.groupBy("measure").agg(
        F.percentile_approx("value", qs, QUANTILE_ACCURACY).alias("v"))
    return per.select("measure", F.posexplode("v").alias("i", "value")).select(
        "measure", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))


def approx_pagerank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PageRank quantiles over all borrowers, for risk thresholds."""
    _, graph = load_graph(spark, data_dir)
    ranks = G.pagerank(spark, graph.persist())
    qs = list(PAGERANK_QUANTILES)
    agg = ranks.agg(F.percentile_approx("pagerank", qs, QUANTILE_ACCURACY).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")
