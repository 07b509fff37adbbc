"""The five stages of the fraud-risk run, chained through catalog tables.

1. ingest    raw borrowers and links -> node and edge tables (optionally a
             stratified sample with its induced, renumbered subgraph)
2. graph     component, PageRank and degrees per node -> ``graph_features``
3. merge     labelled nodes joined to their graph features -> ``merged_features``
4. model     70/30 split, random forest, metrics, saved model and report
5. profile   largest components, log-scale histograms and a density curve

Each job runs the stages it needs on its own inputs; a stage reads the tables that
the one before it saved.  Table folders live under the warehouse.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgraph.functions.histogram import log_density, log_histogram
from riskgraph.operators import forest, sampling
from riskgraph.operators import graph as G
from riskgraph.plans.distribution_jobs import degree_long
from riskgraph.plans.table_jobs import EDGE_TABLE_SCHEMA
from riskgraph.session import output_root
from riskgraph.sources import archive, catalog, tables

log = logging.getLogger(__name__)

NODE_TABLE_SCHEMA = tables.BORROWERS_SCHEMA
SAMPLED_NODE_SCHEMA = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("old_node_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])


def _count(df: DataFrame) -> F.Column:
    return df.agg(F.count(F.lit(1))).scalar()


# ---------------------------------------------------------------- stage 1

def ingest(spark: SparkSession, data_dir: str, prefix: str = "") -> tuple[str, str]:
    """Write every borrower and link to node and edge tables and register them."""
    raw = tables.read_all(spark, data_dir)
    nodes = raw.borrowers.select(F.col("node_id").cast("long"),
                                 F.col("features").cast("array<float>"),
                                 F.col("label").cast("int"))
    edges = raw.contact_links.select(*EDGE_TABLE_SCHEMA.fieldNames())
    return _write_and_register(spark, nodes, edges, prefix, NODE_TABLE_SCHEMA)


def _write_and_register(spark: SparkSession, nodes: DataFrame, edges: DataFrame, prefix: str,
                        node_schema: T.StructType) -> tuple[str, str]:
    """Replace the node and edge folders and declare them as external tables."""
    return (catalog.write_external(nodes, f"{prefix}nodes", node_schema, key="node_id"),
            catalog.write_external(edges, f"{prefix}edges", EDGE_TABLE_SCHEMA))


def graph_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 without sampling: node and edge tables of every row; returns their row counts."""
    n, e = ingest(spark, data_dir)
    return spark.range(1).select(_count(spark.table(n)).alias("node_rows"),
                                 _count(spark.table(e)).alias("edge_rows"))


def sampled_ingest(spark: SparkSession, data_dir: str, fraction: float = sampling.SAMPLE_FRACTION,
                   seed: int = sampling.SAMPLE_SEED, prefix: str = "sampled_") -> tuple[str, str]:
    """Stratified node sample, induced subgraph, dense renumbering; written and registered.

    The node table keeps ``old_node_id``, the map back to the raw ids.
    """
    raw = tables.read_all(spark, data_dir)
    return ingest_sample(spark, raw.borrowers, raw.contact_links, raw.split_masks, fraction, seed, prefix)


def ingest_sample(spark: SparkSession, borrowers: DataFrame, links: DataFrame, masks: DataFrame,
                  fraction: float, seed: int, prefix: str) -> tuple[str, str]:
    """The same for given tables."""
    kept = sampling.stratified_sample(sampling.strata(borrowers, masks), fraction, seed)
    id_map = sampling.renumber(kept)
    nodes = (id_map.join(borrowers, "node_id")
             .select(F.col("new_id").alias("node_id"), F.col("node_id").alias("old_node_id"),
                     "features", "label"))
    edges = sampling.remap_links(links.select(*EDGE_TABLE_SCHEMA.fieldNames()), id_map)
    return _write_and_register(spark, nodes, edges, prefix, SAMPLED_NODE_SCHEMA)


def sampled_graph_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 with sampling: the sampled node table (new id, old id, features, label)."""
    n, _ = sampled_ingest(spark, data_dir)
    return spark.table(n)


# ---------------------------------------------------------------- stages 2 and 3

def build_graph_features(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         table: str = "graph_features") -> DataFrame:
    """Per node component, PageRank and degrees, saved as a managed table."""
    graph = G.Graph.from_tables(nodes, edges).persist()
    return catalog.save_managed(G.graph_features(spark, graph), table, key="node_id")


def graph_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2 on the ingested tables: the ``graph_features`` table."""
    n, e = ingest(spark, data_dir)
    return build_graph_features(spark, spark.table(n), spark.table(e))


REFRESH_SINCE = "2027-03-02 00:00:00+00:00"


def graph_feature_refresh(spark: SparkSession, data_dir: str, since: str = REFRESH_SINCE) -> DataFrame:
    """Bring saved graph features up to date with the links loaded from ``since`` on; list who changed place.

    The features of all earlier links are saved as a table, and the refreshed ones as its
    new version.  New links only merge components and add to degrees, so both follow from the
    saved table; ranks are passed on anew.  Returns borrowers whose component or degrees changed.
    """
    borrowers = tables.read_borrowers(spark, data_dir)
    links, late = tables.read_contact_links(spark, data_dir), F.col("loaded_at") >= F.lit(since).cast("timestamp")
    known = G.Graph.from_tables(borrowers, links.where(~F.coalesce(late, F.lit(False)))).persist()
    new = G.Graph.from_tables(borrowers, links.where(late)).persist()
    save = lambda features: catalog.save_managed(features, "current_graph_features", key="node_id")
    old = save(G.graph_features(spark, known))

    pairs = known.pairs.unionByName(new.pairs).groupBy("src", "dst").agg(F.sum("n").alias("n"))
    ranks = G.pagerank(spark, G.Graph(known.nodes, pairs))
    added = G.degree_table(new.pairs).withColumnsRenamed({"in_degree": "more_in", "out_degree": "more_out"})
    sum_of = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    counted = old.select("node_id", "in_degree", "out_degree").join(added, "node_id", "left").select(
        "node_id", sum_of("in_degree", "more_in").alias("in_degree"), sum_of("out_degree", "more_out").alias("out_degree"))
    refreshed = save(G.merge_into_components(spark, old, new.pairs).join(ranks, "node_id").join(counted, "node_id").select(
        "node_id", "component", "pagerank", "in_degree", "out_degree", (F.col("in_degree") + F.col("out_degree")).alias("degree")))
    known.pairs.unpersist()
    new.pairs.unpersist()

    measures = ("component", "pagerank", "in_degree", "out_degree")
    before = old.select("node_id", *[F.col(m).alias(f"old_{m}") for m in measures])
    return (refreshed.join(before, "node_id").where("component != old_component OR in_degree != old_in_degree OR out_degree != old_out_degree")
            .select("node_id", *[c for m in measures for c in (f"old_{m}", m)]))


def merge_features(nodes: DataFrame, feats: DataFrame, table: str = "merged_features") -> DataFrame:
    """Labelled nodes joined to their graph features, saved as a managed table."""
    merged = sampling.labelled(nodes.select("node_id", "features", "label")).join(feats, "node_id")
    saved = catalog.save_managed(
        merged.select("node_id", "features", "label", *forest.GRAPH_INPUTS), table)
    log.info("merged %s: %d labelled rows", table, saved.count())
    return saved


def feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: labelled borrowers with their whole-graph features (``merged_features``)."""
    n, e = ingest(spark, data_dir)
    feats = build_graph_features(spark, spark.table(n), spark.table(e))
    return merge_features(spark.table(n), feats)


# ---------------------------------------------------------------- stage 4

def train_model(spark: SparkSession, merged: DataFrame, model_dir: str, report_dir: str,
                settings: forest.ForestSettings = forest.ForestSettings()) -> DataFrame:
    """Fit and evaluate the forest; save the model and the report; return the report."""
    trained = forest.train_and_evaluate(spark, merged, settings)
    trained.model.write().overwrite().save(model_dir)
    trained.report.coalesce(1).write.mode("overwrite").json(report_dir)
    return spark.read.schema(trained.report.schema).json(report_dir)


# ---------------------------------------------------------------- stage 5

def profile(spark: SparkSession, feats: DataFrame, out_dir: str, k: int = 20) -> DataFrame:
    """Write the largest components, histograms and density; return what was written."""
    sizes = G.component_sizes(feats.select("node_id", "component"))
    outputs = {
        "top_components": sizes.orderBy(F.desc("size"), F.asc("component")).limit(k),
        "pagerank_histogram": log_histogram(feats, "pagerank"),
        "degree_histograms": log_histogram(degree_long(feats), "value", group="measure"),
        "pagerank_density": log_density(feats, "pagerank"),
    }
    rows = []
    for name, df in outputs.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "output string, path string, rows long")


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5 on the saved graph features: one row per written profile table."""
    n, e = ingest(spark, data_dir)
    feats = build_graph_features(spark, spark.table(n), spark.table(e))
    return profile(spark, feats, f"{catalog.table_root(spark)}/riskgraph_profile/stage")


# ---------------------------------------------------------------- runs

def fraud_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five stages in order on the whole graph; returns the model report."""
    n, e = ingest(spark, data_dir)
    feats = build_graph_features(spark, spark.table(n), spark.table(e))
    merged = merge_features(spark.table(n), feats)
    root = catalog.table_root(spark)
    report = train_model(spark, merged, f"{root}/riskgraph_models/run_forest", f"{root}/riskgraph_reports/run_forest")
    profile(spark, feats, f"{root}/riskgraph_profile/run")
    return report


def _model_of_sample(spark: SparkSession, n: str, e: str, prefix: str) -> DataFrame:
    """Features, merge and forest on sampled node and edge tables; returns the model report."""
    nodes = spark.table(n)
    feats = build_graph_features(spark, nodes, spark.table(e), f"{prefix}graph_features")
    merged = merge_features(nodes, feats, f"{prefix}merged_features")
    root = catalog.table_root(spark)
    return train_model(spark, merged, f"{root}/riskgraph_models/{prefix}forest",
                       f"{root}/riskgraph_reports/{prefix}forest")


def sampled_fraud_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 % stratified-sample run: graph features on the sampled subgraph, then the forest."""
    return _model_of_sample(spark, *sampled_ingest(spark, data_dir), "sampled_")


# ---------------------------------------------------------------- archives

def ingest_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Stage 1 from an array archive: node, edge and mask tables written as Parquet.

    Members ``x``/``y`` become nodes (id = row position), ``edge_index`` with
    ``edge_type`` and ``edge_timestamp`` become edges, and the three mask
    index members become ``(node_id, mask)`` rows.  The tables go to this
    library's output folder for the archive, replacing an earlier ingest of
    it.  Returns the node table.
    """
    out_dir = output_root(spark, archive_path, "archive_tables")
    nodes = archive.read_nodes(spark, archive_path)
    archive.read_edges(spark, archive_path).write.mode("overwrite").parquet(f"{out_dir}/edges")
    archive.read_masks(spark, archive_path).write.mode("overwrite").parquet(f"{out_dir}/masks")
    nodes.write.mode("overwrite").parquet(f"{out_dir}/nodes")
    return spark.read.schema(NODE_TABLE_SCHEMA).parquet(f"{out_dir}/nodes")


def archive_fraud_run(spark: SparkSession, archive_path: str, fraction: float = sampling.SAMPLE_FRACTION,
                      seed: int = sampling.SAMPLE_SEED) -> DataFrame:
    """From array archive to fraud model: sample, register, build features, merge, train, evaluate.

    Returns one row: the sizes of the archive and of the sample, then the model report.
    """
    nodes, edges = archive.read_nodes(spark, archive_path), archive.read_edges(spark, archive_path)
    prefix = "archive_"
    n, e = ingest_sample(spark, nodes, edges, archive.read_masks(spark, archive_path), fraction, seed, prefix)
    report = _model_of_sample(spark, n, e, prefix)
    return report.select(_count(nodes).alias("archive_nodes"), _count(edges).alias("archive_edges"),
                         _count(spark.table(n)).alias("sampled_nodes"), _count(spark.table(e)).alias("sampled_edges"),
                         "*")


def ingest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node table written by stage 1: every borrower, values narrowed to the table types."""
    n, _ = ingest(spark, data_dir)
    return spark.table(n)


def ingest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table written by stage 1: every link record without its load time."""
    _, e = ingest(spark, data_dir)
    return spark.table(e)


def sampled_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The induced links of the 10 % stratified sample, both ends in the new dense ids."""
    _, e = sampled_ingest(spark, data_dir)
    return spark.table(e)
