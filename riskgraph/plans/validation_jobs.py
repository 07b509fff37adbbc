"""Validation jobs: split each raw table into clean rows and a quarantine.

Each job writes one Parquet table partitioned by verdict, so the clean
rows and the quarantine come from one pass over the input:
``<out>/verdict=clean`` and ``<out>/verdict=quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.operators import validation
from riskgraph.session import output_root, path_exists
from riskgraph.sources import tables


def _write_split(checked: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    verdict = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("verdict", verdict).write.mode("overwrite").partitionBy("verdict").parquet(folder)
    spark = checked.sparkSession
    clean = spark.read.parquet(f"{folder}/verdict=clean") if _has(spark, folder, "clean") else None
    bad = spark.read.parquet(f"{folder}/verdict=quarantine") if _has(spark, folder, "quarantine") else None
    empty = spark.createDataFrame([], checked.schema)
    return (clean if clean is not None else empty), (bad if bad is not None else empty)


def _has(spark: SparkSession, folder: str, verdict: str) -> bool:
    return path_exists(spark, f"{folder}/verdict={verdict}")


def node_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers failing the node schema, with the first failing rule; clean rows are kept apart."""
    checked = validation.check_nodes(tables.read_borrowers(spark, data_dir))
    folder = output_root(spark, data_dir, "validation") + "/nodes"
    _, bad = _write_split(checked, folder)
    return bad.select("node_id", "reason", F.col("width").cast("int"), "label")


NODE_VALIDATION_SQL = """
SELECT node_id, reason, CASE WHEN features IS NULL THEN NULL ELSE len(features) END::INT AS width, label
FROM (SELECT *, CASE
        WHEN features IS NULL THEN 'null_features'
        WHEN len(features) <> 17 THEN 'bad_width'
        WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_value'
        WHEN list_bool_or(list_transform(features, lambda x: isnan(x))) THEN 'nan_value'
        WHEN label IS NULL THEN 'null_label'
        WHEN label NOT IN (-1, 0, 1, 2, 3) THEN 'bad_label' END AS reason
      FROM borrowers)
WHERE reason IS NOT NULL
"""


def edge_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows with a NULL or dangling end or an out-of-range code, repeats kept."""
    checked = validation.check_links(tables.read_contact_links(spark, data_dir),
                                     tables.read_borrowers(spark, data_dir))
    folder = output_root(spark, data_dir, "validation") + "/links"
    _, bad = _write_split(checked, folder)
    return bad.select("src", "dst", "edge_type", "edge_timestamp", "loaded_at", "reason")


EDGE_VALIDATION_SQL = """
SELECT src, dst, edge_type, edge_timestamp, timezone('UTC', loaded_at) AS loaded_at, reason
FROM (SELECT l.*, CASE
        WHEN l.src IS NULL OR l.dst IS NULL THEN 'null_end'
        WHEN l.src NOT IN (SELECT node_id FROM borrowers) THEN 'dangling_src'
        WHEN l.dst NOT IN (SELECT node_id FROM borrowers) THEN 'dangling_dst'
        WHEN l.edge_type IS NULL OR l.edge_type NOT BETWEEN 0 AND 11 THEN 'bad_type'
        WHEN l.edge_timestamp IS NULL OR l.edge_timestamp NOT BETWEEN 1 AND 821 THEN 'bad_day'
        END AS reason
      FROM contact_links l)
WHERE reason IS NOT NULL
"""


def mask_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask entries that repeat, span masks, or name unlabelled or unknown borrowers."""
    checked = validation.check_masks(tables.read_split_masks(spark, data_dir),
                                     tables.read_borrowers(spark, data_dir))
    return checked.where(F.col("reason").isNotNull())


MASK_VALIDATION_SQL = """
WITH p AS (SELECT node_id, mask, count(*) AS entries FROM split_masks GROUP BY node_id, mask),
n AS (SELECT node_id, count(DISTINCT mask) AS names FROM split_masks GROUP BY node_id)
SELECT p.node_id, p.mask, p.entries, CASE
         WHEN b.node_id IS NULL THEN 'unknown_node'
         WHEN b.label IS NULL OR b.label NOT IN (0, 1) THEN 'unlabelled'
         WHEN n.names > 1 THEN 'multi_mask'
         WHEN p.entries > 1 THEN 'repeated' END AS reason
FROM p JOIN n ON n.node_id = p.node_id LEFT JOIN borrowers b ON b.node_id = p.node_id
WHERE b.node_id IS NULL OR b.label IS NULL OR b.label NOT IN (0, 1) OR n.names > 1 OR p.entries > 1
"""
