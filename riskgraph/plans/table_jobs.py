"""Storage jobs: Parquet folders, external catalog tables and managed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskgraph.operators import graph as G
from riskgraph.plans.graph_jobs import load_graph
from riskgraph.session import output_root
from riskgraph.sources import catalog, tables

EDGE_TABLE_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("edge_type", T.IntegerType()),
    T.StructField("edge_timestamp", T.IntegerType()),
])


def replace_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write an unpartitioned Parquet folder, replacing its contents; read it back.

    The jobs call it only with folders under this library's own output root.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node table written to Parquet and read back, NULLs, NaNs and ragged arrays intact."""
    nodes = tables.read_borrowers(spark, data_dir).select("node_id", "features", "label")
    return replace_parquet(nodes, output_root(spark, data_dir, "tables") + "/nodes_roundtrip")


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges written to a folder, declared as an external table, and scanned by name."""
    links = tables.read_contact_links(spark, data_dir).select(*EDGE_TABLE_SCHEMA.fieldNames())
    return spark.table(catalog.write_external(links, "edges_external", EDGE_TABLE_SCHEMA))


def managed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled degree table saved as a managed table and read back by name."""
    _, graph = load_graph(spark, data_dir)
    return catalog.save_managed(G.zero_filled_degrees(graph), "node_degrees")
