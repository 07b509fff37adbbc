"""Continuous link ingestion with quarantine.

Passing records are appended to the edge table and failing ones, with the
first broken rule, to the quarantine table.  The borrower ids used to detect
dangling ends are a static table joined to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.operators.validation import check_links
from riskgraph.sources import tables
from riskgraph.streaming.common import job_root, read_batches, run_available, table_stream, write_batch

EDGE_COLUMNS = "src bigint, dst bigint, edge_type int, edge_timestamp int, loaded_at timestamp"


def start(links: DataFrame, borrowers: DataFrame, edge_dir: str, quarantine_dir: str,
          checkpoint: str, available_now: bool = True):
    """Start the ingestion query; returns the running ``StreamingQuery``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = check_links(batch, borrowers).persist()
        write_batch(checked.where(F.col("reason").isNull()).drop("reason"), edge_dir, batch_id)
        write_batch(checked.where(F.col("reason").isNotNull()), quarantine_dir, batch_id)
        checked.unpersist()

    writer = links.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def edge_table(spark: SparkSession, edge_dir: str) -> DataFrame:
    return read_batches(spark, edge_dir, EDGE_COLUMNS).drop("batch_id")


def streaming_link_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all arriving link records; return the resulting edge table."""
    root = job_root(spark, data_dir, "link_ingest")
    borrowers = tables.read_borrowers(spark, data_dir).select("node_id")
    q = start(table_stream(spark, data_dir), borrowers, f"{root}/edges", f"{root}/quarantine",
              f"{root}/checkpoint")
    run_available(q)
    return edge_table(spark, f"{root}/edges")
