"""Running in- and out-degree per borrower, maintained by a streaming aggregation.

Spark keeps the counts as operator state in the checkpoint; each micro-batch
emits only the borrowers whose counts changed, and the current table is the
latest emitted row per borrower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.sources import tables
from riskgraph.streaming.common import (job_root, latest_per_key, read_batches, run_available,
                                        table_stream, write_batch)


def running_degrees(links: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Streaming ``(node_id, in_degree, out_degree)`` over links with two known ends."""
    ids = borrowers.select("node_id")
    known = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    known = known.join(ids.select(F.col("node_id").alias("src")), "src", "left_semi")
    known = known.join(ids.select(F.col("node_id").alias("dst")), "dst", "left_semi")
    ends = known.select(F.explode(F.array(
        F.struct(F.col("src").alias("node_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("node_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )).alias("e")).select("e.*")
    return ends.groupBy("node_id").agg(F.sum("i").cast("long").alias("in_degree"),
                                       F.sum("o").cast("long").alias("out_degree"))


def start(links: DataFrame, borrowers: DataFrame, out_dir: str, checkpoint: str,
          available_now: bool = True):
    def per_batch(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, out_dir, batch_id)

    writer = (running_degrees(links, borrowers).writeStream.outputMode("update")
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_degrees(spark: SparkSession, out_dir: str) -> DataFrame:
    batches = read_batches(spark, out_dir, "node_id bigint, in_degree bigint, out_degree bigint")
    return latest_per_key(batches, "node_id", ["in_degree", "out_degree"])


def streaming_degree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of every linked borrower after all arriving links are counted."""
    root = job_root(spark, data_dir, "degree_counts")
    q = start(table_stream(spark, data_dir), tables.read_borrowers(spark, data_dir),
              f"{root}/degrees", f"{root}/checkpoint")
    run_available(q)
    return current_degrees(spark, f"{root}/degrees")
