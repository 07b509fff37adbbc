"""One current row per borrower and contact, kept up to date as link records arrive.

Each micro-batch is reduced to one row per pair and written under its own number, so a
batch that is repeated after a stop replaces itself.  The current table merges these
rows.  Counts, smallest and largest days and the newest record give the same answer in
any order, so late records never overwrite newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.operators.graph import known_links
from riskgraph.sources import tables
from riskgraph.streaming.common import job_root, read_batches, run_available, table_stream, write_batch

_PARTS = ("src bigint, dst bigint, link_rows bigint, first_day int, last_day int, "
          "newest struct<edge_timestamp:int,loaded_at:timestamp,edge_type:int>")


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("src", "dst").agg(
        F.sum("link_rows").alias("link_rows"), F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"), F.max("newest").alias("newest"))


def start(links: DataFrame, borrowers: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        day = F.col("edge_timestamp").cast("int")
        rows = batch.select(
            "src", "dst", F.lit(1).cast("long").alias("link_rows"), day.alias("first_day"), day.alias("last_day"),
            F.struct(day.alias("edge_timestamp"), "loaded_at", F.col("edge_type").cast("int").alias("edge_type"))
            .alias("newest"))
        write_batch(known_links(borrowers, _merged(rows)), out_dir, batch_id)

    writer = links.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(src, dst, edge_type, first_day, last_day, link_rows)``; the type is that of the newest record."""
    return _merged(read_batches(spark, out_dir, _PARTS)).select(
        "src", "dst", F.col("newest.edge_type").alias("edge_type"), "first_day", "last_day", "link_rows")


def streaming_contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair table after all arriving links are merged."""
    root = job_root(spark, data_dir, "contact_pairs")
    run_available(start(table_stream(spark, data_dir), tables.read_borrowers(spark, data_dir),
                        f"{root}/pairs", f"{root}/checkpoint"))
    return current_pairs(spark, f"{root}/pairs")


STREAMING_CONTACT_PAIRS_SQL = """WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY edge_timestamp DESC NULLS LAST,
                               loaded_at DESC NULLS LAST, edge_type DESC NULLS LAST) AS place
  FROM contact_links WHERE src IN (SELECT node_id FROM borrowers) AND dst IN (SELECT node_id FROM borrowers))
SELECT src, dst, max(edge_type) FILTER (WHERE place = 1) AS edge_type, min(edge_timestamp) AS first_day,
       max(edge_timestamp) AS last_day, count(*) AS link_rows
FROM l GROUP BY src, dst"""
