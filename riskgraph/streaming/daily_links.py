"""Links per obfuscated day with a lateness allowance.

A record of day d is accepted when it is loaded before the end of day d plus
seven days, otherwise it is late and also written to a side table; the rule
reads only the record's own columns, so neither batching nor the order of files
can change it.  Each micro-batch is reduced to one row per day with built-in
aggregates; the counts are the sums over batches.  Once the arrival clock (the
latest ``loaded_at`` minus a small disorder allowance) passes a day's deadline,
the day's count is written to the table of closed days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.operators.profiles import day_start_micros
from riskgraph.streaming.common import job_root, read_batches, run_available, table_stream, write_batch

ALLOWED_LATENESS_DAYS = 7
ARRIVAL_DISORDER_MICROS = 3_600_000_000
BATCH_COUNTS = "edge_timestamp int, accepted_rows long, late_rows long, latest long"
CLOSED_COUNTS = "edge_timestamp int, accepted_rows long, late_rows long"
LINK_COLUMNS = "src bigint, dst bigint, edge_type int, edge_timestamp int, loaded_at timestamp"


def deadline_micros(day: F.Column) -> F.Column:
    """End of the day's allowance: day start plus one day plus the allowed lateness."""
    return day_start_micros(day) + (1 + ALLOWED_LATENESS_DAYS) * 86_400_000_000


def with_verdict(links: DataFrame) -> DataFrame:
    """Dated records with ``accepted``: loaded before the day's deadline."""
    dated = links.where(F.col("edge_timestamp").isNotNull())
    return dated.withColumn(
        "accepted", (F.unix_micros("loaded_at") < deadline_micros(F.col("edge_timestamp"))).cast("int"))


def batch_counts(links: DataFrame) -> DataFrame:
    """Accepted and late records per day, and the latest arrival among them."""
    return with_verdict(links).groupBy("edge_timestamp").agg(
        F.sum("accepted").alias("accepted_rows"), F.sum(1 - F.col("accepted")).alias("late_rows"),
        F.max(F.unix_micros("loaded_at")).alias("latest"))


def _totals(batches: DataFrame) -> DataFrame:
    return batches.groupBy("edge_timestamp").agg(
        F.sum("accepted_rows").alias("accepted_rows"), F.sum("late_rows").alias("late_rows"),
        F.max("batch_id").alias("changed"))


def start(links: DataFrame, root: str, available_now: bool = True):
    """Start the counting query; a replayed batch replaces what it wrote before."""
    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(with_verdict(batch).where(F.col("accepted") == 0).drop("accepted"), f"{root}/late", batch_id)
        write_batch(batch_counts(batch), f"{root}/days", batch_id)
        seen = read_batches(spark, f"{root}/days", BATCH_COUNTS).where(F.col("batch_id") <= batch_id)
        clock = seen.agg(F.max("latest").alias("now"),
                         F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))).alias("before"))
        deadline = deadline_micros(F.col("edge_timestamp")) + ARRIVAL_DISORDER_MICROS
        # One row with the clock joins one row per day.
        due = _totals(seen).join(F.broadcast(clock), deadline <= F.col("now")).where(
            (F.col("changed") == batch_id) | F.col("before").isNull() | (deadline > F.col("before")))
        write_batch(due.select("edge_timestamp", "accepted_rows", "late_rows"), f"{root}/closed", batch_id)

    query = links.writeStream.foreachBatch(count).option("checkpointLocation", f"{root}/checkpoint")
    return (query.trigger(availableNow=True) if available_now else query).start()


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and late records per day over all batches so far."""
    return _totals(read_batches(spark, f"{root}/days", BATCH_COUNTS)).drop("changed")


def closed_days(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the days whose allowance has passed, as last written."""
    written = read_batches(spark, f"{root}/closed", CLOSED_COUNTS)
    return written.groupBy("edge_timestamp").agg(
        *[F.max_by(c, "batch_id").alias(c) for c in ("accepted_rows", "late_rows")])


def late_records(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/late", LINK_COLUMNS)


def streaming_daily_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and late link counts per day after all arriving records are read."""
    root = job_root(spark, data_dir, "daily_links")
    run_available(start(table_stream(spark, data_dir), root))
    return current_counts(spark, root)
