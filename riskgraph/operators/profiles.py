"""Data-quality and volume profiles of the raw tables.

All are single aggregations (plus a join of fraud flags where a profile
splits by class); partial aggregation keeps hot keys cheap.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.features import FRAUD, label_coding
from riskgraph.sources.tables import DAY_ONE_EPOCH_SECONDS

ROWS_PER_TASK = 1 << 20
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def fraud_ids(borrowers: DataFrame, alias: str = "node_id") -> DataFrame:
    return borrowers.where(F.col("label") == FRAUD).select(F.col("node_id").alias(alias))


def label_coding_profile(borrowers: DataFrame) -> DataFrame:
    """Borrowers per raw label code, with the class each code maps to."""
    return (borrowers.groupBy("label").agg(F.count(F.lit(1)).alias("borrowers"))
            .select("label", label_coding(F.col("label")).alias("class"), "borrowers"))


def join_evenly(links: DataFrame, ids: DataFrame, end: str) -> DataFrame:
    """Left join of links with ``ids`` by one end, in tasks of about as many links each.

    ``ids`` has a column of that name.  The links of an end with many are dealt out by their hash, kept
    as ``_share``, and its id goes to each share.  Sizes of shuffled data tell little about memory, so rows count.
    """
    rows = links.count()
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    # Together they have no more links than there are: at most 4 * tasks rows, NULL among them.
    often = (links.groupBy(F.col(end).alias("_often")).agg(F.ceil(4 * F.count(F.lit(1)) / ROWS_PER_TASK).alias("_shares"))
             .where("_shares > 1"))
    shares = F.coalesce("_shares", F.lit(1))
    own = [c for c in links.columns if c != "_share"]
    marked = lambda df: df.join(F.broadcast(often), df[end].eqNullSafe(often["_often"]), "left")
    dealt = marked(links).withColumn("_share", F.pmod(F.xxhash64(*own), shares)).drop("_often", "_shares")
    copies = marked(ids).withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))).drop("_often", "_shares")
    return dealt.repartition(tasks, end, "_share").join(copies, [end, "_share"], "left")


def _evenly(rows: DataFrame, key: str) -> DataFrame:
    """Deal rows out by ``key`` to as many tasks as their number needs.

    Sizes of shuffled data tell little about it: ids compress to a fraction of what they take in memory.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
    return rows.repartition(tasks, key)


def edge_day_profile(links: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per obfuscated day (NULL its own row): rows, distinct namers, rows named by fraud.

    Each namer's links are counted per day first, so no task holds more than its share of namers.
    """
    named = (_evenly(links.select("src", "edge_timestamp"), "src").groupBy("src", "edge_timestamp")
             .agg(F.count(F.lit(1)).alias("_rows")))
    fraud = fraud_ids(borrowers, "src").groupBy("src").agg(F.count(F.lit(1)).alias("_fraud"))
    times = F.coalesce("_fraud", F.lit(0))
    return named.join(fraud, "src", "left").groupBy("edge_timestamp").agg(
        F.sum(F.col("_rows") * F.greatest(times, F.lit(1))).alias("link_rows"),
        F.count("src").alias("distinct_src"),
        F.sum(F.col("_rows") * times).alias("fraud_src_rows"),
    )


def edge_type_profile(links: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per relation code (NULL and out-of-range codes included): volume, pairs, self-links, fraud."""
    flagged = links.select("src", "dst", "edge_type")
    for end in ("src", "dst"):
        flagged = join_evenly(flagged, fraud_ids(borrowers, end).withColumn(f"fraud_{end}", F.lit(True)), end)
    # Equal pairs of a type are in one share, so they are counted where the join left them.
    pairs = flagged.groupBy("dst", "_share", "src", "edge_type").agg(
        F.count(F.lit(1)).alias("n"), F.first(F.coalesce("fraud_src", "fraud_dst")).alias("fraud"))
    rows_if = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return pairs.groupBy("edge_type").agg(
        F.sum("n").alias("link_rows"),
        F.count_if(F.col("src").isNotNull() & F.col("dst").isNotNull()).alias("distinct_pairs"),
        rows_if(F.col("src") == F.col("dst")).alias("self_links"),
        rows_if(F.col("fraud")).alias("fraud_links"),
    )


def day_start_micros(day: F.Column) -> F.Column:
    """Start of obfuscated day ``day`` (day 1 = 2025-01-01 UTC) in epoch microseconds."""
    return (F.lit(DAY_ONE_EPOCH_SECONDS).cast("long") + (day.cast("long") - 1) * 86400) * 1_000_000


def late_link_report(links: DataFrame) -> DataFrame:
    """Per day: rows, rows loaded over 24 hours after the day started, largest delay."""
    delay = F.unix_micros("loaded_at") - day_start_micros(F.col("edge_timestamp"))
    timed = links.where(F.col("edge_timestamp").isNotNull()).select(
        "edge_timestamp", delay.alias("delay"))
    return timed.groupBy("edge_timestamp").agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.count_if(F.col("delay") > MICROS_PER_DAY).alias("late_rows"),
        (F.max("delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


LINK_COLUMNS = ["src", "dst", "edge_type", "edge_timestamp", "loaded_at"]


def duplicate_link_report(links: DataFrame) -> DataFrame:
    """Full records delivered more than once (NULLs group together), with their copies."""
    return (links.groupBy(*LINK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def split_class_balance(masks: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per mask, also an empty one: distinct entries by the listed borrower's class, and the fraud share."""
    entries = masks.select("node_id", "mask").distinct()
    known = borrowers.select("node_id", "label").withColumn("_known", F.lit(True))
    e = entries.join(known, "node_id", "left")
    lab = F.col("label")
    out = e.groupBy("mask").agg(
        F.count_if(lab == 0).alias("normal"),
        F.count_if(lab == 1).alias("fraud"),
        F.count_if(F.col("_known") & (lab.isNull() | ~lab.isin(0, 1))).alias("other"),
        F.count_if(F.col("_known").isNull()).alias("unknown"),
    )
    names = masks.sparkSession.createDataFrame([("train",), ("valid",), ("test",)], "mask string")
    out = names.join(out, "mask", "left").fillna(0)
    return out.withColumn("fraud_share", F.try_divide(
        F.col("fraud").cast("double"), (F.col("normal") + F.col("fraud")).cast("double")))


def graph_counts(spark: SparkSession, borrowers: DataFrame, links: DataFrame,
                 usable_links: DataFrame, masks: DataFrame, foreground: DataFrame) -> DataFrame:
    """One row of the counts the jobs report; each is a scalar subquery."""
    lab = F.col("label")
    node_stats = borrowers.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(lab.isin(0, 1)).alias("labelled"),
        F.count_if(lab == 1).alias("fraud"),
        F.count_if(lab == 0).alias("normal"),
        F.count_if(lab.isNull() | ~lab.isin(0, 1)).alias("background"),
    )
    mask_stats = masks.agg(
        F.count_if(F.col("mask") == "train").alias("train_entries"),
        F.count_if(F.col("mask") == "valid").alias("valid_entries"),
        F.count_if(F.col("mask") == "test").alias("test_entries"),
    )
    link_rows = links.agg(F.count(F.lit(1))).scalar()
    edges = usable_links.agg(F.count(F.lit(1))).scalar()
    fg = foreground.agg(F.count(F.lit(1))).scalar()
    # One scan per table: each aggregate row becomes a single struct-valued scalar.
    node_row = node_stats.select(F.struct(*node_stats.columns)).scalar()
    mask_row = mask_stats.select(F.struct(*mask_stats.columns)).scalar()
    n = {c: node_row.getField(c) for c in node_stats.columns}
    m = {c: mask_row.getField(c) for c in mask_stats.columns}
    return spark.range(1).select(
        n["nodes"].alias("nodes"), link_rows.alias("link_rows"), edges.alias("edges"),
        n["labelled"].alias("labelled"), n["fraud"].alias("fraud"), n["normal"].alias("normal"),
        n["background"].alias("background"), m["train_entries"].alias("train_entries"),
        m["valid_entries"].alias("valid_entries"), m["test_entries"].alias("test_entries"),
        fg.alias("foreground"))
