"""Node sets, exact stratified sampling, induced subgraphs and splits.

Foreground borrowers are those listed in any split mask; background are all
others.  Sampling keeps exactly ``floor(n * fraction)`` nodes of each stratum,
chosen by a seeded hash so the choice does not depend on the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.functions.features import is_labelled
from riskgraph.functions.hashing import seeded_hash, seeded_uniform
from riskgraph.operators.ranking import dense_rank, smallest_per_group

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
TEST_RATIO = 0.3
SPLIT_SEED = 42


def foreground(masks: DataFrame, borrowers: DataFrame) -> DataFrame:
    """``(node_id, masks)``: borrowers listed in any mask, once, with how many masks list them."""
    listed = masks.groupBy("node_id").agg(F.count_distinct("mask").cast("int").alias("masks"))
    return listed.join(borrowers.select("node_id"), "node_id", "left_semi")


def background(borrowers: DataFrame, masks: DataFrame) -> DataFrame:
    """``(node_id, label)``: borrowers listed in no mask, whatever their label."""
    return borrowers.select("node_id", "label").join(
        masks.select("node_id"), "node_id", "left_anti")


def strata(borrowers: DataFrame, masks: DataFrame) -> DataFrame:
    """``(node_id, stratum)`` for every borrower: 'foreground' or 'background'."""
    listed = masks.select("node_id").distinct().withColumn("_listed", F.lit(True))
    return (borrowers.select("node_id").join(listed, "node_id", "left")
            .select("node_id", F.when(F.col("_listed"), "foreground")
                    .otherwise("background").alias("stratum")))


def stratified_sample(strata_df: DataFrame, fraction: float = SAMPLE_FRACTION,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``floor(n * fraction)`` nodes per stratum, uniformly and repeatably.

    Every node gets a seeded 64-bit hash; a stratum keeps its nodes with the
    smallest hashes (node id breaks ties), which is a uniform draw without
    replacement.
    """
    keyed = strata_df.withColumn("_key", seeded_hash("stratified-sample", seed, F.col("node_id")))
    quota = (strata_df.groupBy("stratum").agg(F.count(F.lit(1)).alias("_n"))
             .select("stratum", F.floor(F.col("_n") * F.lit(float(fraction))).cast("long")
                     .alias("quota")))
    kept = smallest_per_group(keyed, "stratum", "_key", "node_id", quota)
    return kept.select("node_id", "stratum")


def renumber(node_ids: DataFrame) -> DataFrame:
    """``(node_id, new_id)``: dense ids 0..k-1 in ascending node_id order."""
    return dense_rank(node_ids.select("node_id"), "node_id", "new_id")


def nodes_in(borrowers: DataFrame, node_set: DataFrame) -> DataFrame:
    """Borrower rows whose id is in the node set (repeats in the set give one row)."""
    return borrowers.join(node_set.select("node_id"), "node_id", "left_semi")


def induced_links(links: DataFrame, node_set: DataFrame) -> DataFrame:
    """Links with both ends in the node set, all attributes kept, repeats kept."""
    ids = node_set.select(F.col("node_id").alias("_in_set")).distinct()
    kept = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    kept = kept.join(ids, kept["src"] == ids["_in_set"], "left_semi")
    return kept.join(ids, kept["dst"] == ids["_in_set"], "left_semi")


def remap_links(links: DataFrame, id_map: DataFrame) -> DataFrame:
    """Links with both ends in the map, rewritten to new ids (this also induces)."""
    src_map = id_map.select(F.col("node_id").alias("_s"), F.col("new_id").alias("_src_new"))
    dst_map = id_map.select(F.col("node_id").alias("_d"), F.col("new_id").alias("_dst_new"))
    out = links.join(src_map, links["src"] == src_map["_s"])
    out = out.join(dst_map, out["dst"] == dst_map["_d"])
    rest = [c for c in links.columns if c not in ("src", "dst")]
    return out.select(F.col("_src_new").alias("src"), F.col("_dst_new").alias("dst"), *rest)


def train_test_split(df: DataFrame, test_ratio: float = TEST_RATIO,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``side``: each row independently 'test' with probability ``test_ratio``.

    The draw hashes node_id with its own salt, so it is independent of the
    stratified sample even when both use the same seed.
    """
    u = seeded_uniform("train-test-split", seed, F.col("node_id"))
    return df.withColumn("side", F.when(u < F.lit(float(test_ratio)), "test").otherwise("train"))


def labelled(borrowers: DataFrame) -> DataFrame:
    return borrowers.where(is_labelled(F.col("label")))
