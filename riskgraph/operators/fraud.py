"""Fraud-centred views of the contact graph: neighbourhoods, hubs and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.functions.features import FRAUD, NORMAL, is_labelled


def _fraud_flags(borrowers: DataFrame, key: str, flag: str) -> DataFrame:
    return borrowers.select(F.col("node_id").alias(key),
                            (F.col("label") == FRAUD).cast("int").alias(flag))


def neighbour_pairs(pairs: DataFrame) -> DataFrame:
    """``(v, u)``: distinct neighbours in either direction, self-links excluded."""
    p = pairs.where(F.col("src") != F.col("dst"))
    both = p.select(F.col("src").alias("v"), F.col("dst").alias("u")).unionByName(
        p.select(F.col("dst").alias("v"), F.col("src").alias("u")))
    return both.distinct()


def fraud_neighbour_share(pairs: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per labelled borrower: distinct neighbours, fraud among them, and the share."""
    lab = borrowers.where(is_labelled(F.col("label"))).select("node_id", "label")
    nb = neighbour_pairs(pairs).join(lab.select(F.col("node_id").alias("v")), "v", "left_semi")
    nb = nb.join(_fraud_flags(borrowers, "u", "_fraud"), "u", "left")
    counts = nb.groupBy(F.col("v").alias("node_id")).agg(
        F.count(F.lit(1)).alias("neighbours"),
        F.sum(F.coalesce("_fraud", F.lit(0))).cast("long").alias("fraud_neighbours"))
    out = lab.join(counts, "node_id", "left")
    n = F.coalesce("neighbours", F.lit(0).cast("long"))
    fn = F.coalesce("fraud_neighbours", F.lit(0).cast("long"))
    return out.select("node_id", "label", n.alias("neighbours"), fn.alias("fraud_neighbours"),
                      F.try_divide(fn.cast("double"), n.cast("double")).alias("fraud_share"))


def fraud_contact_hubs(pairs: DataFrame, borrowers: DataFrame, min_fraud_namers: int = 2) -> DataFrame:
    """Contacts named by at least ``min_fraud_namers`` distinct fraud borrowers."""
    named = pairs.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    named = named.join(_fraud_flags(borrowers, "src", "_fraud"), "src", "left")
    per_dst = named.groupBy(F.col("dst").alias("node_id")).agg(
        F.count(F.lit(1)).alias("namers"),
        F.sum(F.coalesce("_fraud", F.lit(0))).cast("long").alias("fraud_namers"))
    hubs = per_dst.where(F.col("fraud_namers") >= min_fraud_namers)
    return (hubs.join(borrowers.select("node_id", "label"), "node_id")
            .select("node_id", "label", "namers", "fraud_namers"))


def component_label_mix(components: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per component holding fraud: size, class counts and fraud share."""
    j = components.join(borrowers.select("node_id", "label"), "node_id")
    lab = F.col("label")
    mix = j.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if(lab == FRAUD).alias("fraud"),
        F.count_if(lab == NORMAL).alias("normal"),
        F.count_if(lab.isNull() | ~lab.isin(FRAUD, NORMAL)).alias("background"))
    return (mix.where(F.col("fraud") > 0)
            .withColumn("fraud_share", F.col("fraud") / (F.col("fraud") + F.col("normal"))))
