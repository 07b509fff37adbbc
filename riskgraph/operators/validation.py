"""Row checks that split an input table into clean rows and a quarantine.

Each check yields a ``reason`` column holding the first failing rule (NULL
for a passing row), so a row is never dropped silently: clean plus
quarantined rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.functions.features import (FEATURE_WIDTH, LEGAL_LABELS, has_nan_element,
                                          has_null_element, is_labelled, width)
from riskgraph.operators.profiles import join_evenly
from riskgraph.sources.tables import DAY_MAX, DAY_MIN, EDGE_TYPE_MAX, EDGE_TYPE_MIN


def check_nodes(borrowers: DataFrame, size: int = FEATURE_WIDTH) -> DataFrame:
    """Borrower rows with ``reason`` and ``width``; -1.0 and labels 2, 3 are legal."""
    f, lab = F.col("features"), F.col("label")
    reason = (F.when(f.isNull(), "null_features")
              .when(F.size(f) != size, "bad_width")
              .when(has_null_element(f), "null_value")
              .when(has_nan_element(f), "nan_value")
              .when(lab.isNull(), "null_label")
              .when(~lab.isin(*LEGAL_LABELS), "bad_label"))
    return borrowers.withColumn("reason", reason).withColumn("width", width(f).cast("int"))


def check_links(links: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Link rows with ``reason``: NULL end, dangling end, or code out of range."""
    j = links
    for end, known in (("src", "_sk"), ("dst", "_dk")):
        j = join_evenly(j, borrowers.select(F.col("node_id").alias(end), F.lit(True).alias(known)), end)
    t, d = F.col("edge_type"), F.col("edge_timestamp")
    reason = (F.when(F.col("src").isNull() | F.col("dst").isNull(), "null_end")
              .when(F.col("_sk").isNull(), "dangling_src")
              .when(F.col("_dk").isNull(), "dangling_dst")
              .when(t.isNull() | (t < EDGE_TYPE_MIN) | (t > EDGE_TYPE_MAX), "bad_type")
              .when(d.isNull() | (d < DAY_MIN) | (d > DAY_MAX), "bad_day"))
    return j.select(*links.columns, reason.alias("reason"))


def check_masks(masks: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Distinct (node_id, mask) entries with ``entries`` and the first broken rule."""
    pairs = masks.groupBy("node_id", "mask").agg(F.count(F.lit(1)).alias("entries"))
    names = masks.groupBy("node_id").agg(F.count_distinct("mask").alias("_names"))
    known = borrowers.select("node_id", "label").withColumn("_known", F.lit(True))
    j = pairs.join(names, "node_id").join(known, "node_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_node")
              .when(~F.coalesce(is_labelled(F.col("label")), F.lit(False)), "unlabelled")
              .when(F.col("_names") > 1, "multi_mask")
              .when(F.col("entries") > 1, "repeated"))
    return j.select("node_id", "mask", "entries", reason.alias("reason"))
