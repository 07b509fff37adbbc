"""Classifier metrics as DataFrame aggregations over (label, prediction, score).

Fraud (label 1) is the positive class.  Accuracy, support-weighted F1 and
the confusion counts come from one aggregation; the exact ROC AUC groups
equal scores and needs a prefix sum of negatives in score order, which is
computed with bucketed windows rather than one global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.operators.ranking import exclusive_prefix_sum


def confusion_row(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, tn, fn with fraud positive."""
    l, p = F.col(label), F.col(prediction)
    return pred.agg(
        F.count_if((l == 1) & (p == 1)).alias("tp"),
        F.count_if((l == 0) & (p == 1)).alias("fp"),
        F.count_if((l == 0) & (p == 0)).alias("tn"),
        F.count_if((l == 1) & (p == 0)).alias("fn"),
    )


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows (label, prediction, count), zero counts included."""
    c = confusion_row(pred, label, prediction)
    cells = [(1, 1, "tp"), (0, 1, "fp"), (0, 0, "tn"), (1, 0, "fn")]
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(lv).alias("label"), F.lit(pv).alias("prediction"), F.col(n).alias("count"))
        for lv, pv, n in cells])).alias("c")).select("c.*")


def _f1(tp, fp, fn):
    """F1 of one class from its own true/false positives and false negatives; 0 if undefined."""
    denom = 2 * tp + fp + fn
    return F.when((tp > 0) & (denom > 0), (2.0 * tp) / denom).otherwise(F.lit(0.0))


def weighted_f1_expr(tp, fp, tn, fn) -> F.Column:
    """Support-weighted F1 over classes 1 and 0 from confusion counts."""
    n = tp + fp + tn + fn
    f1_fraud = _f1(tp, fp, fn)
    f1_normal = _f1(tn, fn, fp)
    return F.try_divide((tp + fn) * f1_fraud + (tn + fp) * f1_normal, n.cast("double"))


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows and the share predicted correctly (NULL for no rows)."""
    return pred.agg(F.count(F.lit(1)).alias("rows"),
                    F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def weighted_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: support-weighted F1 over both classes, and rows."""
    c = confusion_row(pred, label, prediction)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    return c.select(weighted_f1_expr(tp, fp, tn, fn).alias("f1"),
                    (tp + fp + tn + fn).alias("rows")).select("rows", "f1")


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: exact ROC AUC (ties count half), positives and negatives.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2) / (P * N);
    NULL when either class is absent.
    """
    per_score = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"))
    below = exclusive_prefix_sum(per_score, "_s", "_neg", "_neg_below")
    return below.agg(
        F.try_divide(F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)),
                     (F.sum("_pos") * F.sum("_neg")).cast("double")).alias("auc"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"))


def threshold_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Per distinct score: rows at or above it, how many of them are fraud, precision and recall."""
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("_rows_at"), F.count_if(F.col(label) == 1).alias("_fraud_at"))
    rows, fraud = (per_score.agg(F.sum(c)).scalar() for c in ("_rows_at", "_fraud_at"))
    below = exclusive_prefix_sum(per_score, "threshold", "_rows_at", "_rows_below")
    below = exclusive_prefix_sum(below, "threshold", "_fraud_at", "_fraud_below")
    counted = below.select("threshold", (rows - F.col("_rows_below")).alias("flagged"),
                           (fraud - F.col("_fraud_below")).alias("caught"), fraud.alias("_fraud"))
    return counted.select("threshold", "flagged", "caught", (F.col("caught") / F.col("flagged")).alias("precision"),
                          F.try_divide("caught", "_fraud").alias("recall"))
