"""Metrics, log histograms and the density curve against small hand-checked cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskgraph.functions import histogram, metrics


def _scored(spark, rows):
    return spark.createDataFrame(rows, "label int, score double").selectExpr(
        "label", "score", "CAST(score > 0.5 AS INT) AS prediction")


def test_five_row_case(spark):
    s = _scored(spark, [(1, .9), (1, .5), (0, .5), (0, .2), (0, .1)])
    assert metrics.accuracy(s).first().accuracy == pytest.approx(0.8)
    assert metrics.weighted_f1(s).first().f1 == pytest.approx(0.780952, abs=1e-6)
    auc = metrics.roc_auc(s).first()
    assert (auc.positives, auc.negatives) == (2, 3)
    assert auc.auc == pytest.approx(0.916667, abs=1e-6)
    cells = {(r.label, r.prediction): r["count"] for r in metrics.confusion_counts(s).collect()}
    assert cells == {(1, 1): 1, (1, 0): 1, (0, 0): 3, (0, 1): 0}


def test_always_normal_matches_recorded_metrics(spark):
    c = spark.createDataFrame([(36_074, 449)], "normal long, fraud long")
    pred = c.selectExpr("explode(array_repeat(0, CAST(normal AS INT))) AS label").unionByName(
        c.selectExpr("explode(array_repeat(1, CAST(fraud AS INT))) AS label")).selectExpr(
        "label", "0 AS prediction")
    assert metrics.accuracy(pred).first().accuracy == pytest.approx(0.9877063768036579, abs=1e-15)
    assert metrics.weighted_f1(pred).first().f1 == pytest.approx(0.9815975821814995, abs=1e-15)


def test_auc_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 300)
    scores = np.round(rng.random(300), 1)
    s = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)], "label int, score double")
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(s).first().auc == pytest.approx(want, rel=1e-12)


def test_auc_single_class_is_null(spark):
    s = spark.createDataFrame([(0, .1), (0, .7)], "label int, score double")
    assert metrics.roc_auc(s).first().auc is None


def test_two_bin_histogram(spark):
    v = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (10.0,), (100.0,)], "v double")
    rows = {r.bin: r for r in histogram.log_histogram(v, "v", bins=2).collect()}
    assert rows[-1]["count"] == 1 and rows[-1].lower is None
    assert (rows[0]["count"], rows[1]["count"]) == (2, 2)
    assert rows[0].lower == pytest.approx(1.0) and rows[1].lower == pytest.approx(10.0)
    assert rows[1].upper == pytest.approx(100.0)


def test_constant_histogram_column(spark):
    v = spark.createDataFrame([(5.0,)] * 4, "v double")
    rows = {r.bin: r["count"] for r in histogram.log_histogram(v, "v").collect()}
    assert rows[0] == 4 and sum(rows.values()) == 4 and len(rows) == 51


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vals = np.round(10 ** rng.normal(0, 0.3, 400), 3)
    df = spark.createDataFrame([(float(x),) for x in vals], "v double")
    got = sorted((r.point, r.x, r.density) for r in histogram.log_density(df, "v").collect())
    x = np.log10(vals)
    n, lo, hi = len(x), x.min(), x.max()
    h = x.std(ddof=1) * n ** -0.2
    grid = lo + np.arange(200) * (hi - lo) / 199
    dens = ((hi - lo) / 50) * np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    for (p, gx, d), want_x, want_d in zip(got, grid, dens):
        assert gx == pytest.approx(want_x) and d == pytest.approx(want_d, rel=1e-9)


def test_density_empty_for_constant_values(spark):
    df = spark.createDataFrame([(2.0,)] * 3, "v double")
    assert histogram.log_density(df, "v").collect() == []
