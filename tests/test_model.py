"""The fraud forest on a small graph with a planted signal."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskgraph.operators import forest


def _merged(spark, n=600, seed=0):
    """Made-up labelled rows: fraud when the first feature is high, plus a few dirty rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        f = rng.random(17).round(3).tolist()
        label = int(f[0] > 0.8)
        rows.append((i, f, label, i % 7, float(rng.random()), i % 3, i % 5, i % 3 + i % 5))
    rows.append((n, None, 0, 0, 1.0, 0, 0, 0))                      # NULL features
    rows.append((n + 1, [0.5] * 16, 1, 0, 1.0, 0, 0, 0))            # ragged
    rows.append((n + 2, [float("nan")] + [0.5] * 16, 0, 0, 1.0, 0, 0, 0))
    rows.append((n + 3, [0.5] * 17, -1, 0, 1.0, 0, 0, 0))           # background
    return spark.createDataFrame(rows, "node_id long, features array<float>, label int, component long, "
                                       "pagerank double, in_degree long, out_degree long, degree long")


SMALL = forest.ForestSettings(num_trees=8, max_depth=4)


def test_model_rows_keep_only_clean_labelled(spark):
    rows = forest.model_rows(_merged(spark))
    assert rows.count() == 600
    inputs = forest.assembled_inputs(rows).first().inputs
    assert len(inputs) == 22


def test_training_report_and_laws(spark):
    t = forest.train_and_evaluate(spark, _merged(spark), SMALL)
    r = t.report.first()
    assert r.tp + r.fp + r.tn + r.fn == r.test_rows
    assert r.train_rows + r.test_rows == 600
    assert r.accuracy == pytest.approx((r.tp + r.tn) / r.test_rows)
    assert (r.feature_count, r.num_trees, r.max_depth) == (22, 8, 4)
    assert r.auc > 0.9
    probs = t.scored.select(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_same_seed_same_model_and_reload(spark, tmp_path):
    merged = _merged(spark)
    a = forest.train_and_evaluate(spark, merged, SMALL)
    b = forest.train_and_evaluate(spark, merged.repartition(5), SMALL)
    assert sorted(a.scored.collect()) == sorted(b.scored.collect())
    path = str(tmp_path / "model")
    a.model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    forest.check_input_width(loaded)
    assert sorted(forest.score(loaded, a.test).collect()) == sorted(a.scored.collect())


def test_balanced_weights_flag_rare_class(spark):
    t = forest.train_and_evaluate(spark, _merged(spark), forest.ForestSettings(
        num_trees=8, max_depth=4, balanced=True))
    r = t.report.first()
    assert r.tp + r.fp > 0


def test_refuses_model_of_other_width(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    df = spark.createDataFrame([(0.0, 1.0, 0.0), (1.0, 0.0, 1.0)] * 5, "a double, b double, target double")
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="v"),
                             RandomForestClassifier(labelCol="target", featuresCol="v", numTrees=2)]).fit(df)
    with pytest.raises(ValueError, match="expects 2 inputs"):
        forest.check_input_width(model)
