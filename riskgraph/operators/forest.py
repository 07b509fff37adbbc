"""The fraud classifier: model inputs, random-forest fitting, scoring and reports.

Inputs are the 17 node features followed by the five graph measures, in that
order.  Only labelled borrowers with exactly 17 non-NULL, non-NaN features
are used: nothing is imputed or scaled.  The forest is MLlib's
``RandomForestClassifier`` inside a ``Pipeline`` with its assembler, so the
saved model scores raw input columns directly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.features import FEATURE_WIDTH, is_clean, is_labelled
from riskgraph.functions.metrics import confusion_row, roc_auc, weighted_f1_expr
from riskgraph.operators.sampling import train_test_split

GRAPH_INPUTS = ("component", "pagerank", "in_degree", "out_degree", "degree")
NODE_INPUTS = tuple(f"feat_{i}" for i in range(FEATURE_WIDTH))
INPUT_COLUMNS = NODE_INPUTS + GRAPH_INPUTS


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 50
    max_depth: int = 10
    seed: int = 42
    impurity: str = "gini"
    feature_subset: str = "auto"
    test_ratio: float = 0.3
    split_seed: int = 42
    balanced: bool = False
    max_memory_mb: int = 1024
    inputs: tuple[str, ...] = INPUT_COLUMNS


def model_rows(merged: DataFrame) -> DataFrame:
    """Clean labelled rows with one DOUBLE column per model input."""
    clean = merged.where(is_labelled(F.col("label")) & is_clean(F.col("features")))
    feats = [F.get(F.col("features"), i).cast("double").alias(f"feat_{i}")
             for i in range(FEATURE_WIDTH)]
    graph = [F.col(c).cast("double").alias(c) for c in GRAPH_INPUTS]
    return clean.select("node_id", "label", *feats, *graph)


def assembled_inputs(rows: DataFrame) -> DataFrame:
    """``(node_id, label, inputs)`` with the 22 inputs as one DOUBLE array."""
    return rows.select("node_id", "label", F.array(*[F.col(c) for c in INPUT_COLUMNS]).alias("inputs"))


def _stable_order(df: DataFrame) -> DataFrame:
    """Fix which rows share a partition and their order, so a seeded fit repeats."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, "node_id").sortWithinPartitions("node_id")


def pipeline(settings: ForestSettings, weighted: bool = False) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(settings.inputs), outputCol="inputs_vector",
                                handleInvalid="error")
    # A larger per-pass memory budget splits more tree nodes per pass over the
    # data, and cached node ids spare re-walking the trees for every row.
    forest = RandomForestClassifier(
        labelCol="target", featuresCol="inputs_vector", numTrees=settings.num_trees,
        maxDepth=settings.max_depth, seed=settings.seed, impurity=settings.impurity,
        featureSubsetStrategy=settings.feature_subset, maxMemoryInMB=settings.max_memory_mb,
        cacheNodeIds=True)
    if weighted:
        forest.setWeightCol("weight")
    return Pipeline(stages=[assembler, forest])


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights n / (2 * n_c) attached to each training row."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    total = train.agg(F.count(F.lit(1))).scalar()
    # One row per class: a two-row table.
    return (train.join(F.broadcast(counts), "label")
            .withColumn("weight", total / (2.0 * F.col("_nc"))).drop("_nc"))


def fit(train: DataFrame, settings: ForestSettings) -> PipelineModel:
    data = _stable_order(train.withColumn("target", F.col("label").cast("double")))
    if settings.balanced:
        data = class_weights(data)
    return pipeline(settings, settings.balanced).fit(data)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(node_id, label, probability, prediction)``; probability is of fraud."""
    scored = model.transform(rows)
    return scored.select(
        "node_id", "label",
        F.get(vector_to_array("probability"), 1).alias("probability"),
        F.col("prediction").cast("int").alias("prediction"))


def report(scored: DataFrame, train_rows: F.Column, settings: ForestSettings) -> DataFrame:
    """One row: accuracy, weighted F1, AUC, row counts, settings, confusion counts."""
    c = confusion_row(scored)
    auc = roc_auc(scored, score="probability").select("auc").scalar()
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    return c.select(
        F.try_divide((tp + tn).cast("double"), n.cast("double")).alias("accuracy"),
        weighted_f1_expr(tp, fp, tn, fn).alias("f1"),
        auc.alias("auc"),
        train_rows.cast("long").alias("train_rows"),
        n.cast("long").alias("test_rows"),
        F.lit(len(settings.inputs)).alias("feature_count"),
        F.lit(settings.num_trees).alias("num_trees"),
        F.lit(settings.max_depth).alias("max_depth"),
        "tp", "fp", "tn", "fn")


@dataclass
class TrainedForest:
    model: PipelineModel
    train: DataFrame
    test: DataFrame
    scored: DataFrame
    report: DataFrame


def train_and_evaluate(spark: SparkSession, merged: DataFrame,
                       settings: ForestSettings = ForestSettings()) -> TrainedForest:
    """Split clean labelled rows, fit on the train side, score and report on the test side."""
    rows = train_test_split(model_rows(merged), settings.test_ratio, settings.split_seed).persist()
    train = rows.where(F.col("side") == "train").drop("side")
    test = rows.where(F.col("side") == "test").drop("side")
    model = fit(train, settings)
    scored = score(model, test).persist()
    train_rows = train.agg(F.count(F.lit(1))).scalar()
    return TrainedForest(model, train, test, scored, report(scored, train_rows, settings))


def check_input_width(model: PipelineModel, expected: int = len(INPUT_COLUMNS)) -> None:
    """Refuse a saved model built for another number of inputs."""
    forest = model.stages[-1]
    if forest.numFeatures != expected:
        raise ValueError(f"saved model expects {forest.numFeatures} inputs, not {expected}")
