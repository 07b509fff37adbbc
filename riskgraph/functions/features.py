"""Borrower feature arrays and label classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_WIDTH = 17
MISSING_CODE = -1.0
FRAUD, NORMAL = 1, 0
# Raw label codes: 1 fraud, 0 normal; -1 and the older codes 2 and 3 mean background.
BACKGROUND_CODES = (-1, 2, 3)
LEGAL_LABELS = (-1, 0, 1, 2, 3)


def is_labelled(label: Column) -> Column:
    """Allow-list of the two classes a model learns: NULL and background drop out."""
    return label.isin(NORMAL, FRAUD) & label.isNotNull()


def label_class(label: Column) -> Column:
    """'fraud', 'normal' or 'background' (every other code and NULL)."""
    return (F.when(label == FRAUD, "fraud").when(label == NORMAL, "normal")
            .otherwise("background"))


def label_coding(label: Column) -> Column:
    """Class of a raw label code, exposing missing and unknown codes."""
    return (F.when(label.isNull(), "missing").when(label == FRAUD, "fraud")
            .when(label == NORMAL, "normal").when(label.isin(*BACKGROUND_CODES), "background")
            .otherwise("unknown"))


def width(features: Column) -> Column:
    """Array length, NULL for a NULL array; NULL and NaN elements count."""
    return F.when(features.isNotNull(), F.size(features))


def has_null_element(features: Column) -> Column:
    return F.exists(features, lambda x: x.isNull())


def has_nan_element(features: Column) -> Column:
    return F.exists(features, lambda x: F.isnan(x))


def is_clean(features: Column, size: int = FEATURE_WIDTH) -> Column:
    """Exactly ``size`` values, none NULL or NaN (-1.0 is a legal missing code)."""
    return (features.isNotNull() & (F.size(features) == size)
            & ~F.exists(features, lambda x: x.isNull() | F.isnan(x)))


def expand(df: DataFrame, size: int = FEATURE_WIDTH, prefix: str = "feat_",
           keep: tuple[str, ...] = ("node_id", "label")) -> DataFrame:
    """One column per array position in a single projection; short arrays give NULL."""
    cols = [F.get(F.col("features"), i).alias(f"{prefix}{i}") for i in range(size)]
    return df.select(*keep, *cols)


def width_report(borrowers: DataFrame, size: int = FEATURE_WIDTH) -> DataFrame:
    """One row: array widths over all rows, exposing NULL and ragged arrays."""
    w = width(F.col("features"))
    return borrowers.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("features").isNull()).alias("null_arrays"),
        F.min(w).cast("int").alias("min_width"),
        F.max(w).cast("int").alias("max_width"),
        F.count_if(w == size).alias("full_rows"),
        F.count_if(w.isNotNull() & (w != size)).alias("ragged_rows"),
    )


def missing_profile(labelled: DataFrame, size: int = FEATURE_WIDTH) -> DataFrame:
    """Per label and position: present, missing-coded, NaN and NULL elements, mean of the rest.

    Arrays are exploded with their positions, so ragged rows contribute to the
    positions they have; positions past ``size`` are ignored, and those that no
    array reaches have counts of 0.
    """
    cells = (labelled.where(F.col("features").isNotNull())
             .select("label", F.posexplode("features").alias("position", "v"))
             .where(F.col("position") < size))
    usable = F.col("v").isNotNull() & ~F.isnan("v") & (F.col("v") != MISSING_CODE)
    found = cells.groupBy("label", F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("v") == MISSING_CODE).alias("missing_code"),
        F.count_if(F.isnan("v")).alias("nan_values"),
        F.count_if(F.col("v").isNull()).alias("null_values"),
        F.avg(F.when(usable, F.col("v").cast("double"))).alias("mean_value"),
    )
    spark = labelled.sparkSession
    grid = spark.range(2 * size).select((F.col("id") % 2).cast("int").alias("label"),
                                        F.floor(F.col("id") / 2).cast("int").alias("position"))
    return grid.join(found, ["label", "position"], "left").fillna(
        0, ["present", "missing_code", "nan_values", "null_values"])
