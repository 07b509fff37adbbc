"""Log-scale histograms and a Gaussian density curve, computed as aggregates.

Only the statistics of each measure (minimum, maximum, spread) are shared with
every row, as scalars or a join against one row per measure; the values
themselves never leave their partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 50
GRID_POINTS = 200


def _edge(i) -> F.Column:
    """Left edge of bin i on the log scale."""
    return F.col("_lo") + i * F.col("_w")


def log_histogram(values: DataFrame, value: str, group: str | None = None,
                  bins: int = BINS) -> DataFrame:
    """Histogram of log10(value) in ``bins`` equal bins between its minimum and maximum.

    Bin i covers [lo + i w, lo + (i + 1) w), the last bin also holds the
    maximum; a value on an inner edge goes to the upper bin.  Values <= 0 (or
    NULL) are counted in bin -1 with NULL bounds.  Every bin is emitted;
    when lo = hi all values fall in bin 0.
    """
    g = F.col(group) if group else F.lit(0)
    v = values.select(g.alias("_g"), F.col(value).cast("double").alias("_v"))
    positive = F.col("_v") > 0
    stats = v.groupBy("_g").agg(
        F.min(F.when(positive, F.log10("_v"))).alias("_lo"),
        F.max(F.when(positive, F.log10("_v"))).alias("_hi"),
        F.count_if(~F.coalesce(positive, F.lit(False))).alias("_excluded"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # One row per measure: the broadcast side is bounded by the number of measures.
    x = v.where(positive).join(F.broadcast(stats), "_g").withColumn("_x", F.log10("_v"))
    raw = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w"))
    adjusted = (F.when(F.col("_x") < _edge(raw), raw - 1)
                .when(F.col("_x") >= _edge(raw + 1), raw + 1).otherwise(raw))
    b = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.greatest(adjusted, F.lit(0)), F.lit(bins - 1))).cast("int")
    counts = x.groupBy("_g", b.alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    grid = stats.select("_g", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    filled = grid.join(counts, ["_g", "bin"], "left").select(
        "_g", "bin",
        F.pow(F.lit(10.0), _edge(F.col("bin"))).alias("lower"),
        F.pow(F.lit(10.0), _edge(F.col("bin") + 1)).alias("upper"),
        F.coalesce("_c", F.lit(0)).cast("long").alias("count"))
    excluded = stats.select("_g", F.lit(-1).alias("bin"), F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"),
                            F.col("_excluded").cast("long").alias("count"))
    out = filled.unionByName(excluded)
    if group:
        return out.withColumnRenamed("_g", group)
    return out.drop("_g")


def log_density(values: DataFrame, value: str, bins: int = BINS,
                points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of log10(value) on an even grid, scaled to overlay the histogram.

    Bandwidth is Scott's rule, sample standard deviation times n^(-1/5).  Equal
    values are grouped first; each grid point is a sum over the grouped values,
    combined map-side.  Empty when the spread is 0 or fewer than two values exist.
    """
    x = values.where(F.col(value) > 0).select(F.log10(F.col(value).cast("double")).alias("x"))
    stats = x.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
                  F.stddev_samp("x").alias("sd"))
    s = stats.select(F.struct("n", "lo", "hi", "sd")).scalar()
    n, lo, hi, sd = (s.getField(c) for c in ("n", "lo", "hi", "sd"))
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / (points - 1)
    grouped = x.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    # Each distinct value adds its kernel to every grid point; the per-point
    # sums combine map-side, so only points x partitions rows are shuffled.
    point = F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    spread = grouped.select("x", "c", point.alias("point"))
    kernel = F.exp(-0.5 * F.pow(F.try_divide(lo + F.col("point") * step - F.col("x"), h), F.lit(2)))
    rows = spread.groupBy("point").agg(F.sum(F.col("c") * kernel).alias("s"))
    scale = F.try_divide((hi - lo) / bins, h * math.sqrt(2 * math.pi))
    return (rows.select(F.col("point").cast("int").alias("point"), (lo + F.col("point") * step).alias("x"),
                        (F.col("s") * scale).alias("density"))
            .where((sd > 0) & (n >= 2)))
