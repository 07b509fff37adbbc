"""Global ranks without funnelling every row through one task.

A window ordered over a whole table runs in a single partition.  Instead the
order key is cut into value buckets that are monotone in the key; each bucket
is ranked by its own window, and a prefix sum over the small table of bucket
counts supplies the offset of each bucket.  The result is the same under any
partitioning.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 21


def _bucket_offsets(counts: DataFrame, part: list[str]) -> DataFrame:
    """Rows in earlier buckets of the same group; ``counts`` is the small bucket table."""
    w = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0)).cast("long"))


def value_buckets(df: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``: a non-decreasing function of ``key`` with balanced bucket sizes.

    Cut points come from approximate quantiles; only the cut points (one per
    bucket) reach the driver.  Any cut points keep the ranks exact; their
    quality only affects balance.
    """
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * buckets))))
    splits = [-math.inf] + [float(c) for c in cuts] + [math.inf]
    keyed = df.withColumn("_bucket_key", F.col(key).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket",
                     handleInvalid="keep").transform(keyed)
    return out.drop("_bucket_key")


def dense_rank(df: DataFrame, key: str, out: str = "new_id",
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """0-based rank of each row by ``key`` (keys unique): rows with a smaller key."""
    bucketed = value_buckets(df, key, rows_per_bucket)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = _bucket_offsets(counts, []).select("_bucket", "_offset")
    # One row per bucket: its size is bounded by the bucket count.
    ranked = bucketed.join(F.broadcast(offsets), "_bucket")
    w = Window.partitionBy("_bucket").orderBy(key)
    return (ranked.withColumn(out, F.col("_offset") + F.row_number().over(w) - 1)
            .drop("_bucket", "_offset"))


def smallest_per_group(df: DataFrame, group: str, key: str, tiebreak: str,
                       quota: DataFrame, bucket_bits: int | None = None) -> DataFrame:
    """Keep the ``quota`` rows with the smallest ``(key, tiebreak)`` in each group.

    ``key`` must be a uniformly spread 64-bit value (a hash), so its top bits
    make balanced buckets.  Buckets entirely under the quota pass without a
    window; only the one bucket that straddles each quota is ranked.
    ``quota`` holds ``(group, quota)``.  By default the bucket count grows with
    the input so that a bucket holds about ``ROWS_PER_BUCKET`` rows at most.
    """
    if bucket_bits is None:
        n = df.count()
        bucket_bits = max(10, math.ceil(math.log2(max(1, n) / ROWS_PER_BUCKET)) + 1)
    shift = 64 - min(bucket_bits, 30)
    b = df.withColumn("_bucket", F.shiftright(F.col(key), shift))
    counts = b.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    plan = (_bucket_offsets(counts, [group]).join(quota, group)
            .where(F.col("_offset") < F.col("quota"))
            .select(group, "_bucket", "_offset", "_rows", "quota"))
    # At most groups x 2^bucket_bits rows, and 2^bucket_bits is below
    # 4 n / ROWS_PER_BUCKET (or 1024): a bounded table.
    b = b.join(F.broadcast(plan), [group, "_bucket"])
    whole = b.where(F.col("_offset") + F.col("_rows") <= F.col("quota"))
    edge = b.where(F.col("_offset") + F.col("_rows") > F.col("quota"))
    w = Window.partitionBy(group, "_bucket").orderBy(key, tiebreak)
    edge = (edge.withColumn("_r", F.row_number().over(w))
            .where(F.col("_offset") + F.col("_r") <= F.col("quota")).drop("_r"))
    cols = [c for c in df.columns]
    return whole.select(*cols).unionByName(edge.select(*cols))


def exclusive_prefix_sum(df: DataFrame, key: str, value: str, out: str,
                         rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows with a smaller ``key`` (keys unique)."""
    bucketed = value_buckets(df, key, rows_per_bucket)
    totals = bucketed.groupBy("_bucket").agg(F.sum(value).alias("_rows"))
    offsets = _bucket_offsets(totals, []).select("_bucket", "_offset")
    # One row per bucket: its size is bounded by the bucket count.
    j = bucketed.join(F.broadcast(offsets), "_bucket")
    w = (Window.partitionBy("_bucket").orderBy(key)
         .rowsBetween(Window.unboundedPreceding, -1))
    within = F.coalesce(F.sum(value).over(w), F.lit(0))
    return j.withColumn(out, F.col("_offset") + within).drop("_bucket", "_offset")
