"""Exact stratified sampling, dense renumbering and the seeded split."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riskgraph.operators import ranking, sampling
from riskgraph.plans import sampling_jobs


def _strata(spark, fg: int, bg: int):
    rows = [(i, "foreground") for i in range(fg)] + [(10_000 + i, "background") for i in range(bg)]
    return spark.createDataFrame(rows, "node_id long, stratum string")


def test_small_strata_quotas(spark):
    out = sampling.stratified_sample(_strata(spark, 25, 9), 0.1, 42)
    counts = {r.stratum: r["count"] for r in out.groupBy("stratum").count().collect()}
    assert counts == {"foreground": 2}


def test_quotas_exact_and_partition_independent(spark):
    s = _strata(spark, 3_001, 12_345)
    a = sampling.stratified_sample(s, 0.1, 7)
    b = sampling.stratified_sample(s.repartition(13), 0.1, 7)
    counts = {r.stratum: r["count"] for r in a.groupBy("stratum").count().collect()}
    assert counts == {"foreground": 300, "background": 1234}
    assert sorted(a.collect()) == sorted(b.collect())
    other = sampling.stratified_sample(s, 0.1, 8)
    assert sorted(other.collect()) != sorted(a.collect())
    assert other.count() == a.count()


def test_quota_when_one_bucket_straddles(spark):
    # Few bucket bits force most rows into buckets that straddle the quota.
    s = _strata(spark, 500, 0).withColumn("_key", F.xxhash64("node_id"))
    quota = spark.createDataFrame([("foreground", 137)], "stratum string, quota long")
    kept = ranking.smallest_per_group(s, "stratum", "_key", "node_id", quota, bucket_bits=2)
    want = sorted(s.orderBy("_key", "node_id").limit(137).select("node_id").collect())
    assert sorted(kept.select("node_id").collect()) == want


def test_dense_rank_across_many_buckets(spark):
    ids = [7, 3, 2**31 + 5, 2**34 + 1, 11, 2**34 + 9, 1, 2**40] + list(range(100, 160))
    df = spark.createDataFrame([(i,) for i in ids], "node_id long").repartition(5)
    got = {r.node_id: r.new_id for r in ranking.dense_rank(df, "node_id", rows_per_bucket=4).collect()}
    assert got == {n: i for i, n in enumerate(sorted(ids))}


def test_prefix_sum(spark):
    df = spark.createDataFrame([(float(i), i % 3) for i in range(50)], "k double, v long")
    got = {r.k: r.before for r in ranking.exclusive_prefix_sum(df, "k", "v", "before", 7).collect()}
    assert got == {float(i): sum(j % 3 for j in range(i)) for i in range(50)}


def test_split_ratio_and_independence(spark, data_root):
    d = f"{data_root}/sf0.01"
    split = sampling_jobs.train_test_split(spark, d)
    n = split.count()
    test = split.where(F.col("side") == "test").count()
    assert abs(test - 0.3 * n) <= 4 * math.sqrt(0.21 * n)
    again = sampling_jobs.train_test_split(spark, d)
    assert sorted(again.collect()) == sorted(split.collect())
    sample = sampling_jobs.stratified_sample(spark, d).select("node_id")
    in_sample = split.join(sample, "node_id", "left_semi")
    sides = {r.side for r in in_sample.select("side").distinct().collect()}
    assert sides == {"train", "test"}


def test_foreground_background_partition_borrowers(spark, odd_dir):
    fg = sampling_jobs.foreground_nodes(spark, odd_dir).select("node_id")
    bg = sampling_jobs.background_nodes(spark, odd_dir).select("node_id")
    assert fg.join(bg, "node_id").count() == 0
    from riskgraph.sources.tables import read_borrowers
    assert fg.count() + bg.count() == read_borrowers(spark, odd_dir).count()
