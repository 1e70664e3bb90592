"""CTR transforms, buckets and resampling on small hand-made unit tables."""

from __future__ import annotations

import struct
from collections import Counter

import pytest
import xxhash

from feedlab.functions.draws import unsigned_bucket
from feedlab.operators import experiments as exp
from feedlab.operators import resampling as rs
from pyspark.sql import functions as F

UNITS = [(1, 1, 1, 4), (1, 2, 3, 6), (2, 3, 2, 4), (2, 4, 0, 6)]


def units(spark):
    df = spark.createDataFrame(UNITS, "exp_group INT, user_id LONG, likes LONG, views LONG")
    df = df.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))
    df = df.withColumn("exp_id", F.lit(1).cast("long"))
    return df.withColumn("role", F.when(F.col("exp_group") == 1, "control").otherwise("treatment"))


def test_pooled_and_smoothed(spark):
    u = units(spark)
    pooled = {r["exp_group"]: r["pooled_ctr"] for r in exp.pooled_ctr(u).collect()}
    assert pooled == {1: pytest.approx(0.4), 2: pytest.approx(0.2)}
    sm = {r["user_id"]: r["smoothed_ctr"] for r in exp.smoothed_ctr(u).collect()}
    assert sm[1] == pytest.approx(0.333333, abs=1e-6)
    assert sm[2] == pytest.approx(0.454545, abs=1e-6)
    assert sm[3] == pytest.approx(0.333333, abs=1e-6)
    assert sm[4] == pytest.approx(0.090909, abs=1e-6)
    summed = {r["user_id"]: r["smoothed_ctr"] for r in exp.smoothed_ctr(u, prior="sum").collect()}
    assert summed[1] == pytest.approx(0.527778, abs=1e-6)
    assert summed[4] == pytest.approx(0.227273, abs=1e-6)


def test_linearized_likes(spark):
    lin = {r["user_id"]: r["linearized_likes"] for r in exp.linearized_likes(units(spark)).collect()}
    assert lin == {1: pytest.approx(-0.6), 2: pytest.approx(0.6), 3: pytest.approx(0.4), 4: pytest.approx(-2.4)}


def test_bucket_hash_is_unsigned_xxh64_seed_zero(spark):
    ids = [0, 1, 2, 3, 4242, 777, -5, 2**40 + 3, 9_999_999_999]
    df = spark.createDataFrame([(i,) for i in ids], "user_id LONG")
    got = {r["user_id"]: r["b"] for r in df.select("user_id", unsigned_bucket("user_id", 50).alias("b")).collect()}
    for i in ids:
        assert got[i] == xxhash.xxh64_intdigest(struct.pack("<q", i), seed=0) % 50


def test_bucket_sums_equal_group_totals(spark):
    u = units(spark)
    b = exp.bucket_ctr(u, 3).groupBy("exp_group").agg(F.sum("likes").alias("l"), F.sum("views").alias("v"))
    assert {r["exp_group"]: (r["l"], r["v"]) for r in b.collect()} == {1: (4, 10), 2: (2, 10)}


def big_units(spark, n=400):
    rows = [(g, g * 10_000 + i, i % 7, 10 + i % 5) for g in (0, 1) for i in range(n)]
    df = spark.createDataFrame(rows, "exp_group INT, user_id LONG, likes LONG, views LONG")
    return df.withColumn("ctr", F.col("likes") / F.col("views"))


def test_poisson_weights_of_equal_users_spread_as_if_drawn_alone(spark):
    # One user of each group has only likes, so the ratio tells the number of draws.
    rows = [(1, 0, 1000, 0)] + [(1, i, 0, 1000) for i in range(1, 401)]
    u = spark.createDataFrame(rows, "exp_group INT, user_id LONG, likes LONG, views LONG")
    ratio = [r["ctr"] for r in rs.poisson_bootstrap(u, 4000, seed=1).collect()]
    drawn = [1 / r for r in ratio if r and round(400 * r) == 1]
    assert sum(r == 0 for r in ratio) / 4000 == pytest.approx(0.368, abs=0.03)
    mean = sum(drawn) / len(drawn)
    assert mean == pytest.approx(400, abs=5)
    assert sum((d - mean) ** 2 for d in drawn) / len(drawn) == pytest.approx(400, rel=0.2)


def test_poisson_bootstrap_is_partition_independent(spark):
    u = big_units(spark)
    a = rs.poisson_bootstrap(u, 50, seed=3).orderBy("exp_group", "replicate").collect()
    b = rs.poisson_bootstrap(u.repartition(7), 50, seed=3).orderBy("exp_group", "replicate").collect()
    assert a == b


@pytest.mark.parametrize("n,size", [(40, 15), (400, 20)])
def test_subsample_exact_size_and_uniform(spark, n, size):
    u = big_units(spark, n)
    reps = 300
    sub = rs.subsample(u, size, reps, seed=11).cache()
    per = sub.groupBy("replicate", "exp_group").agg(F.count("*").alias("c"), F.count_distinct("user_id").alias("d"))
    assert per.where((F.col("c") != size) | (F.col("d") != size)).count() == 0
    assert per.count() == 2 * reps
    share = Counter(r["user_id"] for r in sub.select("user_id").collect())
    expect = size / n
    assert max(abs(share[uid] / reps - expect) for uid in range(n)) < 0.12
    again = rs.subsample(u.repartition(5), size, reps, seed=11)
    assert sorted(map(tuple, again.select("replicate", "user_id").collect())) == sorted(
        map(tuple, sub.select("replicate", "user_id").collect())
    )


def test_bootstrap_means_are_centred(spark):
    u = big_units(spark, 300).where("exp_group = 0")
    means = rs.bootstrap_means(spark, u, "ctr", replicates=400, seed=5)
    r = means.agg(F.avg("mean_ctr").alias("m"), F.stddev_samp("mean_ctr").alias("s")).first()
    vals = [(i % 7) / (10 + i % 5) for i in range(300)]
    m = sum(vals) / len(vals)
    sd = (sum((v - m) ** 2 for v in vals) / len(vals)) ** 0.5
    assert abs(r["m"] - m) < 0.2 * sd / 300**0.5
    assert r["s"] == pytest.approx(sd / 300**0.5, rel=0.15)


def test_bootstrap_means_with_many_blocks(spark, monkeypatch):
    """Blocks, the last one smaller than the others, change the draws but not their distribution."""
    monkeypatch.setattr(rs, "BLOCK_VALUES", 8)
    test_bootstrap_means_are_centred(spark)


def test_units_same_with_a_shuffled_registry(spark, sf001):
    from feedlab.plans import experiment_jobs as jobs

    a = sorted(map(tuple, jobs.experiment_user_ctr(spark, sf001, 2).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = sorted(map(tuple, jobs.experiment_user_ctr(spark, sf001, 2).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert a == b
