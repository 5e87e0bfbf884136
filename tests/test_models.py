"""Splits, generators, detector fits and sketches: exact sizes, statistics, optima, bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.operators import sampling as smp
from logsift.operators import sketches as sk
from logsift.operators import synthetic as syn
from logsift.operators.features import with_address
from logsift.plans import detection
from tests.compare import duck


def test_split_sizes_are_exact_at_any_partitioning(spark):
    df = spark.range(1001).withColumn("label", (F.col("id") % 7 == 0).cast("int"))
    a = smp.stratified_split(df.repartition(1), "id", "label", 0.25, 42)
    b = smp.stratified_split(df.repartition(9), "id", "label", 0.25, 42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {(r.split, r.label): r["count"] for r in a.groupBy("split", "label").count().collect()}
    assert counts[("test", 0)] + counts[("test", 1)] == math.ceil(0.25 * 1001)
    quotas = smp.stratified_quotas({0: 858, 1: 143}, 0.25)
    assert quotas == {0: counts[("train", 0)], 1: counts[("train", 1)]}
    assert sum(quotas.values()) == 1001 - 251
    other = smp.stratified_split(df, "id", "label", 0.25, 7)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, a.collect()))


def test_random_split_size(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    assert smp.random_split(df, "k", 0.25, 1).where("split = 'test'").count() == 3


def test_folds_are_balanced(spark):
    df = spark.range(1003).withColumn("label", (F.col("id") % 10 == 0).cast("int"))
    folded = smp.stratified_kfold(df.repartition(5), "id", "label", 5, 42).toPandas()
    per_class = folded.groupby(["label", "fold"]).size().unstack()
    assert (per_class.max(axis=1) - per_class.min(axis=1)).max() <= 1
    totals = folded.groupby("fold").size()
    assert totals.max() - totals.min() <= 1 and totals.sum() == 1003


def test_quotas_largest_remainder_ties_to_smaller_label():
    assert smp.stratified_quotas({0: 2, 1: 2}, 0.5) == {0: 1, 1: 1}
    assert smp.stratified_quotas({0: 1, 1: 1, 2: 1}, 0.4) == {0: 1, 1: 0, 2: 0}


def test_synthetic_values_distribution(spark):
    df = syn.synthetic_values(spark, 1_000_000, seed=3)
    s = df.agg(F.avg("value").alias("m"), F.stddev_samp("value").alias("s"),
               F.avg((F.col("value") < -1).cast("double")).alias("a"),
               F.avg((F.col("value") < 0).cast("double")).alias("b"),
               F.avg((F.col("value") < 1).cast("double")).alias("c"),
               *[F.avg((F.col("category") == k).cast("double")).alias(k) for k in "ABC"]).first()
    assert abs(s.m) < 0.005 and abs(s.s - 1) < 0.005
    assert abs(s.a - 0.1587) < 0.005 and abs(s.b - 0.5) < 0.005 and abs(s.c - 0.8413) < 0.005
    assert all(abs(s[k] - 1 / 3) < 0.005 for k in "ABC")
    again = syn.synthetic_values(spark, 1000, seed=3).repartition(7).orderBy("sample_id").collect()
    assert again == syn.synthetic_values(spark, 1000, seed=3).orderBy("sample_id").collect()
    assert again != syn.synthetic_values(spark, 1000, seed=4).orderBy("sample_id").collect()


def _newton(X, y, w, c=1.0, iters=50):
    """Minimise 0.5*|beta|^2 + c * sum(w * logloss) with an unpenalised intercept."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xb.shape[1])
    pen = np.ones(Xb.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = c * Xb.T @ (w * (p - y)) + pen * beta
        hess = c * (Xb * (w * p * (1 - p))[:, None]).T @ Xb + np.diag(pen)
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_out_of_fold_scores_are_honest(spark, sf0001):
    oof = detection.out_of_fold_scores(spark, sf0001).toPandas()
    assert oof.line_id.is_unique and set(oof.fold) == {0, 1, 2, 3, 4}
    assert oof.score.between(0, 1).all()
    from logsift.operators.metrics import roc_auc
    auc = roc_auc(spark.createDataFrame(oof[["label", "score"]]), "label", "score").first().roc_auc
    assert auc >= 0.80


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_error_bounds(spark, data_root, folder):
    tables = str(data_root / folder)
    logs = spark.read.parquet(f"{tables}/auth_events.parquet")
    exact = duck(tables, "SELECT 'user' AS c, count(DISTINCT \"user\") AS n FROM auth_events UNION ALL "
                         "SELECT 'message', count(DISTINCT message) FROM auth_events UNION ALL "
                         "SELECT 'duration_ms', count(DISTINCT duration_ms) FILTER (WHERE NOT isnan(duration_ms)) FROM auth_events")
    est = {r.column_name: r.distinct_estimate for r in sk.approx_distinct_per_column(logs).collect()}
    for c, n in zip(exact.c, exact.n):
        assert abs(est[c] - n) <= max(0.05 * n, 2), (c, est[c], n)
    addressed = with_address(logs)
    users = {r.ip_clean: r.users_estimate for r in sk.approx_distinct_by(addressed, "ip_clean", "user", "u").withColumnRenamed("u", "users_estimate").collect()}
    exact_users = {r.ip_clean: r.n for r in addressed.groupBy("ip_clean").agg(F.countDistinct("user").alias("n")).collect()}
    assert users.keys() == exact_users.keys()
    assert all(abs(users[k] - v) <= max(0.05 * v, 2) for k, v in exact_users.items())
    n = logs.count()
    counts = {r.ip_clean: r["count"] for r in addressed.groupBy("ip_clean").count().collect()}
    heavy = {r.ip_clean: r.rows_estimate for r in sk.heavy_hitters(addressed, "ip_clean").collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= heavy.keys()
    assert all(counts[k] >= 0.005 * n and abs(heavy[k] - counts[k]) <= 0.001 * n for k in heavy)
    assert "172.16.0.1" in heavy
    values = spark.read.parquet(f"{tables}/value_samples.parquet")
    vals = np.sort(values.where(~F.isnan("value") & F.col("value").isNotNull()).toPandas().value.to_numpy())
    for r in sk.approx_quantiles(values, "value").collect():
        ranks = np.nonzero(vals == r.estimate)[0]
        assert len(ranks) and min(abs(ranks - r.p * len(vals))) <= 0.01 * len(vals)
