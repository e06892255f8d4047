"""Merging moments, orthonormal factors, frequent values and exact samples, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.functions.columns import normal_cdf
from cairn.operators import correlation, ks, qr, ranks, sampling, summary


def test_weighted_variance_far_from_zero(spark):
    rows = [(1e9 + k, None, 1.0) for k in range(1, 6)] + [(7.0, None, 0.0), (None, 3.0, 2.0)]
    table = spark.createDataFrame(rows, "x double, y double, w double").repartition(3)
    found = {r.column: r for r in summary.weighted_summary(table, ["x", "y"], "w").collect()}
    assert (found["x"].n, found["x"].mean) == (5, 1e9 + 3)
    assert found["x"].variance == pytest.approx(2.5, abs=1e-9)
    assert (found["y"].n, found["y"].variance, found["y"].norm_l2) == (1, 0.0, pytest.approx(18**0.5))


def test_doubled_weights_leave_mean_and_variance(spark):
    draw = np.random.default_rng(2)
    rows = [(float(v), float(w)) for v, w in zip(draw.normal(5, 2, 400), draw.uniform(0.1, 3, 400))]
    table = spark.createDataFrame(rows, "x double, w double").repartition(4)
    [once] = summary.weighted_summary(table, ["x"], "w").collect()
    [twice] = summary.weighted_summary(table.withColumn("w", F.col("w") * 2), ["x"], "w").collect()
    v, w = np.array(rows).T
    assert once.variance == pytest.approx(np.sum(w * (v - np.average(v, weights=w)) ** 2) / (w.sum() - (w * w).sum() / w.sum()))
    assert (twice.mean, twice.variance) == (pytest.approx(once.mean), pytest.approx(once.variance))


@pytest.mark.parametrize("condition", [1e3, 1e8, 1e11])
def test_orthonormal_factor_of_nearly_dependent_columns(spark, condition):
    draw = np.random.default_rng(3)
    u, _ = np.linalg.qr(draw.normal(size=(500, 6)))
    v, _ = np.linalg.qr(draw.normal(size=(6, 6)))
    a = u @ np.diag(np.geomspace(1, 1 / condition, 6)) @ v.T
    table = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(a)], "k long, v array<double>").repartition(4)
    r = qr.qr_r(table, "v", 6)
    q = np.array([row.q for row in qr.qr_q(table, "v", r, ["k"]).orderBy("k").collect()])
    assert np.abs(q.T @ q - np.eye(6)).max() < 1e-10
    assert np.abs(q @ r - a).max() < 1e-4 * np.abs(a).max()


def test_spearman_with_half_the_rows_on_one_value(spark):
    draw = np.random.default_rng(5)
    x = np.where(draw.random(4000) < 0.5, 7.0, draw.integers(0, 900, 4000))
    y = np.round(x * 0.3 + draw.normal(0, 80, 4000), 1)
    table = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    assert ranks.quantile_cuts(table, ["x"])["x"].frequent == [7.0]

    def average_ranks(v):
        _, place, count = np.unique(v, return_inverse=True, return_counts=True)
        return (np.cumsum(count) - (count - 1) / 2)[place]

    want = np.corrcoef(average_ranks(x), average_ranks(y))[0, 1]
    [got] = correlation.spearman(table, "x", "y").collect()
    assert (got.n, got.spearman) == (4000, pytest.approx(want, abs=1e-12))


def test_correlation_in_groups_joins_the_ranks_of_one_column_only(spark):
    draw = np.random.default_rng(8)
    rows = [("large", float(a), float(a * b)) for a, b in zip(draw.integers(0, 9, 900), draw.integers(-3, 7, 900))]
    rows += [("small", 1.0, 2.0), ("small", 1.0, 2.0), ("small", 3.0, -1.0), ("small", float("inf"), 0.5)]
    rows += [("flat", 5.0, float(b)) for b in range(4)] + [("one", 1.0, 1.0)]
    odd = [("large", None, 1.0), ("small", 2.0, float("nan")), ("nothing", None, None), ("nothing", float("nan"), 1.0)]
    table = spark.createDataFrame(rows + odd, "g string, x double, y double")

    def average_ranks(v):
        _, place, count = np.unique(v, return_inverse=True, return_counts=True)
        return (np.cumsum(count) - (count - 1) / 2)[place]

    found = correlation.spearman(table, "x", "y", ["g"])
    got = {r.g: (r.n, r.spearman) for r in found.collect()}
    assert got.keys() == {"large", "small", "flat", "one"}
    assert got["flat"] == (4, None) and got["one"] == (1, None)
    for g in ("large", "small"):
        x, y = (average_ranks(np.array(v)) for v in zip(*[r[1:] for r in rows if r[0] == g]))
        assert got[g] == (len(x), pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-12))
    assert correlation.spearman(table.limit(0), "x", "y", ["g"]).collect() == []
    joins = [s for s in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in s]
    assert any("_x#" in s for s in joins) and not any("_y#" in s for s in joins)


def test_frequent_values_are_not_shuffled(spark):
    """Broadcasts are off for all joins but the one of frequent values."""
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 7.0).otherwise(F.col("id") + 10).alias("v"), "id")
    table = ranks.average_ranks(rows, "v").select("v", "rank")
    cuts = ranks.quantile_cuts(rows, ["v"])["v"]
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = ranks.join_on_value(rows, table, ["v"], "v", cuts).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in joined.where("v <> 7").groupBy("task").count().collect()]
        hot = [r["count"] for r in joined.where("v = 7").groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert sum(sizes) == sum(hot) == 10_000
    assert len(hot) > 1 and max(hot) < 5_000


def test_ks_over_many_ranges_and_groups(spark):
    draw = np.random.default_rng(7)
    values = np.round(draw.normal(0.1, 1, 3000), 2)
    table = spark.createDataFrame([(k % 2, float(v)) for k, v in enumerate(values)], "g int, v double")

    def expected(v, mean, sd):
        from math import erf

        v = np.sort(v)
        cdf = np.array([0.5 * (1 + erf((x - mean) / sd / 2**0.5)) for x in v])
        k = np.arange(len(v))
        return max(((k + 1) / len(v) - cdf).max(), (cdf - k / len(v)).max())

    [got] = ks.ks_test(table, "v", normal_cdf).collect()
    assert (got.n, got.statistic) == (3000, pytest.approx(expected(values, 0, 1), abs=1e-9))
    for row in ks.ks_normal_fitted(table, "v", ["g"]).collect():
        part = values[row.g :: 2]
        assert row.statistic == pytest.approx(expected(part, part.mean(), part.std(ddof=1)), abs=1e-9)
    assert ks.ks_test(table.limit(0), "v", normal_cdf).count() == 0


def test_exact_sample_takes_the_smallest_numbers(spark):
    """Small slices, so that most rows are accepted or dropped without being ranked."""
    table = spark.range(6_000).select("id", F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("s"), F.lit(1).alias("_u"))
    shares = spark.createDataFrame([("a", 0.1234), ("b", 1.0), ("c", 0.5)], "stratum string, fraction double")
    got = sampling.sample_by_key_exact(table, "s", shares, "id", rows_per_bucket=50)
    whole = sampling.sample_by_key_exact(table, "s", shares, "id", rows_per_bucket=10_000)
    ids = [r.id for r in got.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {r.id for r in whole.collect()}
    counts = {r.s: r["count"] for r in got.groupBy("s").count().collect()}
    assert counts == {"a": 247, "b": 4000}
