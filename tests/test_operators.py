"""Operators on small inputs built here, checked against hand-worked values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cairn.functions.columns import hashed_uniform, normal_cdf, range_bucket
from cairn.functions.pvalues import chi2_sf, ks_sf
from cairn.operators import chi_square, correlation, ks, matrix, qr, ranks, sampling, summary


def test_normal_cdf_matches_erf(spark):
    zs = [-9.0, -8.4, -5.0, -2.5, -1.0, -0.3, 0.0, 1e-9, 0.7, 1.96, 3.3, 6.0, 8.4, 12.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_cdf(F.col("z"))).collect()]
    for z, p in zip(zs, got):
        assert abs(p - 0.5 * math.erfc(-z / math.sqrt(2))) < 2e-15


def test_range_bucket_is_monotone(spark):
    cuts = [1.0, 2.0, 2.0, 5.0, 9.5]
    values = [-3.0, 1.0, 1.5, 2.0, 4.9, 5.0, 9.5, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(range_bucket(F.col("v"), cuts)).collect()]
    assert got == [0, 0, 1, 1, 2, 2, 3, 4]


def test_hashed_uniform_is_stable_and_uniform(spark):
    df = spark.range(20000).withColumn("u", hashed_uniform(7, F.col("id")))
    a = {r.id: r.u for r in df.collect()}
    b = {r.id: r.u for r in df.repartition(5).collect()}
    assert a == b
    us = np.array(list(a.values()))
    assert 0 <= us.min() and us.max() < 1
    assert abs(us.mean() - 0.5) < 0.01


def test_summary_of_three_vectors(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([4.0, 5.0, 6.0],), ([7.0, 8.0, 9.0],)], "f array<double>")
    rows = {r.position: r for r in summary.array_summary(df, "f", 3).collect()}
    assert [rows[i].mean for i in range(3)] == [4.0, 5.0, 6.0]
    assert [rows[i].variance for i in range(3)] == [9.0, 9.0, 9.0]
    assert [rows[i].num_nonzeros for i in range(3)] == [3, 3, 3]
    assert [rows[i].max for i in range(3)] == [7.0, 8.0, 9.0]
    assert [rows[i].min for i in range(3)] == [1.0, 2.0, 3.0]
    assert [rows[i].norm_l1 for i in range(3)] == [12.0, 15.0, 18.0]
    assert rows[2].norm_l2 == pytest.approx(math.sqrt(126))


def test_summary_nan_null_and_single_row(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0), (float("nan"), None), (3.0, None), (None, None)], "a double, b double"
    )
    rows = {r.column: r for r in summary.column_summary(df, ["a", "b"]).collect()}
    assert rows["a"].n == 3 and math.isnan(rows["a"].mean) and rows["a"].num_nonzeros == 3
    assert rows["a"].max == 3.0 and rows["a"].min == 1.0
    assert rows["b"].n == 1 and rows["b"].variance == 0.0


def test_summary_rejects_ragged_arrays(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([3.0],)], "f array<double>")
    with pytest.raises(Exception, match="elements"):
        summary.array_summary(df, "f", 2).collect()


def test_sparse_summary_counts_absent_zeros(spark):
    df = spark.createDataFrame(
        [((3, [0, 2], [2.0, -1.0]),), ((3, [2], [4.0]),), ((3, [], []),)],
        "v struct<size int, indices array<int>, values array<double>>",
    )
    rows_n, size = summary.sparse_shape(df, "v")
    got = {r.position: r for r in summary.sparse_summary(df, "v", size, rows_n).collect()}
    dense = np.array([[2.0, 0, -1.0], [0, 0, 4.0], [0, 0, 0]])
    for p in range(3):
        col = dense[:, p]
        assert got[p].mean == pytest.approx(col.mean())
        assert got[p].variance == pytest.approx(col.var(ddof=1))
        assert got[p].max == col.max() and got[p].min == col.min()
        assert got[p].num_nonzeros == int((col != 0).sum())


def test_spearman_with_ties(spark):
    df = spark.createDataFrame([(1.0, 5.0), (1.0, 7.0), (2.0, 7.0), (3.0, 9.0)], "x double, y double")
    row = correlation.spearman(df, "x", "y", buckets=2).first()
    assert row.n == 4 and row.spearman == pytest.approx(0.8333333333, abs=1e-10)


def test_spearman_is_rank_invariant_and_partition_free(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 30, 3000).astype(float)
    y = x * 0.3 + rng.normal(size=3000)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    base = correlation.spearman(df, "x", "y").first().spearman
    moved = df.select(F.exp("x").alias("x"), (F.col("y") * 3 + 1).alias("y"))
    assert correlation.spearman(moved, "x", "y").first().spearman == pytest.approx(base, abs=1e-12)
    again = correlation.spearman(df.repartition(7), "x", "y", buckets=5).first().spearman
    assert again == pytest.approx(base, abs=1e-12)
    many = correlation.spearman(df, "x", "y", buckets=300).first().spearman
    assert many == pytest.approx(base, abs=1e-12)
    rx = _avg_ranks(x)
    ry = _avg_ranks(y)
    assert base == pytest.approx(np.corrcoef(rx, ry)[0, 1], abs=1e-12)


def _avg_ranks(v):
    order = np.argsort(v, kind="mergesort")
    ranks_ = np.empty(len(v))
    sv = v[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks_[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks_


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert correlation.pearson(df, "x", "y").first().pearson is None
    assert correlation.spearman(df, "x", "y").first().spearman is None


def test_contiguous_index_has_no_gaps(spark):
    keys = [5, 90, 3, 1000, 17, 18, 2, 400]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = sorted((r.i, r.k) for r in ranks.contiguous_index(df, "k", buckets=3).collect())
    assert got == list(enumerate(sorted(keys)))


def test_fit_anchor_values(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 20.0), ("c", 30.0)], "g string, w double")
    row = chi_square.fit_uniform(df, "g", weight="w").first()
    assert (row.statistic, row.dof) == (pytest.approx(10.0), 2)
    assert row.p_value == pytest.approx(0.0067379470, abs=1e-9)
    shares = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0)], "g string, s double")
    row = chi_square.fit_expected(df, "g", shares, "g", "s", weight="w").first()
    assert row.statistic == pytest.approx(3.3333333333) and row.dof == 2
    assert row.p_value == pytest.approx(0.1888756028, abs=1e-9)


def test_fit_with_log_weights_and_an_empty_category(spark):
    weights = [0.0] + [math.log(i) for i in range(1, 21)]
    df = spark.createDataFrame([(str(i), w) for i, w in enumerate(weights)], "g string, w double")
    domain = spark.createDataFrame([(str(i),) for i in range(21)], "g string")
    row = chi_square.fit_expected(df, "g", domain, "g", None, weight="w").first()
    assert row.statistic == pytest.approx(8.342, abs=1e-3) and row.dof == 20
    assert row.p_value == pytest.approx(0.989, abs=1e-3)


def test_fit_rejects_negative_weight(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", -2.0)], "g string, w double")
    with pytest.raises(Exception, match="negative weight"):
        chi_square.fit_uniform(df, "g", weight="w").collect()


def test_independence_anchor_values(spark):
    cells = [("r1", "c1", 10.0), ("r1", "c2", 30.0), ("r2", "c1", 20.0), ("r2", "c2", 15.0)]
    df = spark.createDataFrame(cells, "a string, b string, w double")
    row = chi_square.independence(df, "a", "b", weight="w").first()
    assert row.statistic == pytest.approx(8.0357142857) and row.dof == 1
    assert row.p_value == pytest.approx(0.0045863921, abs=1e-9)
    near = [("r1", "c1", 458.88), ("r1", "c2", 21.12), ("r2", "c1", 497.12), ("r2", "c2", 22.88)]
    row = chi_square.independence(spark.createDataFrame(near, "a string, b string, w double"), "a", "b", weight="w").first()
    assert row.statistic == pytest.approx(0.0, abs=1e-9) and row.p_value == pytest.approx(1.0)


def test_independence_counts_empty_cells(spark):
    rows = [("a", "x")] * 5 + [("a", "y")] * 2 + [("b", "z")] * 4 + [("c", "x")]
    df = spark.createDataFrame(rows, "a string, b string")
    row = chi_square.independence(df, "a", "b").first()
    table = np.array([[5, 2, 0], [0, 0, 4], [1, 0, 0]], dtype=float)
    expected = table.sum(1)[:, None] * table.sum(0)[None, :] / table.sum()
    assert row.statistic == pytest.approx(((table - expected) ** 2 / expected).sum())
    assert row.dof == 4


def test_feature_independence_anchor(spark):
    points = [(1.0, 4.0, 7.0), (1.0, 3.0, 1.0), (0.0, 5.0, 1.0), (1.0, 3.0, 1.0), (0.0, 9.0, 1.0), (0.0, 8.0, 1.0), (0.0, 1.0, 1.0)]
    df = spark.createDataFrame(
        [(lab, [0, 1], [a, b]) for lab, a, b in points], "label double, idx array<int>, val array<double>"
    )
    got = {r.feature: r for r in chi_square.feature_independence(df, "label", F.col("idx"), F.col("val"), 3).collect()}
    assert got[0].statistic == pytest.approx(7.0) and got[0].dof == 5
    assert got[0].p_value == pytest.approx(0.2206, abs=1e-4)
    assert got[1].statistic == pytest.approx(14 / 9) and got[1].dof == 1
    assert got[1].p_value == pytest.approx(0.2123, abs=1e-4)
    assert got[2].statistic == 0.0 and got[2].dof == 0 and got[2].p_value == 1.0


def test_ks_anchor_values(spark):
    df = spark.createDataFrame([(v,) for v in (-0.7, 0.1, 0.3, 1.2, 1.2)], "x double")
    row = ks.ks_normal(df, "x").first()
    assert row.statistic == pytest.approx(0.3398278373, abs=1e-9)
    assert row.p_value == pytest.approx(0.5079160738, abs=1e-6)
    evens = spark.createDataFrame([(float(v),) for v in range(2, 25, 2)], "x double")
    row = ks.ks_normal(evens, "x").first()
    assert row.statistic == pytest.approx(0.5 * math.erfc(-2 / math.sqrt(2)), abs=1e-12)
    assert row.p_value < 1e-10


def test_ks_custom_cdf_outside_unit_interval_fails(spark):
    values = [0.0] + [math.log(10 + 0.0001 * i) for i in range(1, 200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    with pytest.raises(Exception, match="outside"):
        ks.ks_test(df, "x", lambda c: F.log(c)).collect()


def test_ks_pvalue_anchors():
    for d, n, p in [(0.3, 10, 0.2705355748), (0.1, 140, 0.1135365729), (0.1, 141, 0.1112844552), (0.01, 10000, 0.2682191277)]:
        assert ks_sf(d, n) == pytest.approx(p, abs=1e-9)
    assert chi2_sf(10.0, 2) == pytest.approx(math.exp(-5.0), rel=1e-12)


def test_exact_sample_sizes(spark):
    rows = [("a", i) for i in range(100)] + [("b", 1000 + i) for i in range(11)]
    df = spark.createDataFrame(rows, "k string, id long")
    fr = spark.createDataFrame([("a", 0.07), ("b", 0.1)], "stratum string, fraction double")
    got = sampling.sample_by_key_exact(df, "k", fr, "id", rows_per_bucket=7)
    counts = {r.k: r["count"] for r in got.groupBy("k").count().collect()}
    assert counts == {"a": 8, "b": 2}
    again = sampling.sample_by_key_exact(df.repartition(3), "k", fr, "id")
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in again.collect())


def test_sampling_rejects_stratum_without_fraction(spark):
    df = spark.createDataFrame([("a", 1), ("z", 2)], "k string, id long")
    fr = spark.createDataFrame([("a", 0.5)], "stratum string, fraction double")
    with pytest.raises(Exception, match="no sampling fraction"):
        sampling.sample_by_key(df, "k", fr, "id").collect()


def test_qr_of_small_matrices(spark):
    df = spark.createDataFrame([([3.0, 1.0],), ([4.0, 2.0],), ([0.0, 5.0],)], "a array<double>")
    r = qr.qr_r(df, "a", 2)
    assert np.allclose(r, [[5.0, 2.2], [0.0, 5.01597448]], atol=1e-8)
    ranked = spark.createDataFrame([([1.0, 2.0, 3.0],), ([4.0, 5.0, 6.0],), ([7.0, 8.0, 9.0],)], "a array<double>")
    r3 = qr.qr_r(ranked, "a", 3)
    assert np.allclose(r3[:2], [[8.124038, 9.601136, 11.078234], [0, 0.904534, 1.809068]], atol=1e-6)
    assert abs(r3[2, 2]) < 1e-9
    with pytest.raises(ValueError, match="rank-deficient"):
        qr.qr_q(ranked.withColumn("id", F.lit(1)), "a", r3, ["id"])


def test_entry_gram_of_three_vectors(spark):
    entries = spark.createDataFrame([(1, 2, 3.0), (4, 5, 6.0), (7, 8, 9.0)], "i long, j long, value double")
    g = {(r.i, r.j): r.value for r in matrix.gram(matrix.consolidate(entries), block=2).collect()}
    assert g == {(2, 2): 9.0, (5, 5): 36.0, (8, 8): 81.0}


def test_blocks_round_trip(spark):
    entries = spark.createDataFrame([(0, 0, 1.0), (3, 1, 2.0), (2, 5, -1.0), (9, 9, 0.0)], "i long, j long, value double")
    tiles = matrix.to_blocks(entries, rows_per_block=2, cols_per_block=3)
    back = matrix.blocks_to_entries(tiles, rows_per_block=2, cols_per_block=3)
    assert sorted(back.collect()) == sorted(entries.collect())
    twice = matrix.transpose_blocks(matrix.transpose_blocks(tiles))
    assert sorted(twice.collect()) == sorted(tiles.collect())


def test_tile_product_dense_and_sparse_paths_agree():
    from cairn.operators.matrix import _tile_product

    rng = np.random.default_rng(5)
    for density in (0.01, 0.6):
        n = 40
        mask_l = rng.random((n, n)) < density
        mask_r = rng.random((n, n)) < density
        lk, la = np.nonzero(mask_l)
        rk, rb = np.nonzero(mask_r)
        lv = rng.normal(size=lk.size)
        rv = rng.normal(size=rk.size)
        lv[:3] = 0.0  # explicit zeros must still connect their rows and columns
        got = _tile_product(lk, la, lv, rk, rb, rv)
        left = np.zeros((n, n))
        right = np.zeros((n, n))
        left[la, lk] = lv
        right[rk, rb] = rv
        seen = (mask_l.T.astype(float) @ mask_r.astype(float)) > 0
        want = left @ right
        assert len(got) == int(seen.sum())
        for a, b, v in got.itertuples(index=False):
            assert seen[a, b] and v == pytest.approx(want[a, b], abs=1e-12)


def test_qr_skips_rows_without_a_vector(spark):
    df = spark.createDataFrame(
        [([3.0, 1.0],), (None,), ([4.0, 2.0],), ([0.0, 5.0],)], "a array<double>"
    )
    r = qr.qr_r(df, "a", 2)
    assert np.allclose(r, [[5.0, 2.2], [0.0, 5.01597448]], atol=1e-8)


def test_ks_with_a_pandas_cdf(spark):
    from pyspark.sql import types as T

    @F.pandas_udf(T.DoubleType())
    def exponential_cdf(v: pd.Series) -> pd.Series:
        return 1.0 - np.exp(-v.clip(lower=0.0) / 2.0)

    rng = np.random.default_rng(11)
    values = rng.exponential(2.0, 400)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = ks.ks_test(df, "x", lambda c: exponential_cdf(c)).first()
    sv = np.sort(values)
    f = 1.0 - np.exp(-sv / 2.0)
    n = len(sv)
    d = max(np.max(np.arange(1, n + 1) / n - f), np.max(f - np.arange(0, n) / n))
    assert row.n == n and row.statistic == pytest.approx(d, abs=1e-12)
    assert 0.0 <= row.p_value <= 1.0
