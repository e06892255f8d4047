"""Outliers, robust lines, drift, recommendations and the classifier against plain versions.

All rows are made up here.
"""

from __future__ import annotations

import math
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cairn.functions.pvalues import chi2_sf, chi2_tail, smirnov_tail
from cairn.operators import classifier, drift, matrix, outliers, recommend, robust
from cairn.runtime import join_path, run_folder


def test_tails_agree_with_the_general_forms(spark):
    xs = [0.0, 1e-6, 0.3, 2.0, 11.5, 60.0, 5_000.0]
    rows = spark.createDataFrame([(x,) for x in xs], "x double")
    dofs = [1, 2, 3, 4, 7, 12, 33]
    for row in rows.select("x", *[chi2_tail(F.col("x"), d).alias(str(d)) for d in dofs]).collect():
        for d in dofs:
            assert row[str(d)] == pytest.approx(chi2_sf(row.x, d), rel=1e-9, abs=1e-13), (row.x, d)
    for row in rows.select("x", smirnov_tail(F.col("x")).alias("p")).collect():
        series = sum((-1) ** (k - 1) * math.exp(-2 * k * k * row.x**2) for k in range(1, 5_000))
        assert row.p == pytest.approx(min(1.0, 2 * series) if row.x > 0.01 else 1.0, abs=1e-12)
    near = spark.range(1).select(smirnov_tail(F.lit(1.0)).alias("a"), smirnov_tail(F.lit(1.0 - 1e-12)).alias("b")).first()
    assert near.a == pytest.approx(near.b, abs=1e-10)


@pytest.mark.parametrize("few", [10_000, 50])
def test_exact_median(spark, monkeypatch, few):
    monkeypatch.setattr(robust, "FEW", few)
    draw = np.random.default_rng(3)
    samples = [
        [4.0], [1.0, 2.0], [float("inf"), -1.0, 3.0], [5.0] * 600 + [7.0] * 600, [5.0] * 700 + [7.0] * 600,
        draw.normal(size=3_001).tolist(), draw.integers(0, 9, 2_000).astype(float).tolist(),
    ]
    for sample in samples:
        df = spark.createDataFrame([(v,) for v in [*sample, None, float("nan")]], "v double")
        assert robust.exact_median(df, F.col("v")) == median(sample)
    assert robust.exact_median(spark.createDataFrame([(None,)], "v double"), F.col("v")) is None


def test_huber_line_is_where_the_gradient_vanishes(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(1e4, 3.0, 2_000)
    y = 2.5 * x + 7 + draw.normal(size=2_000)
    y[::7] += 1e5
    rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    line = robust.huber_line(rows, "x", "y", 1.5)
    pull = np.clip(y - line.level - line.slope * (x - line.centre), -1.5, 1.5)
    assert abs(pull.sum()) < 1e-4 and abs((pull * (x - x.mean())).sum()) < 1e-3
    assert line.slope == pytest.approx(2.5, abs=0.1)
    with pytest.raises(ValueError, match="constant"):
        robust.huber_line(rows.withColumn("x", F.lit(0.1)), "x", "y", 1.5)


def test_squared_distance(spark):
    draw = np.random.default_rng(8)
    values = draw.normal(size=(500, 4)) @ draw.normal(size=(4, 4)) + 1e6
    values[7] = values[3]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id int, v array<double>")
    got = np.array([r.d for r in df.select("id", outliers.squared_distance(df, "v", 4).alias("d")).orderBy("id").collect()])
    centred = values - values.mean(axis=0)
    want = np.einsum("ni,ij,nj->n", centred, np.linalg.inv(np.cov(values.T)), centred)
    assert got == pytest.approx(want, rel=1e-6) and got[3] == got[7]
    assert got.sum() == pytest.approx(4 * 499)
    for bad in ([1.0, None, 2.0, 3.0], [1.0, float("nan"), 2.0, 3.0], None):
        with pytest.raises(ValueError, match="finite"):
            outliers.squared_distance(df.union(spark.createDataFrame([(-1, bad)], df.schema)), "v", 4)
    twice = df.withColumn("v", F.array(F.col("v")[0], F.col("v")[0] * 2))
    with pytest.raises(ValueError, match="determine"):
        outliers.squared_distance(twice, "v", 2)
    with pytest.raises(ValueError, match="constant"):
        outliers.squared_distance(df.withColumn("v", F.array(F.col("v")[0], F.lit(0.1))), "v", 2)


def test_two_sample_ks_and_false_alarms(spark):
    draw = np.random.default_rng(2)
    groups = {"same": 0.0, "moved": 1.5, "a": 0.1, "b": 0.4}
    rows = [(g, float(round(v, 1)), False) for g in groups for v in draw.normal(size=300)]
    rows += [(g, float(round(v, 1)), True) for g, step in groups.items() for v in draw.normal(step, 1, size=200)]
    odd = [("one side", 1.0, True), (None, 1.0, True), ("same", None, True), ("same", float("nan"), False)]
    df = spark.createDataFrame(rows + odd, "g string, v double, later boolean")
    found = {r.g: r for r in drift.with_q_value(drift.two_sample_ks(df, "v", F.col("later"), ["g"])).collect()}
    assert set(found) == set(groups)
    for g, r in found.items():
        sides = [np.array([v for k, v, late in rows if k == g and late == side]) for side in (False, True)]
        share = lambda s, v: (s <= v).mean()
        want = max(abs(share(sides[0], v) - share(sides[1], v)) for v in np.concatenate(sides))
        assert (r.n_before, r.n_since) == (300, 200) and r.statistic == pytest.approx(want)
        rates = [s.p_value * len(found) / sum(t.p_value <= s.p_value for t in found.values()) for s in found.values() if s.p_value >= r.p_value]
        assert r.q_value == pytest.approx(min(rates))
    assert found["moved"].q_value < 1e-6 < found["same"].q_value


def test_columns_a_row_has_are_not_recommended(spark):
    cells = [(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 0.0), (1, 2, 1.0), (2, 2, 5.0), (3, 3, 0.0), (4, 1, -1.0)]
    df = spark.createDataFrame([("m", *c) for c in cells], "m string, i long, j long, value double")
    folder = run_folder(spark, "recommend")
    found = recommend.recommend_columns(df, 5, folder, ["m"]).collect()
    # Each pair of columns is compared once.
    assert spark.read.parquet(join_path(folder, "similarities")).where("i > j").count() == 0
    a = np.zeros((5, 4))
    for i, j, v in cells:
        a[i, j] = v
    length = np.linalg.norm(a, axis=0)
    unit = a / np.where(length > 0, length, 1)
    scores, has = a @ (unit.T @ unit), {(i, j) for i, j, _ in cells}
    want = {(i, j): scores[i, j] for i in range(5) for j in range(4) if (i, j) not in has and scores[i, j] > 1e-9}
    assert {(r.i, r.j): r.score for r in found} == pytest.approx(want, abs=1e-9)


def test_classifier_is_at_its_optimum(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(400, 3)) * [1, 5, 0.1]
    y = np.array([10.0, -1.0, 3.5])[(x[:, 0] + draw.normal(size=400) > 0).astype(int) + (x[:, 1] > 4)]
    points = [(float(c), (3, [0, 1, 2], v.tolist())) for c, v in zip(y, x)]
    schema = "label double, f struct<size:int,indices:array<int>,values:array<double>>"
    df = classifier.dense_points(spark.createDataFrame(points, schema), "f")
    model = classifier.fit(df, "label", "x")
    assert model.labels == [-1.0, 3.5, 10.0]
    got = model.predict(df, "x").collect()
    p = np.array([r.probabilities for r in got])
    values, own = np.array([r.x for r in got]), np.array([[r.label == c for c in model.labels] for r in got])
    weights = np.array([r.weights for r in model.table(spark).orderBy("label").collect()])
    assert np.abs((p - own).mean(axis=0)).max() < 1e-6
    assert np.abs((p - own).T @ values / len(got) + classifier.PENALTY * weights).max() < 1e-6
    assert all(r.predicted == model.labels[int(np.argmax(r.probabilities))] for r in got)
    with pytest.raises(ValueError, match="labels"):
        classifier.fit(df.where("label = 10"), "label", "x")
    with pytest.raises(Exception, match="different sizes"):
        classifier.dense_points(spark.createDataFrame([*points, (1.0, (4, [0], [1.0]))], schema), "f").collect()


def test_best_columns_of_full_and_thin_similarities_agree(monkeypatch):
    draw = np.random.default_rng(5)
    monkeypatch.setattr(recommend, "AT_ONCE", 300)
    for share in (0.9, 0.03):
        alike = np.where(draw.random((60, 60)) < share, draw.integers(-2, 5, (60, 60)), 0).astype(float)
        cells = [(i, j, float(draw.integers(-1, 4))) for i in range(0, 80, 2) for j in range(70) if draw.random() < 0.1]
        similar = [(k, np.flatnonzero(a), a[np.flatnonzero(a)]) for k, a in enumerate(alike) if a.any()]
        got = recommend.best_columns(
            pd.DataFrame(cells, columns=["i", "j", "value"]), pd.DataFrame(similar, columns=["k", "columns", "values"]), 5
        )
        want = []
        for i in range(0, 80, 2):
            own = {j: v for n, j, v in cells if n == i}
            scores = {j: sum(v * alike[k, j] for k, v in own.items() if k < 60) for j in range(60) if j not in own}
            want += [(i, j, s) for j, s in sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5] if s > 0]
        assert [*got.itertuples(index=False, name=None)] == want


def test_only_the_best_scores_leave_a_task(spark):
    cells = [("m", i, (i * k) % 97, 1.0 + k) for i in range(1, 97) for k in range(1, 6)]
    df = spark.createDataFrame(cells, "m string, i long, j long, value double")
    found = recommend.recommend_columns(df, 3, run_folder(spark, "recommend"), ["m"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan and "MapInPandas" not in plan.replace("FlatMapCoGroupsInPandas", "")
    assert found.count() == 96 * 3


def test_one_strip_is_ranked_where_it_is_scored(spark, monkeypatch):
    cells = [(m, i, (i * k) % 23, float(k)) for m in ("m", None) for i in range(1, 40) for k in range(1, 6)]
    df = matrix.consolidate(spark.createDataFrame(cells, "m string, i long, j long, value double"), ["m"])
    one = recommend.recommend_columns(df, 3, run_folder(spark, "recommend"), ["m"])
    assert "Window" not in one._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(recommend, "STRIP_SIMILARITIES", 100)
    many = recommend.recommend_columns(df, 3, run_folder(spark, "recommend"), ["m"])
    assert "Window" in many._jdf.queryExecution().optimizedPlan().toString()
    assert one.columns == many.columns == ["m", "i", "rank", "j", "score"]
    assert one.count() > 39 and sorted(one.collect()) == sorted(many.collect())
    nothing = recommend.recommend_columns(df.limit(0), 3, run_folder(spark, "recommend"), ["m"])
    assert nothing.collect() == []
