"""Jobs without reference SQL, checked against brute-force versions.

The brute-force side reads the same tables with pandas and recomputes the
answer directly (parsers line by line, sorts for ranks and empirical CDFs,
NumPy for matrix products).
"""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from cairn.functions.pvalues import ks_sf
from cairn.plans import dense_jobs, labeled_jobs, measurement_jobs, text_file_jobs

NUM = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def _table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _records(folder):
    m = _table(folder, "measurements").sort_values(["meas_id", "ingested_at", "source_file", "line_no"])
    return m.drop_duplicates("meas_id", keep="first")


def _phi(z):
    return 0.5 * math.erfc(-z / math.sqrt(2))


def _ks(values, cdf):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    uniq, counts = np.unique(v, return_counts=True)
    cum = np.cumsum(counts)
    f = np.array([cdf(x) for x in uniq])
    return n, float(np.max(np.maximum(cum / n - f, f - (cum - counts) / n)))


def _series_values(folder):
    lines = _table(folder, "series_lines")
    out = []
    for line in lines.line:
        t = line.strip(" \t\n\r\f\v")
        if NUM.fullmatch(t):
            out.append(float(t))
    return out


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_series_ks_normal(spark, folder):
    row = text_file_jobs.series_file_ks_normal(spark, folder).first()
    n, d = _ks(_series_values(folder), _phi)
    assert row.n == n and row.statistic == pytest.approx(d, abs=1e-12)
    assert row.p_value == pytest.approx(ks_sf(d, n), abs=1e-12)


def test_series_ks_logistic(spark, folder):
    row = text_file_jobs.series_ks_custom_cdf(spark, folder).first()
    n, d = _ks(_series_values(folder), lambda x: 1 / (1 + math.exp(-x)))
    assert row.n == n and row.statistic == pytest.approx(d, abs=1e-12)


def test_stratum_ks_normal(spark, folder):
    got = {r.stratum: r for r in measurement_jobs.stratum_ks_normal(spark, folder).collect()}
    rec = _records(folder)
    rec = rec[rec.stratum.notna() & rec.y.notna() & ~np.isnan(rec.y.astype(float))]
    checked = 0
    for stratum, grp in rec.groupby("stratum"):
        y = grp.y.to_numpy(float)
        sd = y.std(ddof=1) if len(y) > 1 else 0.0
        if len(y) < 2 or not sd > 0:
            assert stratum not in got
            continue
        mu = y.mean()
        n, d = _ks(y, lambda x: _phi((x - mu) / sd))
        r = got[stratum]
        assert r.n == n and r.statistic == pytest.approx(d, abs=1e-9)
        assert r.p_value == pytest.approx(ks_sf(d, n), abs=1e-9)
        checked += 1
    assert checked == len(got)


def test_dense_column_ks(spark, sf001):
    rows = {r.position: r for r in dense_jobs.dense_column_ks_normal(spark, sf001).collect()}
    a = np.vstack(_table(sf001, "dense_rows").features.to_numpy())
    for p in range(a.shape[1]):
        col = a[:, p]
        mu, sd = col.mean(), col.std(ddof=1)
        n, d = _ks(col, lambda x: _phi((x - mu) / sd))
        assert rows[p].statistic == pytest.approx(d, abs=1e-9) and rows[p].n == n


def _pairs(folder):
    out = []
    for line_id, line in zip(*[_table(folder, "pair_lines")[c] for c in ("line_id", "line")]):
        f = line.split(" ")
        if len(f) >= 2 and f[0] != "" and NUM.fullmatch(f[1]):
            out.append((line_id, f[0], float(f[1])))
    return out


def test_pair_sampling_sizes(spark, folder):
    got = {r.key: r for r in text_file_jobs.pair_file_stratified_sampling(spark, folder).collect()}
    pop = pd.Series([k for _, k, _ in _pairs(folder)]).value_counts()
    fractions = {"1": 0.2, "2": 0.5, "3": 0.3}
    assert set(got) == set(pop.index)
    for key, p in pop.items():
        r = got[key]
        assert r.population == p
        f = fractions.get(key)
        if f is None:
            assert r.approx_sample == 0 and r.exact_sample == 0
        else:
            assert r.exact_sample == math.ceil(p * f)
            assert abs(r.approx_sample - p * f) <= 6 * math.sqrt(p * f * (1 - f)) + 2


def test_measurement_samples(spark, folder):
    rec = _records(folder)
    fractions = _table(folder, "stratum_fractions").set_index("stratum").fraction
    rec = rec[rec.stratum.notna()]
    pop = rec.stratum.value_counts()
    exact = measurement_jobs.measurement_sample_exact(spark, folder).toPandas()
    assert exact.meas_id.is_unique
    got_exact = exact.stratum.value_counts()
    for s, n in pop.items():
        assert got_exact.get(s, 0) == math.ceil(n * float(fractions[s]))
    bern = measurement_jobs.measurement_sample_bernoulli(spark, folder).toPandas()
    assert bern.meas_id.is_unique
    got_bern = bern.stratum.value_counts()
    for s, n in pop.items():
        f = float(fractions[s])
        assert abs(got_bern.get(s, 0) - n * f) <= 6 * math.sqrt(n * f * (1 - f)) + 2
    report = {r.stratum: r for r in measurement_jobs.measurement_sample_report(spark, folder).collect()}
    assert {s: r.approx_sample for s, r in report.items()} == {s: int(got_bern.get(s, 0)) for s in pop.index}
    assert {s: r.exact_sample for s, r in report.items()} == {s: int(got_exact.get(s, 0)) for s in pop.index}


def test_approx_quantiles_rank_error(spark, folder):
    rec = _records(folder)
    for r in measurement_jobs.approx_measurement_quantiles(spark, folder).collect():
        v = rec[r.column].astype(float)
        v = np.sort(v[v.notna() & ~np.isnan(v)].to_numpy())
        n = len(v)
        target = math.ceil(r.probability * n)
        lo = np.searchsorted(v, r.value, "left") + 1
        hi = np.searchsorted(v, r.value, "right")
        assert r.value in set(v)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_approx_medians_rank_error(spark, sf001):
    rec = _records(sf001)
    rec = rec[rec.stratum.notna() & rec.y.notna() & ~np.isnan(rec.y.astype(float))]
    got = {r.stratum: r for r in measurement_jobs.approx_stratum_medians(spark, sf001).collect()}
    for s, grp in rec.groupby("stratum"):
        v = np.sort(grp.y.to_numpy(float))
        n = len(v)
        r = got[s]
        lo = np.searchsorted(v, r.median_y, "left") + 1
        hi = np.searchsorted(v, r.median_y, "right")
        assert r.n == n and lo - (0.01 * n + 1) <= math.ceil(0.5 * n) <= hi + 0.01 * n + 1


def test_approx_distinct_records(spark, folder):
    m = _table(folder, "measurements")
    exact = m.groupby("stratum", dropna=False).meas_id.nunique()
    got = {r.stratum: r.approx_records for r in measurement_jobs.approx_stratum_distinct_records(spark, folder).collect()}
    assert len(got) == len(exact)
    for s, n in exact.items():
        key = None if (isinstance(s, float) and math.isnan(s)) else s
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def _libsvm(folder):
    out = []
    for line_id, line in zip(*[_table(folder, "libsvm_lines")[c] for c in ("line_id", "line")]):
        t = line.strip(" \t\n\r\f\v")
        if t == "" or t.startswith("#"):
            continue
        toks = re.split(" +", t)
        if not NUM.fullmatch(toks[0]):
            continue
        idx, vals, ok = [], [], True
        for tok in toks[1:]:
            m = re.fullmatch(r"([0-9]{1,9}):(" + NUM.pattern + ")", tok)
            if not m or int(m.group(1)) < 1 or (idx and int(m.group(1)) <= idx[-1]):
                ok = False
                break
            idx.append(int(m.group(1)))
            vals.append(float(m.group(2)))
        if ok:
            out.append((line_id, float(toks[0]), idx, vals))
    return out


def test_libsvm_load(spark, folder):
    expected = _libsvm(folder)
    width = max((i[-1] for _, _, i, _ in expected if i), default=0)
    got = {r.line_id: r for r in text_file_jobs.libsvm_file_load(spark, folder).collect()}
    assert len(got) == len(expected)
    for line_id, label, idx, vals in expected:
        r = got[line_id]
        assert r.label == label and r.size == width
        assert list(r.indices) == [i - 1 for i in idx] and list(r.values) == vals


def _chi2_by_feature(labels, dense):
    out = {}
    labels = np.asarray(labels)
    for f in range(dense.shape[1]):
        table = pd.crosstab(dense[:, f], labels).to_numpy(float)
        e = table.sum(1)[:, None] * table.sum(0)[None, :] / table.sum()
        dof = (table.shape[0] - 1) * (table.shape[1] - 1)
        out[f] = (float(((table - e) ** 2 / e).sum()) if dof else 0.0, dof)
    return out


def test_libsvm_chi2(spark, folder):
    points = _libsvm(folder)
    width = max((i[-1] for _, _, i, _ in points if i), default=0)
    dense = np.zeros((len(points), width))
    for row, (_, _, idx, vals) in enumerate(points):
        dense[row, np.array(idx, dtype=int) - 1] = vals
    expected = _chi2_by_feature([p[1] for p in points], dense)
    got = {r.feature: r for r in text_file_jobs.libsvm_label_feature_independence(spark, folder).collect()}
    assert set(got) == set(expected)
    for f, (stat, dof) in expected.items():
        assert got[f].dof == dof and got[f].statistic == pytest.approx(stat, rel=1e-9, abs=1e-9)


def test_labeled_points_chi2(spark, folder):
    lp = _table(folder, "labeled_points")
    lp = lp[lp.label.notna()]
    size = int(max(f["size"] for f in lp.features))
    dense = np.zeros((len(lp), size))
    for row, f in enumerate(lp.features):
        dense[row, np.asarray(f["indices"], dtype=int)] = f["values"]
    expected = _chi2_by_feature(lp.label.to_numpy(), dense)
    got = {r.feature: r for r in labeled_jobs.labeled_points_chi2(spark, folder).collect()}
    for f, (stat, dof) in expected.items():
        assert got[f].dof == dof and got[f].statistic == pytest.approx(stat, rel=1e-9, abs=1e-9)


def _vectors(folder, width=8):
    out = []
    num = NUM.pattern
    for line_id, line in zip(*[_table(folder, "vector_lines")[c] for c in ("line_id", "line")]):
        t = line.strip(" \t\n\r\f\v")
        m = re.fullmatch(r"\[(.*)\]", t)
        if m:
            items = [s.strip(" \t\n\r\f\v") for s in m.group(1).split(",")]
            if len(items) == width and all(re.fullmatch(num, s) for s in items):
                out.append((line_id, [float(s) for s in items]))
            continue
        m = re.fullmatch(r"\(\s*([0-9]+)\s*,\s*\[([^\]]*)\]\s*,\s*\[([^\]]*)\]\s*\)", t)
        if not m or int(m.group(1)) != width:
            continue
        idx = [s.strip() for s in m.group(2).split(",")] if m.group(2).strip() else []
        val = [s.strip() for s in m.group(3).split(",")] if m.group(3).strip() else []
        if len(idx) != len(val) or not all(re.fullmatch(r"[0-9]{1,9}", s) for s in idx):
            continue
        if not all(re.fullmatch(num, s) for s in val):
            continue
        ii = [int(s) for s in idx]
        if any(i >= width for i in ii) or any(b <= a for a, b in zip(ii, ii[1:])):
            continue
        dense = [0.0] * width
        for i, v in zip(ii, val):
            dense[i] = float(v)
        out.append((line_id, dense))
    return out


def test_vector_lines(spark, folder):
    expected = dict(_vectors(folder))
    got = {r.line_id: list(r.features) for r in text_file_jobs.load_vector_lines(spark, folder).collect()}
    assert got == expected


def test_vector_indexed_rows_and_qr(spark, sf001):
    expected = _vectors(sf001)
    rows = text_file_jobs.vector_file_indexed_rows(spark, sf001).collect()
    assert sorted((r.i, r.line_id) for r in rows) == [(i, lid) for i, (lid, _) in enumerate(sorted(expected))]
    a = np.array([v for _, v in expected])
    r_rows = text_file_jobs.vector_file_qr(spark, sf001).collect()
    r = np.zeros((8, 8))
    for row in r_rows:
        r[row.i, row.j] = row.value
        assert row.num_rows == len(a) and row.num_cols == 8
    assert np.allclose(r.T @ r, a.T @ a, rtol=1e-10, atol=1e-8)
    assert (np.diag(r) >= 0).all()


def test_vector_entry_gram(spark, folder):
    entries = {}
    for _, v in _vectors(folder):
        i, j = math.trunc(v[0]), math.trunc(v[1])
        if i < 0 or j < 0:
            continue
        entries[(i, j)] = entries.get((i, j), 0.0) + v[2]
    rows = {}
    for (i, j), val in entries.items():
        rows.setdefault(i, {})[j] = val
    expected = {}
    for cols in rows.values():
        for a, va in cols.items():
            for b, vb in cols.items():
                expected[(a, b)] = expected.get((a, b), 0.0) + va * vb
    expected = {k: v for k, v in expected.items() if v != 0}
    got = text_file_jobs.vector_file_entry_gram(spark, folder).collect()
    size = max(j for _, j in entries) + 1
    assert {(r.i, r.j) for r in got} == set(expected)
    for r in got:
        assert r.value == pytest.approx(expected[(r.i, r.j)], rel=1e-9) and r.size == size


def test_dense_qr_properties(spark, sf001):
    a = _table(sf001, "dense_rows").sort_values("row_id")
    mat = np.vstack(a.features.to_numpy())
    r = np.zeros((12, 12))
    for row in dense_jobs.dense_rows_qr_r(spark, sf001).collect():
        r[row.i, row.j] = row.value
    assert np.allclose(r.T @ r, mat.T @ mat, rtol=1e-10, atol=1e-8)
    q = {row.row_id: row.q for row in dense_jobs.dense_rows_qr_q(spark, sf001).collect()}
    qm = np.vstack([q[i] for i in a.row_id])
    assert np.allclose(qm.T @ qm, np.eye(12), atol=1e-6)
    assert np.allclose(qm @ r, mat, rtol=1e-6, atol=1e-6)


def test_approx_spearman_close_to_exact(spark, sf001):
    exact = measurement_jobs.measurement_spearman(spark, sf001).first().spearman
    approx = measurement_jobs.approx_spearman(spark, sf001).first()
    assert abs(approx.spearman - exact) < 0.01


def test_principal_components(spark, folder):
    table = _table(folder, "dense_rows")
    a = np.vstack(table.features.to_numpy()).astype(float)
    centred = a - a.mean(axis=0)
    variances, vectors = np.linalg.eigh(np.cov(a, rowvar=False))
    top = vectors[:, ::-1][:, :3]
    top = top * np.sign(top[np.abs(top).argmax(axis=0), range(3)])
    expected = dict(zip(table.row_id, centred @ top))
    got = dense_jobs.dense_rows_principal_components(spark, folder).collect()
    assert len(got) == len(table)
    scale = math.sqrt(variances[-1])
    for r in got:
        np.testing.assert_allclose(r.scores, expected[r.row_id], rtol=1e-7, atol=1e-7 * scale)


def test_feature_selection(spark, folder):
    tests = text_file_jobs.libsvm_label_feature_independence(spark, folder).collect()
    kept = sorted(t.feature for t in tests if t.p_value <= 0.01)
    points = {r.line_id: r for r in text_file_jobs.libsvm_file_load(spark, folder).collect()}
    got = text_file_jobs.libsvm_feature_selection(spark, folder).collect()
    assert 0 < len(kept) < len(tests) and len(got) == len(points)
    for r in got:
        p = points[r.line_id]
        left = [(kept.index(i), v) for i, v in zip(p["indices"], p["values"]) if i in kept and v != 0]
        assert (r.label, r["size"]) == (p.label, len(kept))
        assert list(zip(r["indices"], r["values"])) == left
