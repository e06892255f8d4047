"""Wide, busy and not finite inputs of the matrix operators, made up for the tests."""

from __future__ import annotations

import resource

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cairn.operators import matrix
from cairn.operators.comoments import block_of, merged
from cairn.runtime import materialize


def matrix_of(df, width):
    out = np.full((width, width), np.inf)
    for r in df.collect():
        out[r.i, r.j] = np.nan if r.value is None else r.value
    return out


def test_correlation_of_five_hundred_columns(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(900, 500)) @ np.diag(draw.uniform(1e-3, 1e6, 500)) + 1e9
    table = spark.createDataFrame([(r.tolist(),) for r in x], "v array<double>").repartition(5)
    got = matrix_of(matrix.dense_correlation(table, "v", 500), 500)
    assert np.allclose(got, np.corrcoef(x.T), atol=1e-6)


def test_correlation_with_constants_nulls_and_odd_numbers(spark):
    """Column 1 is constant, column 2 has nulls, column 3 a NaN, column 4 is constant where 2 is present."""
    rows = [[float(k), 0.1, None if k % 3 else k * k + 1e7, 1.0 * k, 5.3 if k % 3 == 0 else float(k)] for k in range(40)]
    rows[4][3] = float("nan")
    table = spark.createDataFrame([(r,) for r in rows] + [(None,)], "v array<double>").repartition(4)
    found = {(r.i, r.j): r.value for r in matrix.dense_correlation(table, "v", 5).collect()}
    assert all(found[1, k] is None for k in (0, 1, 2, 4))
    both = [(r[0], r[2]) for r in rows if r[2] is not None]
    assert found[0, 2] == pytest.approx(np.corrcoef(np.array(both).T)[0, 1], abs=1e-12)
    assert np.isnan(found[0, 3]) and np.isnan(found[3, 3])
    # the row with the NaN has no value in column 2
    assert found[2, 3] == pytest.approx(found[0, 2], abs=1e-12)
    assert found[2, 4] is None
    assert found[0, 0] == 1.0
    with pytest.raises(Exception, match="5 elements"):
        matrix.dense_correlation(table.union(spark.createDataFrame([([1.0],)], "v array<double>")), "v", 5).collect()


def test_blocks_merge_to_the_block_of_all_rows():
    draw = np.random.default_rng(4)
    x, present = draw.normal(1e6, 1, (50, 4)), draw.random((50, 4)) < 0.7
    whole, parts = block_of(x, present), merged(block_of(x[:20], present[:20]), block_of(x[20:], present[20:]))
    for name, values in whole.items():
        assert np.allclose(values, parts[name], rtol=1e-9), name


def brute_product(left: dict, right: dict) -> dict:
    out: dict = {}
    for (i, k), x in left.items():
        for (k2, j), y in right.items():
            if k == k2:
                out[i, j] = out.get((i, j), 0.0) + x * y
    return out


def test_one_busy_inner_block_runs_in_many_tasks(spark):
    """Every tile pair shares the only inner block."""
    draw = np.random.default_rng(3)
    cells = {(int(i), int(j)): float(v) for i, j, v in zip(draw.integers(0, 4, 300), draw.integers(0, 120, 300), draw.normal(size=300))}
    table = spark.createDataFrame([(i, j, v) for (i, j), v in cells.items()], "i long, j long, value double")
    tiles = matrix.to_blocks(table, (), 4, 4)
    lhs = matrix.transpose_blocks(tiles).select(F.col("block_i").alias("oi"), F.col("block_j").alias("_inner"))
    rhs = tiles.select(F.col("block_i").alias("_inner_r"), F.col("block_j").alias("oj"))
    left, right = matrix._split_inner_blocks(lhs, rhs, [])
    bands = left.select("_band", "_strip").distinct().count()
    assert bands > 30
    assert right.select("_band_r", "_strip_r").distinct().count() == bands
    got = {(r.i, r.j): r.value for r in matrix.gram(table, block=4).collect()}
    want = brute_product({(j, i): v for (i, j), v in cells.items()}, cells)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_pairs_of_one_output_tile_meet_in_one_task(spark):
    """Full tiles of many inner blocks give each output cell once per task that adds up its tile."""
    n, block = 64, 4
    rows = spark.range(n * 8).selectExpr("id div 8 AS i", "id % 8 AS j", "double(id % 5) AS value")
    tiles = materialize(matrix.to_blocks(rows, (), block, block))
    seen = spark.sparkContext.accumulator(0)
    multiply = matrix._tile_product_fn

    def counted(keys, size):
        def products(batches):
            for cells in multiply(keys, size)(batches):
                seen.add(len(cells))
                yield cells

        return products

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(matrix, "_tile_product_fn", counted)
        got = {(r.i, r.j): r.value for r in matrix.multiply_blocks(matrix.transpose_blocks(tiles), tiles, block=block).collect()}
    table = (np.arange(n * 8) % 5).reshape(n, 8).astype(float)
    assert seen.value == len(got) == 64
    assert all(v == (table.T @ table)[c] for c, v in got.items())


def test_upper_half_of_a_symmetric_product(spark):
    """Several tiles with values that cancel out, a busy and a thin matrix, one without a name."""
    cells = [(m, i, (i * k) % 11, float((i + k) % 3 - 1)) for m, n in (("a", 60), (None, 9)) for i in range(n) for k in (1, 2, 3)]
    rows = matrix.consolidate(spark.createDataFrame(cells, "m string, i long, j long, value double"), ["m"])
    tiles = materialize(matrix.to_blocks(rows, ["m"], 4, 4))
    turned = matrix.transpose_blocks(tiles, ["m"])
    whole, half = (matrix.multiply_blocks(turned, tiles, ["m"], 4, upper).collect() for upper in (False, True))
    assert {(r.i, r.j) for r in whole} > {(r.i, r.j) for r in half}
    assert {r[:3]: r.value for r in half} == {r[:3]: r.value for r in whole if r.i <= r.j}


def test_values_that_are_not_finite_in_dense_tiles():
    draw = np.random.default_rng(6)
    n = 40
    k, a = map(np.ravel, np.mgrid[0:n, 0:n])
    with np.errstate(invalid="ignore"):
        for odd in ([np.inf], [np.inf, -np.inf, np.nan], [0.0, np.inf]):
            left, right = draw.normal(size=n * n), draw.normal(size=n * n)
            left[draw.integers(0, n * n, 6)] = draw.choice(odd, 6)
            right[draw.integers(0, n * n, 6)] = draw.choice([0.0, *odd], 6)
            got = matrix._tile_product(k, a, left, k, a, right).pivot(index="a", columns="b", values="value")
            want = (left.reshape(n, n)[:, :, None] * right.reshape(n, n)[:, None, :]).sum(axis=0)
            assert np.allclose(got.to_numpy(), want, equal_nan=True)


def test_one_infinity_in_a_full_tile_needs_no_more_memory():
    n = 1024
    k, a = map(np.ravel, np.mgrid[0:n, 0:n])
    values = np.ones(n * n)
    matrix._tile_product(k, a, values, k, a, values)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    values[5] = np.inf
    found = matrix._tile_product(k, a, values, k, a, values)
    assert np.isinf(found.value).sum() == 2 * n - 1
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 200_000


def test_large_indices_stay_exact(spark):
    big = 2**53 + 1
    table = spark.createDataFrame([(big, 3, 1.5), (1, 2, 2.0)], "i long, j int, v double")
    assert {(r.i, r.j) for r in matrix.to_entries(table, "i", "j", "v").collect()} == {(big, 3), (1, 2)}
    numbers = spark.createDataFrame([(1e30, 1.0, 1.0), (2.9, 1.0, 1.0), (float("nan"), 1.0, 1.0)], "i double, j double, v double")
    assert [(r.i, r.j) for r in matrix.to_entries(numbers, "i", "j", "v").collect()] == [(2, 1)]
    text = spark.createDataFrame([(str(big), "1", "1"), ("x", "1", "1")], "i string, j string, v string")
    assert [r.i for r in matrix.to_entries(text.where("i <> 'x'"), "i", "j", "v").collect()] == [big]


def test_an_open_tile_holds_one_table_however_many_products_it_gets():
    draw = np.random.default_rng(8)
    for full in (True, False):
        tile, want = matrix._OpenTile(64), np.zeros((64, 64))
        for _ in range(40):
            a, b, v = draw.integers(0, 50, 90), draw.integers(0, 60, 90), draw.normal(size=90)
            np.add.at(want, (a, b), v)
            tile.add(("sparse", pd.DataFrame({"a": a, "b": b, "value": v})))
            if full:
                tile.add(("dense", np.ones((3, 2)), np.ones((3, 2), dtype=bool)))
                want[:3, :2] += 1
            assert len(tile.cells) < matrix.MAX_PARTS and tile.waiting <= 64 * 64 // 16
        got = tile.result()
        assert not got.duplicated(["a", "b"]).any()
        found = np.zeros((64, 64))
        found[got.a, got.b] = got.value
        assert np.allclose(found, want)
