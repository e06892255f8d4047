"""Nulls, infinite values, huge indices and empty inputs in the table operators."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import chi_square, correlation, matrix
from cairn.runtime import run_folder
from cairn.sources import text_lines

LINES = "line_id long, source_file string, line_no int, line string"


def test_whole_line_must_be_a_number(spark):
    lines = spark.createDataFrame([(1, "f", 1, "1 3.5\r"), (2, "f", 2, "1 3.5\n"), (3, "f", 3, "1 3.5")], LINES)
    assert [r.line_id for r in text_lines.parse_pairs(lines).where("_valid").collect()] == [3]


def test_large_libsvm_indices(spark):
    lines = spark.createDataFrame([(1, "f", 1, "1 2000000000:3"), (2, "f", 2, "1 3000000000:3")], LINES)
    valid = text_lines.parse_libsvm(lines).where("_valid").collect()
    assert [(r.line_id, r["indices"]) for r in valid] == [(1, [1_999_999_999])]


def test_written_lines_are_read_back(spark):
    lines = spark.createDataFrame([(1, "f", 1, "a 1"), (2, "f", 2, "bad")], LINES)
    stored = text_lines.write_parsed(text_lines.parse_pairs(lines), run_folder(spark, "pairs"), ["line_id", "key", "value"])
    assert [tuple(r) for r in stored.valid.collect()] == [(1, "a", 1.0)]
    assert [r.line for r in stored.quarantine.collect()] == ["bad"]
    none = text_lines.write_parsed(text_lines.parse_pairs(lines.limit(0)), run_folder(spark, "pairs"), ["line_id", "key"])
    assert none.valid.count() == 0 and none.quarantine.count() == 0


def test_tiles_of_huge_indices(spark):
    i = 2**60 + 1023
    tile = matrix.to_blocks(spark.createDataFrame([(i, 1, 2.0)], "i long, j long, value double")).first()
    assert (tile.block_i, tile.block_j) == (i // 1024, 0)


def test_infinite_values_stay_in_their_cells():
    cells = np.arange(40)
    values = np.ones(1600)
    values[0] = math.inf
    k, a = np.repeat(cells, 40), np.tile(cells, 40)
    product = matrix._tile_product(k[::2], a[::2], values[::2], k[1::2], a[1::2], values[1::2])
    assert set(product.a[~np.isfinite(product.value)]) == {0}
    assert not product.value.isna().any()


def test_correlation_uses_complete_pairs(spark):
    rows = [([1.0, 2.0],), ([2.0, 1.0],), ([3.0, 5.0],), ([90.0, None],), ([None, -70.0],)]
    table = spark.createDataFrame(rows, "v array<double>")
    found = {(r.i, r.j): r.value for r in matrix.dense_correlation(table, "v", 2).collect()}
    assert found[0, 1] == pytest.approx(np.corrcoef([1, 2, 3], [2, 1, 5])[0, 1])
    odd = spark.createDataFrame([([1.0, math.nan],), ([2.0, 1.0],)], "v array<double>")
    found = {(r.i, r.j): r.value for r in matrix.dense_correlation(odd, "v", 2).collect()}
    assert found[0, 0] == 1.0 and math.isnan(found[0, 1]) and math.isnan(found[1, 1])


def test_null_feature_values_are_left_out(spark):
    rows = [(n % 2, float(n % 3)) for n in range(40)] + [(0, None)] * 9
    table = spark.createDataFrame(rows, "label int, x double")
    test = lambda df: chi_square.feature_independence(df, "label", F.array(F.lit(0)), F.array("x"), 1).first()
    assert test(table).asDict() == pytest.approx(test(table.where("x is not null")).asDict())


def test_spearman_without_usable_records(spark):
    table = spark.createDataFrame([(None, 1.0)], "x double, y double")
    assert [tuple(r) for r in correlation.spearman(table, "x", "y").collect()] == [(0, None)]
