"""Small public helpers: file readers, feature tables, matrix shapes."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import features, matrix
from cairn.sources import text_lines


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_text_file_readers_number_lines(spark):
    folder = tempfile.mkdtemp(prefix="cairn-files-")
    # Made-up vector and LIBSVM lines, bad ones included on purpose.
    _write(folder, "a.txt", "[1,2,3]\n(3,[1],[9.5])\n\n[1,2]\n(3,[2,1],[1,2])")
    got = text_lines.read_vector_file(spark, os.path.join(folder, "a.txt"), 3).orderBy("line_no").collect()
    assert [r.line_no for r in got] == [1, 2, 3, 4, 5]
    assert [r._valid for r in got] == [True, True, False, False, False]
    assert list(got[1].features) == [0.0, 9.5, 0.0]
    _write(folder, "b.svm", "# header\n1 1:4 2:7\n\n0 3:1 2:2\n1.0 0:3\n2 2:1 5:0")
    pts = text_lines.read_libsvm_file(spark, os.path.join(folder, "b.svm")).orderBy("line_no").collect()
    assert [r._valid for r in pts] == [True, False, False, True]
    assert list(pts[0].indices) == [0, 1] and list(pts[3].values) == [1.0, 0.0]
    _write(folder, "c.txt", "1 3\n2 4.5\n\t7\nx 1e2\n")
    pairs = text_lines.read_pair_file(spark, os.path.join(folder, "c.txt")).where("_valid").collect()
    assert sorted((r.key, r.value) for r in pairs) == [("1", 3.0), ("2", 4.5), ("x", 100.0)]
    _write(folder, "d.txt", " 2\n-1e-1 \nn/a\n")
    series = text_lines.read_series_file(spark, os.path.join(folder, "d.txt")).where("_valid").collect()
    assert sorted(r.value for r in series) == [-0.1, 2.0]


def test_feature_tables(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0, 3.0), (2, 0.0, 0.0, 0.0)], "id long, a double, b double, c double")
    dense = features.assemble_features(df, ["a", "b", "c"], keep=["id"])
    sparse = features.sparsify(dense, "features", keep=["id"])
    rows = {r.id: r.features for r in sparse.collect()}
    assert (rows[1]["size"], list(rows[1]["indices"]), list(rows[1]["values"])) == (3, [0, 2], [1.0, 3.0])
    assert list(rows[2]["indices"]) == []
    back = {r.id: list(r.features) for r in features.densify(sparse, "features", keep=["id"]).collect()}
    assert back == {1: [1.0, 0.0, 3.0], 2: [0.0, 0.0, 0.0]}
    picked = features.extract_features(sparse, "features", [0, 1, 2], keep=["id"]).orderBy("id").collect()
    assert [tuple(r)[1:] for r in picked] == [(1.0, 0.0, 3.0), (0.0, 0.0, 0.0)]
    long = spark.createDataFrame([(7, 0, 3.0), (7, 2, 4.0), (7, 2, 1.0)], "id long, k int, v double")
    vec = features.features_from_pairs(long, "id", "k", "v", 3).first().features
    assert (list(vec["indices"]), list(vec["values"])) == ([0, 2], [3.0, 5.0])
    with pytest.raises(Exception, match="outside"):
        features.features_from_pairs(long, "id", "k", "v", 2).collect()
    kv = features.keyed_values(spark.createDataFrame([(1, "2.5")], "k int, v string"), "k", "v").first()
    assert (kv.key, kv.value) == ("1", 2.5)
    lab = features.labeled_table(dense.withColumn("y", F.lit(1)), "y", "features").first()
    assert lab.label == 1.0


def test_matrix_shapes_and_entries(spark):
    vecs = spark.createDataFrame([([1.0, 2.0, 3.0],), ([4.0, 5.0, 6.0],), ([7.0, 8.0, 9.0],)], "v array<double>")
    assert tuple(matrix.row_shape(vecs, "v").first()) == (3, 3)
    entries = matrix.to_entries(vecs.select(F.col("v")[0].alias("a"), F.col("v")[1].alias("b"), F.col("v")[2].alias("c")), "a", "b", "c")
    assert sorted(map(tuple, entries.collect())) == [(1, 2, 3.0), (4, 5, 6.0), (7, 8, 9.0)]
    assert tuple(matrix.shape(entries).first()) == (8, 9)
    indexed = spark.createDataFrame([(0, [1.0]), (5, [2.0])], "i long, v array<double>")
    assert tuple(matrix.indexed_shape(indexed, "i", "v").first()) == (6, 1)
    assert matrix.drop_index(indexed).columns == ["v"] and matrix.row_indices(indexed).columns == ["i"]
    ragged = spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "v array<double>")
    with pytest.raises(Exception, match="widths"):
        matrix.row_shape(ragged, "v").collect()


def test_validate_blocks(spark):
    entries = spark.createDataFrame([(0, 0, 1.0), (3, 1, 2.0), (2, 5, -1.0)], "i long, j long, value double")
    tiles = matrix.to_blocks(entries, rows_per_block=2, cols_per_block=2)
    ok = matrix.validate_blocks(tiles, 4, 6, rows_per_block=2, cols_per_block=2).first()
    assert (ok.repeated_tiles, ok.tiles_outside, ok.cells_outside, ok.repeated_cells) == (0, 0, 0, 0)
    bad = tiles.unionByName(tiles.limit(1))
    report = matrix.validate_blocks(bad, 3, 6, rows_per_block=2, cols_per_block=2).first()
    assert report.repeated_tiles == 1 and report.cells_outside >= 1
    np.testing.assert_equal(report.tiles, ok.tiles)


def test_line_numbers_survive_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="cairn-splits-")
    lines = [f"{i} {i * 0.5}" for i in range(1, 20001)]
    _write(folder, "big.txt", "\n".join(lines))
    _write(folder, "small.txt", "7 1\n8 2")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = text_lines.read_text_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((r.line_no, r.line) for r in got if r.source_file.endswith("big.txt"))
    assert big == list(enumerate(lines, start=1))
    small = sorted((r.line_no, r.line) for r in got if r.source_file.endswith("small.txt"))
    assert small == [(1, "7 1"), (2, "8 2")]
    assert len({r.line_id for r in got}) == len(got)
