"""Jobs over raw text lines: pairs, series, vectors and LIBSVM points.

Every job parses its lines with SQL expressions, writes the valid rows and
the quarantined lines (``line_id, source_file, line_no, line``) in one pass
under the shared folder, and computes its statistics from the stored valid
rows.  Storing the parse cuts the lineage, so a lost executor never
re-parses text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import chi_square, correlation, ks, matrix, qr, ranks, sampling, summary
from cairn.runtime import broadcast_if_small, join_path, run_folder, written
from cairn.sources import text_lines
from cairn.sources.text_lines import Parsed

VECTOR_WIDTH = 8
PAIR_FRACTIONS = (("1", 0.2), ("2", 0.5), ("3", 0.3))
SAMPLE_SEED = 42
SELECTION_LEVEL = 0.01


def _parse(spark: SparkSession, parsed: DataFrame, job: str, valid_cols: list[str]) -> Parsed:
    return text_lines.write_parsed(parsed, run_folder(spark, job), valid_cols)


def _pairs(spark: SparkSession, folder: str, job: str, numeric_key: bool = False) -> Parsed:
    lines = text_lines.read_lines(spark, folder, "pair_lines")
    cols = ["line_id", "key", "value"] + (["key_value"] if numeric_key else [])
    return _parse(spark, text_lines.parse_pairs(lines, numeric_key), job, cols)


def _series(spark: SparkSession, folder: str, job: str) -> Parsed:
    lines = text_lines.read_lines(spark, folder, "series_lines")
    return _parse(spark, text_lines.parse_series(lines), job, ["line_id", "value"])


def _vectors(spark: SparkSession, folder: str, job: str) -> Parsed:
    lines = text_lines.read_lines(spark, folder, "vector_lines")
    return _parse(
        spark,
        text_lines.parse_vectors(lines, VECTOR_WIDTH),
        job,
        ["line_id", "source_file", "features"],
    )


def _libsvm(spark: SparkSession, folder: str, job: str) -> Parsed:
    lines = text_lines.read_lines(spark, folder, "libsvm_lines")
    parsed = text_lines.parse_libsvm(lines).where(~F.col("_skip"))
    return _parse(
        spark, parsed, job, ["line_id", "source_file", "label", "indices", "values", "max_index"]
    )


# ---------------------------------------------------------------- loaders


def load_pair_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``line_id, key, value`` rows of the valid pair lines."""
    return _pairs(spark, folder, "pair_lines").valid


def load_series_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``line_id, value`` rows of the valid series lines."""
    return _series(spark, folder, "series_lines").valid


def load_vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-width ``line_id, source_file, features`` rows of valid vector lines."""
    return _vectors(spark, folder, "vector_lines").valid


def libsvm_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled points with 0-based sparse features and the inferred width, written as a table."""
    points = _libsvm(spark, folder, "libsvm_points").valid
    width = points.agg(F.max("max_index")).first()[0] or 0
    table = points.select(
        "line_id",
        "label",
        F.lit(int(width)).alias("size"),
        F.col("indices").cast("array<int>"),
        F.col("values").cast("array<double>"),
    )
    return written(table, join_path(run_folder(spark, "labeled_points"), "table"))


# ---------------------------------------------------------------- statistics


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, variance, non-zeros, extremes and norms of the series."""
    values = _series(spark, folder, "series_summary").valid
    return summary.column_summary(values, ["value"]).drop("column")


def pair_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Column summary of the values of each key."""
    pairs = _pairs(spark, folder, "pair_key_summary").valid
    return summary.column_summary(pairs, ["value"], group_cols=["key"]).drop("column")


def vector_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of each of the vector positions over the valid lines, also written as a table."""
    vectors = _vectors(spark, folder, "vector_summary").valid
    table = summary.array_summary(vectors, "features", VECTOR_WIDTH)
    return written(table, run_folder(spark, "vector_summary_table"))


def pair_file_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman correlation of the first and second field."""
    pairs = _pairs(spark, folder, "pair_correlation", numeric_key=True).valid
    xy = pairs.select(F.col("key_value").alias("x"), F.col("value").alias("y"))
    return correlation.pearson_and_spearman(xy, "x", "y")


def pair_file_stratified_sampling(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per key with the sizes of an approximate and an exact sample.

    The sampled rows and this report are written next to the parsed lines.
    """
    out = run_folder(spark, "pair_sampling")
    pairs = text_lines.write_parsed(
        text_lines.parse_pairs(text_lines.read_lines(spark, folder, "pair_lines")),
        join_path(out, "parsed"),
        ["line_id", "key", "value"],
    ).valid
    fractions = spark.createDataFrame(list(PAIR_FRACTIONS), "stratum string, fraction double")
    has_fraction = pairs.join(fractions.select(F.col("stratum").alias("key")), "key", "left_semi")
    approx = sampling.sample_by_key(has_fraction, "key", fractions, "line_id", SAMPLE_SEED)
    exact = sampling.sample_by_key_exact(has_fraction, "key", fractions, "line_id", SAMPLE_SEED)
    approx.select("line_id", "key", "value").write.parquet(join_path(out, "approx_sample"))
    exact.select("line_id", "key", "value").write.parquet(join_path(out, "exact_sample"))
    approx_rows = spark.read.parquet(join_path(out, "approx_sample"))
    exact_rows = spark.read.parquet(join_path(out, "exact_sample"))
    population = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("population"))
    a = approx_rows.groupBy("key").agg(F.count(F.lit(1)).alias("approx_sample"))
    e = exact_rows.groupBy("key").agg(F.count(F.lit(1)).alias("exact_sample"))
    report = (
        population.join(a, "key", "left")
        .join(e, "key", "left")
        .select(
            "key",
            "population",
            F.coalesce(F.col("approx_sample"), F.lit(0)).cast("bigint").alias("approx_sample"),
            F.coalesce(F.col("exact_sample"), F.lit(0)).cast("bigint").alias("exact_sample"),
        )
    )
    return written(report, join_path(out, "report"))


def series_file_ks_normal(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sided KS test of the series against the standard normal."""
    values = _series(spark, folder, "series_ks").valid
    return ks.ks_normal(values, "value", 0.0, 1.0)


def logistic_cdf(x):
    """CDF of the standard logistic distribution, as a Column."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def series_ks_custom_cdf(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sided KS test of the series against a caller's CDF (standard logistic)."""
    values = _series(spark, folder, "series_ks_custom").valid
    return ks.ks_test(values, "value", logistic_cdf)


def libsvm_label_feature_independence(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square independence of every LIBSVM feature from the label."""
    points = _libsvm(spark, folder, "libsvm_chi2").valid
    width = points.agg(F.max("max_index")).first()[0] or 0
    return chi_square.feature_independence(
        points, "label", F.col("indices"), F.col("values"), int(width)
    )


def libsvm_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The labeled points with only those features that depend on the label, renumbered.

    Every feature's test result, with its new number if it is kept, is
    written next to the parsed lines.
    """
    out = run_folder(spark, "libsvm_selection")
    lines = text_lines.parse_libsvm(text_lines.read_lines(spark, folder, "libsvm_lines"))
    points = text_lines.write_parsed(
        lines.where(~F.col("_skip")),
        join_path(out, "parsed"),
        ["line_id", "label", "indices", "values", "max_index"],
    ).valid
    width = points.agg(F.max("max_index")).first()[0] or 0
    tests = written(
        chi_square.feature_independence(points, "label", F.col("indices"), F.col("values"), int(width)),
        join_path(out, "tests"),
    )
    chosen = tests.where(F.col("p_value") <= SELECTION_LEVEL).select("feature")
    kept = ranks.contiguous_index(chosen, "feature").select("feature", F.col("i").cast("int").alias("number"))
    kept = written(kept, join_path(out, "kept"))
    tests.join(kept, "feature", "left").write.parquet(join_path(out, "selection"))
    entries = points.select(
        "line_id", "label", F.explode_outer(F.arrays_zip("indices", "values")).alias("e")
    ).select("line_id", "label", F.col("e.indices").alias("feature"), F.col("e.values").alias("value"))
    entry = F.when(F.col("number").isNotNull() & (F.col("value") != 0), F.struct("number", "value"))
    reduced = (
        entries.join(broadcast_if_small(kept), "feature", "left")
        .groupBy("line_id", "label")
        .agg(F.array_sort(F.collect_list(entry)).alias("e"))
    )
    return reduced.select(
        "line_id",
        "label",
        F.lit(kept.count()).cast("int").alias("size"),
        F.col("e.number").alias("indices"),
        F.col("e.value").alias("values"),
    )


# ---------------------------------------------------------------- matrices from files


def vector_file_indexed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed rows 0..n-1 in line order, with the matrix's shape."""
    out = run_folder(spark, "vector_indexed_rows")
    vectors = text_lines.write_parsed(
        text_lines.parse_vectors(text_lines.read_lines(spark, folder, "vector_lines"), VECTOR_WIDTH),
        join_path(out, "parsed"),
        ["line_id", "features"],
    ).valid
    indexed = ranks.contiguous_index(vectors, "line_id").select(
        "i", "line_id", "features", "num_rows", F.lit(VECTOR_WIDTH).alias("num_cols")
    )
    indexed.write.parquet(join_path(out, "indexed"))
    return spark.read.parquet(join_path(out, "indexed"))


def vector_file_entry_gram(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector read as one entry (row v0, column v1, value v2); G = AᵀA.

    The entry table is tiled and written as 1024 x 1024 blocks, and G comes
    from the block product of the transposed tiles with the tiles.
    """
    out = run_folder(spark, "vector_entry_gram")
    vectors = text_lines.write_parsed(
        text_lines.parse_vectors(text_lines.read_lines(spark, folder, "vector_lines"), VECTOR_WIDTH),
        join_path(out, "parsed"),
        ["line_id", "features"],
    ).valid
    raw = vectors.select(
        F.col("line_id"),
        matrix.whole_number(F.col("features")[0]).alias("i"),
        matrix.whole_number(F.col("features")[1]).alias("j"),
        F.col("features")[2].alias("value"),
    )
    good = F.coalesce((F.col("i") >= 0) & (F.col("j") >= 0), F.lit(False))
    raw.where(~good).write.parquet(join_path(out, "invalid_index"))
    entries = matrix.consolidate(raw.drop("line_id"))
    matrix.to_blocks(entries).write.parquet(join_path(out, "tiles"))
    tiles = spark.read.parquet(join_path(out, "tiles"))
    g = matrix.multiply_blocks(matrix.transpose_blocks(tiles, sort_cells=False), tiles)
    last = tiles.agg(F.max(F.col("block_j") * 1024 + F.array_max("cells.c"))).first()[0]
    size = 0 if last is None else last + 1
    table = g.where(F.col("value") != 0).select(
        "i", "j", "value", F.lit(int(size)).cast("bigint").alias("size")
    )
    return written(table, join_path(out, "gram"))


def vector_file_qr(spark: SparkSession, folder: str) -> DataFrame:
    """R of the QR factorization of the vector matrix, with its shape.

    Q (one row per valid line) is written next to the parsed lines when the
    matrix has full column rank.
    """
    out = run_folder(spark, "vector_qr")
    vectors = text_lines.write_parsed(
        text_lines.parse_vectors(text_lines.read_lines(spark, folder, "vector_lines"), VECTOR_WIDTH),
        join_path(out, "parsed"),
        ["line_id", "features"],
    ).valid
    r = qr.qr_r(vectors, "features", VECTOR_WIDTH)
    diag = abs(r.diagonal())
    if diag.size and diag.min() > qr.RANK_TOLERANCE * diag.max():
        qr.qr_q(vectors, "features", r, ["line_id"]).write.parquet(join_path(out, "q"))
    n = vectors.count()
    return qr.r_entries(spark, r).select(
        "i",
        "j",
        "value",
        F.lit(n).cast("bigint").alias("num_rows"),
        F.lit(VECTOR_WIDTH).alias("num_cols"),
    )



# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job with its statement.

_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_PAIRS = f"""(SELECT line_id, string_split(line, ' ') AS f FROM pair_lines)"""

LOAD_PAIR_LINES_SQL = f"""
SELECT line_id, f[1] AS key, f[2]::DOUBLE AS value FROM {_PAIRS}
WHERE len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '{_NUM}')
"""

_SERIES = f"""(SELECT line_id, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM series_lines)"""

LOAD_SERIES_LINES_SQL = f"""
SELECT line_id, t::DOUBLE AS value FROM {_SERIES} WHERE regexp_full_match(t, '{_NUM}')
"""

SERIES_SUMMARY_SQL = f"""
SELECT count(v) AS n, avg(v) AS mean, CASE WHEN count(v) = 1 THEN 0.0 ELSE var_samp(v) END AS variance,
       count(*) FILTER (WHERE v <> 0) AS num_nonzeros, max(v) AS max, min(v) AS min,
       sum(abs(v)) AS norm_l1, sqrt(sum(v * v)) AS norm_l2
FROM (SELECT value AS v FROM ({LOAD_SERIES_LINES_SQL})) HAVING count(v) > 0
"""

PAIR_KEY_SUMMARY_SQL = f"""
SELECT key, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) = 1 THEN 0.0 ELSE var_samp(value) END AS variance,
       count(*) FILTER (WHERE value <> 0) AS num_nonzeros, max(value) AS max, min(value) AS min,
       sum(abs(value)) AS norm_l1, sqrt(sum(value * value)) AS norm_l2
FROM ({LOAD_PAIR_LINES_SQL}) GROUP BY key
"""

PAIR_FILE_CORRELATION_SQL = f"""
WITH p AS (SELECT f[1]::DOUBLE AS x, f[2]::DOUBLE AS y FROM {_PAIRS}
           WHERE len(f) >= 2 AND regexp_full_match(f[1], '{_NUM}')
             AND regexp_full_match(f[2], '{_NUM}')),
r AS (SELECT x, y,
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM p)
SELECT count(*) AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson,
       CASE WHEN count(*) < 2 OR stddev_samp(rx) = 0 OR stddev_samp(ry) = 0 THEN NULL
            ELSE covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
FROM r
"""
