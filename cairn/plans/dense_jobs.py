"""Jobs over the tall, skinny dense row matrix (``dense_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import vectors
from cairn.functions.pvalues import chi2_tail
from cairn.operators import ks, matrix, outliers, qr, ranks, summary
from cairn.operators.components import principal_components
from cairn.runtime import read_table, run_folder

#: A row this improbable among normal ones counts as an outlier.
OUTLIER_LEVEL = 0.001


def _dense(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dense_rows").select("row_id", "features")


def _width(df: DataFrame) -> int:
    return matrix.array_width(df, "features")


def dense_rows_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of each of the dense feature positions."""
    df = _dense(spark, folder)
    return summary.array_summary(df, "features", _width(df))


def dense_rows_gram(spark: SparkSession, folder: str) -> DataFrame:
    """AᵀA of the dense row matrix, all d x d entries."""
    df = _dense(spark, folder)
    return matrix.dense_gram(df, "features", _width(df))


def dense_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of dense feature positions."""
    df = _dense(spark, folder)
    return matrix.dense_correlation(df, "features", _width(df)).withColumnRenamed(
        "value", "pearson"
    )


def _long(df: DataFrame) -> DataFrame:
    return df.select("row_id", F.posexplode("features").alias("position", "value"))


def dense_spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of every pair of dense positions (average ranks).

    Every position is ranked separately (bucketed running counts per
    position), the ranks are joined back and regrouped into one rank array
    per row (a group of ``d`` values), and the Pearson matrix of the rank
    arrays is the answer.
    """
    df = _dense(spark, folder)
    width = _width(df)
    long = _long(df)
    cuts = ranks.quantile_cuts(long, ["value"])["value"]
    ranked = ranks.average_ranks(long, "value", ["position"], cuts=cuts).select("position", "value", "rank")
    with_rank = ranks.join_on_value(long, ranked, ["position", "value"], "value", cuts)
    rank_rows = with_rank.groupBy("row_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "rank"))).alias("_r")
    ).select(F.col("_r.rank").alias("features"))
    return matrix.dense_correlation(rank_rows, "features", width).withColumnRenamed(
        "value", "spearman"
    )


def dense_column_ks_normal(spark: SparkSession, folder: str) -> DataFrame:
    """KS test of every dense position against a normal fitted to it."""
    long = _long(_dense(spark, folder))
    result = ks.ks_normal_fitted(long, "value", ["position"], min_n=0, fail_on_constant=True)
    return result.select(F.col("position").cast("int"), "n", "mean", "sd", "statistic", "p_value")


def dense_rows_index(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous row index 0..n-1 by row_id, with the matrix's shape."""
    df = _dense(spark, folder)
    num_cols = df.agg(F.max(F.size("features"))).first()[0] or 0
    indexed = ranks.contiguous_index(df.select("row_id"), "row_id")
    return indexed.select("i", "row_id", "num_rows", F.lit(int(num_cols)).alias("num_cols"))


def dense_rows_qr_r(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-triangular QR factor R (non-negative diagonal), as entries."""
    df = _dense(spark, folder)
    r = qr.qr_r(df, "features", _width(df))
    return qr.r_entries(spark, r)


def dense_rows_qr_q(spark: SparkSession, folder: str) -> DataFrame:
    """Orthonormal QR factor Q, one row per row_id; fails on rank deficiency."""
    df = _dense(spark, folder)
    r = qr.qr_r(df, "features", _width(df))
    return qr.qr_q(df, "features", r, ["row_id"])


def dense_rows_principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every row on the three principal components, which are written with their variances."""
    df = _dense(spark, folder)
    found = principal_components(df, "features", _width(df), 3)
    table = [(n, float(v), c.tolist()) for n, (v, c) in enumerate(zip(found.variances, found.rows))]
    spark.createDataFrame(table, "component int, variance double, entries array<double>").write.parquet(
        run_folder(spark, "principal_components")
    )
    return df.select("row_id", found.scores("features").cast("array<double>").alias("scores"))


def dense_rows_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """How far each row lies from the mean, measured along the ways in which the rows vary."""
    df = _dense(spark, folder)
    width = _width(df)
    distance = outliers.squared_distance(df, "features", width) if width else F.lit(0.0)
    tested = df.select("row_id", distance.alias("distance"))
    p_value = chi2_tail(F.col("distance"), width)
    return tested.withColumn("p_value", p_value).withColumn("outlier", F.col("p_value") <= OUTLIER_LEVEL)


def sparsify_dense_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each dense row as its non-zero positions and values."""
    df = _dense(spark, folder)
    return df.select("row_id", vectors.sparse_from_dense(F.col("features")).alias("_v")).select(
        "row_id", "_v.size", "_v.indices", "_v.values"
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job with its statement.

_LONG = """(SELECT row_id, p - 1 AS position, features[p] AS value
            FROM dense_rows, range(1, len(features) + 1) t(p))"""

DENSE_ROWS_SUMMARY_SQL = f"""
SELECT position::INTEGER AS position, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) = 1 THEN 0.0 ELSE var_samp(value) END AS variance,
       count(*) FILTER (WHERE value <> 0) AS num_nonzeros, max(value) AS max, min(value) AS min,
       sum(abs(value)) AS norm_l1, sqrt(sum(value * value)) AS norm_l2
FROM {_LONG} GROUP BY position
"""

DENSE_ROWS_GRAM_SQL = f"""
SELECT a.position::INTEGER AS i, b.position::INTEGER AS j, sum(a.value * b.value) AS value
FROM {_LONG} a JOIN {_LONG} b USING (row_id) GROUP BY ALL
"""

DENSE_CORRELATION_MATRIX_SQL = f"""
SELECT a.position::INTEGER AS i, b.position::INTEGER AS j,
       CASE WHEN count(*) < 2 OR stddev_samp(a.value) = 0 OR stddev_samp(b.value) = 0 THEN NULL
            WHEN a.position = b.position THEN 1.0
            ELSE covar_samp(a.value, b.value) / (stddev_samp(a.value) * stddev_samp(b.value))
       END AS pearson
FROM {_LONG} a JOIN {_LONG} b USING (row_id) GROUP BY a.position, b.position
"""

_RANKS = f"""(SELECT row_id, position,
    rank() OVER (PARTITION BY position ORDER BY value)
      + (count(*) OVER (PARTITION BY position, value) - 1) / 2.0 AS value FROM {_LONG})"""

DENSE_SPEARMAN_MATRIX_SQL = f"""
SELECT a.position::INTEGER AS i, b.position::INTEGER AS j,
       CASE WHEN count(*) < 2 OR stddev_samp(a.value) = 0 OR stddev_samp(b.value) = 0 THEN NULL
            WHEN a.position = b.position THEN 1.0
            ELSE covar_samp(a.value, b.value) / (stddev_samp(a.value) * stddev_samp(b.value))
       END AS spearman
FROM {_RANKS} a JOIN {_RANKS} b USING (row_id) GROUP BY a.position, b.position
"""

DENSE_ROWS_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS i, row_id, count(*) OVER () AS num_rows,
       (max(len(features)) OVER ())::INTEGER AS num_cols
FROM dense_rows
"""

SPARSIFY_DENSE_ROWS_SQL = """
SELECT row_id, len(features)::INTEGER AS size,
       list_filter(range(0, len(features)), lambda k: features[k + 1] <> 0)::INTEGER[] AS indices,
       list_filter(features, lambda v: v <> 0) AS "values"
FROM dense_rows
"""
