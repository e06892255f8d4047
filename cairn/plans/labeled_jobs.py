"""Jobs over sparse labeled points (``labeled_points``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import vectors
from cairn.operators import chi_square, classifier, sampling, summary
from cairn.runtime import join_path, read_table, run_folder, written


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labeled_points").select("point_id", "label", "features")


def densify_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Dense feature arrays with zeros at absent positions."""
    df = _points(spark, folder)
    dense = vectors.dense_from_sparse(
        F.col("features.size"), F.col("features.indices"), F.col("features.values")
    )
    return df.select("point_id", "label", dense.alias("features"))


def labeled_points_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary per sparse position, absent positions counting as zeros."""
    df = _points(spark, folder)
    rows, size = summary.sparse_shape(df, "features")
    return summary.sparse_summary(df, "features", size, rows)


def labeled_points_chi2(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square independence of every sparse feature from the label."""
    df = _points(spark, folder)
    _, size = summary.sparse_shape(df, "features")
    return chi_square.feature_independence(
        df, "label", F.col("features.indices"), F.col("features.values"), size
    )


def label_fit_uniform(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square fit of points per label against equal shares."""
    return chi_square.fit_uniform(_points(spark, folder), "label")


def labeled_points_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The most probable label of every point, unlabeled ones included.

    A first model, fitted without a random fifth of each label, is measured on
    that fifth; the counts by true and predicted label are written.  The final
    model learns from all labeled points and is written too.
    """
    out = run_folder(spark, "classifier")
    points = written(classifier.dense_points(_points(spark, folder), "features"), join_path(out, "points"))
    labeled = points.where(F.col("label").isNotNull() & ~F.isnan("label"))
    fifths = labeled.select("label").distinct().withColumn("fraction", F.lit(0.2))
    held_out = written(
        sampling.sample_by_key_exact(labeled, "label", fifths, "point_id", fraction_key="label"),
        join_path(out, "held_out"),
    )
    trial = classifier.fit(labeled.join(held_out.select("point_id"), "point_id", "left_anti"), "label", "x")
    trial.predict(held_out, "x").groupBy("label", "predicted").count().write.parquet(join_path(out, "held_out_counts"))
    model = classifier.fit(labeled, "label", "x")
    model.table(spark).write.parquet(join_path(out, "model"))
    return model.predict(points, "x").select("point_id", "label", "predicted", "probabilities")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job with its statement.

DENSIFY_LABELED_POINTS_SQL = """
SELECT point_id, label,
       [coalesce(list_extract(features."values", list_position(features.indices, k)), 0.0)
        FOR k IN range(0, features.size)] AS features
FROM labeled_points
"""

LABELED_POINTS_SUMMARY_SQL = """
WITH n AS (SELECT count(*) AS n, max(features.size) AS size FROM labeled_points),
e AS (SELECT unnest(features.indices) AS position, unnest(features."values") AS value
      FROM labeled_points),
m AS (SELECT position, count(*) AS m, sum(value) AS s, sum(value * value) AS s2,
             count(*) FILTER (WHERE value <> 0) AS nz, max(value) AS mx, min(value) AS mn,
             sum(abs(value)) AS l1 FROM e GROUP BY position)
SELECT p.range::INTEGER AS position, n.n, coalesce(m.s, 0) / n.n AS mean,
       CASE WHEN n.n = 1 THEN 0.0
            ELSE (coalesce(m.s2, 0) - coalesce(m.s, 0) * coalesce(m.s, 0) / n.n) / (n.n - 1) END
         AS variance,
       coalesce(m.nz, 0) AS num_nonzeros,
       CASE WHEN m.m IS NULL THEN 0.0 WHEN m.m < n.n THEN greatest(m.mx, 0.0) ELSE m.mx END AS max,
       CASE WHEN m.m IS NULL THEN 0.0 WHEN m.m < n.n THEN least(m.mn, 0.0) ELSE m.mn END AS min,
       coalesce(m.l1, 0.0) AS norm_l1, sqrt(coalesce(m.s2, 0.0)) AS norm_l2
FROM n, range(0, (SELECT size FROM n)) p LEFT JOIN m ON m.position = p.range
"""

LABEL_FIT_UNIFORM_SQL = """
WITH o AS (SELECT label, count(*)::DOUBLE AS o FROM labeled_points
           WHERE label IS NOT NULL GROUP BY label),
t AS (SELECT sum(o) AS total, count(*) AS k FROM o),
s AS (SELECT sum((o - total / k) * (o - total / k) / (total / k)) AS statistic,
             (max(k) - 1)::BIGINT AS dof FROM o, t)
SELECT statistic, dof, CASE WHEN dof = 0 OR statistic <= 0 THEN 1.0
  ELSE greatest(0.0, 1 - list_sum([exp((dof / 2.0 + k) * ln(statistic / 2.0) - statistic / 2.0
       - lgamma(dof / 2.0 + k + 1)) FOR k IN range(0, 200000)])) END AS p_value FROM s
"""

LABELED_POINTS_CHI2_SQL = """
WITH p AS (SELECT label, features FROM labeled_points WHERE label IS NOT NULL),
n AS (SELECT count(*)::DOUBLE AS n, count(DISTINCT label) AS c FROM p),
lab AS (SELECT label, count(*)::DOUBLE AS lt FROM p GROUP BY label),
feat AS (SELECT range::INTEGER AS f FROM range(0, (SELECT max(features.size) FROM labeled_points))),
e AS (SELECT label, unnest(features.indices) AS f, unnest(features."values") AS v FROM p),
nz AS (SELECT f, v, label, count(*)::DOUBLE AS o FROM e WHERE v <> 0 GROUP BY ALL),
nzl AS (SELECT f, label, sum(o) AS o FROM nz GROUP BY ALL),
z AS (SELECT feat.f, 0.0::DOUBLE AS v, lab.label, lab.lt - coalesce(nzl.o, 0) AS o
      FROM feat CROSS JOIN lab LEFT JOIN nzl ON nzl.f = feat.f AND nzl.label = lab.label),
cells AS (SELECT f, v, label, o FROM nz UNION ALL SELECT f, v, label, o FROM z WHERE o > 0),
rt AS (SELECT f, v, sum(o) AS rt FROM cells GROUP BY ALL),
s AS (SELECT c.f, sum((c.o - rt.rt * lab.lt / n.n) * (c.o - rt.rt * lab.lt / n.n)
                      / (rt.rt * lab.lt / n.n)) + max(n.n) - sum(rt.rt * lab.lt / n.n) AS stat,
             count(DISTINCT c.v) AS k, max(n.c) AS nc
      FROM cells c JOIN rt ON rt.f = c.f AND rt.v = c.v JOIN lab ON lab.label = c.label, n
      GROUP BY c.f),
r AS (SELECT f, ((k - 1) * (nc - 1))::BIGINT AS dof,
             CASE WHEN (k - 1) * (nc - 1) = 0 THEN 0.0 ELSE greatest(stat, 0.0) END AS statistic
      FROM s)
SELECT f AS feature, statistic, dof,
       CASE WHEN dof = 0 OR statistic <= 0 THEN 1.0
            ELSE greatest(0.0, 1 - list_sum([exp((dof / 2.0 + k) * ln(statistic / 2.0) - statistic / 2.0
                 - lgamma(dof / 2.0 + k + 1)) FOR k IN range(0, 200000)])) END AS p_value
FROM r
"""
