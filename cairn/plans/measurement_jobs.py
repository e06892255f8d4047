"""Jobs over the measurement feed.

Each job takes a SparkSession and the folder holding the tables, reads what
it needs and returns the result DataFrame.  Jobs that count records start
from one copy per ``meas_id`` (repeated deliveries are copies).  Category
values (stratum, grade, flag) compare exactly as stored: case and
surrounding spaces matter.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import vectors
from cairn.functions.columns import trim_space
from cairn.operators import approx, chi_square, correlation, drift, ks, robust, sampling, summary
from cairn.runtime import guard, join_path, read_table, run_folder, written
from cairn.sources.measurements import (
    distinct_records,
    upsert_drops,
    measurements_path,
    read_measurements,
    utc_month,
)

SAMPLE_SEED = 42
#: Share of false alarms accepted among the strata reported as changed.
FALSE_ALARMS = 0.05
#: A reading is an outlier this many median distances off the line.
FAR = 9
QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_measurements(spark, measurements_path(folder))


def _records(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return distinct_records(_measurements(spark, folder), cols)


# ---------------------------------------------------------------- ingestion


def measurement_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the measurement drops into a clean table: one row per record.

    The clean table lives in a fresh folder under the shared folder; see
    :func:`cairn.sources.measurements.upsert_drops` for the ledger that makes
    re-runs add nothing.
    """
    return upsert_drops(spark, run_folder(spark, "measurement_ingest"), _measurements(spark, folder))


# ---------------------------------------------------------------- summaries


def measurement_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, variance, non-zeros, extremes and norms of x, y, weight."""
    records = _records(spark, folder, "x", "y", "weight")
    return summary.column_summary(records, ["x", "y", "weight"])


def measurement_weighted_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Column summary of x and y in which every record counts with its weight."""
    records = _records(spark, folder, "x", "y", "weight")
    bad = (F.col("weight") < 0) | F.isnan("weight")
    checked = guard(F.col("weight"), bad, "a weight is negative or not a number")
    return summary.weighted_summary(records.withColumn("weight", checked), ["x", "y"], "weight")


def stratum_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Column summary of x and y inside every stratum."""
    records = _records(spark, folder, "stratum", "x", "y").where(F.col("stratum").isNotNull())
    return summary.column_summary(records, ["x", "y"], group_cols=["stratum"])


def stratum_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per stratum (null stratum is its own group)."""
    records = _records(spark, folder, "stratum")
    return records.groupBy("stratum").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------- correlation


def measurement_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of x and y over all records."""
    return correlation.pearson(_records(spark, folder, "x", "y"), "x", "y")


def measurement_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of x and y, ties taking average ranks."""
    raw = _measurements(spark, folder)
    return correlation.spearman(_records(spark, folder, "x", "y"), "x", "y", cut_source=raw)


def stratum_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman correlation of x and y within every stratum."""
    records = _records(spark, folder, "stratum", "x", "y").where(F.col("stratum").isNotNull())
    return correlation.pearson_and_spearman(
        records, "x", "y", ["stratum"], cut_source=_measurements(spark, folder)
    )


def approx_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of x and y from coarse (range-averaged) ranks."""
    raw = _measurements(spark, folder)
    return approx.coarse_spearman(_records(spark, folder, "x", "y"), "x", "y", cut_source=raw)


# ---------------------------------------------------------------- approximate statistics


def approx_measurement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of x and y at 1%, 25%, 50%, 75% and 99%."""
    records = _records(spark, folder, "x", "y")
    return approx.quantiles(records, ["x", "y"], QUANTILE_PROBABILITIES, accuracy=10_000)


def approx_stratum_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of y in every stratum."""
    records = _records(spark, folder, "stratum", "y").where(F.col("stratum").isNotNull())
    return approx.grouped_median(records, "y", ["stratum"], accuracy=1_000).withColumnRenamed(
        "median", "median_y"
    )


def approx_stratum_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct records per stratum, over all deliveries."""
    rows = _measurements(spark, folder).select("stratum", "meas_id")
    return approx.grouped_distinct(rows, "meas_id", ["stratum"]).withColumnRenamed(
        "approx", "approx_records"
    )


# ---------------------------------------------------------------- distribution tests


def stratum_ks_normal(spark: SparkSession, folder: str) -> DataFrame:
    """KS test of y per stratum against a normal with the stratum's mean and sd."""
    records = _records(spark, folder, "stratum", "y").where(F.col("stratum").isNotNull())
    raw = _measurements(spark, folder)
    return ks.ks_normal_fitted(records, "y", ["stratum"], min_n=2, cut_source=raw)


def grade_fit_uniform(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square fit of records per grade against equal shares."""
    return chi_square.fit_uniform(_records(spark, folder, "grade"), "grade")


def grade_expected_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square fit of records per grade against the expected grade shares."""
    expected = read_table(spark, folder, "expected_shares")
    return chi_square.fit_expected(
        _records(spark, folder, "grade"), "grade", expected, "grade", "share"
    )


def grade_weight_fit_uniform(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square fit of total weight per listed grade against equal shares."""
    expected = read_table(spark, folder, "expected_shares")
    return chi_square.fit_expected(
        _records(spark, folder, "grade", "weight"), "grade", expected, "grade", None,
        weight="weight",
    )


def grade_flag_independence(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of independence between grade and flag."""
    return chi_square.independence(_records(spark, folder, "grade", "flag"), "grade", "flag")


def grade_flag_weighted_independence(spark: SparkSession, folder: str) -> DataFrame:
    """Independence of grade and flag with summed weights as cell totals."""
    records = _records(spark, folder, "grade", "flag", "weight")
    return chi_square.independence(records, "grade", "flag", weight="weight")


def grade_flag_independence_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Independence of grade and flag within each UTC month of observation."""
    records = _records(spark, folder, "grade", "flag", "observed_at").withColumn(
        "month", utc_month(F.col("observed_at"))
    )
    return chi_square.independence(records, "grade", "flag", group_cols=["month"])


def grade_stratum_independence(spark: SparkSession, folder: str) -> DataFrame:
    """Independence of stratum and grade: a large, sparse contingency table."""
    records = _records(spark, folder, "stratum", "grade")
    return chi_square.independence(records, "stratum", "grade")


def stratum_grade_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Strata whose grades depart from the overall mix; case and outer spaces of grades don't count."""
    records = _records(spark, folder, "stratum", "grade")
    return chi_square.group_fit(
        records.withColumn("grade", F.upper(trim_space(F.col("grade")))), "stratum", "grade"
    )


def stratum_drift_screening(
    spark: SparkSession, folder: str, since: datetime = datetime(2026, 6, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """Strata whose readings of y differ before and since a date, with the share of false alarms."""
    records = _records(spark, folder, "stratum", "y", "observed_at")
    later = F.unix_micros("observed_at") >= round(since.timestamp() * 1_000_000)
    tested = drift.with_q_value(drift.two_sample_ks(records, "y", later, ["stratum"]))
    return tested.withColumn("changed", F.col("q_value") <= FALSE_ALARMS)


# ---------------------------------------------------------------- outliers


def measurement_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far off the line that most of them follow; the line is written as a table."""
    x, y = F.col("x"), F.col("y")
    finite = (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))
    out = run_folder(spark, "measurement_outliers")
    records = written(_records(spark, folder, "x", "y").where(finite), join_path(out, "records"))
    middle = robust.exact_median(records, y)
    if middle is None:
        return records.select("*", F.lit(None).cast("double").alias("fitted"), F.lit(None).cast("boolean").alias("outlier"))
    limit = 2 * robust.exact_median(records, F.abs(y - middle))
    if not limit:
        raise ValueError("at least half of all y are equal, so nothing tells near from far")
    line = robust.huber_line(records, "x", "y", limit)
    spark.createDataFrame([(line.intercept, line.slope)], "a double, b double").write.parquet(join_path(out, "line"))
    off = F.abs(y - line.at(x))
    return records.select(
        "meas_id", "x", "y", line.at(x).alias("fitted"), (off > FAR * robust.exact_median(records, off)).alias("outlier")
    )


# ---------------------------------------------------------------- sampling


def _fractions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stratum_fractions")


def measurement_sample_bernoulli(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each record with its stratum's fraction (independent trials)."""
    records = _records(spark, folder, "stratum", "x", "y")
    return sampling.sample_by_key(
        records, "stratum", _fractions(spark, folder), "meas_id", SAMPLE_SEED
    ).select("meas_id", "stratum", "x", "y")


def measurement_sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Keep exactly ceil(n * fraction) records of every stratum."""
    records = _records(spark, folder, "stratum", "x", "y")
    return sampling.sample_by_key_exact(
        records, "stratum", _fractions(spark, folder), "meas_id", SAMPLE_SEED
    ).select("meas_id", "stratum", "x", "y")


def measurement_sample_report(spark: SparkSession, folder: str) -> DataFrame:
    """Population, fraction and both sample sizes per stratum."""
    records = _records(spark, folder, "stratum")
    fractions = _fractions(spark, folder)
    drawn = sampling.sample_by_key(records, "stratum", fractions, "meas_id", SAMPLE_SEED)
    return sampling.sample_report(records, "stratum", fractions, drawn)


# ---------------------------------------------------------------- feature tables


def assemble_measurement_features(spark: SparkSession, folder: str) -> DataFrame:
    """Dense features [x, y, weight] per record with all three present."""
    records = _records(spark, folder, "x", "y", "weight").where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("weight").isNotNull()
    )
    return records.select("meas_id", vectors.assemble(["x", "y", "weight"]).alias("features"))


def measurement_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled points: label 1.0 for failed records, sparse features x, y, weight."""
    records = _records(spark, folder, "flag", "x", "y", "weight").where(
        F.col("flag").isNotNull()
        & F.col("x").isNotNull()
        & F.col("y").isNotNull()
        & F.col("weight").isNotNull()
    )
    sparse = vectors.sparse_from_columns(["x", "y", "weight"])
    return records.select(
        "meas_id",
        F.when(F.col("flag") == "fail", F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        sparse.alias("_v"),
    ).select("meas_id", "label", "_v.size", "_v.indices", "_v.values")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job with its statement.

# Record-level statements read one copy per record: the earliest delivery.
_FIRST_COPY = """(SELECT DISTINCT ON (meas_id) * FROM measurements
    ORDER BY meas_id, ingested_at, source_file, line_no)"""

_RECORDS = "(SELECT meas_id, {cols} FROM " + _FIRST_COPY + ")"


def _summary_sql(col: str, source: str, group: str = "") -> str:
    keys = f"{group}, " if group else ""
    group_by = f"GROUP BY {group}" if group else ""
    return f"""
    SELECT {keys}'{col}' AS "column", count({col}) AS n, avg({col}) AS mean,
           CASE WHEN count({col}) = 1 THEN 0.0 ELSE var_samp({col}) END AS variance,
           count(*) FILTER (WHERE {col} <> 0) AS num_nonzeros,
           max({col}) FILTER (WHERE NOT isnan({col})) AS max,
           min({col}) FILTER (WHERE NOT isnan({col})) AS min,
           sum(abs({col})) AS norm_l1, sqrt(sum({col} * {col})) AS norm_l2
    FROM {source} {group_by} HAVING count({col}) > 0"""


MEASUREMENT_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    _summary_sql(c, _RECORDS.format(cols="x, y, weight")) for c in ("x", "y", "weight")
)

STRATUM_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    _summary_sql(
        c,
        f"(SELECT DISTINCT meas_id, stratum, x, y FROM {_FIRST_COPY} WHERE stratum IS NOT NULL)",
        "stratum",
    )
    for c in ("x", "y")
)

STRATUM_COUNTS_SQL = f"""
SELECT stratum, count(*) AS records
FROM (SELECT DISTINCT meas_id, stratum FROM {_FIRST_COPY}) GROUP BY stratum
"""

_XY = f"""(SELECT DISTINCT meas_id, stratum, x, y FROM {_FIRST_COPY}
          WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))"""

MEASUREMENT_PEARSON_SQL = f"""
SELECT count(*) AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
FROM {_XY}
"""

_RANKED = f"""(SELECT stratum,
       rank() OVER (PARTITION BY {{p}} ORDER BY x) + (count(*) OVER (PARTITION BY {{p}}, x) - 1) / 2.0 AS rx,
       rank() OVER (PARTITION BY {{p}} ORDER BY y) + (count(*) OVER (PARTITION BY {{p}}, y) - 1) / 2.0 AS ry
FROM {_XY} {{where}})"""

MEASUREMENT_SPEARMAN_SQL = f"""
SELECT count(*) AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(rx) = 0 OR stddev_samp(ry) = 0 THEN NULL
            ELSE covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
FROM {_RANKED.format(p="1", where="")}
"""

STRATUM_CORRELATION_SQL = f"""
WITH p AS (
  SELECT stratum, count(*) AS n,
         CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
              ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
  FROM {_XY} WHERE stratum IS NOT NULL GROUP BY stratum),
s AS (
  SELECT stratum,
         CASE WHEN count(*) < 2 OR stddev_samp(rx) = 0 OR stddev_samp(ry) = 0 THEN NULL
              ELSE covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
  FROM {_RANKED.format(p="stratum", where="WHERE stratum IS NOT NULL")} GROUP BY stratum)
SELECT p.stratum, p.n, p.pearson, s.spearman FROM p JOIN s USING (stratum)
"""


def _chi2_p_sql(stat: str, dof: str) -> str:
    """Upper-tail chi-square probability by the lower-gamma power series."""
    return f"""CASE WHEN {dof} = 0 THEN 1.0
         WHEN {stat} <= 0 THEN 1.0
         WHEN isinf({stat}) THEN 0.0
         ELSE greatest(0.0, 1 - list_sum([exp(({dof} / 2.0 + k) * ln({stat} / 2.0) - {stat} / 2.0
                                - lgamma({dof} / 2.0 + k + 1)) FOR k IN range(0, 200000)])) END"""


GRADE_FIT_UNIFORM_SQL = f"""
WITH o AS (SELECT grade, count(*)::DOUBLE AS o
           FROM (SELECT DISTINCT meas_id, grade FROM {_FIRST_COPY}) WHERE grade IS NOT NULL
           GROUP BY grade),
t AS (SELECT sum(o) AS total, count(*) AS k FROM o),
s AS (SELECT sum((o - total / k) * (o - total / k) / (total / k)) AS statistic,
             (max(k) - 1)::BIGINT AS dof FROM o, t)
SELECT statistic, dof, {_chi2_p_sql("statistic", "dof")} AS p_value FROM s
"""

GRADE_EXPECTED_FIT_SQL = f"""
WITH o AS (SELECT e.grade, e.share, count(r.meas_id)::DOUBLE AS o
           FROM expected_shares e
           LEFT JOIN (SELECT DISTINCT meas_id, grade FROM {_FIRST_COPY}) r ON r.grade = e.grade
           GROUP BY e.grade, e.share),
t AS (SELECT sum(o) AS total, sum(share) AS share_total, count(*) AS k FROM o),
s AS (SELECT sum(CASE WHEN total * share / share_total = 0 THEN
                        CASE WHEN o > 0 THEN 'inf'::DOUBLE ELSE 0 END
                      ELSE (o - total * share / share_total) * (o - total * share / share_total)
                           / (total * share / share_total) END) AS statistic,
             (max(k) - 1)::BIGINT AS dof FROM o, t)
SELECT statistic, dof, {_chi2_p_sql("statistic", "dof")} AS p_value FROM s
"""

GRADE_WEIGHT_FIT_UNIFORM_SQL = f"""
WITH o AS (SELECT e.grade, coalesce(sum(r.weight), 0)::DOUBLE AS o
           FROM expected_shares e
           LEFT JOIN (SELECT DISTINCT meas_id, grade, weight FROM {_FIRST_COPY}
                      WHERE weight IS NOT NULL) r ON r.grade = e.grade
           GROUP BY e.grade),
t AS (SELECT sum(o) AS total, count(*) AS k FROM o),
s AS (SELECT sum((o - total / k) * (o - total / k) / (total / k)) AS statistic,
             (max(k) - 1)::BIGINT AS dof FROM o, t)
SELECT statistic, dof, {_chi2_p_sql("statistic", "dof")} AS p_value FROM s
"""


def _independence_sql(a: str, b: str, weight: str | None, group: str | None, source: str) -> str:
    w = f"sum({weight})" if weight else "count(*)"
    g = [group] if group else []
    sel = "".join(f"{c}, " for c in g)
    by = f"GROUP BY {group}" if group else ""
    on = "".join(f" AND c.{c} = {{t}}.{c}" for c in g)
    return f"""
WITH c AS (SELECT {sel}{a}, {b}, {w}::DOUBLE AS o FROM {source} GROUP BY {sel}{a}, {b}),
r AS (SELECT {sel}{a}, sum(o) AS rt FROM c GROUP BY {sel}{a}),
k AS (SELECT {sel}{b}, sum(o) AS ct FROM c GROUP BY {sel}{b}),
n AS (SELECT {sel}sum(o) AS n, count(DISTINCT {a}) AS nr, count(DISTINCT {b}) AS nc FROM c {by}),
e AS (SELECT {"".join(f"c.{c}, " for c in g)}c.o, r.rt * k.ct / n.n AS e, n.n, n.nr, n.nc
      FROM c JOIN r ON c.{a} = r.{a}{on.format(t="r")}
             JOIN k ON c.{b} = k.{b}{on.format(t="k")}
             JOIN n ON TRUE{on.format(t="n")}),
s AS (SELECT {sel}sum((o - e) * (o - e) / e) + max(n) - sum(e) AS statistic,
             ((max(nr) - 1) * (max(nc) - 1))::BIGINT AS dof FROM e {by})
SELECT {sel}statistic, dof, {_chi2_p_sql("statistic", "dof")} AS p_value FROM s
"""


GRADE_FLAG_INDEPENDENCE_SQL = _independence_sql(
    "grade", "flag", None, None,
    f"(SELECT DISTINCT meas_id, grade, flag FROM {_FIRST_COPY} "
    "WHERE grade IS NOT NULL AND flag IS NOT NULL)",
)

GRADE_FLAG_WEIGHTED_INDEPENDENCE_SQL = _independence_sql(
    "grade", "flag", "weight", None,
    f"(SELECT DISTINCT meas_id, grade, flag, weight FROM {_FIRST_COPY} "
    "WHERE grade IS NOT NULL AND flag IS NOT NULL AND weight IS NOT NULL)",
)

GRADE_FLAG_INDEPENDENCE_BY_MONTH_SQL = _independence_sql(
    "grade", "flag", None, "month",
    "(SELECT DISTINCT meas_id, grade, flag, "
    f"date_trunc('month', timezone('UTC', observed_at))::DATE AS month FROM {_FIRST_COPY} "
    "WHERE grade IS NOT NULL AND flag IS NOT NULL)",
)

GRADE_STRATUM_INDEPENDENCE_SQL = _independence_sql(
    "stratum", "grade", None, None,
    f"(SELECT DISTINCT meas_id, stratum, grade FROM {_FIRST_COPY} "
    "WHERE stratum IS NOT NULL AND grade IS NOT NULL)",
)

STRATUM_GRADE_SCREENING_SQL = f"""
WITH r AS (SELECT stratum, upper(trim(grade)) AS grade FROM {_FIRST_COPY}
           WHERE stratum IS NOT NULL AND grade IS NOT NULL),
g AS (SELECT grade, count(*) / (SELECT count(*) FROM r) AS share FROM r GROUP BY grade),
n AS (SELECT stratum, count(*) AS n FROM r GROUP BY stratum),
o AS (SELECT stratum, grade, count(*) AS o FROM r GROUP BY ALL),
s AS (SELECT stratum, n, sum((coalesce(o, 0) - n * share) ** 2 / (n * share)) AS statistic,
             count(*) - 1 AS dof
      FROM n CROSS JOIN g LEFT JOIN o USING (stratum, grade) GROUP BY ALL),
p AS (SELECT *, CASE WHEN dof = 0 OR statistic <= 0 THEN 1.0 ELSE
        greatest(0.0, 1 - list_sum([exp((dof / 2.0 + k) * ln(statistic / 2.0) - statistic / 2.0
                                        - lgamma(dof / 2.0 + k + 1)) FOR k IN range(0, 2000)])) END AS p_value
      FROM s)
SELECT *, CASE WHEN p_value <= 0.01 THEN 'very strong' WHEN p_value <= 0.05 THEN 'strong'
               WHEN p_value <= 0.1 THEN 'low' ELSE 'none' END AS evidence FROM p
"""

ASSEMBLE_MEASUREMENT_FEATURES_SQL = f"""
SELECT DISTINCT meas_id, [x, y, weight] AS features FROM {_FIRST_COPY}
WHERE x IS NOT NULL AND y IS NOT NULL AND weight IS NOT NULL
"""

MEASUREMENT_LABELED_POINTS_SQL = f"""
WITH r AS (SELECT DISTINCT meas_id, flag, x, y, weight FROM {_FIRST_COPY}
           WHERE flag IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND weight IS NOT NULL)
SELECT meas_id, CASE WHEN flag = 'fail' THEN 1.0 ELSE 0.0 END::DOUBLE AS label, 3 AS size,
       list_filter([0, 1, 2], lambda i: [x, y, weight][i + 1] <> 0)::INTEGER[] AS indices,
       list_filter([x, y, weight], lambda v: v <> 0) AS "values"
FROM r
"""

MEASUREMENT_INGEST_SQL = """
WITH d AS (SELECT meas_id, count(*) AS deliveries FROM measurements GROUP BY meas_id)
SELECT f.meas_id, stratum, x, y, grade, flag, weight, observed_at, ingested_at, note, deliveries
FROM (SELECT DISTINCT ON (meas_id) * FROM measurements
      ORDER BY meas_id, ingested_at, source_file, line_no) f JOIN d USING (meas_id)
"""

MEASUREMENT_WEIGHTED_SUMMARY_SQL = """
WITH d AS (SELECT * FROM measurements QUALIFY
             row_number() OVER (PARTITION BY meas_id ORDER BY ingested_at, source_file, line_no) = 1),
l AS (SELECT 'x' AS "column", x::DOUBLE AS v, weight AS w FROM d
      UNION ALL SELECT 'y', y::DOUBLE, weight FROM d),
u AS (SELECT * FROM l WHERE v IS NOT NULL AND w > 0),
m AS (SELECT "column", sum(w * v) / sum(w) AS mean FROM u GROUP BY ALL)
SELECT u."column", count(*) AS n, sum(w) AS weight_sum, max(mean) AS mean,
       CASE WHEN count(*) = 1 THEN 0 ELSE
         sum(w * (v - mean) * (v - mean)) / (sum(w) - sum(w * w) / sum(w)) END AS variance,
       count(*) FILTER (WHERE v <> 0) AS num_nonzeros,
       max(v) FILTER (WHERE NOT isnan(v)) AS max, min(v) FILTER (WHERE NOT isnan(v)) AS min,
       sum(w * abs(v)) AS norm_l1, sqrt(sum(w * v * v)) AS norm_l2
FROM u JOIN m ON m."column" = u."column" GROUP BY u."column"
"""

STRATUM_DRIFT_SCREENING_SQL = """
WITH r AS (SELECT arg_min({'s': stratum, 'y': y, 'o': observed_at}, (ingested_at, source_file, line_no)) AS r
           FROM measurements GROUP BY meas_id),
v AS (SELECT r.s AS stratum, r.y AS y, r.o >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AS later FROM r
      WHERE r.s IS NOT NULL AND r.y IS NOT NULL AND NOT isnan(r.y)),
n AS (SELECT stratum, count(*) FILTER (WHERE NOT later) AS n_before, count(*) FILTER (WHERE later) AS n_since
      FROM v GROUP BY stratum HAVING n_before > 0 AND n_since > 0),
d AS (SELECT stratum, n_before, n_since,
             abs(count(*) FILTER (WHERE NOT later) OVER w / n_before
                 - count(*) FILTER (WHERE later) OVER w / n_since) AS gap
      FROM v JOIN n USING (stratum) WINDOW w AS (PARTITION BY stratum ORDER BY y)),
t AS (SELECT stratum, n_before, n_since, max(gap) AS statistic,
             max(gap) * sqrt(n_before * n_since / (n_before + n_since)) AS t
      FROM d GROUP BY stratum, n_before, n_since),
p AS (SELECT *, CASE WHEN t < 0.04 THEN 1.0 ELSE least(1.0, greatest(0.0, 2 * list_sum(
        [(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END) * exp(-2.0 * k * k * t * t) FOR k IN range(1, 400)]))) END AS p_value
      FROM t),
q AS (SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS rate FROM p)
SELECT stratum, n_before, n_since, statistic, p_value, min(rate) OVER (ORDER BY p_value DESC) AS q_value,
       min(rate) OVER (ORDER BY p_value DESC) <= 0.05 AS changed
FROM q
"""
