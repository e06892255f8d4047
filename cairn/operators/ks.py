"""One-sample, two-sided Kolmogorov-Smirnov tests.

D = max over observed values v of max(S(v) - F(v), F(v) - S(v-)), where S is
the empirical CDF and S(v-) the share strictly below v.  The running counts
that give S come from :mod:`cairn.operators.ranks`, so no step sorts the
whole table in one task; F is evaluated once per distinct value.

The CDF is a function from a Column to a Column (for example
:func:`cairn.functions.columns.normal_cdf` or a logistic expression), so it
runs as a JVM expression.  A CDF value that is null, NaN or outside [0, 1]
fails the job rather than being skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import normal_cdf, with_range_bucket
from cairn.functions.pvalues import ks_pvalue
from cairn.operators import ranks
from cairn.runtime import guard

Cdf = Callable[[Column], Column]


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def ks_statistic(
    df: DataFrame,
    value: str,
    cdf: Cdf | Callable[[Column, DataFrame], Column],
    group_cols: Sequence[str] = (),
    params: DataFrame | None = None,
    buckets: int | None = ranks.DEFAULT_BUCKETS,
    cut_source: DataFrame | None = None,
) -> DataFrame:
    """``*group_cols, n, statistic`` (plus the ``params`` columns when given).

    ``params`` is an optional table with one row per group (for example the
    group's mean and standard deviation) joined onto the distinct values, so
    that ``cdf`` can refer to its columns.  ``cut_source`` (with the
    ``value`` column) is where range cut points are sketched, when a cheaper
    table with roughly the same values exists.
    """
    groups = list(group_cols)
    v = F.col(value).cast("double")
    clean = df.where(_usable(v)).select(*groups, v.alias("_v"))
    sketched = clean if cut_source is None else cut_source.select(v.alias("_v")).where(
        _usable(F.col("_v"))
    )
    cuts = ranks.quantile_cuts(sketched, ["_v"], buckets)["_v"]
    counts = with_range_bucket(ranks.value_counts(clean, "_v", groups).withColumnRenamed("c", "_c"), "_v", cuts, "_range")
    extra = [c for c in params.columns if c not in groups] if params is not None else []
    if groups:
        sizes = clean.groupBy(*groups).agg(F.count(F.lit(1)).cast("double").alias("_n"))
        counts = counts.join(sizes if params is None else sizes.join(params, groups), groups)
    else:
        counts = counts.withColumn("_n", F.lit(float(clean.count())))
    # Within a range the shares start at zero.  What lies below it shifts all of
    # them alike, so each range keeps its two extremes and is shifted once.
    inside = Window.partitionBy(*groups, "_range").orderBy("_v")
    local = counts.withColumn("_through", F.sum("_c").over(inside)).withColumn("_f", cdf(F.col("_v")))
    bad_f = F.col("_f").isNull() | F.isnan("_f") | (F.col("_f") < 0) | (F.col("_f") > 1)
    extremes = local.groupBy(*groups, "_range").agg(
        F.max(F.col("_through") / F.col("_n") - F.col("_f")).alias("_above"),
        F.max(F.col("_f") - (F.col("_through") - F.col("_c")) / F.col("_n")).alias("_below"),
        F.max(bad_f).alias("_bad"),
        F.sum("_c").alias("_c"),
        *[F.first(c).alias(c) for c in ("_n", *extra)],
    )
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_c").over(earlier), F.lit(0)) / F.col("_n")
    stat = extremes.withColumn("_shift", shift).groupBy(*groups).agg(
        F.first("_n").cast("bigint").alias("n"),
        *[F.first(c).alias(c) for c in extra],
        F.max(F.greatest(F.col("_above") + F.col("_shift"), F.col("_below") - F.col("_shift"))).alias("statistic"),
        F.max("_bad").alias("_bad"),
    )
    checked = guard(F.col("statistic"), F.col("_bad"), "the CDF returned a value outside [0, 1]")
    return stat.where(F.col("n").isNotNull()).select(*groups, "n", *extra, checked.alias("statistic"))


def with_pvalue(stat: DataFrame) -> DataFrame:
    """Append the two-sided p-value of each (statistic, n) row."""
    return stat.withColumn("p_value", ks_pvalue(F.col("statistic"), F.col("n")))


def ks_test(
    df: DataFrame, value: str, cdf: Cdf, buckets: int | None = ranks.DEFAULT_BUCKETS
) -> DataFrame:
    """``n, statistic, p_value`` of the sample in ``value`` against ``cdf``."""
    return with_pvalue(ks_statistic(df, value, cdf, buckets=buckets))


def ks_normal(
    df: DataFrame, value: str, mean: float = 0.0, sd: float = 1.0,
    buckets: int | None = ranks.DEFAULT_BUCKETS,
) -> DataFrame:
    """KS test against a normal distribution with the given mean and sd."""
    if sd <= 0:
        raise ValueError("the standard deviation must be positive")
    return ks_test(
        df, value, lambda v: normal_cdf((v - F.lit(mean)) / F.lit(sd)), buckets=buckets
    )


def ks_normal_fitted(
    df: DataFrame,
    value: str,
    group_cols: Sequence[str],
    min_n: int = 2,
    fail_on_constant: bool = False,
    buckets: int | None = ranks.DEFAULT_BUCKETS,
    cut_source: DataFrame | None = None,
) -> DataFrame:
    """Per-group KS test against a normal with the group's own mean and sd.

    Returns ``*group_cols, n, mean, sd, statistic, p_value``.  Groups with
    fewer than ``min_n`` values or a zero sd are left out, or fail the job
    when ``fail_on_constant`` is set.
    """
    v = F.col(value).cast("double")
    clean = df.where(_usable(v))
    grouped = clean.groupBy(*group_cols) if group_cols else clean.groupBy()
    params = grouped.agg(
        F.count(v).alias("_n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")
    )
    if fail_on_constant:
        params = params.withColumn(
            "sd", guard(F.col("sd"), F.col("sd").isNull() | (F.col("sd") <= 0), "sd = 0")
        )
    params = params.where((F.col("_n") >= min_n) & (F.col("sd") > 0)).select(
        *group_cols, "mean", "sd"
    )
    if not group_cols:
        # One test: its two parameters are one aggregate row, used as literals.
        row = params.first()
        if row is None:
            raise ValueError("fewer than min_n usable values, or sd = 0")
        mean, sd = float(row["mean"]), float(row["sd"])
        stat = ks_statistic(
            clean, value, lambda x: normal_cdf((x - F.lit(mean)) / F.lit(sd)),
            buckets=buckets, cut_source=cut_source,
        )
        return with_pvalue(
            stat.select("n", F.lit(mean).alias("mean"), F.lit(sd).alias("sd"), "statistic")
        )
    stat = ks_statistic(
        clean,
        value,
        lambda x: normal_cdf((x - F.col("mean")) / F.col("sd")),
        group_cols,
        params,
        buckets,
        cut_source,
    )
    return with_pvalue(stat.select(*group_cols, "n", "mean", "sd", "statistic"))
