"""Pearson and Spearman correlation, overall, per group and as matrices.

Pearson uses Spark's one-pass co-moment aggregates (``covar_samp``,
``stddev_samp``), which merge partial results stably.  A constant column or
fewer than two rows gives null instead of failing on a division by zero.

Spearman is Pearson on average ranks.  Ranks come from
:mod:`cairn.operators.ranks` (bucketed running counts, no single-task
window).  Rows are first collapsed to distinct ``(x, y)`` pairs with their
multiplicity, and the ranks of x are joined onto the pairs; a frequent value, which
may still have many partners, meets its rank without a shuffle.  The ranks of y
are never joined: all rows with one y share its rank, so the sum of their x ranks
is enough.  Ranks are centred on their known mean ``(n + 1) / 2`` before any
product is summed, which keeps the sums free of cancellation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators import ranks


def usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def pearson_expr(x: Column, y: Column) -> Column:
    """Sample correlation of two double Columns as an aggregate expression."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def pearson(df: DataFrame, x: str, y: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``*group_cols, n, pearson`` over rows where both values are usable."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    clean = df.where(usable(xs) & usable(ys)).select(*group_cols, xs.alias("x"), ys.alias("y"))
    grouped = clean.groupBy(*group_cols) if group_cols else clean.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        _bounded(pearson_expr(F.col("x"), F.col("y"))).alias("pearson"),
    )


def _bounded(r: Column) -> Column:
    """Clamp rounding overshoot so a correlation stays inside [-1, 1]."""
    return F.when(r.isNull() | F.isnan(r), r).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def spearman(
    df: DataFrame,
    x: str,
    y: str,
    group_cols: Sequence[str] = (),
    buckets: int | None = ranks.DEFAULT_BUCKETS,
    cut_source: DataFrame | None = None,
) -> DataFrame:
    """``*group_cols, n, spearman``: Pearson correlation of average ranks.

    Rows with a null or NaN in either column are left out before ranking.
    ``cut_source`` (with columns ``x`` and ``y``) is where the range cut
    points are sketched; any table with roughly the same values will do,
    such as the raw input before deduplication, which saves a pass.
    """
    groups = list(group_cols) or ["_all"]
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    source = df if group_cols else df.withColumn("_all", F.lit(0))
    clean = source.where(usable(xs) & usable(ys)).select(*groups, xs.alias("_x"), ys.alias("_y"))
    sketched = clean if cut_source is None else cut_source.select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    ).where(usable(F.col("_x")) & usable(F.col("_y")))
    cuts = ranks.quantile_cuts(sketched, ["_x", "_y"], buckets)
    pairs = clean.groupBy(*groups, "_x", "_y").agg(F.count(F.lit(1)).alias("c"))

    def ranked(counts: DataFrame, col: str, totals_from: DataFrame | None = None) -> DataFrame:
        cum = ranks.cumulative_counts(counts, col, cuts[col], groups, totals_from=totals_from)
        centre = (F.col("n") + F.lit(1)) / F.lit(2.0)
        return cum.withColumn("r", F.col("cum") - (F.col("c") - F.lit(1)) / F.lit(2.0) - centre)

    rx = ranked(pairs.groupBy(*groups, "_x").agg(F.sum("c").alias("c")), "_x")
    # The number of groups is open, and so is the size of their frequent values.
    split = ranks.Cuts([]) if group_cols else cuts["_x"]
    placed = ranks.join_on_value(pairs, rx.select(*groups, "_x", "r"), [*groups, "_x"], "_x", split, "left")
    # Rows with the same y share its rank, so their x ranks are summed before it is known.
    by_y = placed.groupBy(*groups, "_y").agg(F.sum("c").alias("c"), F.sum(F.col("c") * F.col("r")).alias("_rx"))
    ry = ranked(by_y, "_y", totals_from=pairs)
    zero = F.lit(0.0)
    square = F.col("c") * F.col("r") * F.col("r")
    # The sums come from different tables; stacking them and summing once per
    # group avoids joining aggregates.
    parts = rx.select(*groups, "n", square.alias("sxx"), zero.alias("syy"), zero.alias("sxy")).unionByName(
        ry.select(*groups, "n", zero.alias("sxx"), square.alias("syy"), (F.col("_rx") * F.col("r")).alias("sxy"))
    )
    # Without groups this is one row even when no record is usable.
    sums = parts.groupBy(*group_cols).agg(
        F.max("n").alias("n"), F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"),
        F.sum("sxy").alias("sxy"),
    )
    rho = F.when(
        (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    return sums.select(*group_cols, n, _bounded(rho).alias("spearman"))


def pearson_and_spearman(
    df: DataFrame,
    x: str,
    y: str,
    group_cols: Sequence[str] = (),
    cut_source: DataFrame | None = None,
) -> DataFrame:
    """``*group_cols, n, pearson, spearman`` over rows where both values are usable."""
    groups = list(group_cols) or ["_all"]
    p = pearson(df if group_cols else df.withColumn("_all", F.lit(0)), x, y, groups)
    s = spearman(df, x, y, group_cols, cut_source=cut_source)
    if not group_cols:
        s = s.withColumn("_all", F.lit(0))
    both = p.select(*groups, "n", "pearson", F.lit(None).cast("double").alias("spearman")).unionByName(
        s.select(*groups, "n", F.lit(None).cast("double").alias("pearson"), "spearman")
    )
    return both.groupBy(*groups).agg(
        F.max("n").alias("n"),
        F.max("pearson").alias("pearson"),
        F.max("spearman").alias("spearman"),
    ).select(*group_cols, "n", "pearson", "spearman")
