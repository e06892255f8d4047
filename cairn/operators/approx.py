"""Approximate statistics for very large inputs, with stated error bounds.

* quantiles: Spark's mergeable quantile sketch (``percentile_approx``); the
  returned value occurs in the data and its rank is within ``n / accuracy``
  of the target rank;
* distinct counts: theta sketches, which count small groups exactly;
* Spearman from coarse ranks: values are cut into quantile ranges, every
  value takes the average rank of its range, and the correlation is computed
  on the grid of (x range, y range) counts, which has at most ``buckets^2``
  cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import with_range_bucket
from cairn.operators import ranks


def quantiles(
    df: DataFrame, cols: Sequence[str], probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """``column, probability, value``: approximate quantiles, NaN and nulls skipped."""
    probs = [float(p) for p in probabilities]
    parts = []
    for c in cols:
        v = F.col(c).cast("double")
        parts.append(
            F.struct(
                F.lit(c).alias("column"),
                F.percentile_approx(F.when(~F.isnan(v), v), probs, accuracy).alias("values"),
            )
        )
    wide = df.agg(F.array(*parts).alias("_q"))
    per_col = wide.select(F.inline("_q"))
    return per_col.select(
        "column",
        F.posexplode("values").alias("_pos", "value"),
    ).select(
        "column",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_pos") + 1).alias("probability"),
        "value",
    ).where(F.col("value").isNotNull())


def grouped_median(
    df: DataFrame, value: str, group_cols: Sequence[str], accuracy: int = 1_000
) -> DataFrame:
    """``*group_cols, n, median``: approximate median per group (a partial aggregate)."""
    v = F.col(value).cast("double")
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    return clean.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, 0.5, accuracy).alias("median"),
    )


def grouped_distinct(
    df: DataFrame, id_col: str, group_cols: Sequence[str], sketch_size: int = 14
) -> DataFrame:
    """``*group_cols, approx``: distinct ids per group, from one sketch each.

    A theta sketch keeps up to about ``2 ** sketch_size`` hashed ids: groups below that are
    counted exactly, larger ones within about ``1 / sqrt(2 ** sketch_size)``.
    A null group is its own group; null ids are not counted.
    """
    ids = F.theta_sketch_agg(F.col(id_col), sketch_size)
    return df.groupBy(*group_cols).agg(F.theta_sketch_estimate(ids).cast("bigint").alias("approx"))


def coarse_spearman(
    df: DataFrame, x: str, y: str, buckets: int = 1_000, cut_source: DataFrame | None = None
) -> DataFrame:
    """``n, spearman, buckets``: Spearman correlation from range-averaged ranks.

    Values in the same quantile range share that range's average rank, so the
    result equals Spearman's correlation when each range holds one distinct
    value, and approaches it as ``buckets`` grows.  Work after the cut-point
    pass is one aggregation to the ``(x range, y range)`` grid.  Cut points
    come from ``cut_source`` (columns ``x`` and ``y``) when given.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    clean = df.where(
        xs.isNotNull() & ~F.isnan(xs) & ys.isNotNull() & ~F.isnan(ys)
    ).select(xs.alias("_x"), ys.alias("_y"))
    sketched = clean if cut_source is None else cut_source.select(
        xs.alias("_x"), ys.alias("_y")
    ).where(~F.isnan("_x") & ~F.isnan("_y"))
    cuts = ranks.quantile_cuts(sketched, ["_x", "_y"], buckets)
    bucketed = with_range_bucket(clean, "_x", cuts["_x"], "bx")
    bucketed = with_range_bucket(bucketed, "_y", cuts["_y"], "by")
    grid = bucketed.groupBy("bx", "by").agg(F.count(F.lit(1)).alias("m"))

    def margin(col: str) -> DataFrame:
        totals = grid.groupBy(col).agg(F.sum("m").alias("c"))
        # At most `buckets` rows: a single ordered window is bounded here.
        running = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return totals.select(
            col, (F.sum("c").over(running) - (F.col("c") - F.lit(1)) / F.lit(2.0)).alias(f"r{col}")
        )

    joined = grid.join(margin("bx"), "bx").join(margin("by"), "by")
    m = F.col("m")
    n = F.sum(m)
    mean_x = F.sum(m * F.col("rbx")) / n
    mean_y = F.sum(m * F.col("rby")) / n
    moments = joined.agg(
        n.alias("n"),
        mean_x.alias("mx"),
        mean_y.alias("my"),
        F.sum(m * F.col("rbx") * F.col("rby")).alias("sxy"),
        F.sum(m * F.col("rbx") * F.col("rbx")).alias("sxx"),
        F.sum(m * F.col("rby") * F.col("rby")).alias("syy"),
    )
    cov = F.col("sxy") - F.col("n") * F.col("mx") * F.col("my")
    vx = F.col("sxx") - F.col("n") * F.col("mx") * F.col("mx")
    vy = F.col("syy") - F.col("n") * F.col("my") * F.col("my")
    rho = F.when((F.col("n") >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    return moments.select(
        F.col("n").cast("bigint"),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho)).alias("spearman"),
        F.lit(buckets).alias("buckets"),
    )
