"""Has a group's distribution changed between two sets of rows?  Tested for many groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import with_range_bucket
from cairn.functions.pvalues import smirnov_tail
from cairn.operators import ranks
from cairn.runtime import broadcast_if_small, materialize


def two_sample_ks(df: DataFrame, value: str, later: Column, group_cols: Sequence[str]) -> DataFrame:
    """``*group_cols, n_before, n_since, statistic, p_value``, for groups with rows on both sides.

    ``later`` says on which side a row stands.  The statistic is the largest
    difference between both sides' running shares.  Values are cut into
    ranges, each range keeps its two extreme differences, and what lies below
    a range shifts both alike; so a group of any size is spread over tasks.
    Rows with a null or NaN value, or a null group, are left out.
    """
    groups = list(group_cols)
    present = F.col("v").isNotNull() & ~F.isnan("v")
    for g in groups:
        present = present & F.col(g).isNotNull()
    clean = df.select(*groups, F.col(value).cast("double").alias("v"), later.alias("_later")).where(present)
    counts = materialize(
        clean.groupBy(*groups, "v").agg(
            F.count_if(~F.col("_later")).alias("_a"), F.count_if(F.col("_later")).alias("_b")
        )
    )
    sizes = counts.groupBy(*groups).agg(F.sum("_a").alias("n_before"), F.sum("_b").alias("n_since"))
    sizes = materialize(sizes.where((F.col("n_before") > 0) & (F.col("n_since") > 0)))
    cuts = ranks.quantile_cuts(counts, ["v"])["v"]
    ranged = with_range_bucket(counts, "v", cuts, "_range").join(broadcast_if_small(sizes), groups)

    def gap(over: Window) -> Column:
        share = lambda part, n: F.coalesce(F.sum(part).over(over), F.lit(0)) / F.col(n)
        return share("_a", "n_before") - share("_b", "n_since")

    inside = Window.partitionBy(*groups, "_range").orderBy("v")
    extremes = ranged.withColumn("_gap", gap(inside)).groupBy(*groups, "n_before", "n_since", "_range").agg(
        F.max("_gap").alias("_most"), F.min("_gap").alias("_least"), F.sum("_a").alias("_a"), F.sum("_b").alias("_b")
    )
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    widest = F.greatest(F.abs(F.col("_most") + F.col("_shift")), F.abs(F.col("_least") + F.col("_shift")))
    found = extremes.withColumn("_shift", gap(earlier)).groupBy(*groups, "n_before", "n_since").agg(
        F.max(widest).alias("statistic")
    )
    before, since = F.col("n_before").cast("double"), F.col("n_since").cast("double")
    return found.withColumn(
        "p_value", smirnov_tail(F.col("statistic") * F.sqrt(before * since / (before + since)))
    )


def with_q_value(tests: DataFrame, p_value: str = "p_value") -> DataFrame:
    """Append ``q_value``: the share of false alarms if this test and all stronger ones count.

    It is the smallest ``p * tests / (tests with a p-value up to p)`` over the
    p-values from this one up.  Running counts and minima are taken within
    ranges of p-values, so the number of tests may be large.
    """
    tests = materialize(tests)
    cuts = ranks.quantile_cuts(tests, [p_value])[p_value]
    counted = ranks.cumulative_counts(ranks.value_counts(tests, p_value), p_value, cuts)
    rate = F.col(p_value) * F.col("n") / F.col("cum")
    rates = with_range_bucket(counted.select(p_value, rate.alias("_rate")), p_value, cuts, "_range")
    upward = Window.partitionBy("_range").orderBy(F.desc(p_value))
    higher = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ends = rates.groupBy("_range").agg(F.min("_rate").alias("_end"))
    ends = ends.select("_range", F.min("_end").over(higher).alias("_above"))
    smallest = rates.withColumn("_rate", F.min("_rate").over(upward)).join(ends, "_range")
    return tests.join(smallest.select(p_value, F.least("_rate", "_above").alias("q_value")), p_value).select(
        *tests.columns, "q_value"
    )
