"""Cumulative counts and average ranks without a single-task window.

Ranking needs a running count over sorted values.  A window ordered over the
whole table runs in one task, so instead:

1. count rows per distinct value (map-side combined; a hot value becomes
   one row with a large count, so skewed keys cost nothing extra);
2. cut the values into ranges at approximate quantiles (a one-scan sketch,
   fixed as literals so every branch of the plan sees the same ranges);
3. run the running count inside each range (a window partitioned by range,
   so ranges run in parallel);
4. add each range's offset, a running total over the small table of range
   totals (at most one row per range and group).

The cut points only balance the work; they never change the answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import with_range_bucket

DEFAULT_BUCKETS = None
MIN_BUCKETS = 64
# Most values of a column that count as frequent.
FREQUENT_VALUES = 16


def bucket_count(df: DataFrame, buckets: int | None = DEFAULT_BUCKETS) -> int:
    """Number of value ranges: given, or twice the shuffle partitions (at least 64).

    The running-count windows run one range per task, so the range count
    follows the cluster's parallelism; the table of range totals that gets
    a single ordered window stays this small.
    """
    if buckets:
        return int(buckets)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_BUCKETS, 2 * partitions)


class Cuts(list):
    """Ascending cut points of one column, with the values that fill many ranges.

    ``frequent`` has at most ``FREQUENT_VALUES`` values; any other value has a
    share of the rows of about ``1 / FREQUENT_VALUES`` at most.
    """

    def __init__(self, points: Sequence[float | None]):
        found = Counter(p for p in points if p is not None)
        super().__init__(sorted(found))
        self.frequent = [p for p in self if found[p] * FREQUENT_VALUES > len(points) + 1]


def quantile_cuts(
    df: DataFrame, cols: Sequence[str], buckets: int | None = DEFAULT_BUCKETS
) -> dict[str, Cuts]:
    """Approximate quantile cut points of several columns in one pass.

    One scan with a mergeable sketch per column and no shuffle; the result is
    ``buckets - 1`` numbers per column, whatever the data size.
    """
    cols = list(cols)
    buckets = bucket_count(df, buckets)
    if buckets <= 1 or not cols:
        return {c: Cuts([]) for c in cols}
    probs = [i / buckets for i in range(1, buckets)]
    found = df.approxQuantile(cols, probs, 1.0 / (4 * buckets))
    return {c: Cuts(cuts) for c, cuts in zip(cols, found)}


def join_on_value(
    rows: DataFrame, table: DataFrame, on: Sequence[str], value: str, cuts: Cuts, how: str = "inner"
) -> DataFrame:
    """Join ``table``, which has each key once, onto ``rows``; ``value`` is one of the keys.

    Rows with a frequent value meet it where they are, through a broadcast of
    at most ``FREQUENT_VALUES`` rows for each combination of the other keys,
    so use it where those are few.  All other rows are shuffled, and no value
    among them is common enough to fill a task.  If every row has a match,
    ``how="left"`` gives the same result and keeps ``rows`` from being the side
    that is broadcast, which would leave the join to the few tasks of ``table``.
    """
    if not cuts.frequent:
        return rows.join(table, list(on), how)
    often = F.col(value).isin(cuts.frequent)
    near = rows.where(often).join(F.broadcast(table.where(often)), list(on), how)
    return near.unionByName(rows.where(~often).join(table.where(~often), list(on), how))


def value_counts(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows per (group, distinct value): ``*group_cols, value, c``."""
    return df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("c"))


def cumulative_counts(
    counts: DataFrame,
    value: str,
    cuts: Sequence[float],
    group_cols: Sequence[str] = (),
    count_col: str = "c",
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Running counts over the distinct values of each group.

    ``counts`` has one row per (group, value) with its multiplicity in
    ``count_col``; ``cuts`` come from :func:`quantile_cuts`.  Returns those
    rows plus ``cum`` (rows up to and including the value within its group)
    and ``n`` (rows in the group).

    ``counts`` is read twice.  If that is costly, ``totals_from`` names a
    cheaper table that adds up to the same ``count_col`` for every value.
    """
    groups = list(group_cols)
    bucketed = with_range_bucket(counts, value, cuts, "_b")
    in_bucket = Window.partitionBy(*groups, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = bucketed.withColumn("_cum_b", F.sum(count_col).over(in_bucket))
    summed = bucketed if totals_from is None else with_range_bucket(totals_from, value, cuts, "_b")
    totals = summed.groupBy(*groups, "_b").agg(F.sum(count_col).alias("_t"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups,
        "_b",
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(whole).alias("n"),
    )
    joined = local.join(offsets, [*groups, "_b"])
    return joined.select(
        *counts.columns,
        (F.col("_off") + F.col("_cum_b")).alias("cum"),
        F.col("n"),
    )


def average_ranks(
    df: DataFrame,
    value: str,
    group_cols: Sequence[str] = (),
    buckets: int | None = DEFAULT_BUCKETS,
    cuts: Cuts | None = None,
) -> DataFrame:
    """Average rank of every distinct value: ``*group_cols, value, c, rank, n``.

    Ranks run 1..n within each group; a value shared by ``c`` rows whose
    running count through it is ``cum`` gets ``cum - (c - 1) / 2``.
    """
    if cuts is None:
        cuts = quantile_cuts(df, [value], buckets)[value]
    counted = value_counts(df, value, group_cols)
    cum = cumulative_counts(counted, value, cuts, group_cols)
    return cum.select(
        *group_cols,
        value,
        "c",
        (F.col("cum") - (F.col("c") - F.lit(1)) / F.lit(2.0)).alias("rank"),
        "n",
    )


def contiguous_index(df: DataFrame, key: str, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Number rows 0..n-1 in ascending order of a unique key.

    Returns every column of ``df`` plus ``i`` (rows with a smaller key) and
    ``num_rows``.  The key must be unique; the running count is the same
    bucketed scheme as :func:`cumulative_counts`, with no table-wide window.
    """
    cuts = quantile_cuts(df, [key], buckets)[key]
    bucketed = with_range_bucket(df, key, cuts, "_b")
    in_bucket = Window.partitionBy("_b").orderBy(key)
    local = bucketed.withColumn("_i_b", F.row_number().over(in_bucket))
    totals = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_t"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy()).alias("num_rows"),
    )
    cols = [c for c in df.columns]
    return local.join(offsets, "_b").select(
        (F.col("_off") + F.col("_i_b") - F.lit(1)).cast("bigint").alias("i"),
        *cols,
        F.col("num_rows").cast("bigint"),
    )
