"""Column summaries: count, mean, variance, non-zeros, extremes and norms.

All metrics of all columns are computed in one aggregation, so a summary is
one scan with map-side partial aggregation and a shuffle of one partial row
per task (per task and group when grouped).  Results come back in long form,
one row per summarized column.

Semantics kept everywhere:

* nulls are skipped and ``n`` counts the rest; a column with ``n = 0`` gives
  no row;
* NaN is a value: it makes mean, variance and both norms NaN and counts as
  non-zero, but ``max`` and ``min`` ignore it;
* the variance divides by ``n - 1`` and is 0 when ``n = 1``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.runtime import guard, materialize

METRICS = ("n", "mean", "variance", "num_nonzeros", "max", "min", "norm_l1", "norm_l2")


def metric_struct(value: Column) -> list[Column]:
    """Aggregate expressions of every metric for one double-valued Column."""
    finite = F.when(~F.isnan(value), value)
    n = F.count(value)
    return [
        n.alias("n"),
        F.avg(value).alias("mean"),
        F.when(n == 1, F.lit(0.0)).otherwise(F.var_samp(value)).alias("variance"),
        F.count_if(value != 0).cast("bigint").alias("num_nonzeros"),
        F.max(finite).alias("max"),
        F.min(finite).alias("min"),
        F.sum(F.abs(value)).alias("norm_l1"),
        F.sqrt(F.sum(value * value)).alias("norm_l2"),
    ]


def column_summary(
    df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Summarize numeric columns, one row per (group, column).

    Output columns: ``*group_cols, column, n, mean, variance, num_nonzeros,
    max, min, norm_l1, norm_l2``.
    """
    structs = ", ".join(
        f"named_struct('column', '{c}', {metric_sql(f'CAST(`{c}` AS DOUBLE)')})" for c in cols
    )
    metrics = F.expr(f"array({structs})").alias("_metrics")
    grouped = df.groupBy(*group_cols) if group_cols else df.groupBy()
    wide = grouped.agg(metrics)
    return (
        wide.select(*group_cols, F.inline("_metrics"))
        .where(F.col("n") > 0)
        .select(*group_cols, "column", *METRICS)
    )


#: Partial results of one column: additive ones, then extremes, then centred moments.
_ADDED = ("n", "weight_sum", "squared_weights", "num_nonzeros", "norm_l1", "squares")
_PARTIAL = (*_ADDED, "max", "min", "base", "offset", "deviation")


def weighted_moments(v: np.ndarray, w: np.ndarray) -> dict[str, float]:
    """Partial results of one batch of a column; every value has a weight above zero.

    The mean is the first value plus an offset, which has digits to spare.
    """
    known, apart = v[~np.isnan(v)], v - v[0]
    offset = np.sum(w * apart) / w.sum()
    return {
        "n": len(v),
        "weight_sum": w.sum(),
        "squared_weights": np.sum(w * w),
        "num_nonzeros": np.count_nonzero(v),
        "norm_l1": np.sum(w * np.abs(v)),
        "squares": np.sum(w * v * v),
        "max": known.max() if len(known) else None,
        "min": known.min() if len(known) else None,
        "base": v[0],
        "offset": offset,
        "deviation": np.sum(w * (apart - offset) ** 2),
    }


def weighted_summary(df: DataFrame, cols: Sequence[str], weight: str) -> DataFrame:
    """Summarize numeric columns in which every row counts with its weight.

    Returns ``column, n, weight_sum, mean, variance, num_nonzeros, max, min,
    norm_l1, norm_l2``.  The variance divides the weighted squared deviation by
    ``W - sum(w^2) / W`` and is 0 when ``n = 1``; rows without a weight above
    zero are left out.

    Each batch gives its mean and its squared deviation from that mean.  They
    are merged through the distances between means, so no large sums are ever
    subtracted from each other.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = batch.column("w").to_numpy(zero_copy_only=False)
            rows = []
            for c in cols:
                used = batch.column(c).is_valid().to_numpy(zero_copy_only=False) & (w > 0)
                if used.any():
                    values = batch.column(c).to_numpy(zero_copy_only=False)[used]
                    rows.append({"column": c, **weighted_moments(values, w[used])})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("column", pa.string()), *[(p, pa.float64()) for p in _PARTIAL]])
    numbers = df.select(F.col(weight).cast("double").alias("w"), *[F.col(c).cast("double").alias(c) for c in cols])
    parts = numbers.mapInArrow(partial, "column string, " + ", ".join(f"{p} double" for p in _PARTIAL))
    # One row for each batch and column.
    parts = materialize(parts)
    # Each of the tables below has one row for each of ``cols``.
    bases = parts.groupBy("column").agg(F.min("base").alias("_from"))
    placed = parts.join(F.broadcast(bases), "column").withColumn("_at", F.col("base") - F.col("_from") + F.col("offset"))
    centres = placed.groupBy("column").agg(
        (F.sum(F.col("weight_sum") * F.col("_at")) / F.sum("weight_sum")).alias("_centre")
    )
    apart = F.col("_at") - F.col("_centre")
    total = placed.join(F.broadcast(centres), "column").groupBy("column").agg(
        *[F.sum(c).alias(c) for c in _ADDED],
        F.max("max").alias("max"),
        F.min("min").alias("min"),
        F.first(F.col("_from") + F.col("_centre")).alias("mean"),
        F.sum(F.col("deviation") + F.col("weight_sum") * apart * apart).alias("deviation"),
    )
    freedom = F.col("weight_sum") - F.col("squared_weights") / F.col("weight_sum")
    variance = F.when(F.isnan("mean"), F.col("mean")).when(F.col("n") == 1, 0.0)
    return total.select(
        "column",
        F.col("n").cast("bigint").alias("n"),
        "weight_sum",
        "mean",
        variance.otherwise(F.col("deviation") / freedom).alias("variance"),
        F.col("num_nonzeros").cast("bigint").alias("num_nonzeros"),
        "max",
        "min",
        "norm_l1",
        F.sqrt("squares").alias("norm_l2"),
    )


def metric_sql(value: str) -> str:
    """SQL text of a ``named_struct`` body with every metric of one value."""
    v = f"({value})"
    return (
        f"'n', count({v}), 'mean', avg({v}), "
        f"'variance', CASE WHEN count({v}) = 1 THEN 0.0D ELSE var_samp({v}) END, "
        f"'num_nonzeros', count_if({v} != 0), "
        f"'max', max(CASE WHEN NOT isnan({v}) THEN {v} END), "
        f"'min', min(CASE WHEN NOT isnan({v}) THEN {v} END), "
        f"'norm_l1', sum(abs({v})), 'norm_l2', sqrt(sum({v} * {v}))"
    )


def array_summary(df: DataFrame, col: str, width: int) -> DataFrame:
    """Summarize the positions of a fixed-width ``array<double>`` column.

    One row per position ``0..width-1``.  Every row must hold exactly
    ``width`` elements; a row of another length fails the job.  The width
    check rides in the same aggregation, so this is still one scan.  The
    aggregate is written as SQL text: one expression per position, built in
    the JVM in one call however wide the array is.
    """
    arr = f"`{col}`"
    structs = ", ".join(
        f"named_struct('position', {i}, {metric_sql(f'CAST({arr}[{i}] AS DOUBLE)')})"
        for i in range(width)
    )
    wide = df.selectExpr(
        f"min(size({arr})) AS _min_w", f"max(size({arr})) AS _max_w", f"array({structs}) AS _metrics"
    )
    bad = (F.col("_min_w") != width) | (F.col("_max_w") != width)
    checked = wide.select(
        guard(F.col("_metrics"), bad, f"feature arrays must all have {width} elements").alias(
            "_metrics"
        )
    )
    return (
        checked.select(F.inline("_metrics"))
        .where(F.col("n") > 0)
        .select(F.col("position").cast("int"), *METRICS)
    )


def sparse_summary(
    df: DataFrame, features: str, size: int, total_rows: int
) -> DataFrame:
    """Summarize sparse vectors ``struct<size, indices, values>`` by position.

    Absent positions are zeros and count toward every metric.  Only the listed
    entries are exploded; the implicit zeros are folded in algebraically
    (Chan et al.'s pairwise update with a block of ``n - m`` zeros), so the
    work is proportional to the non-zeros, not to ``rows * size``.

    ``size`` and ``total_rows`` come from one small global aggregate that the
    caller runs first (see ``sparse_shape``).
    """
    n = F.lit(total_rows).cast("bigint")
    entries = df.select(
        F.inline(F.arrays_zip(F.col(f"{features}.indices"), F.col(f"{features}.values")))
    ).toDF("position", "value")
    listed = entries.groupBy("position").agg(
        F.count("value").alias("m"),
        F.avg("value").alias("mean_l"),
        F.coalesce(F.var_pop("value"), F.lit(0.0)).alias("var_l"),
        F.count_if(F.col("value") != 0).cast("bigint").alias("num_nonzeros"),
        F.max(F.when(~F.isnan("value"), F.col("value"))).alias("max_l"),
        F.min(F.when(~F.isnan("value"), F.col("value"))).alias("min_l"),
        F.sum(F.abs("value")).alias("l1"),
        F.sum(F.col("value") * F.col("value")).alias("l2sq"),
    )
    spark = df.sparkSession
    positions = spark.range(size).select(F.col("id").cast("int").alias("position"))
    joined = positions.join(listed, "position", "left")
    m = F.coalesce(F.col("m"), F.lit(0)).cast("double")
    mean_l = F.coalesce(F.col("mean_l"), F.lit(0.0))
    nd = n.cast("double")
    # Sum of squared deviations of the listed values plus the implicit zeros.
    m2 = F.coalesce(F.col("var_l"), F.lit(0.0)) * m + mean_l * mean_l * m * (nd - m) / nd
    has_zeros = m < nd
    return joined.select(
        F.col("position"),
        n.alias("n"),
        (mean_l * m / nd).alias("mean"),
        F.when(n == 1, F.lit(0.0)).otherwise(m2 / (nd - 1)).alias("variance"),
        F.coalesce(F.col("num_nonzeros"), F.lit(0)).cast("bigint").alias("num_nonzeros"),
        F.when(F.col("max_l").isNull(), F.lit(0.0))
        .when(has_zeros, F.greatest(F.col("max_l"), F.lit(0.0)))
        .otherwise(F.col("max_l"))
        .alias("max"),
        F.when(F.col("min_l").isNull(), F.lit(0.0))
        .when(has_zeros, F.least(F.col("min_l"), F.lit(0.0)))
        .otherwise(F.col("min_l"))
        .alias("min"),
        F.coalesce(F.col("l1"), F.lit(0.0)).alias("norm_l1"),
        F.sqrt(F.coalesce(F.col("l2sq"), F.lit(0.0))).alias("norm_l2"),
    )


def sparse_shape(df: DataFrame, features: str) -> tuple[int, int]:
    """(rows, size) of a sparse-vector column; rows of different sizes fail."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(f"{features}.size").alias("lo"),
        F.max(f"{features}.size").alias("hi"),
    ).first()
    if row["rows"] and row["lo"] != row["hi"]:
        raise ValueError(
            f"sparse vectors of different sizes ({row['lo']} and {row['hi']})"
        )
    return int(row["rows"]), int(row["hi"] or 0)
