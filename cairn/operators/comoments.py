"""Counts, means and co-moments of every pair of positions of wide rows.

A matrix of ``d`` columns has ``d (d + 1) / 2`` pairs, too many for one
aggregate expression each.  Here a batch of rows becomes one block of ``d x d``
counts, means and sums of centred products, computed by matrix products.
Blocks merge exactly like the moments of a single column: first within a task,
then row by row of the matrix across tasks.  A task holds a few blocks,
whatever the number of rows.

Each pair counts the rows in which both elements are present.  Values are
centred in every batch before anything is squared, so a constant column has a
deviation of exactly zero however large its value is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a pair's rows have: their number, those with a value that is not finite,
#: means and squared deviations of both positions, and the sum of centred products.
PARTS = ("n", "odd", "mean_i", "mean_j", "dev_i", "dev_j", "co")
Block = dict[str, np.ndarray]


def _pair(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Mean and squared deviation of ``x`` and its centred product with ``y``, in two passes."""
    mean = x[0] + (x - x[0]).mean()
    other = y[0] + (y - y[0]).mean()
    return mean, ((x - mean) ** 2).sum(), ((x - mean) * (y - other)).sum()


def block_of(values: np.ndarray, present: np.ndarray) -> Block:
    """The block of one batch: ``values`` has a row for each row, ``present`` tells nulls apart."""
    finite = present & np.isfinite(values)
    first = values[finite.argmax(axis=0), np.arange(values.shape[1])] if len(values) else 0.0
    first = np.where(finite.any(axis=0), first, 0.0)
    x = np.where(finite, values - first, 0.0) if len(values) else values
    centre = x.sum(axis=0) / np.maximum(finite.sum(axis=0), 1)
    x = np.where(finite, x - centre, 0.0)
    seen = finite.astype(float)
    n = seen.T @ seen
    sums, squares = x.T @ seen, (x * x).T @ seen
    each = np.maximum(n, 1)
    mean = (first + centre)[:, None] + sums / each
    dev = np.maximum(squares - sums * sums / each, 0.0)
    co = x.T @ x - sums * sums.T / each
    # Where nulls of the other position leave values far from the centre, digits are lost.
    for i, j in np.argwhere((dev < 1e-6 * squares) & (n > 0)).tolist():
        both = finite[:, i] & finite[:, j]
        mean[i, j], dev[i, j], co[i, j] = _pair(values[both, i], values[both, j])
        co[j, i] = co[i, j]
    odd = (present.astype(float).T @ present.astype(float)) - n
    return dict(zip(PARTS, (n, odd, mean, mean.T, dev, dev.T, co)))


def merged(a: Block, b: Block) -> Block:
    """The block of all rows of ``a`` and ``b``."""
    n = a["n"] + b["n"]
    share = b["n"] / np.maximum(n, 1)
    weight = a["n"] * share
    step_i, step_j = b["mean_i"] - a["mean_i"], b["mean_j"] - a["mean_j"]
    none = a["n"] == 0
    return {
        "n": n,
        "odd": a["odd"] + b["odd"],
        "mean_i": np.where(none, b["mean_i"], a["mean_i"] + share * step_i),
        "mean_j": np.where(none, b["mean_j"], a["mean_j"] + share * step_j),
        "dev_i": a["dev_i"] + b["dev_i"] + weight * step_i**2,
        "dev_j": a["dev_j"] + b["dev_j"] + weight * step_j**2,
        "co": a["co"] + b["co"] + weight * step_i * step_j,
    }


def _rows(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of a batch of arrays, and which of them are present."""
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes != width).any():
        raise ValueError(f"rows must all have {width} elements")
    flat = column.flatten()
    present = flat.is_valid().to_numpy(zero_copy_only=False)
    return (
        flat.to_numpy(zero_copy_only=False).astype(float).reshape(-1, width),
        present.reshape(-1, width),
    )


def co_moments(df: DataFrame, col: str, width: int) -> DataFrame:
    """``i, j, n, odd, mean_i, mean_j, dev_i, dev_j, co`` for every pair ``i <= j`` of positions.

    ``col`` is an array of ``width`` numbers.  ``n`` counts the rows in which
    both elements are present and finite, ``odd`` those in which both are
    present and one is not finite.  Null arrays are skipped; arrays of another
    width fail the job.
    """
    upper = [slice(i, None) for i in range(width)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = block_of(np.zeros((0, width)), np.zeros((0, width), dtype=bool))
        for batch in batches:
            if batch.num_rows:
                total = merged(total, block_of(*_rows(batch.column(0), width)))
        parts = [pa.array([total[p][i, s] for i, s in enumerate(upper)], pa.list_(pa.float64())) for p in PARTS]
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *parts], ["i", *PARTS])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, Block] = {}
        for batch in batches:
            for k, i in enumerate(batch.column("i").to_pylist()):
                part = {p: batch.column(p)[k].values.to_numpy() for p in PARTS}
                rows[i] = merged(rows[i], part) if i in rows else part
        for i, row in rows.items():
            js = np.arange(i, width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(js), i, dtype=np.int32)), pa.array(js), *[pa.array(row[p]) for p in PARTS]],
                ["i", "j", *PARTS],
            )

    arrays = df.where(F.col(col).isNotNull()).select(F.col(col).cast("array<double>").alias("x"))
    blocks = arrays.mapInArrow(gather, "i int, " + ", ".join(f"{p} array<double>" for p in PARTS))
    return blocks.repartition("i").mapInArrow(combine, "i int, j int, " + ", ".join(f"{p} double" for p in PARTS))


def correlations(moments: DataFrame) -> DataFrame:
    """``i, j, value``: Pearson correlation of each pair, within [-1, 1].

    Null for fewer than two rows or where a position is constant; NaN where a
    value is not finite.
    """
    r = F.col("co") / (F.sqrt("dev_i") * F.sqrt("dev_j"))
    varied = (F.col("n") >= 2) & (F.col("dev_i") > 0) & (F.col("dev_j") > 0)
    return moments.select(
        "i",
        "j",
        F.when(F.col("odd") > 0, F.lit(float("nan")))
        .when(varied & (F.col("i") == F.col("j")), 1.0)
        .when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        .alias("value"),
    )
