"""QR factorization of a tall, skinny matrix stored one row per table row.

R comes from a tree of local factorizations (TSQR; Demmel et al.,
"Communication-optimal Parallel and Sequential QR and LU Factorizations",
2012): the rows of every partition are folded, one Arrow batch at a time, into
a d x d triangular factor with NumPy, and the stacked factors are reduced again in groups of bounded
fan-in until one remains.  No step holds more than ``max(batch + d, fan_in * d)``
rows, and only the final d x d factor reaches the driver.  R's diagonal is
made non-negative, which makes R unique for a full-rank matrix.

Q comes batch by batch from A R^-1, with R in the closure (d x d numbers).  For
nearly dependent columns that product is far from orthonormal, so it is
factored once more and divided by its own factor, which leaves only rounding.
Q needs full column rank: a diagonal entry at most ``1e-12`` times the largest
fails the job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAN_IN = 64
RANK_TOLERANCE = 1e-12

_FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("_part", T.LongType()),
        T.StructField("_row", T.IntegerType()),
        T.StructField("r", T.ArrayType(T.DoubleType())),
    ]
)


def _local_r(matrix: np.ndarray, width: int) -> np.ndarray:
    """Triangular factor of a stacked block, padded to width x width."""
    if matrix.shape[0] == 0:
        return np.zeros((0, width))
    r = np.linalg.qr(matrix, mode="r")
    if r.shape[0] < width:
        r = np.vstack([r, np.zeros((width - r.shape[0], width))])
    return r


def _batch_factors(width: int, col: str):
    def reduce_batches(batches):
        r, part = np.zeros((0, width)), None
        for pdf in batches:
            if pdf.empty:
                continue
            mat = np.vstack(pdf[col].to_numpy()).astype(float)
            if mat.shape[1] != width:
                raise ValueError(f"rows must all have {width} elements")
            r = _local_r(np.vstack([r, mat]), width)
            part = int(pdf["_part"].iloc[0])
        if part is not None:
            yield pd.DataFrame(
                {"_part": part, "_row": np.arange(r.shape[0], dtype="int32"), "r": list(r)}
            )

    return reduce_batches


def _merge_factors(width: int):
    def merge(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        mat = np.vstack(pdf["r"].to_numpy()).astype(float)
        r = _local_r(mat, width)
        return pd.DataFrame(
            {"_part": int(key[0]), "_row": np.arange(r.shape[0], dtype="int32"), "r": list(r)}
        )

    return merge


def _positive_diagonal(r: np.ndarray) -> np.ndarray:
    signs = np.where(np.diag(r) < 0, -1.0, 1.0)
    return r * signs[:, None]


def qr_r(df: DataFrame, col: str, width: int, fan_in: int = FAN_IN) -> np.ndarray:
    """The d x d upper-triangular factor R (non-negative diagonal) of ``col``.

    ``col`` is an ``array<double>`` of ``width`` elements per row; row order
    does not matter.  Rows without a vector (null) are not matrix rows and
    are skipped; rows of another width fail the job.
    """
    parts = df.where(F.col(col).isNotNull()).select(
        F.col(col).alias("_a"), F.spark_partition_id().cast("long").alias("_part")
    )
    level = parts.mapInPandas(_batch_factors(width, "_a"), _FACTOR_SCHEMA)
    num_parts = max(1, level.rdd.getNumPartitions())
    # Merge groups of `fan_in` partitions' factors per level until one group
    # remains; each group holds at most fan_in * width small rows.
    span = 1
    while True:
        span *= fan_in
        level = (
            level.withColumn("_part", F.floor(F.col("_part") / fan_in).cast("long"))
            .groupBy("_part")
            .applyInPandas(_merge_factors(width), _FACTOR_SCHEMA)
        )
        if span >= num_parts:
            break
    rows = level.collect()
    if not rows:
        return np.zeros((width, width))
    r = np.vstack([np.asarray(row["r"], dtype=float) for row in rows])
    r = _local_r(r, width)
    return np.triu(_positive_diagonal(r[:width]))


def r_entries(spark, r: np.ndarray) -> DataFrame:
    """Upper-triangle entries ``i, j, value`` (zeros included) of R."""
    width = r.shape[0]
    rows = [(i, j, float(r[i, j])) for i in range(width) for j in range(i, width)]
    return spark.createDataFrame(rows, "i int, j int, value double")


def _divided(col: str, keep: list[str], factors: list[np.ndarray]):
    """Batches with ``q``: the rows of ``col`` times the inverse of each factor in turn."""

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            q = np.vstack(pdf[col].to_numpy()).astype(float)
            for r in factors:
                q = np.linalg.solve(r.T, q.T).T
            out = pdf[keep].copy()
            out["q"] = list(q)
            yield out

    return solve


def qr_q(df: DataFrame, col: str, r: np.ndarray, keep: list[str]) -> DataFrame:
    """Orthonormal rows of Q, one per input row, keeping the ``keep`` columns.

    ``r`` comes from :func:`qr_r`.  Fails when it is numerically singular
    (rank-deficient A).  Rows without a vector are skipped, as in :func:`qr_r`.
    """
    diag = np.abs(np.diag(r))
    if diag.size == 0 or diag.min() <= RANK_TOLERANCE * diag.max():
        raise ValueError("the matrix is rank-deficient; Q is not defined")
    q_field = T.StructField("q", T.ArrayType(T.DoubleType()))
    rows = df.where(F.col(col).isNotNull())
    first = rows.select(col).mapInPandas(_divided(col, [], [r]), T.StructType([q_field]))
    rest = qr_r(first, "q", r.shape[0])
    schema = T.StructType([*[df.schema[k] for k in keep], q_field])
    return rows.select(*keep, col).mapInPandas(_divided(col, keep, [r, rest]), schema)
