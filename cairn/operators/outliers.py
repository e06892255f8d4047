"""Rows whose combination of values is unusual, given how the positions vary together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.comoments import co_moments

#: Smallest eigenvalue of a correlation matrix that still counts as full rank.
MIN_EIGENVALUE = 1e-12


def squared_distance(df: DataFrame, col: str, width: int) -> Column:
    """Mahalanobis distance, squared, of each row of ``col`` from the mean of ``df``.

    The covariance matrix comes from mergeable blocks of co-moments; only its
    ``width * width`` numbers reach the driver.  Every row then turns into
    ``width`` uncorrelated numbers of variance 1, whose squares add up to the
    distance.  Equal rows get equal distances wherever they are computed.

    Raises ValueError for a null array, a null or non-finite element, a
    constant position, or positions that determine each other.
    """
    found = co_moments(df, col, width).collect()
    rows = df.count()
    if any(r.odd or r.n != rows for r in found):
        raise ValueError("rows must hold finite numbers only")
    mean, sd, correlation = np.zeros(width), np.zeros(width), np.eye(width)
    for r in found:
        if r.i == r.j:
            mean[r.i], sd[r.i] = r.mean_i, np.sqrt(r.dev_i / max(rows - 1, 1))
            if not r.dev_i > 0:
                raise ValueError(f"position {r.i} is constant")
        else:
            correlation[r.i, r.j] = correlation[r.j, r.i] = r.co / np.sqrt(r.dev_i) / np.sqrt(r.dev_j)
    if np.linalg.eigvalsh(correlation)[0] <= MIN_EIGENVALUE:
        raise ValueError("some positions determine another one")
    whitening = np.linalg.inv(np.linalg.cholesky(correlation))

    scaled = F.transform(
        F.arrays_zip(F.col(col).alias("x"), F.lit(mean.tolist()).alias("mean"), F.lit(sd.tolist()).alias("sd")),
        lambda p: (p["x"] - p["mean"]) / p["sd"],
    )
    weights = F.array(*[F.lit(row.tolist()) for row in whitening])
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    def squares(z: Column) -> Column:
        parts = F.transform(weights, lambda row: total(F.zip_with(z, row, lambda a, b: a * b)))
        return total(F.transform(parts, lambda p: p * p))

    return F.transform(F.array(scaled), squares)[0]
