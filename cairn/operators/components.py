"""Principal components of a tall, skinny matrix stored one row per table row.

The centred rows are reduced to their triangular QR factor R, which has the
same singular values and right singular vectors.  So only a d x d matrix
reaches the driver, and no squared matrix loses precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.qr import qr_r
from cairn.runtime import guard


@dataclass(frozen=True)
class Components:
    """Means of the positions, and one row and variance per component."""

    means: np.ndarray
    rows: np.ndarray
    variances: np.ndarray

    def centred(self, col: str) -> Column:
        return F.zip_with(col, F.lit(self.means.tolist()), lambda x, mean: x - mean)

    def scores(self, col: str) -> Column:
        """One number per component: the centred row times the component."""
        product = lambda x, c: x * c
        total = lambda c: F.aggregate(
            F.zip_with(self.centred(col), F.lit(c), product), F.lit(0.0), lambda s, x: s + x
        )
        return F.array(*[total(row) for row in self.rows.tolist()])


def principal_components(df: DataFrame, col: str, width: int, count: int) -> Components:
    """The ``count`` directions in which the rows of ``col`` vary most.

    The largest entry (by absolute value) of each component is positive.  A
    row of another width, or with a null or non-finite element, fails the job.
    """
    if not width:
        return Components(np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    bad = (F.size(col) != width) | F.exists(
        col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    checked = df.select(guard(F.col(col), F.coalesce(bad, F.lit(True)), f"rows must hold {width} finite numbers").alias("v"))
    row = checked.selectExpr("count(v) AS n", *[f"avg(v[{i}]) AS m{i}" for i in range(width)]).first()
    means = np.array([row[f"m{i}"] for i in range(width)], dtype=float)
    found = Components(means, np.zeros((0, width)), np.zeros(0))
    r = qr_r(checked.select(found.centred("v").alias("v")), "v", width)
    _, singular, rows = np.linalg.svd(r)
    rows = rows[:count]
    signs = np.sign(rows[np.arange(len(rows)), np.abs(rows).argmax(axis=1)])
    return Components(means, rows * signs[:, None], singular[:count] ** 2 / max(row["n"] - 1, 1))
