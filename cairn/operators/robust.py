"""Exact medians, and a line that wild readings can't pull away.

Both work by repeated scans that each return a handful of numbers, so they
hold no column in memory.  Give them a stored table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows between two bounds that are few enough to be sorted at once.
FEW = 10_000
#: Rank error of the sketch that narrows the bounds.
RANK_ERROR = 0.001
MAX_SCANS = 200


def kth_value(rows: DataFrame, n: int, k: int) -> float:
    """The value with ``k`` smaller or equal ones before it among the ``n`` of column ``v``."""
    while n > FEW:
        margin = 2 * RANK_ERROR
        ends = [max(0.0, k / n - margin), min(1.0, k / n + margin)]
        low, high = rows.approxQuantile("v", ends, RANK_ERROR)
        v = F.col("v")
        found = rows.agg(
            F.count_if(v < low).alias("below"),
            F.count_if(v <= low).alias("through_low"),
            F.count_if(v < high).alias("before_high"),
            F.count_if(v <= high).alias("through_high"),
        ).first()
        if found.below <= k < found.through_low:
            return low
        if found.before_high <= k < found.through_high:
            return high
        if k < found.below:
            rows, n = rows.where(v < low), found.below
        elif k >= found.through_high:
            rows, n, k = rows.where(v > high), n - found.through_high, k - found.through_high
        else:
            rows = rows.where((v > low) & (v < high))
            n, k = found.before_high - found.through_low, k - found.through_low
    return rows.orderBy("v").offset(k).first()["v"]


def exact_median(df: DataFrame, value: Column) -> float | None:
    """The median of ``value`` over the rows where it is a number; None without any.

    A sketch gives two bounds around the middle, a scan counts what lies
    outside them, and the next sketch sees only the rows between.  An even
    number of rows has the mean of its middle two.
    """
    rows = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = rows.count()
    if not n:
        return None
    middle = kth_value(rows, n, (n - 1) // 2)
    if n % 2:
        return middle
    v = F.col("v")
    after = rows.agg(F.count_if(v <= middle).alias("through"), F.min(F.when(v > middle, v)).alias("next")).first()
    return middle if after.through > n // 2 else (middle + after.next) / 2


@dataclass(frozen=True)
class Line:
    """``level`` at ``centre``, rising by ``slope``."""

    level: float
    slope: float
    centre: float

    @property
    def intercept(self) -> float:
        return self.level - self.slope * self.centre

    def at(self, x: Column) -> Column:
        return F.lit(self.level) + F.lit(self.slope) * (x - F.lit(self.centre))


def huber_line(df: DataFrame, x: str, y: str, limit: float) -> Line:
    """The line with the smallest Huber loss: squared up to ``limit``, linear beyond it.

    Each scan sums the loss and its first and second derivatives at one
    candidate.  A Newton step follows; where that doesn't lower the loss, a
    step of reweighted least squares does.  ``x`` and ``y`` must be finite;
    a constant ``x`` raises ValueError.
    """
    shape = df.agg(F.avg(x).alias("centre"), F.stddev_pop(x).alias("sd"), F.min(x) == F.max(x)).first()
    if shape[2] or not shape["sd"]:
        raise ValueError("x is constant, so it determines no line")
    u = (F.col(x) - shape["centre"]) / shape["sd"]
    level = exact_median(df, F.col(y))

    def sums(at: np.ndarray):
        """Loss, gradient, and the matrices of the Newton and the reweighted step."""
        rows = df.select(u.alias("u"), (F.col(y) - float(at[0]) - float(at[1]) * u).alias("r"))
        inside = F.abs("r") <= limit
        w = F.when(inside, 1.0).otherwise(limit / F.abs("r"))
        loss = F.when(inside, F.col("r") * F.col("r") / 2).otherwise(limit * F.abs("r") - limit * limit / 2)
        near = inside.cast("double")
        terms = [loss, w * F.col("r"), w * F.col("r") * F.col("u")]
        terms += [k * p for k in (near, w) for p in (F.lit(1.0), F.col("u"), F.col("u") * F.col("u"))]
        s = rows.agg(*[F.sum(t).alias(f"s{i}") for i, t in enumerate(terms)]).first()
        return s[0], np.array(s[1:3]), *(np.array([[s[i], s[i + 1]], [s[i + 1], s[i + 2]]]) for i in (3, 6))

    best = np.array([level, 0.0])
    loss, gradient, newton, weighted = sums(best)
    for _ in range(MAX_SCANS):
        safe = np.linalg.solve(weighted, gradient)
        usable = np.linalg.cond(newton) < 1e12 if newton.any() else False
        steps = [np.linalg.solve(newton, gradient), safe] if usable else [safe]
        # Newton steps double the right digits each time, the others add a few.
        if np.abs(steps[0]).max() <= (1e-7 if usable else 1e-10) * limit:
            best = best + steps[0]
            break
        for step in steps:
            found = sums(best + step)
            if found[0] < loss:
                best, (loss, gradient, newton, weighted) = best + step, found
                break
        else:
            break  # No step lowers the loss any more: it is at its minimum to double precision.
    else:
        raise RuntimeError(f"no line found in {MAX_SCANS} scans")
    return Line(float(best[0]), float(best[1] / shape["sd"]), float(shape["centre"]))
