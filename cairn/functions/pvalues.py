"""Tail probabilities of the chi-square and Kolmogorov-Smirnov statistics.

The statistics are the distributed work; a p-value is a last step on one
row per test.  Spark SQL has no gamma or error function, so the p-values are
Arrow-batched pandas UDFs over the (small) table of test results, applied on
the executors.

* Chi-square: the upper regularized gamma function Q(dof/2, x/2), by its
  power series below ``a + 1`` and by a continued fraction above.
* Kolmogorov-Smirnov (two-sided, one sample): the exact distribution by
  Marsaglia, Tsang and Wang (2003) for n <= 140 and the Pelz-Good (1976)
  asymptotic series above, with the closed forms at the extremes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.columns import normal_cdf

_EPS = 1e-16
_TINY = 1e-300
_MAX_ITER = 1_000_000


def _gamma_series_lower(a: float, x: float) -> float:
    """Regularized lower incomplete gamma P(a, x) by its power series."""
    term = 1.0 / a
    total = term
    denom = a
    for _ in range(_MAX_ITER):
        denom += 1.0
        term *= x / denom
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    else:
        raise ArithmeticError(f"the series for P({a}, {x}) did not converge")
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_fraction_upper(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) by Lentz's continued fraction."""
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(statistic: float, dof: float) -> float:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom."""
    if statistic is None or dof is None:
        return float("nan")
    if math.isnan(statistic):
        return float("nan")
    if dof <= 0:
        return 1.0
    if math.isinf(statistic):
        return 0.0
    if statistic <= 0:
        return 1.0
    a = dof / 2.0
    x = statistic / 2.0
    if x < a + 1.0:
        return max(0.0, min(1.0, 1.0 - _gamma_series_lower(a, x)))
    return max(0.0, min(1.0, _gamma_fraction_upper(a, x)))


def _durbin_cdf(d: float, n: int) -> float:
    """P(D_n < d) exactly, by the matrix method of Marsaglia, Tsang and Wang."""
    k = int(n * d) + 1
    m = 2 * k - 1
    h = k - n * d
    rows = np.arange(m)[:, None]
    cols = np.arange(m)[None, :]
    diff = rows - cols + 1
    mat = (diff >= 0).astype(float)
    powers = h ** np.arange(1, m + 1)
    mat[:, 0] -= powers
    mat[m - 1, :] -= powers[::-1]
    if 2 * h - 1 > 0:
        mat[m - 1, 0] += (2 * h - 1) ** m
    fact = np.array([math.factorial(v) if v > 0 else 1 for v in range(m + 1)], dtype=float)
    positive = diff > 0
    mat[positive] /= fact[diff[positive]]
    # Matrix power with an exponent kept aside to avoid overflow.
    scale_exp = 0
    result = np.eye(m)
    base = mat.copy()
    base_exp = 0
    power = n
    while power:
        if power & 1:
            result = result @ base
            scale_exp += base_exp
            top = np.abs(result).max()
            if top > 1e140:
                result /= 1e140
                scale_exp += 140
        power >>= 1
        if power:
            base = base @ base
            base_exp *= 2
            top = np.abs(base).max()
            if top > 1e140:
                base /= 1e140
                base_exp += 140
    value = result[k - 1, k - 1]
    if value <= 0:
        return 0.0
    log_p = math.log(value) + scale_exp * math.log(10.0) + math.lgamma(n + 1) - n * math.log(n)
    return min(1.0, math.exp(log_p))


def _pelz_good_cdf(d: float, n: int) -> float:
    """P(D_n < d) by the Pelz-Good asymptotic expansion in powers of 1/sqrt(n)."""
    root_n = math.sqrt(n)
    z = d * root_n
    z2 = z * z
    z4 = z2 * z2
    z6 = z4 * z2
    z8 = z4 * z4
    pi2 = math.pi**2
    pi4 = pi2 * pi2
    pi6 = pi4 * pi2
    half_root = math.sqrt(math.pi / 2.0)

    def series(term, start):
        total = 0.0
        for k in range(start, 100_000):
            inc = term(k)
            total += inc
            if abs(inc) <= 1e-16 * abs(total) or (inc == 0.0 and k > start + 2):
                break
        else:
            raise ArithmeticError("a series of the Kolmogorov distribution did not converge")
        return total

    # K0: the Kolmogorov limit.
    k0 = series(lambda k: math.exp(-((2 * k - 1) ** 2) * pi2 / (8.0 * z2)), 1)
    k0 *= math.sqrt(2.0 * math.pi) / z

    def half_exp(k):
        t = (k + 0.5) ** 2
        return t, math.exp(-pi2 * t / (2.0 * z2))

    # Sums over all integers k of terms in (k + 1/2)^2 are twice the sums over k >= 0;
    # sums of terms in k^2 are twice the sums over k >= 1.
    def k1_term(k):
        t, e = half_exp(k)
        return (pi2 * t - z2) * e

    k1 = half_root / (3.0 * z4) * series(k1_term, 0)

    def k2a_term(k):
        t, e = half_exp(k)
        return (6 * z6 + 2 * z4 + pi2 * (2 * z4 - 5 * z2) * t + pi4 * (1 - 2 * z2) * t * t) * e

    def k2b_term(k):
        t = float(k * k)
        return pi2 * t * math.exp(-pi2 * t / (2.0 * z2))

    k2 = half_root / (36.0 * z6 * z) * series(k2a_term, 0) - half_root / (
        18.0 * z2 * z
    ) * series(k2b_term, 1)

    def k3a_term(k):
        t, e = half_exp(k)
        return (
            pi6 * t**3 * (5 - 30 * z2)
            + pi4 * t * t * (-60 * z2 + 212 * z4)
            + pi2 * t * (135 * z4 - 96 * z6)
            - 30 * z6
            - 90 * z8
        ) * e

    def k3b_term(k):
        t = float(k * k)
        return (-pi4 * t * t + 3 * pi2 * t * z2) * math.exp(-pi2 * t / (2.0 * z2))

    k3 = half_root / (3240.0 * z6 * z4) * series(k3a_term, 0) + half_root / (
        108.0 * z6
    ) * series(k3b_term, 1)

    return k0 + k1 / root_n + k2 / n + k3 / (root_n * n)


def ks_sf(statistic: float, n: int) -> float:
    """P(D_n >= statistic) for the two-sided one-sample KS statistic."""
    if statistic is None or n is None or n <= 0 or math.isnan(statistic):
        return float("nan")
    n = int(n)
    d = float(statistic)
    if d <= 0.5 / n:
        cdf = 0.0
    elif d <= 1.0 / n:
        cdf = math.exp(math.lgamma(n + 1) + n * math.log(2 * d - 1.0 / n))
    elif d >= 1.0:
        cdf = 1.0
    elif d >= 1.0 - 1.0 / n:
        cdf = 1.0 - 2.0 * (1.0 - d) ** n
    elif n <= 140:
        cdf = _durbin_cdf(d, n)
    else:
        cdf = _pelz_good_cdf(d, n)
    return max(0.0, min(1.0, 1.0 - cdf))


@F.pandas_udf(T.DoubleType())
def _chi2_pvalue_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [chi2_sf(float(s), float(k)) if pd.notna(s) and pd.notna(k) else None
         for s, k in zip(statistic, dof)],
        dtype="float64",
    )


@F.pandas_udf(T.DoubleType())
def _ks_pvalue_udf(statistic: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(
        [ks_sf(float(s), int(k)) if pd.notna(s) and pd.notna(k) else None
         for s, k in zip(statistic, n)],
        dtype="float64",
    )


def chi2_pvalue(statistic: Column, dof: Column) -> Column:
    """Upper-tail chi-square probability as a Column (1 when dof = 0)."""
    return _chi2_pvalue_udf(statistic.cast("double"), dof.cast("double"))


def ks_pvalue(statistic: Column, n: Column) -> Column:
    """Two-sided KS tail probability P(D_n >= statistic) as a Column."""
    return _ks_pvalue_udf(statistic.cast("double"), n.cast("bigint"))


def chi2_tail(statistic: Column, dof: int) -> Column:
    """Upper-tail chi-square probability for one whole ``dof`` that all rows share.

    The tail is then a finite sum, evaluated without Python workers: a table
    with one statistic per row is as cheap to test as to read.  Above 200
    degrees of freedom the sum grows too long and the general form is used.
    """
    if dof > 200:
        return chi2_pvalue(statistic, F.lit(float(dof)))
    half = statistic / 2.0
    total = F.lit(1.0 if dof > 1 else 0.0)
    for k in range(dof // 2 - 1, 0, -1):
        total = 1.0 + total * half / (k if dof % 2 == 0 else k + 0.5)
    if dof % 2 == 0:
        tail = F.exp(-half) * total
    else:
        root = F.sqrt(statistic)
        tail = 2.0 * normal_cdf(-root) + F.sqrt(statistic * 2.0 / math.pi) * F.exp(-half) * total
    return F.when(half > 1_400.0, 0.0).when(half <= 0, 1.0).otherwise(tail)


def smirnov_tail(t: Column) -> Column:
    """Limit distribution of the two-sample statistic: P(sup of a Brownian bridge > ``t``).

    The alternating series converges fast for large ``t``, its theta-function
    twin for small ``t``; four terms of either are exact to double precision.
    """
    large = sum(((-1) ** (k - 1) * 2.0 * F.exp(-2.0 * k * k * t * t) for k in range(2, 6)), 2.0 * F.exp(-2.0 * t * t))
    odd = [F.exp(-((2 * k - 1) ** 2) * math.pi**2 / (8.0 * t * t)) for k in range(1, 5)]
    small = 1.0 - math.sqrt(2 * math.pi) / t * sum(odd[1:], odd[0])
    tail = F.when(t <= 0.04, 1.0).when(t < 1.0, small).otherwise(large)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), tail))
