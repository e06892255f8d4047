"""Column expressions shared by the operators.

Everything here builds plain Spark SQL expressions, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def range_bucket(value: Column, cuts: Sequence[float]) -> Column:
    """Index of the range ``value`` falls in, given ascending cut points.

    Bucket ``b`` holds values with ``cuts[b-1] < value <= cuts[b]`` (bucket 0
    everything up to ``cuts[0]``, the last bucket everything above the last
    cut).  Built as a balanced tree of CASE expressions, so each row takes
    ``log2(len(cuts))`` comparisons and the expression stays code-generated.
    """
    cuts = sorted(set(float(c) for c in cuts if c is not None and not math.isnan(c)))

    def build(lo: int, hi: int) -> Column:
        # Buckets lo..hi; cuts[lo..hi-1] separate them.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value <= F.lit(cuts[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(cuts))


def _range_bucket_sql(value: str, cuts: list[float]) -> str:
    """SQL text of the range index over sorted, distinct, finite cut points."""

    def build(lo: int, hi: int) -> str:
        if lo == hi:
            return str(lo)
        mid = (lo + hi) // 2
        return (
            f"CASE WHEN {value} < {cuts[mid]!r}D THEN {build(lo, mid)} "
            f"ELSE {build(mid + 1, hi)} END"
        )

    return build(0, len(cuts))


def with_range_bucket(df, value: str, cuts: Sequence[float], out: str):
    """Add ``out``: the index of the range that ``value`` falls in.

    Range ``b`` holds values with ``cuts[b-1] <= value < cuts[b]``.

    Short cut lists become a code-generated CASE tree; long ones use ML's
    ``Bucketizer``, a binary search in the JVM, so the expression stays small.
    Both keep equal values together and order ranges by value, which is all
    the callers need.
    """
    clean = sorted(set(float(c) for c in cuts if c is not None and math.isfinite(c)))
    if len(clean) <= 64:
        return df.withColumn(out, F.expr(_range_bucket_sql(f"`{value}`", clean)))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *clean, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=value, outputCol=out, handleInvalid="keep")
    return bucketed.transform(df).withColumn(out, F.col(out).cast("int"))


def hashed_uniform(seed: int, *keys: Column) -> Column:
    """A deterministic uniform number in [0, 1) per key and seed.

    The top 52 bits of ``xxhash64(seed, keys)`` divided by 2^52: the same
    rows get the same number whatever the partitioning, row order or retry.
    """
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return F.shiftrightunsigned(h, 12).cast("double") / F.lit(TWO_POW_52)


# Piecewise Taylor expansion of the standard normal CDF: centres every
# _CDF_STEP from -_CDF_LIMIT to _CDF_LIMIT, _CDF_DEGREE terms.  With
# |h| <= _CDF_STEP / 2 the truncation error is below 1e-17.
_CDF_STEP = 0.25
_CDF_LIMIT = 8.5
_CDF_DEGREE = 12


def _normal_taylor_table() -> list[list[float]]:
    """table[j][k]: j-th Taylor coefficient of Phi at centre k.

    Phi^(j)(c) = (-1)^(j-1) He_(j-1)(c) phi(c) for j >= 1, with He the
    probabilists' Hermite polynomials (He_(n+1) = x He_n - n He_(n-1)).
    """
    count = int(round(2 * _CDF_LIMIT / _CDF_STEP)) + 1
    centres = [-_CDF_LIMIT + k * _CDF_STEP for k in range(count)]
    table = [[0.5 * math.erfc(-c / math.sqrt(2.0)) for c in centres]]
    for j in range(1, _CDF_DEGREE + 1):
        row = []
        for c in centres:
            he_prev, he = 0.0, 1.0  # He_(-1) unused, He_0
            for n in range(j - 1):
                he_prev, he = he, c * he - n * he_prev
            density = math.exp(-c * c / 2.0) / math.sqrt(2.0 * math.pi)
            row.append((-1) ** (j - 1) * he * density / math.factorial(j))
        table.append(row)
    return table


_NORMAL_TABLE = _normal_taylor_table()
# The same table as SQL array literals, so a query plans it in one call each.
_NORMAL_TABLE_SQL = [
    "array(" + ", ".join(f"{v!r}D" for v in row) + ")" for row in _NORMAL_TABLE
]


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF as a Column, absolute error below about 1e-15.

    Spark SQL has no error function.  The value comes from the Taylor
    expansion around the nearest tabulated centre: a dozen array lookups and
    a short Horner loop, all code-generated, so a whole column of distinct
    values is evaluated in the JVM.  Arguments beyond the table are clamped
    to its edge, where Phi is 0 or 1 to double precision.  The expression
    has no CASE branches on purpose: Spark does not share common
    subexpressions inside conditional branches, which makes a branchy form
    an order of magnitude slower.  Null and NaN arguments give null and NaN.
    """
    zc = F.greatest(F.lit(-_CDF_LIMIT), F.least(F.lit(_CDF_LIMIT), z))
    idx = F.round((zc + F.lit(_CDF_LIMIT)) / F.lit(_CDF_STEP)).cast("int")
    h = zc - (idx.cast("double") * F.lit(_CDF_STEP) - F.lit(_CDF_LIMIT))
    acc = None
    for j in range(_CDF_DEGREE, -1, -1):
        coeff = F.element_at(F.expr(_NORMAL_TABLE_SQL[j]), idx + 1)
        acc = coeff if acc is None else coeff + h * acc
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(1.0), acc))
    # signum(z) * 0 is 0 for numbers and infinities, and null or NaN otherwise.
    return bounded + F.signum(z) * F.lit(0.0)


def decimal_pattern() -> str:
    """Regular expression of a decimal number: sign, fraction and exponent optional."""
    return r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_decimal(text: Column) -> Column:
    """True when the whole string is one decimal number."""
    return text.rlike("^" + decimal_pattern() + r"\z")


def trim_space(text: Column) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
