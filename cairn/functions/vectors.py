"""Dense and sparse feature columns as plain Spark types.

Dense vectors are ``array<double>``; sparse vectors are
``struct<size int, indices array<int>, values array<double>>`` with 0-based,
ascending indices (absent positions are zeros).  Plain types keep every
operation a SQL expression; convert to ML vectors at the edges with
``pyspark.ml.functions.array_to_vector`` when a model needs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble(cols: Sequence[str | Column]) -> Column:
    """Dense feature column from numeric columns, in the given order."""
    return F.array(*[(F.col(c) if isinstance(c, str) else c).cast("double") for c in cols])


def sparse_from_dense(dense: Column) -> Column:
    """Sparse struct holding only the non-zero positions of a dense array."""
    positions = F.sequence(F.lit(0), F.size(dense) - 1)
    kept = F.filter(positions, lambda i: dense[i] != 0)
    kept = F.when(F.size(dense) > 0, kept).otherwise(F.array().cast("array<int>"))
    return F.struct(
        F.size(dense).cast("int").alias("size"),
        kept.cast("array<int>").alias("indices"),
        F.transform(kept, lambda i: dense[i]).cast("array<double>").alias("values"),
    )


def dense_from_sparse(size: Column, indices: Column, values: Column) -> Column:
    """Dense array of length ``size`` with ``values`` at ``indices``, zeros elsewhere."""
    lookup = F.map_from_arrays(indices, values)
    filled = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda k: F.coalesce(F.try_element_at(lookup, k), F.lit(0.0)),
    )
    return F.when(size > 0, filled).otherwise(F.array()).cast("array<double>")


def sparse_from_columns(cols: Sequence[str]) -> Column:
    """Sparse struct over named numeric columns: positions follow ``cols``."""
    return sparse_from_dense(assemble(cols))
