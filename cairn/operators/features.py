"""Feature tables: keyed values, dense and sparse feature columns, labels.

Dense features are ``array<double>``; sparse ones are
``struct<size int, indices array<int>, values array<double>>`` (see
:mod:`cairn.functions.vectors`).  Everything is a projection except
:func:`features_from_pairs`, which gathers a long table into one sparse
vector per id (a group holds at most ``size`` entries once duplicates are
summed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import vectors


def keyed_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` as a string and ``value`` as a double: a keyed series."""
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("double").alias("value"))


def assemble_features(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """A dense ``features`` column from numeric columns, in the given order."""
    return df.select(*keep, vectors.assemble(list(cols)).alias("features"))


def sparsify(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Replace a dense array column by its non-zero positions and values."""
    return df.select(*keep, vectors.sparse_from_dense(F.col(col)).alias(col))


def densify(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Replace a sparse struct column by a dense array with zeros where absent."""
    sparse = F.col(col)
    return df.select(
        *keep,
        vectors.dense_from_sparse(sparse["size"], sparse["indices"], sparse["values"]).alias(col),
    )


def features_from_pairs(
    df: DataFrame, id_col: str, index: str, value: str, size: int
) -> DataFrame:
    """One sparse vector per id from a long ``(id, index, value)`` table.

    Repeated indices of an id are added up; indices outside ``0..size-1``
    fail the job.
    """
    summed = df.groupBy(id_col, index).agg(F.sum(F.col(value).cast("double")).alias("_v"))
    checked = summed.withColumn(
        "_v",
        F.when(
            (F.col(index) < 0) | (F.col(index) >= size),
            F.raise_error(F.lit("a feature index lies outside the vector size")),
        ).otherwise(F.col("_v")),
    )
    gathered = checked.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(index).cast("int").alias("i"), "_v"))).alias("_e")
    )
    return gathered.select(
        id_col,
        F.struct(
            F.lit(size).cast("int").alias("size"),
            F.col("_e.i").alias("indices"),
            F.col("_e._v").alias("values"),
        ).alias("features"),
    )


def extract_features(df: DataFrame, col: str, positions: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """Columns ``f<k>`` holding positions of a dense array or sparse struct column.

    Sparse positions that are not listed read as 0.
    """
    field = df.schema[col].dataType
    if field.typeName() == "struct":
        lookup = F.map_from_arrays(F.col(f"{col}.indices"), F.col(f"{col}.values"))
        picked = [F.coalesce(F.try_element_at(lookup, F.lit(k)), F.lit(0.0)).alias(f"f{k}") for k in positions]
    else:
        picked = [F.col(col)[k].cast("double").alias(f"f{k}") for k in positions]
    return df.select(*keep, *picked)


def labeled_table(df: DataFrame, label: str, features: str) -> DataFrame:
    """``label`` as a double beside the feature column: a labeled-point table."""
    return df.select(F.col(label).cast("double").alias("label"), F.col(features).alias("features"))
