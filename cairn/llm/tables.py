"""Helpers shared by the text operators: stored intermediates and hot-key joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.runtime import run_folder


#: Texts handed to a Python worker at a time.
TEXTS_PER_BATCH = 1_000


def limit_batches(spark: SparkSession, most: int = TEXTS_PER_BATCH) -> None:
    """Keep batches of texts small enough for a worker even when texts are long.

    Lowers ``spark.sql.execution.arrow.maxRecordsPerBatch`` for the session;
    a smaller setting stays as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(name))
    if rows <= 0 or rows > most:
        spark.conf.set(name, most)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Used where a result feeds several later steps: it is computed once, and a
    lost executor re-reads files instead of re-running the steps before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads it any more."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table.stored_at)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, named ``doc``, so that no name can clash with a new one."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def unpacked(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` out of ``doc``, some of them ``changed``."""
    return [changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def is_remainder(id_column: str, divisor: int, remainder: int) -> Column:
    """Whether crc32 of the id's decimal text leaves ``remainder``; false for a null id."""
    rest = F.crc32(F.col(id_column).cast("string")) % divisor
    return F.coalesce(rest == remainder, F.lit(False))
