"""The measurement feed: typed records delivered in text drops.

A record (``meas_id``) can be delivered more than once; the copies agree in
every column except ``source_file`` and ``line_no``.  Most statistics count
each record once, so they start from :func:`distinct_records`, which keeps one
copy per ``meas_id`` of only the columns a job needs (column pruning reaches
the Parquet scan).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.runtime import join_path, written

MEASUREMENT_SCHEMA = T.StructType(
    [
        T.StructField("meas_id", T.LongType()),
        T.StructField("stratum", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("grade", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

RECORD_COLUMNS = (
    "stratum",
    "x",
    "y",
    "grade",
    "flag",
    "weight",
    "observed_at",
    "ingested_at",
    "note",
)


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Read measurement drops (Parquet) with the fixed schema."""
    return spark.read.schema(MEASUREMENT_SCHEMA).parquet(path)


def measurements_path(folder: str) -> str:
    return join_path(folder, "measurements.parquet")


def first_delivery_order():
    """Delivery order: arrival time, then drop file and line."""
    return F.struct("ingested_at", "source_file", "line_no")


def distinct_records(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ``meas_id`` with the requested record columns.

    The copy kept is the earliest delivery (arrival time, then file and
    line), so the result never depends on partitioning or row order, even if
    copies were to disagree.  The deduplication is one aggregation on
    ``meas_id``, combined map-side first; a record is delivered at
    most a few times, so no key can be hot here.
    """
    keep = [c for c in cols if c != "meas_id"]
    if not keep:
        return df.select("meas_id").distinct()
    first = df.groupBy("meas_id").agg(
        F.min_by(F.struct(*keep), first_delivery_order()).alias("_r")
    )
    return first.select("meas_id", *[F.col(f"_r.{c}").alias(c) for c in keep])


def utc_date(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = F.lit(86_400_000_000)
    day = F.floor(F.unix_micros(ts) / micros_per_day).cast("int")
    return F.date_from_unix_date(day)


def utc_month(ts):
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


_ORDER_COLUMNS = ("_first_ingested_at", "_first_source_file", "_first_line_no")


def _merge(rows: DataFrame, deliveries) -> DataFrame:
    """Earliest delivery per record plus a delivery count, keeping its order key."""
    order = F.struct(*[F.col(c) for c in _ORDER_COLUMNS])
    merged = rows.groupBy("meas_id").agg(
        F.min_by(F.struct(*RECORD_COLUMNS, *_ORDER_COLUMNS), order).alias("_r"),
        deliveries.alias("deliveries"),
    )
    return merged.select(
        "meas_id",
        *[F.col(f"_r.{c}").alias(c) for c in (*RECORD_COLUMNS, *_ORDER_COLUMNS)],
        "deliveries",
    )


def _with_order(drops: DataFrame) -> DataFrame:
    return drops.select(
        "meas_id",
        *RECORD_COLUMNS,
        F.col("ingested_at").alias("_first_ingested_at"),
        F.col("source_file").alias("_first_source_file"),
        F.col("line_no").alias("_first_line_no"),
    )


def ingest_drops(drops: DataFrame) -> DataFrame:
    """Merge drops into one clean row per record, counting its deliveries.

    The record's columns come from its earliest delivery (by arrival time,
    then file and line), which makes the result independent of row order and
    partitioning; copies agree anyway.  One aggregation on ``meas_id``.
    """
    merged = _merge(_with_order(drops), F.count(F.lit(1)))
    return merged.drop(*_ORDER_COLUMNS)


def _committed(spark: SparkSession, table: str) -> DataFrame | None:
    """Finished upserts (``version``, ``attempt``), or None before the first."""
    try:
        return spark.read.schema("version int, attempt string").parquet(join_path(table, "commits"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_drops(spark: SparkSession, table: str, drops: DataFrame) -> DataFrame:
    """Upsert measurement drops into the clean table at ``table``.

    The clean table keeps one row per ``meas_id`` and a ledger of the drop
    files already applied.  Each call merges only files missing from the
    ledger and writes a new version of the table, so readers of the previous
    one are never disturbed; re-running over the same drops, or over them in
    another order, gives the same table.  A version counts once its commit
    record is there, which is a single file written last: what an interrupted
    call leaves behind is never read.  One call may run at a time.
    Returns the new version.
    """
    commits = _committed(spark, table)
    last = commits.orderBy(F.desc("version")).first() if commits is not None else None
    attempt = f"run-{uuid.uuid4().hex}"
    fresh = drops
    if last is not None:
        ledger = spark.read.parquet(join_path(table, "ledger")).join(F.broadcast(commits), "attempt")
        fresh = drops.join(ledger.select("source_file").distinct(), "source_file", "left_anti")
    merged = _merge(_with_order(fresh), F.count(F.lit(1)))
    if last is not None:
        current = spark.read.parquet(join_path(table, "clean", f"attempt={last['attempt']}"))
        merged = _merge(current.unionByName(merged), F.sum("deliveries"))
    clean = written(merged, join_path(table, "clean", f"attempt={attempt}"))
    fresh.select("source_file").distinct().write.parquet(join_path(table, "ledger", f"attempt={attempt}"))
    record = [(last["version"] + 1 if last else 1, attempt)]
    spark.createDataFrame(record, "version int, attempt string").coalesce(1).write.mode("append").parquet(
        join_path(table, "commits")
    )
    return clean.drop(*_ORDER_COLUMNS)
