"""Structured Streaming jobs over measurement drops.

Drops arrive as Parquet files in a source folder and are read with the fixed
measurement schema.  A record can be delivered again much later, so every
job first drops repeated ``meas_id`` across the whole stream
(``dropDuplicates`` keeps the seen ids in the state store, sharded by
``meas_id`` over the shuffle partitions).  Progress lives in the checkpoint
folder: a stopped and restarted query resumes from its last committed batch,
and every sink here is exactly-once:

* the clean record table is a file sink, whose metadata log lets readers see
  only committed batches;
* running aggregates are written per batch with ``foreachBatch`` into a
  folder named by the batch id, overwritten if that batch is replayed, and
  readers take the newest batch (:func:`read_latest`).

The helpers return the started :class:`StreamingQuery`; callers choose the
trigger (``available_now`` drains what is there and stops).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.operators.summary import METRICS, metric_struct
from cairn.runtime import join_path
from cairn.sources.measurements import MEASUREMENT_SCHEMA, RECORD_COLUMNS, utc_date

SUMMARY_COLUMNS = ("x", "y", "weight")

_STATE_STORE = "spark.sql.streaming.stateStore"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
#: The seen ids are kept on the executors' disks, with one bounded cache per executor.
STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_drops(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stream of measurement rows arriving as Parquet files in ``source``."""
    reader = spark.readStream.schema(MEASUREMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def distinct_records(stream: DataFrame, late_limit: str | None = None) -> DataFrame:
    """First delivery of every record.

    Without ``late_limit`` a repeat never passes, however late, and the
    state holds every id ever seen.  With it (for example ``"21 days"``),
    an event-time watermark on ``observed_at`` bounds the state: a record is
    forgotten once the watermark passes its observation time, which is exact
    as long as every delivery arrives within the limit of its observation.
    """
    if late_limit is None:
        return stream.dropDuplicates(["meas_id"])
    return stream.withWatermark("observed_at", late_limit).dropDuplicatesWithinWatermark(
        ["meas_id"]
    )


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk; the session's own settings come back.

    A state store that the session names itself is used as it is, and a
    restarted query goes on with the store it began with.
    """
    if spark.conf.get(f"{_STATE_STORE}.providerClass") != DEFAULT_PROVIDER:
        yield
        return
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _start(writer, spark: SparkSession, available_now: bool) -> StreamingQuery:
    with _state_on_disk(spark):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_ingest(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    late_limit: str | None = None,
) -> StreamingQuery:
    """Upsert records into the clean table: one row per ``meas_id``.

    The table is a Parquet file sink; a repeat delivery is dropped by the
    deduplication state before it reaches the sink.
    """
    clean = distinct_records(stream, late_limit).select("meas_id", *RECORD_COLUMNS)
    writer = (
        clean.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, stream.sparkSession, available_now)


def _write_batch_fn(table: str, finish: Callable[[DataFrame], DataFrame] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(join_path(table, f"batch={batch_id:012d}"))

    return write


def start_running_aggregate(
    aggregated: DataFrame,
    table: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a running aggregate; each batch writes the complete result once."""
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch_fn(table, finish))
    )
    return _start(writer, aggregated.sparkSession, available_now)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete result written by :func:`start_running_aggregate`."""
    stored = spark.read.parquet(table)
    latest = stored.agg(F.max("batch").alias("batch"))
    return stored.join(latest, "batch", "left_semi").drop("batch")


def stratum_counts(stream: DataFrame, late_limit: str | None = None) -> DataFrame:
    """Running distinct records per stratum (null stratum its own group)."""
    return (
        distinct_records(stream, late_limit)
        .groupBy("stratum")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def daily_grade_counts(stream: DataFrame, late_limit: str | None = None) -> DataFrame:
    """Running distinct records per UTC observation day and grade.

    The day groups never close: a record observed weeks ago still counts
    when it arrives (``late_limit`` only bounds the deduplication state).
    """
    return (
        distinct_records(stream, late_limit)
        .groupBy(utc_date(F.col("observed_at")).alias("day"), "grade")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def column_summary(
    stream: DataFrame, cols=SUMMARY_COLUMNS, late_limit: str | None = None
) -> DataFrame:
    """Running column summary of x, y and weight as one wide row."""
    structs = [
        F.struct(F.lit(c).alias("column"), *metric_struct(F.col(c).cast("double")))
        for c in cols
    ]
    return distinct_records(stream, late_limit).groupBy().agg(F.array(*structs).alias("_metrics"))


def summary_rows(wide: DataFrame) -> DataFrame:
    """Long form of :func:`column_summary`'s row: one row per column."""
    return wide.select(F.inline("_metrics")).where(F.col("n") > 0).select("column", *METRICS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements for the final tables after a whole stream, over the
# measurement drops registered as the view ``measurements``.

_FIRST_COPY = """(SELECT DISTINCT ON (meas_id) * FROM measurements
    ORDER BY meas_id, ingested_at, source_file, line_no)"""

CLEAN_RECORDS_SQL = f"""
SELECT meas_id, stratum, x, y, grade, flag, weight, observed_at, ingested_at, note
FROM {_FIRST_COPY}
"""

STRATUM_COUNTS_SQL = f"SELECT stratum, count(*) AS records FROM {_FIRST_COPY} GROUP BY stratum"

DAILY_GRADE_COUNTS_SQL = f"""
SELECT timezone('UTC', observed_at)::DATE AS day, grade, count(*) AS records
FROM {_FIRST_COPY} GROUP BY ALL
"""

COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) = 1 THEN 0.0 ELSE var_samp({c}) END AS variance,
       count(*) FILTER (WHERE {c} <> 0) AS num_nonzeros,
       max({c}) FILTER (WHERE NOT isnan({c})) AS max, min({c}) FILTER (WHERE NOT isnan({c})) AS min,
       sum(abs({c})) AS norm_l1, sqrt(sum({c} * {c})) AS norm_l2
    FROM {_FIRST_COPY} HAVING count({c}) > 0"""
    for c in SUMMARY_COLUMNS
)
