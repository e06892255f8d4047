"""Streaming parse of key-value line drops, exactly once across restarts.

Line drops (``line_id, source_file, line_no, line``) arrive as Parquet files.
Each micro-batch is parsed with the same SQL expressions as the batch loader
(:func:`cairn.sources.text_lines.parse_pairs`) and written with
``foreachBatch`` into folders named by the batch id: valid rows under
``valid/`` and bad lines under ``quarantine/``.  A replayed batch overwrites
its own folders, so every line lands once, in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cairn.runtime import join_path
from cairn.sources.text_lines import LINE_COLUMNS, parse_pairs

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_line_drops(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _write_parsed(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_pairs(batch).withColumn("_batch", F.lit(batch_id))
        folder = f"batch={batch_id:012d}"
        status = F.when(F.col("_valid"), F.lit("valid")).otherwise(F.lit("quarantine"))
        parsed.select(
            "line_id", "key", "value", *[c for c in LINE_COLUMNS if c != "line_id"],
            status.alias("status"),
        ).write.mode("overwrite").partitionBy("status").parquet(join_path(table, folder))

    return write


def start_pair_lines_load(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse arriving pair lines into ``table`` (valid rows and quarantine)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _write_parsed(table)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_loaded(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows ``line_id, key, value``, quarantine) written so far."""
    stored = spark.read.parquet(table)
    valid = stored.where(F.col("status") == "valid").select("line_id", "key", "value")
    quarantine = stored.where(F.col("status") == "quarantine").select(*LINE_COLUMNS)
    return valid, quarantine


# ---------------------------------------------------------------- reference SQL
# DuckDB statement for the valid rows after a whole stream, over the line
# drops registered as the view ``pair_lines``.

LOADED_PAIRS_SQL = r"""
SELECT line_id, f[1] AS key, f[2]::DOUBLE AS value
FROM (SELECT line_id, string_split(line, ' ') AS f FROM pair_lines)
WHERE len(f) >= 2 AND f[1] <> ''
  AND regexp_full_match(f[2], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
"""
