"""The clean measurement table: upserts are idempotent and order-free."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from cairn.runtime import run_folder
from cairn.sources.measurements import ingest_drops, read_measurements, upsert_drops


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=lambda r: r[0])


def test_upsert_is_idempotent_and_order_free(spark, odd_dir):
    drops = read_measurements(spark, os.path.join(odd_dir, "measurements.parquet"))
    once = _rows(ingest_drops(drops))
    files = sorted(r.source_file for r in drops.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    late, early = drops.where(F.col("source_file").isin(half)), drops.where(~F.col("source_file").isin(half))

    table = run_folder(spark, "upsert-test")
    upsert_drops(spark, table, late)
    upsert_drops(spark, table, early)
    again = upsert_drops(spark, table, drops)  # a re-run over every drop adds nothing
    assert _rows(again) == once
    assert again.groupBy("meas_id").count().where("count > 1").count() == 0


def test_deliveries_count_repeats(spark, sf001):
    drops = read_measurements(spark, os.path.join(sf001, "measurements.parquet"))
    clean = ingest_drops(drops)
    assert clean.agg(F.sum("deliveries")).first()[0] == drops.count()
    assert clean.count() == drops.select("meas_id").distinct().count()


def test_interrupted_upserts_lose_nothing(spark, odd_dir):
    drops = read_measurements(spark, os.path.join(odd_dir, "measurements.parquet"))
    files = sorted(r.source_file for r in drops.select("source_file").distinct().collect())
    first = drops.where(F.col("source_file").isin(files[: len(files) // 2]))
    table = run_folder(spark, "interrupted-upsert")
    upsert_drops(spark, table, first)
    # What a stopped run can leave: some rows of the next version, and its ledger, but no commit.
    ingest_drops(drops).limit(3).write.parquet(f"{table}/clean/attempt=stopped")
    drops.select("source_file").distinct().write.parquet(f"{table}/ledger/attempt=stopped")
    assert _rows(upsert_drops(spark, table, drops)) == _rows(ingest_drops(drops))
