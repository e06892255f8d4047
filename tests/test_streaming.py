"""Stream jobs over drops written by the test: restarts, late repeats, quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cairn.runtime import join_path, run_folder
from cairn.sources.measurements import MEASUREMENT_SCHEMA
from cairn.streaming import measurement_streams as ms
from cairn.streaming import pair_line_stream as pls


def _row(meas_id, stratum, x, grade, observed_day, arrived_day, source, line):
    observed = dt.datetime(2026, 1, observed_day, 12, 0)
    arrived = dt.datetime(2026, 1, arrived_day, 12, 30)
    return (meas_id, stratum, x, 1.0, grade, "pass", 1.0, observed, arrived, source, line, None)


def _drop(spark, folder, rows):
    spark.createDataFrame(rows, MEASUREMENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_measurement_streams_survive_restarts(spark):
    run = run_folder(spark, "stream-test")
    drops = join_path(run, "drops")
    # Made-up measurement rows: meas_id 2 is delivered again 20 days later.
    first = [
        _row(1, "st-a", 1.0, "A", 1, 1, "d1", 1),
        _row(2, "st-a", 2.0, "B", 2, 2, "d1", 2),
        _row(3, None, 3.0, "B", 2, 3, "d1", 3),
    ]
    second = [
        _row(2, "st-a", 2.0, "B", 2, 22, "d2", 1),
        _row(4, "st-b", float("nan"), None, 20, 21, "d2", 2),
    ]
    clean_table, counts_table, days_table = (join_path(run, n) for n in ("clean", "counts", "days"))
    for rows in (first, second):
        _drop(spark, drops, rows)
        ms.start_ingest(ms.read_drops(spark, drops, 1), clean_table, join_path(run, "c1")).awaitTermination()
        ms.start_running_aggregate(
            ms.stratum_counts(ms.read_drops(spark, drops, 1)), counts_table, join_path(run, "c2")
        ).awaitTermination()
        ms.start_running_aggregate(
            ms.daily_grade_counts(ms.read_drops(spark, drops, 1)), days_table, join_path(run, "c3")
        ).awaitTermination()
    clean = spark.read.parquet(clean_table)
    assert sorted(r.meas_id for r in clean.collect()) == [1, 2, 3, 4]
    counts = {r.stratum: r.records for r in ms.read_latest(spark, counts_table).collect()}
    assert counts == {"st-a": 2, None: 1, "st-b": 1}
    days = {(r.day.day, r.grade): r.records for r in ms.read_latest(spark, days_table).collect()}
    assert days == {(1, "A"): 1, (2, "B"): 2, (20, None): 1}


def test_pair_line_stream_is_exactly_once(spark):
    run = run_folder(spark, "pair-stream-test")
    drops = join_path(run, "drops")
    table = join_path(run, "loaded")
    schema = "line_id long, source_file string, line_no int, line string"
    batches = [
        [(1, "f1", 1, "1 3"), (2, "f1", 2, "x\t4"), (3, "f1", 3, "")],
        [(4, "f2", 1, "2 4.5 9"), (5, "f2", 2, "3 abc")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(drops)
        query = pls.start_pair_lines_load(pls.read_line_drops(spark, drops, 1), table, join_path(run, "ckpt"))
        query.awaitTermination()
    # A restart with nothing new adds nothing.
    pls.start_pair_lines_load(pls.read_line_drops(spark, drops, 1), table, join_path(run, "ckpt")).awaitTermination()
    valid, quarantine = pls.read_loaded(spark, table)
    assert sorted(map(tuple, valid.collect())) == [(1, "1", 3.0), (4, "2", 4.5)]
    assert sorted(r.line_id for r in quarantine.collect()) == [2, 3, 5]
    both = valid.select("line_id").unionByName(quarantine.select("line_id"))
    assert both.groupBy("line_id").count().where(F.col("count") > 1).count() == 0


def test_seen_ids_are_kept_on_disk(spark):
    run = run_folder(spark, "stream-state-test")
    drops, checkpoint = join_path(run, "drops"), join_path(run, "checkpoint")
    # Made-up measurement rows.
    _drop(spark, drops, [_row(1, "st-a", 1.0, "A", 1, 1, "d1", 1), _row(1, "st-a", 1.0, "A", 1, 2, "d1", 2)])
    before = {name: spark.conf.get(name, None) for name in ms.STATE_ON_DISK}
    ms.start_ingest(ms.read_drops(spark, drops), join_path(run, "clean"), checkpoint).awaitTermination()
    assert {name: spark.conf.get(name, None) for name in ms.STATE_ON_DISK} == before
    used = spark.read.text(join_path(checkpoint, "offsets")).where(F.col("value").contains("RocksDBStateStoreProvider"))
    assert used.count() == 1
    assert spark.read.parquet(join_path(run, "clean")).count() == 1
