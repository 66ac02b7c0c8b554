"""Streaming operators on small streams built by the test: lateness, sessions,
first deliveries, running state and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from plantstream.streaming.sinks import read_appended, read_snapshot, read_updates, run_available
from plantstream.streaming.stateful import first_delivery, running_stats, sessions, window_stats

DAY = dt.datetime(2024, 1, 1)


def _files(spark, folder, batches, schema, first=0):
    """One Parquet file per micro-batch, with rising modification times."""
    for i, rows in enumerate(batches, start=first):
        d = os.path.join(folder, f"b{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(d)
        for f in os.listdir(d):
            t = time.time() - 1000 + i * 10
            os.utime(os.path.join(d, f), (t, t))
    return folder


def _t(h, m):
    return DAY + dt.timedelta(hours=h, minutes=m)


def test_late_rows_dropped_by_watermark(spark):
    root = tempfile.mkdtemp()
    batches = [[(_t(0, 10),), (_t(0, 20),)], [(_t(2, 30),)], [(_t(0, 30),)], [(_t(0, 40),), (_t(2, 15),)],
               [(_t(5, 0),)]]
    src = _files(spark, f"{root}/in", batches, "ts timestamp")
    stream = (spark.readStream.schema("ts timestamp").option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src).withColumn("v", F.lit(1.0)))
    agg = window_stats(stream, "ts", [], "v", "1 hour", watermark="10 minutes")
    run_available(agg, f"{root}/sink", f"{root}/ck", "append")
    got = {r.window_start: r.n for r in read_appended(spark, f"{root}/sink").collect()}
    assert got == {_t(0, 0): 3, _t(2, 0): 2}


def test_sessions_split_on_long_silence(spark):
    root = tempfile.mkdtemp()
    rows = [(1, _t(0, 0)), (1, _t(0, 30)), (1, _t(1, 1)), (2, _t(0, 5)), (1, _t(3, 0))]
    src = _files(spark, f"{root}/in", [rows[:2], rows[2:]], "k long, ts timestamp")
    stream = spark.readStream.schema("k long, ts timestamp").option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    run_available(sessions(stream, ["k"], "ts", "30 minutes"), f"{root}/sink", f"{root}/ck", "complete")
    got = sorted((r.k, r.session_start, r.session_end, r.n) for r in read_snapshot(spark, f"{root}/sink").collect())
    assert got == [(1, _t(0, 0), _t(1, 0), 2), (1, _t(1, 1), _t(1, 31), 1), (1, _t(3, 0), _t(3, 30), 1),
                   (2, _t(0, 5), _t(0, 35), 1)]


def test_first_delivery_is_least_across_batches(spark):
    root = tempfile.mkdtemp()
    def ts(s):
        return DAY + dt.timedelta(seconds=s)

    # Made-up deliveries: copy "b" arrives first in the stream but was stored later.
    batches = [[(b"k", b"x", 1, 5, ts(100)), (b"k", b"y", 0, 1, ts(50))],
               [(b"k", b"x", 0, 2, ts(40)), (None, b"x", 3, 1, ts(41))],
               [(b"k", b"x", 2, 9, ts(200)), (b"k", b"z", 0, 3, ts(2000))],
               # Never seen before, and far behind the others.
               [(b"k", b"late", 4, 1, ts(-90_000))]]
    schema = "key binary, value binary, partition int, offset bigint, kafka_ts timestamp"
    src = _files(spark, f"{root}/in", batches, schema)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    def firsts(batch):
        return first_delivery(batch, ["key", "value"], ["kafka_ts", "partition", "offset"])

    run_available(stream, f"{root}/sink", f"{root}/ck", "update", per_batch=firsts)
    log = spark.read.parquet(f"{root}/sink")
    best = (log.groupBy("key", "value").agg(F.min_by(F.struct("partition", "offset"),
                                                     F.struct("kafka_ts", "partition", "offset")).alias("f"))
            .select("key", "value", "f.partition", "f.offset").collect())
    got = sorted(((r.key, r.value, r.partition, r.offset) for r in best), key=lambda r: (r[0] or b"", r[1]))
    assert got == sorted([(b"k", b"x", 0, 2), (b"k", b"y", 0, 1), (None, b"x", 3, 1), (b"k", b"z", 0, 3),
                          (b"k", b"late", 4, 1)],
                         key=lambda r: (r[0] or b"", r[1]))


def test_running_state_equals_batch_and_survives_restart(spark):
    root = tempfile.mkdtemp()
    rows = [(i % 4, DAY + dt.timedelta(minutes=i), float(i % 7) if i % 11 else None, i) for i in range(200)]
    schema = "k long, ts timestamp, v double, id long"
    _files(spark, f"{root}/in", [rows[:80], rows[80:140]], schema)
    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(f"{root}/in")

    run_available(running_stats(stream(), ["k"], "v", ["ts", "id"]), f"{root}/sink", f"{root}/ck", "update")
    _files(spark, f"{root}/in", [rows[140:]], schema, first=9)
    run_available(running_stats(stream(), ["k"], "v", ["ts", "id"]), f"{root}/sink", f"{root}/ck", "update")
    got = sorted(tuple(r) for r in read_updates(spark, f"{root}/sink", ["k"]).select(
        "k", "n", "mean", "min_value", "max_value", "last_ts", "last_value").collect())
    batch = spark.createDataFrame(rows, schema)
    exp = sorted(tuple(r) for r in running_stats(batch, ["k"], "v", ["ts", "id"]).select(
        "k", "n", "mean", "min_value", "max_value", "last_ts", "last_value").collect())
    assert got == exp


def test_dedup_stream_within_watermark(spark):
    from plantstream.streaming.stateful import dedup_stream

    root = tempfile.mkdtemp()
    rows = [[(1, _t(0, 0)), (1, _t(0, 1)), (2, _t(0, 2))], [(1, _t(0, 3)), (3, _t(0, 4))]]
    src = _files(spark, f"{root}/in", rows, "k long, ts timestamp")
    stream = spark.readStream.schema("k long, ts timestamp").option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    run_available(dedup_stream(stream, ["k"], "ts", "10 minutes"), f"{root}/sink", f"{root}/ck")
    assert sorted(r.k for r in read_appended(spark, f"{root}/sink").collect()) == [1, 2, 3]
