"""Topics: exact encode/decode round trips, bounded micro-batches and Kafka options."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstream.functions.messages import decode_json, encode_rows
from plantstream.sources.topics import KafkaTopic, publish_topic, read_topic, stream_topic
from plantstream.streaming.sinks import read_appended, run_available

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("v", T.DoubleType()), T.StructField("s", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("loc", T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])),
])

# Made-up rows with the awkward cases: nulls, non-finite numbers, microseconds,
# Unicode and quotes in text, empty and repeated list items, null struct fields.
ROWS = [
    (1, dt.datetime(2026, 3, 2, 0, 0, 0, 123456), float("nan"), 'quote " and, comma', ["x", "x"], ("r", None)),
    (2, None, float("inf"), "ñandú 温度\ttab  ", [], None),
    (3, dt.datetime(2026, 3, 29, 23, 59, 59, 999999), None, None, None, (None, 7)),
    (4, dt.datetime(2026, 3, 5, 1, 2, 3), -0.5, "", ["b", "a"], ("", 0)),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


def test_encode_decode_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    msgs = encode_rows(df, "t", key="id")
    back = msgs.select(F.col("key").cast("string").alias("k"), decode_json(F.col("value"), SCHEMA).alias("r"))
    got = {r.k: r.r for r in back.collect()}
    for row in ROWS:
        dec = got[str(row[0])]
        for i, f in enumerate(SCHEMA.fieldNames()):
            x, y = row[i], dec[f]
            if f == "loc" and y is not None:
                y = tuple(y)
            assert _same(x, y), (f, x, y)
    text = msgs.select(F.col("value").cast("string")).first()[0]
    assert 'NaN' in text and ".123456Z" in text and '"s":null' not in text


def test_file_topic_bounds_micro_batches(spark):
    root = tempfile.mkdtemp()
    df = spark.range(40).select(F.col("id"), (F.col("id") * 1.5).alias("v"))
    publish_topic(encode_rows(df.repartition(1), "t", key="id"), f"{root}/topic", records_per_file=5)
    assert read_topic(spark, f"{root}/topic").count() == 40
    stream = stream_topic(spark, f"{root}/topic", max_messages_per_batch=10, records_per_file=5)
    q = (stream.writeStream.format("parquet").option("path", f"{root}/sink")
         .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    sizes = [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]]
    assert sum(sizes) == 40 and max(sizes) <= 10 and len(sizes) >= 4
    assert read_appended(spark, f"{root}/sink").count() == 40
    run_available(stream_topic(spark, f"{root}/topic", 10, 5), f"{root}/sink", f"{root}/ck")
    assert read_appended(spark, f"{root}/sink").count() == 40


def test_kafka_options():
    t = KafkaTopic("broker:9092", "sensor_data", {"kafka.security.protocol": "SSL"})
    opts = t.reader_options()
    assert opts["kafka.bootstrap.servers"] == "broker:9092" and opts["subscribe"] == "sensor_data"
    assert opts["includeHeaders"] == "true" and opts["kafka.security.protocol"] == "SSL"


def test_stop_midway_and_restart(spark):
    import time

    from plantstream.streaming.sinks import write_stream

    root = tempfile.mkdtemp()
    df = spark.range(60).select(F.col("id"), (F.col("id") * 0.5).alias("v"))
    publish_topic(encode_rows(df.repartition(1), "t", key="id"), f"{root}/topic", records_per_file=5)
    q = write_stream(stream_topic(spark, f"{root}/topic", 5, 5), f"{root}/sink", f"{root}/ck",
                     trigger={"processingTime": "200 milliseconds"})
    deadline = time.time() + 120
    while time.time() < deadline and len([p for p in q.recentProgress if p["numInputRows"]]) < 3:
        time.sleep(0.2)
    q.stop()
    part = read_appended(spark, f"{root}/sink").count()
    assert 0 < part < 60
    run_available(stream_topic(spark, f"{root}/topic", 5, 5), f"{root}/sink", f"{root}/ck")
    out = read_appended(spark, f"{root}/sink")
    assert out.count() == 60 == out.select("key").distinct().count()
