"""Producer jobs: turning table rows into messages and publishing them to a topic.

Encoding and sending run in executor tasks; the driver never holds the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstream.functions.messages import decode_json, encode_rows, key_text
from plantstream.plans.common import tables
from plantstream.session import scratch_dir
from plantstream.sources.topics import Topic, publish_topic, read_topic, replay_table
from plantstream.tables import SENSOR_READINGS, SENSOR_REGISTRY

READINGS_TOPIC = "sensor_data"


def reading_messages(readings: DataFrame) -> DataFrame:
    """One JSON message per reading row on topic sensor_data, keyed by sensor id."""
    return encode_rows(readings, READINGS_TOPIC, key="sensor_id")


def read_back(spark: SparkSession, topic: Topic, schema: T.StructType) -> DataFrame:
    """Messages of a topic decoded with ``schema``: topic, key text and the fields."""
    m = read_topic(spark, topic)
    return m.select("topic", key_text("key").alias("key"), decode_json(F.col("value"), schema).alias("_r")).select(
        "topic", "key", *[F.col("_r")[f.name].alias(f.name) for f in schema.fields])


def publish_readings(spark: SparkSession, folder: str, topic: Topic | None = None) -> DataFrame:
    """Publish every readings row as one message on topic sensor_data; return them read back."""
    (r,) = tables(spark, folder, "sensor_readings")
    topic = topic or scratch_dir(spark, "topic-sensor_data")
    publish_topic(reading_messages(r), topic)
    return read_back(spark, topic, SENSOR_READINGS)


PUBLISH_READINGS_SQL = "SELECT 'sensor_data' AS topic, CAST(sensor_id AS VARCHAR) AS key, * FROM sensor_readings"


def publish_topic_counts(spark: SparkSession, folder: str, topic: Topic | None = None) -> DataFrame:
    """Publish the reading messages to an empty topic and count what arrived per key."""
    (r,) = tables(spark, folder, "sensor_readings")
    topic = topic or scratch_dir(spark, "topic-sensor_data")
    publish_topic(reading_messages(r), topic)
    m = read_topic(spark, topic)
    return m.groupBy(key_text("key").alias("key")).agg(F.count(F.lit(1)).alias("n"))


PUBLISH_TOPIC_COUNTS_SQL = "SELECT CAST(sensor_id AS VARCHAR) AS key, count(*) AS n FROM sensor_readings GROUP BY 1"


def encode_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows as keyed JSON messages on topic sensor_registry, decoded back."""
    (g,) = tables(spark, folder, "sensor_registry")
    msgs = encode_rows(g, "sensor_registry", key="sensor_id")
    return msgs.select("topic", key_text("key").alias("key"),
                       decode_json(F.col("value"), SENSOR_REGISTRY).alias("_r")).select(
        "topic", "key", *[F.col("_r")[f.name].alias(f.name) for f in SENSOR_REGISTRY.fields])


ENCODE_REGISTRY_SQL = "SELECT 'sensor_registry' AS topic, CAST(sensor_id AS VARCHAR) AS key, * FROM sensor_registry"


def replay_history(spark: SparkSession, folder: str, topic: Topic | None = None,
                   stage: str | None = None) -> DataFrame:
    """Backfill the topic from stored readings in ascending UTC-day slices of event time.

    Readings are staged once, partitioned by slice day; each slice is then read
    by partition pruning, encoded and published, and finishes before the next
    starts.  Only the list of slice days reaches the driver.
    """
    (r,) = tables(spark, folder, "sensor_readings")
    stage = stage or scratch_dir(spark, "replay-stage")
    topic = topic or scratch_dir(spark, "topic-sensor_data")
    replay_table(r, topic, "ts", F.to_date("ts"), reading_messages, stage)
    back = read_back(spark, topic, SENSOR_READINGS)
    return (back.groupBy(F.to_date("ts").alias("slice_day"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")))


REPLAY_HISTORY_SQL = """
SELECT CAST(ts AS DATE) AS slice_day, count(*) AS n_messages, min(ts) AS min_ts, max(ts) AS max_ts
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY 1
"""
