"""A board of readings, alarms and latest activity per site and kind.

The producer sends readings in rounds, the streaming consumer keeps the board up to date while
they arrive, and the batch job works out the same board from the whole topic.

The consumer keeps one running row per sensor, so distinct sensors are counted exactly, however
late or out of order messages come, and its state follows the number of sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantstream.functions.cleaning import clean_value, kind_code
from plantstream.functions.messages import decode_json
from plantstream.plans.common import tables
from plantstream.plans.producer import reading_messages
from plantstream.session import scratch_dir
from plantstream.sources.topics import Topic, publish_topic, read_topic, stream_topic
from plantstream.streaming.sinks import read_snapshot, write_stream
from plantstream.tables import SENSOR_MESSAGES, SENSOR_READINGS

#: Every update of the board rewrites the rows of all sensors, so a backlog is taken in large parts.
MAX_PER_UPDATE = 5_000_000
RECORDS_PER_FILE = 100_000


def sensor_activity(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Messages, alarms and latest event time per sensor, from a topic or a stream of it."""
    readings = messages.select(decode_json(F.col("value"), SENSOR_READINGS).alias("r")).select("r.sensor_id", "r.ts", "r.value")
    known = registry.select("sensor_id", "site_id", kind_code("sensor_kind").alias("kind"),
                            F.nanvl("min_valid", F.lit(None)).alias("low"), F.nanvl("max_valid", F.lit(None)).alias("high"))
    value = clean_value("value")
    return readings.join(known, "sensor_id", "left").groupBy("site_id", "kind", "sensor_id").agg(
        F.count("*").alias("n"), F.count_if((value < F.col("low")) | (value > F.col("high"))).alias("alarms"),
        F.max("ts").alias("ts"))


def board(activity: DataFrame) -> DataFrame:
    """One row per site and kind."""
    return activity.groupBy("site_id", "kind").agg(
        F.sum("n").alias("n_readings"), F.count("sensor_id").alias("n_sensors"),
        F.sum("alarms").alias("n_alarms"), F.max("ts").alias("last_ts"))


def create_topic(spark: SparkSession, topic: str) -> None:
    """Make an empty file topic, so that a consumer can start before the producer."""
    publish_topic(spark.createDataFrame([], SENSOR_MESSAGES), topic)


def send_readings(readings: DataFrame, topic: Topic, rounds: int = 4) -> None:
    """Producer: publish every reading, a part of them in each round."""
    part = F.pmod(F.xxhash64("reading_id", "ts"), F.lit(rounds))
    for i in range(rounds):
        publish_topic(reading_messages(readings.where(part == i)), topic, RECORDS_PER_FILE)


def watch_topic(spark: SparkSession, topic: Topic, registry: DataFrame, out: str) -> StreamingQuery:
    """Streaming consumer: keep the board under ``<out>/board`` up to date until stopped.
    Started again on the same folder, it goes on where it was."""
    activity = sensor_activity(stream_topic(spark, topic, MAX_PER_UPDATE, RECORDS_PER_FILE), registry)
    return write_stream(activity, f"{out}/board", f"{out}/checkpoint", "complete",
                        {"processingTime": "0 seconds"}, per_batch=board)


def current_board(spark: SparkSession, out: str) -> DataFrame:
    """The board as the consumer last wrote it."""
    return read_snapshot(spark, f"{out}/board")


def topic_board(spark: SparkSession, topic: Topic, registry: DataFrame) -> DataFrame:
    """Batch job: the board of everything in the topic."""
    return board(sensor_activity(read_topic(spark, topic), registry))


def live_site_board(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A whole session: the consumer runs from before the first message until after the last."""
    readings, registry = tables(spark, folder, "sensor_readings", "sensor_registry")
    out = out or scratch_dir(spark, "live-board")
    topic = f"{out}/topic"
    create_topic(spark, topic)
    consumer = watch_topic(spark, topic, registry, out)
    try:
        send_readings(readings, topic)
        consumer.processAllAvailable()
    finally:
        consumer.stop()
    return current_board(spark, out)


LIVE_SITE_BOARD_SQL = """
SELECT site_id, lower(trim(sensor_kind)) AS kind, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       count(*) FILTER (NOT isnan(value) AND NOT isinf(value) AND value <> -9999
                        AND ((NOT isnan(min_valid) AND value < min_valid) OR (NOT isnan(max_valid) AND value > max_valid)))
         AS n_alarms, max(ts) AS last_ts
FROM sensor_readings LEFT JOIN sensor_registry USING (sensor_id) GROUP BY 1, 2
"""
