"""Streaming jobs that watch devices: current state, silent gateways and corrected readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.functions.cleaning import seconds_between, trimmed
from plantstream.plans.relay import clean_messages, integer_field, text_field
from plantstream.streaming.sinks import read_appended, read_snapshot, write_stream
from plantstream.streaming.stateful import sessions

POSITION = ("kafka_ts", "partition", "offset")
STATE_FIELDS = ("value", "unit", "quality", "battery", "fw", "gateway")


def gateway() -> Column:
    """The gateway that a message names in its first ``producer`` header, if that is valid text."""
    first = F.get(F.filter("headers", lambda h: h["key"] == "producer"), 0)
    return F.try_validate_utf8(first["value"].cast("string"))


# --- current state -----------------------------------------------------------------

def current_state(messages: DataFrame) -> DataFrame:
    """One row per sensor with the latest known value of every field.  A late message never
    replaces newer state, but fills fields that are still unknown."""
    firmware = F.nullif(trimmed(text_field("fw")), F.lit("")).alias("fw")
    known = clean_messages(messages.withColumn("gateway", gateway()), (*POSITION, "gateway"), (firmware,)).where("usable")
    when = F.struct("ts", *POSITION)
    return known.groupBy("sensor_id").agg(
        F.max("ts").alias("last_ts"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), when)).alias(c) for c in STATE_FIELDS])


def run_current_state(messages: DataFrame, out: str, trigger: dict | None = None):
    """Keep the state under ``out`` up to date; returns the running query."""
    return write_stream(current_state(messages), f"{out}/state", f"{out}/checkpoint", "complete", trigger)


def read_current_state(spark: SparkSession, out: str) -> DataFrame:
    return read_snapshot(spark, f"{out}/state")


# --- silent gateways ---------------------------------------------------------------

def run_silence_watch(messages: DataFrame, out: str, silence: str = "30 minutes", trigger: dict | None = None):
    """Follow when each gateway is heard of, in stretches without a longer silence; returns the
    running query.  Messages of no gateway only move the clock."""
    # One row per gateway and task is shuffled, however many messages a gateway sends.
    messages.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    heard = sessions(messages.select(gateway().alias("gateway"), "kafka_ts"), ["gateway"], "kafka_ts", silence)
    return write_stream(heard, f"{out}/heard", f"{out}/checkpoint", "complete", trigger)


def silence_alarms(spark: SparkSession, out: str, silence: str = "30 minutes") -> DataFrame:
    """Alarms so far, one per silence: raised once it has lasted for ``silence``, cleared by the
    gateway's next message (``back_at``)."""
    heard = read_snapshot(spark, f"{out}/heard")
    clock = heard.select(F.max("session_end")).scalar()
    back = F.lead("session_start").over(Window.partitionBy("gateway").orderBy("session_start"))
    raised = heard.where("gateway IS NOT NULL").withColumn("back_at", back).where(
        F.col("back_at").isNotNull() | (F.col("session_end") < clock - F.expr(f"INTERVAL {silence}")))
    return raised.select("gateway", (F.col("session_end") - F.expr(f"INTERVAL {silence}")).alias("silent_since"),
                         F.col("session_end").alias("raised_at"), "back_at")


# --- corrections -------------------------------------------------------------------

def run_correction_audit(messages: DataFrame, out: str, delay: str = "10 minutes", reach: str = "24 hours",
                         trigger: dict | None = None):
    """Pair each correction (revision above 1) with the earlier messages of its reading; returns
    the running query.

    A correction without an original is reported once the clock is ``delay`` past it; messages
    are forgotten after ``reach``.  Messages without a payload count as a sign of the time on both
    sides, so a quiet topic needs one now and then for the clock to move on."""
    revision = F.coalesce(integer_field("rev") > 1, F.lit(False)).alias("corrects")
    tick = messages.withColumn("tick", F.col("value").isNull())
    fields = clean_messages(tick, (*POSITION, "tick"), (revision,)).where("usable OR tick")
    new = fields.where("corrects OR tick").select(
        *POSITION, "reading_id", "sensor_id", F.col("value").alias("new_value")).withWatermark("kafka_ts", delay)
    old = fields.where("NOT corrects OR tick").select(
        F.col("reading_id").alias("old_id"), *[F.col(c).alias(f"old_{c}") for c in (*POSITION, "value")]
    ).withWatermark("old_kafka_ts", delay)
    earlier = F.expr(f"reading_id = old_id AND old_kafka_ts <= kafka_ts AND old_kafka_ts >= kafka_ts - INTERVAL {reach}")
    return write_stream(new.join(old, earlier, "left"), f"{out}/pairs", f"{out}/checkpoint", trigger=trigger)


def correction_report(spark: SparkSession, out: str) -> DataFrame:
    """One row per correction reported so far, with the latest original before it."""
    pairs = read_appended(spark, f"{out}/pairs").where("reading_id IS NOT NULL")
    old = F.struct("old_kafka_ts", "old_partition", "old_offset", "old_value")
    fields = ["partition", "offset", "reading_id", "sensor_id", "kafka_ts", "new_value"]
    latest = pairs.groupBy(*fields).agg(F.max(F.when(F.col("old_id").isNotNull(), old)).alias("old"))
    return latest.select(
        "partition", "offset", "reading_id", "sensor_id", F.col("old").isNotNull().alias("found"), "old.old_value",
        "new_value", (F.col("new_value") - F.col("old.old_value")).alias("change"),
        seconds_between("kafka_ts", "old.old_kafka_ts").alias("delay_s"))
