"""Relay: one stream of sensor messages into a topic of clean ones and one of dead letters.

Each message is routed by its ``topic`` column, so a single sink takes both.  That sink records
each micro-batch once, for both topics together: a restart neither loses nor repeats a message.
Headers name the partition and offset that a message came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.functions.cleaning import clean_value, code, trimmed
from plantstream.functions.messages import (
    ISO_TIMESTAMP,
    JSON_WRITE_OPTIONS,
    READING_PAYLOAD,
    decode_json,
    payload_object,
)
from plantstream.session import use_utc
from plantstream.sources.topics import Topic, read_topic, stream_to_topic

CLEAN_TOPIC, DEAD_TOPIC = "sensor_data_clean", "sensor_data_dead"

CLEAN_FIELDS = READING_PAYLOAD.fieldNames()


def _field(name: str) -> tuple[Column, Column]:
    """A field of the payload as a variant, and its kind."""
    field = F.try_variant_get("payload", f"$.{name}", "variant")
    return field, F.schema_of_variant(field)


def integer_field(name: str) -> Column:
    field, kind = _field(name)
    return F.when(kind == "BIGINT", F.try_variant_get(field, "$", "bigint"))


def text_field(name: str) -> Column:
    field, kind = _field(name)
    return F.when(kind == "STRING", F.try_variant_get(field, "$", "string"))


def number_field(name: str) -> Column:
    """A number, or text that holds one with a decimal point or comma; it may stand for no value."""
    field, kind = _field(name)
    text = trimmed(text_field(name))
    written = F.when(text.rlike(r"^[+-]?[0-9]+([.,][0-9]+)?$"), F.translate(text, ",", ".").try_cast("double"))
    number = F.when(~kind.isin("STRING", "BOOLEAN", "VOID"), F.try_variant_get(field, "$", "double"))
    return F.coalesce(number, written)


def clean_messages(messages: DataFrame, carry: tuple[str, ...] = (), also: tuple[Column, ...] = ()) -> DataFrame:
    """Messages of both payload versions in one format, beside the columns to ``carry`` and
    what else to read from the payload: ``also``.

    Unusable fields are null.  ``usable`` tells whether reading, sensor and time are known."""
    parsed = messages.select(*carry, payload_object(F.col("value")).alias("payload"))
    iso = text_field("ts")
    fields = F.struct(
        integer_field("reading_id").alias("reading_id"),
        F.coalesce(integer_field("sensor_id"), integer_field("sensorId")).alias("sensor_id"),
        F.coalesce(F.when(iso.rlike(ISO_TIMESTAMP), F.try_to_timestamp(iso)),
                   F.timestamp_millis(integer_field("ts_ms"))).alias("ts"),
        number_field("value").alias("value"),
        text_field("unit").alias("unit"),
        text_field("quality").alias("quality"),
        number_field("battery").alias("battery"),
        integer_field("seq").alias("seq"), *also)
    # Filters on what comes out of a generator don't parse the payload again.
    read = parsed.select(*carry, F.inline(F.array(fields)))
    # These name their field several times, so they come after it has been read.  They leave a
    # generator too: repeated in each filter, they would outgrow what the JVM compiles.
    unit = F.nullif(trimmed("unit"), F.lit(""))
    final = {
        "value": clean_value("value"), "battery": clean_value("battery"), "quality": code("quality"),
        "unit": F.when(unit == "°C", F.lit("C")).otherwise(unit),
        "usable": F.expr("reading_id IS NOT NULL AND sensor_id IS NOT NULL AND ts IS NOT NULL")}
    names = [*(c for c in read.columns if c not in carry), "usable"]
    return read.select(*carry, F.inline(F.array(F.struct(*[final.get(c, F.col(c)).alias(c) for c in names]))))


def relayed(messages: DataFrame) -> DataFrame:
    """What to send on for each message: topic, key, value and headers."""
    source = messages.withColumnsRenamed({"key": "_key", "value": "_value"}).withColumn("value", F.col("_value"))
    d = clean_messages(source, ("partition", "offset", "_key", "_value"))
    value = F.to_json(F.struct(*CLEAN_FIELDS), JSON_WRITE_OPTIONS).cast("binary")
    origin = [F.struct(F.lit(f"source_{c}").alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
              for c in ("partition", "offset")]
    usable = F.col("usable")
    return d.select(
        F.when(usable, F.lit(CLEAN_TOPIC)).otherwise(F.lit(DEAD_TOPIC)).alias("topic"),
        F.when(usable, F.col("sensor_id").cast("string").cast("binary")).otherwise(F.col("_key")).alias("key"),
        F.when(usable, value).otherwise(F.col("_value")).alias("value"),
        F.array(*origin).alias("headers"))


def run_relay(messages: DataFrame, dest: Topic, checkpoint: str, trigger: dict | None = None):
    """Relay a stream of messages; returns the running query."""
    return stream_to_topic(relayed(messages), dest, checkpoint, trigger)


def read_relayed(spark: SparkSession, dest: Topic) -> DataFrame:
    """Both topics as one table: fields of clean messages, raw payloads of dead ones."""
    use_utc(spark)
    m = read_topic(spark, dest)
    clean = F.col("topic") == CLEAN_TOPIC
    origin = F.map_from_entries(F.transform("headers", lambda h: F.struct(h["key"], h["value"].cast("string"))))
    d = m.select("topic", "key", "value", origin.alias("origin"),
                 F.when(clean, decode_json(F.col("value"), READING_PAYLOAD)).alias("_r"))
    return d.select(
        "topic", F.col("origin.source_partition").cast("int").alias("source_partition"),
        F.col("origin.source_offset").cast("bigint").alias("source_offset"), "key",
        *[F.col(f"_r.{c}").alias(c) for c in CLEAN_FIELDS], F.when(~clean, F.col("value")).alias("raw_value"))
