"""Streaming consumer jobs over topic ``sensor_data`` (and the events stream).

Each job has two parts: a function that turns a streaming source into the
streaming result (usable with any sink or trigger), and a ``run_*`` function
that drains everything available into a restartable sink under a checkpoint.
Running ``run_*`` again on the same checkpoint after more messages arrived
continues where it stopped, without losing or repeating a message.

Results that must count late messages use update (or complete) mode without a
watermark: their state keeps every window, which is what an exact final
answer requires.  Pass a watermark to bound state when late data may be
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.functions.cleaning import is_clean, kind_code, trimmed
from plantstream.functions.messages import decode_json, encode_rows
from plantstream.plans.common import tables
from plantstream.plans.messages import decode_topic
from plantstream.session import scratch_dir, use_utc
from plantstream.sources.landing import LANDED_COLUMNS, lines_with_header, parse_lines_with_header, relative_path
from plantstream.sources.topics import MAX_FILE_AGE, Topic, publish_topic, stream_topic
from plantstream.streaming.sinks import read_appended, read_snapshot, read_updates, run_available
from plantstream.streaming.stateful import first_delivery, running_stats, sessions, window_stats
from plantstream.tables import EVENTS

MAX_PER_BATCH = 50_000


def usable(decoded: DataFrame) -> DataFrame:
    """Decoded messages with no error, a sensor id and an event time."""
    return decoded.where(F.col("_error").isNull() & F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())


def clean_readings(decoded: DataFrame) -> DataFrame:
    """Usable messages whose value is clean."""
    return usable(decoded).where(is_clean("value"))


# --- transformations of a message stream ----------------------------------------

def sensor_hourly_stats(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per sensor and one-hour event-time window: n, sum, mean, min and max of clean values."""
    return window_stats(clean_readings(decode_topic(messages)), "ts", ["sensor_id"], "value", "1 hour",
                        watermark=watermark)


def kind_window_stats(messages: DataFrame, registry: DataFrame, size: str = "1 hour",
                      slide: str | None = None, watermark: str | None = None) -> DataFrame:
    """Per sensor kind and event-time window (tumbling, or sliding by ``slide``)."""
    ok = clean_readings(decode_topic(messages)).select("sensor_id", "ts", "value")
    j = ok.join(registry.select("sensor_id", kind_code("sensor_kind").alias("kind")), "sensor_id")
    return window_stats(j, "ts", ["kind"], "value", size, slide, watermark)


def sensor_running_state(messages: DataFrame) -> DataFrame:
    """Per sensor since the stream began: count, mean, extremes, latest time and value."""
    ok = clean_readings(decode_topic(messages))
    return running_stats(ok, ["sensor_id"], "value", ["ts", "kafka_ts", "partition", "offset"])


def sensor_sessions(messages: DataFrame, gap: str = "30 minutes", watermark: str | None = None) -> DataFrame:
    """Activity sessions per sensor separated by silences longer than ``gap``."""
    ok = usable(decode_topic(messages))
    if watermark:
        ok = ok.withWatermark("ts", watermark)
    return sessions(ok, ["sensor_id"], "ts", gap)


def raw_deliveries(messages: DataFrame) -> DataFrame:
    """Key and payload bytes of the messages that hold a reading, with their place in the topic."""
    d = decode_topic(messages, raw=True).where(F.col("_error").isNull() & F.col("reading_id").isNotNull())
    return d.select(F.col("key").cast("binary").alias("key"), F.col("raw_value").alias("value"),
                    "partition", "offset", "kafka_ts")


def first_of_copies(deliveries: DataFrame) -> DataFrame:
    """The first stored one of each group of copies (equal key and payload bytes)."""
    return first_delivery(deliveries, ["key", "value"], ["kafka_ts", "partition", "offset"])


def without_landed_copies(deliveries: DataFrame, landed: DataFrame) -> DataFrame:
    """Deliveries of which ``landed`` holds no copy that was stored earlier."""
    place = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in ("kafka_ts", "partition", "offset")))
    copy = (F.col("new.key").eqNullSafe(F.col("old.key")) & F.col("new.value").eqNullSafe(F.col("old.value"))
            & (place("old") <= place("new")))
    return deliveries.alias("new").join(landed.alias("old"), copy, "left_anti")


def threshold_alerts(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """An alert per clean reading outside its sensor's registered valid range."""
    ok = clean_readings(decode_topic(messages)).select("partition", "offset", "sensor_id", "ts", "value")
    reg = registry.where(F.col("min_valid").isNotNull() & F.col("max_valid").isNotNull()).select(
        "sensor_id", "min_valid", "max_valid")
    j = ok.join(reg, "sensor_id")
    low, high = F.col("value") < F.col("min_valid"), F.col("value") > F.col("max_valid")
    return (j.where(low | high)
            .select("partition", "offset", "sensor_id", "ts", "value",
                    F.when(low, "low").otherwise("high").alias("direction"),
                    F.when(low, F.col("min_valid")).otherwise(F.col("max_valid")).alias("bound")))


def enrich_readings(messages: DataFrame, registry: DataFrame, sites: DataFrame) -> DataFrame:
    """Every decodable message with its sensor's kind and unit and its site's name and zone."""
    ok = decode_topic(messages).where(F.col("_error").isNull() & F.col("sensor_id").isNotNull()).select(
        "partition", "offset", "sensor_id", "ts", "value")
    reg = registry.select("sensor_id", kind_code("sensor_kind").alias("kind"), F.col("unit"), "site_id")
    # Sites are a small fixed list (one row per physical site).
    st = sites.select("site_id", trimmed("site_name").alias("site_name"), "tz_name")
    return (ok.join(reg, "sensor_id", "left").join(st, "site_id", "left")
            .select("partition", "offset", "sensor_id", "ts", "value", "kind", "unit", "site_id", "site_name",
                    "tz_name"))


def ingest_rate(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per partition and storage minute."""
    return (messages.groupBy("partition", F.window("kafka_ts", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("value")).cast("bigint").alias("payload_bytes"))
            .select("partition", F.col("w.start").alias("minute"), "n",
                    F.coalesce("payload_bytes", F.lit(0)).cast("bigint").alias("payload_bytes")))


def late_drop_counts(messages: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Hourly event-time counts in append mode: a window is emitted once the watermark
    passes its end, and messages arriving after that are dropped."""
    ok = usable(decode_topic(messages)).select("ts")
    return (ok.withWatermark("ts", watermark).groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def distinct_sensors_hourly(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors per UTC hour of event time (HyperLogLog++)."""
    ok = usable(decode_topic(messages))
    return (ok.groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("n_sensors"))
            .select(F.col("w.start").alias("hour"), "n_sensors"))


def landing_rows(messages: DataFrame) -> DataFrame:
    """Every message decoded, bad ones included, with raw payload and UTC event date."""
    d = decode_topic(messages, raw=True)
    return d.select("partition", "offset", "kafka_ts", "reading_id", "sensor_id", "ts", "value", "unit",
                    "quality", "battery", "seq", "_error", "raw_value", F.to_date("ts").alias("event_date"))


# --- running jobs into sinks ------------------------------------------------------

def drain(stream: DataFrame, out: str, mode: str, partition_by: tuple[str, ...] = ()) -> None:
    """Run a stream over everything available into ``<out>/sink`` with ``<out>/checkpoint``."""
    run_available(stream, f"{out}/sink", f"{out}/checkpoint", mode, partition_by)


def result(spark: SparkSession, out: str, mode: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """The current table of a drained job's sink."""
    if mode == "append":
        return read_appended(spark, f"{out}/sink")
    if mode == "update":
        return read_updates(spark, f"{out}/sink", keys)
    return read_snapshot(spark, f"{out}/sink")


def messages_stream(spark: SparkSession, topic: Topic, max_per_batch: int = MAX_PER_BATCH,
                    records_per_file: int | None = None) -> DataFrame:
    use_utc(spark)
    if records_per_file is None:
        return stream_topic(spark, topic, max_per_batch)
    return stream_topic(spark, topic, max_per_batch, records_per_file)


def run_stream_topic(spark: SparkSession, topic: Topic, out: str, **src) -> DataFrame:
    """Receive every message of the topic, from the earliest, into a Parquet sink."""
    drain(messages_stream(spark, topic, **src), out, "append")
    return result(spark, out, "append")


HOURLY_KEYS = ("sensor_id", "window_start")


def run_sensor_hourly(spark: SparkSession, topic: Topic, out: str, watermark: str | None = None,
                      **src) -> DataFrame:
    """Streaming consumer: per-sensor hourly statistics kept in a checkpointed upsert sink.

    Without a watermark every window stays in state and late messages count;
    with one, windows older than it are dropped from state.
    """
    drain(sensor_hourly_stats(messages_stream(spark, topic, **src), watermark), out, "update")
    return result(spark, out, "update", HOURLY_KEYS)


def run_kind_windows(spark: SparkSession, topic: Topic, registry: DataFrame, out: str,
                     slide: str | None = None, watermark: str | None = None, **src) -> DataFrame:
    """Per-kind windowed statistics (tumbling, or sliding by ``slide``), kept up to date."""
    stats = kind_window_stats(messages_stream(spark, topic, **src), registry, "1 hour", slide, watermark)
    drain(stats, out, "update")
    return result(spark, out, "update", ("kind", "window_start"))


def run_running_state(spark: SparkSession, topic: Topic, out: str, **src) -> DataFrame:
    """Per-sensor running state, updated sensors emitted every micro-batch."""
    drain(sensor_running_state(messages_stream(spark, topic, **src)), out, "update")
    return result(spark, out, "update", ("sensor_id",))


def run_first_deliveries(spark: SparkSession, topic: Topic, out: str, watermark: str = "10 minutes",
                         **src) -> DataFrame:
    """Redelivered copies dropped, corrections kept; decoded fields of what stays.

    Each micro-batch lands the deliveries of which neither itself nor the recent part
    of the sink holds an earlier copy.  Recent is what was stored after the watermark,
    which trails the latest landed ``kafka_ts``.  A message behind the watermark still
    lands; reading the sink drops it if it is a copy after all.
    """
    sink, latest = f"{out}/sink", None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal latest
        last = lambda df: df.agg(F.max(F.unix_micros("kafka_ts"))).first()[0]
        new = first_of_copies(batch)
        if batch_id > 0:
            landed = batch.sparkSession.read.parquet(sink).where(F.col("batch_id") < batch_id).drop("batch_id")
            latest = last(landed) if latest is None else latest
            since = F.timestamp_micros(F.lit(latest).cast("bigint")) - F.expr(f"INTERVAL {watermark}")
            new = without_landed_copies(new, landed.where(F.col("kafka_ts") >= since))
        path = f"{sink}/batch_id={batch_id}"
        new.write.mode("overwrite").parquet(path)
        times = [t for t in (latest, last(batch.sparkSession.read.parquet(path))) if t is not None]
        latest = max(times, default=None)

    query = (raw_deliveries(messages_stream(spark, topic, **src)).writeStream
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    first = first_of_copies(spark.read.parquet(sink).drop("batch_id"))
    dec = decode_topic(first.withColumn("key", F.lit(None).cast("binary")))
    return dec.select("partition", "offset", "kafka_ts", "reading_id", "sensor_id", "ts", "value")


def run_sessions(spark: SparkSession, topic: Topic, out: str, gap: str = "30 minutes",
                 watermark: str | None = None, **src) -> DataFrame:
    """Activity sessions per sensor.

    Without a watermark: complete mode, so merged sessions replace their parts
    and every session stays in state.  With one: append mode, each session
    emitted once the watermark passes its end and then dropped from state.
    """
    sess = sensor_sessions(messages_stream(spark, topic, **src), gap, watermark)
    mode = "append" if watermark else "complete"
    drain(sess, out, mode)
    return result(spark, out, mode)


def run_threshold_alerts(spark: SparkSession, topic: Topic, registry: DataFrame, out: str, **src) -> DataFrame:
    """Out-of-range alerts appended to a Parquet sink, one per message."""
    drain(threshold_alerts(messages_stream(spark, topic, **src), registry), out, "append")
    return result(spark, out, "append")


def run_enrichment(spark: SparkSession, topic: Topic, registry: DataFrame, sites: DataFrame, out: str,
                   **src) -> DataFrame:
    """Readings with sensor and site attributes, appended as they land."""
    drain(enrich_readings(messages_stream(spark, topic, **src), registry, sites), out, "append")
    return result(spark, out, "append")


def run_ingest_rate(spark: SparkSession, topic: Topic, out: str, **src) -> DataFrame:
    """Messages and payload bytes per partition and minute."""
    drain(ingest_rate(messages_stream(spark, topic, **src)), out, "update")
    return result(spark, out, "update", ("partition", "minute"))


def run_late_drop(spark: SparkSession, topic: Topic, out: str, watermark: str = "10 minutes",
                  **src) -> DataFrame:
    """Hourly counts emitted in append mode once closed; late messages dropped."""
    drain(late_drop_counts(messages_stream(spark, topic, **src), watermark), out, "append")
    return result(spark, out, "append")


def run_distinct_sensors(spark: SparkSession, topic: Topic, out: str, **src) -> DataFrame:
    """Approximate distinct sensors per event hour, kept up to date."""
    drain(distinct_sensors_hourly(messages_stream(spark, topic, **src)), out, "update")
    return result(spark, out, "update", ("hour",))


def run_topic_landing(spark: SparkSession, topic: Topic, out: str, **src) -> DataFrame:
    """Land every message decoded as Parquet partitioned by event date, exactly once."""
    drain(landing_rows(messages_stream(spark, topic, **src)), out, "append", ("event_date",))
    return result(spark, out, "append")


# --- landed files as a stream -------------------------------------------------------

def landed_file_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Watch a landing folder: one whole CSV file per micro-batch, oldest first."""
    use_utc(spark)
    files = (spark.readStream.format("text").option("wholetext", "true")
             .option("maxFilesPerTrigger", 1)
             .option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", "true").load(landing)
             .select(relative_path(F.col("_metadata.file_path"), landing).alias("file_path"), "value"))
    return files


def run_landed_files(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Ingest landed files one per trigger: good rows by date, bad lines to quarantine.

    Each micro-batch writes its own folders, so a replayed batch overwrites
    itself and a restart neither skips nor repeats a file.
    """
    from plantstream.plans.landing import write_landed

    parsed = parse_lines_with_header(lines_with_header(landed_file_stream(spark, landing)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_landed(batch, f"{out}/lines/batch_id={batch_id}", mode="overwrite", rebalance=False)

    query = (parsed.writeStream.option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/lines").select(*LANDED_COLUMNS)


# --- the events slice ------------------------------------------------------------------

def event_messages(events: DataFrame) -> DataFrame:
    """Each events row as one JSON message keyed by user_id."""
    return encode_rows(events, "events", key="user_id")


def decode_events(messages: DataFrame) -> DataFrame:
    return messages.select(decode_json(F.col("value"), EVENTS).alias("e")).select("e.*")


def events_hourly_stream(spark: SparkSession, folder: str, out: str | None = None,
                         batches: int = 4) -> DataFrame:
    """End-to-end slice: publish events, stream them back, value statistics per type and hour.

    The topic is written in files of about 1/``batches`` of the table so the
    stream runs over several micro-batches; the result is complete mode.
    """
    (events,) = tables(spark, folder, "events")
    out = out or scratch_dir(spark, "events_hourly_stream")
    per_file = max(1, -(-events.count() // batches))
    publish_topic(event_messages(events), f"{out}/topic", records_per_file=per_file)
    stream = stream_topic(spark, f"{out}/topic", per_file, per_file)
    ev = decode_events(stream).withColumn("ts", F.col("ts").cast("timestamp"))
    drain(window_stats(ev, "ts", ["event_type"], "value", "1 hour"), out, "complete")
    return result(spark, out, "complete")


EVENTS_HOURLY_STREAM_SQL = """
SELECT event_type, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(value) AS n, sum(value) AS sum_value, avg(value) AS mean, min(value) AS min_value,
       max(value) AS max_value
FROM events GROUP BY 1, 2
"""


def run_events_running(spark: SparkSession, events_folder: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Running count, mean, extremes and latest value per user over events read as a stream."""
    use_utc(spark)
    stream = spark.readStream.schema(EVENTS).option("maxFileAge", MAX_FILE_AGE).option(
        "maxFilesPerTrigger", files_per_batch).parquet(events_folder)
    agg = running_stats(stream, ["user_id"], "value", ["ts", "event_id"]).drop("last_ts")
    drain(agg, out, "update")
    return result(spark, out, "update", ("user_id",))


def run_event_dedup(spark: SparkSession, topic: Topic, out: str, watermark: str | None = None,
                    **src) -> DataFrame:
    """One row per event id from a topic that may deliver events more than once.

    Without a watermark every event id seen is remembered (exact); with one,
    state is bounded to ids within the watermark of event time.
    """
    ev = decode_events(messages_stream(spark, topic, **src))
    if watermark:
        ev = ev.withColumn("_t", F.col("ts").cast("timestamp")).withWatermark("_t", watermark)
        ev = ev.dropDuplicatesWithinWatermark(["event_id"]).drop("_t")
    else:
        ev = ev.dropDuplicates(["event_id"])
    drain(ev, out, "append")
    return result(spark, out, "append")
