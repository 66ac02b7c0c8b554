"""Batch jobs over the topic ``sensor_data`` read as a bounded table.

The topic is any ``plantstream.sources.topics.Topic``: a Kafka topic or a
Parquet file topic.  The jobs that take a table folder read the folder's
``sensor_messages`` table as a file topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.functions.cleaning import clean_value, kind_code
from plantstream.functions.messages import finish_payload, key_text, parse_payload, payload_object
from plantstream.operators.cleaning import latest_per_key
from plantstream.operators.eda import moment_aggs, with_quartiles
from plantstream.plans.common import tables
from plantstream.session import materialize, scratch_dir, use_utc
from plantstream.sources.topics import Topic, read_topic
from plantstream.tables import table_path

READING_FIELDS = ["reading_id", "sensor_id", "ts", "value", "unit", "quality", "battery", "seq"]


def topic_of(folder: str) -> str:
    """The folder's ``sensor_messages`` table, used as a file topic."""
    return table_path(folder, "sensor_messages")


def decode_topic(messages: DataFrame, raw: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode every message: position, key as text, reading fields and ``_error``.

    With ``raw`` the payload bytes are kept as ``raw_value``; ``carry`` names
    further message columns to pass through.
    """
    extra = [F.col("value").alias("raw_value")] if raw else []
    extra += [F.col(c) for c in carry]
    keep = ["partition", "offset", "kafka_ts", "key", *(["raw_value"] if raw else []), *carry]
    # The parse comes out of a one-row generator: filters on decoded fields then
    # stop above it instead of being pushed down and repeating the JSON parse.
    parsed = messages.select("partition", "offset", "kafka_ts", key_text("key").alias("key"), *extra,
                             F.inline(F.array(F.struct(parse_payload("value").alias("_p")))))
    # So do the finished fields: repeated in each filter, they would outgrow what the JVM compiles.
    return parsed.select(*keep, F.inline(F.array(finish_payload("_p")))).select(*keep, *READING_FIELDS, "_error")


def decoded(spark: SparkSession, source: Topic, raw: bool = False) -> DataFrame:
    use_utc(spark)
    return decode_topic(read_topic(spark, source), raw)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its typed reading fields; bad payloads labelled in ``_error``."""
    return decoded(spark, topic_of(folder))


def quarantine_reason() -> F.Column:
    return (F.when(F.col("_error").isNotNull(), F.col("_error"))
            .when(F.col("reading_id").isNull(), F.lit("missing_reading_id"))
            .when(F.col("sensor_id").isNull(), F.lit("missing_sensor_id"))
            .when(F.col("ts").isNull(), F.lit("missing_ts")))


def quarantine_bad_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Dead letters: messages that cannot become a reading, with raw bytes and first reason.

    Written to their own Parquet folder and returned as read back.
    """
    d = decoded(spark, topic_of(folder), raw=True)
    bad = (d.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
           .select("partition", "offset", "kafka_ts", "key", "raw_value", "reason"))
    out = out or scratch_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def topic_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: message count, offset range and gaps, time range and key counts."""
    use_utc(spark)
    m = read_topic(spark, topic_of(folder))
    return (m.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("kafka_ts").alias("min_kafka_ts"),
        F.max("kafka_ts").alias("max_kafka_ts"), F.count(F.when(F.col("key").isNull(), 1)).alias("n_null_keys"),
        F.count_distinct("key").alias("n_keys"))
        .select("partition", "n_messages", "min_offset", "max_offset",
                (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")).alias("offset_gaps"),
                "min_kafka_ts", "max_kafka_ts", "n_null_keys", "n_keys"))


TOPIC_PARTITION_STATS_SQL = """
SELECT "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps, min(kafka_ts) AS min_kafka_ts,
       max(kafka_ts) AS max_kafka_ts, count(*) - count(key) AS n_null_keys, count(DISTINCT key) AS n_keys
FROM sensor_messages GROUP BY 1
"""


def key_payload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose key names a different sensor than the payload, compared as text."""
    d = decoded(spark, topic_of(folder))
    return (d.where(F.col("_error").isNull() & F.col("key").isNotNull() & F.col("sensor_id").isNotNull()
                    & (F.col("key") != F.col("sensor_id").cast("string")))
            .select("partition", "offset", "key", "sensor_id"))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per day, declared schema header and payload field set."""
    use_utc(spark)
    m = read_topic(spark, topic_of(folder))
    text = m["value"].cast("string")
    schema = F.get(F.filter("headers", lambda h: h["key"] == "schema"), 0)["value"].cast("string")
    # Bare non-finite number tokens are valid payload values; list keys as for null.
    lenient = F.regexp_replace(text, r":\s*(-?Infinity|NaN)\s*([,}])", ":null$2")
    keys = F.when(F.is_valid_utf8(text) & payload_object(lenient).isNotNull(), F.json_object_keys(lenient))
    field_set = F.array_join(F.array_sort(keys), ",")
    return (m.groupBy(F.to_date("kafka_ts").alias("day"), schema.alias("schema"), field_set.alias("field_set"))
            .agg(F.count(F.lit(1)).alias("n")))


def gateway_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer gateway (the ``producer`` header, null if absent) and UTC day of
    storage: messages, the share that cannot be decoded, and the mean and greatest
    delay from event time to storage over decodable messages with an event time."""
    use_utc(spark)
    m = read_topic(spark, topic_of(folder))
    producer = F.get(F.filter("headers", lambda h: h["key"] == "producer"), 0)["value"].cast("string")
    j = decode_topic(m.withColumn("gateway", producer), carry=("gateway",))
    delay = F.when(F.col("_error").isNull() & F.col("ts").isNotNull(),
                   (F.unix_micros("kafka_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0))
    return (j.groupBy("gateway", F.to_date("kafka_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("_error").isNotNull().cast("double")).alias("share_bad"),
                 F.avg(delay).alias("mean_delay"), F.max(delay).alias("max_delay")))


def end_to_end_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distribution (by storage time) of the delay from event time to storage."""
    d = decoded(spark, topic_of(folder))
    delay = (F.unix_micros("kafka_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    ok = d.where(F.col("_error").isNull() & F.col("ts").isNotNull()).select(
        F.date_trunc("hour", "kafka_ts").alias("hour"), delay.alias("delay"))
    stats = ok.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.max("delay").alias("max_delay"))
    return (with_quartiles(stats, ok, "delay", ["hour"], probs=[0.5, 0.95])
            .select("hour", "n", F.col("_q")[0].alias("p50_delay"), F.col("_q")[1].alias("p95_delay"), "max_delay"))


def unit_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose messages state a unit other than the registered one (exact text)."""
    d = decoded(spark, topic_of(folder))
    (g,) = tables(spark, folder, "sensor_registry")
    ok = d.where(F.col("_error").isNull() & F.col("sensor_id").isNotNull() & F.col("unit").isNotNull())
    j = ok.select("sensor_id", F.col("unit").alias("message_unit")).join(
        g.select("sensor_id", F.col("unit").alias("registry_unit")), "sensor_id")
    return (j.where(F.col("message_unit") != F.col("registry_unit"))
            .groupBy("sensor_id", "registry_unit", "message_unit").agg(F.count(F.lit(1)).alias("n")))


def approx_top_sensors(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter keys: sensors sending at least ``min_share`` of all messages.

    Counts are exact: a grouped count combines map-side, so only one row per
    key and task is shuffled - cheaper than a sketch plus a verification pass.
    """
    use_utc(spark)
    m = read_topic(spark, topic_of(folder))
    total = m.select(F.count(F.lit(1))).scalar()
    return (m.where(F.col("key").isNotNull()).groupBy(key_text("key").alias("key"))
            .agg(F.count(F.lit(1)).alias("n_est")).where(F.col("n_est") >= total * F.lit(min_share)))


def dedup_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered messages (same key and payload bytes) collapsed to their first delivery."""
    use_utc(spark)
    m = read_topic(spark, topic_of(folder))
    first = F.min_by(F.struct("partition", "offset", "kafka_ts"), F.struct("kafka_ts", "partition", "offset"))
    return (m.groupBy("key", "value").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select("_f.partition", "_f.offset", "_f.kafka_ts", "key", "value", "copies"))


DEDUP_REDELIVERIES_SQL = """
SELECT first("partition" ORDER BY kafka_ts, "partition", "offset") AS "partition",
       first("offset" ORDER BY kafka_ts, "partition", "offset") AS "offset",
       min(kafka_ts) AS kafka_ts, key, value, count(*) AS copies
FROM sensor_messages GROUP BY key, value
"""


def current_readings(decoded_messages: DataFrame) -> DataFrame:
    """Usable readings, the latest message per reading_id winning (kafka_ts, partition, offset)."""
    ok = decoded_messages.where(F.col("_error").isNull() & F.col("reading_id").isNotNull()
                                & F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    return latest_per_key(ok, ["reading_id"], ["kafka_ts", "partition", "offset"])


def batch_eda_report(spark: SparkSession, folder: str, out: str | None = None,
                     topic: Topic | None = None) -> DataFrame:
    """Batch consumer: read the topic, quarantine bad messages, summarise readings per kind and unit.

    Writes ``<out>/quarantine`` (raw payload and error) and ``<out>/report``;
    returns the report as read back.  Without a ``topic``, reads the messages in the folder.
    """
    out = out or scratch_dir(spark, "batch_eda_report")
    d = decoded(spark, topic or topic_of(folder), raw=True)
    (d.where(F.col("_error").isNotNull())
     .select("partition", "offset", "kafka_ts", "key", "raw_value", "_error")
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    cur = current_readings(d.drop("raw_value")).select("reading_id", "sensor_id", "value")
    (g,) = tables(spark, folder, "sensor_registry")
    j = cur.join(g.select("sensor_id", kind_code("sensor_kind").alias("kind"), "unit"), "sensor_id")
    # Several statistics read these rows, so the topic is decoded once.
    j = materialize(j.select("kind", "unit", "sensor_id", clean_value("value").alias("v")), "clean-readings")
    stats = j.groupBy("kind", "unit").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("sensor_id").alias("n_sensors"),
        *moment_aggs(F.col("v")))
    stats = (with_quartiles(stats, j, "v", ["kind", "unit"])
             .select("kind", "unit", "n_readings", "n_sensors", F.col("n").alias("n_clean"), "mean", "stddev",
                     "min_value", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3"), "max_value"))
    fences = stats.select("kind", "unit", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    outliers = (j.join(fences, ["kind", "unit"])
                .groupBy("kind", "unit")
                .agg(F.count(F.when((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi")), 1)).alias("n_outliers")))
    report = stats.join(outliers, ["kind", "unit"], "left").withColumn(
        "n_outliers", F.coalesce("n_outliers", F.lit(0)).cast("bigint"))
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


TOPIC_FIELDS_OUT = ["reading_id", "sensor_id", "ts", "value", "unit", "quality", "battery", "seq"]


def read_topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's current contents as a bounded table, every column unchanged."""
    use_utc(spark)
    return read_topic(spark, topic_of(folder))


READ_TOPIC_TABLE_SQL = "SELECT * FROM sensor_messages"


UPSERT_FIELDS = ["reading_id", "sensor_id", "ts", "value", "unit", "quality", "battery", "seq",
                 "kafka_ts", "partition", "offset"]


def upsert_batch(decoded_messages: DataFrame) -> DataFrame:
    """Messages that can update the current readings table: no error and a reading_id."""
    return decoded_messages.where(F.col("_error").isNull() & F.col("reading_id").isNotNull()).select(*UPSERT_FIELDS)


def readings_table(spark: SparkSession, path: str):
    """The current-readings table at ``path``, keyed by reading_id, latest message winning."""
    from plantstream.sources.upsert import LatestTable

    return LatestTable(spark, path, "reading_id", ["kafka_ts", "partition", "offset"], ["partition", "offset"])


def current_readings_table(table) -> DataFrame:
    return table.current().select("reading_id", "sensor_id", "ts", "value", "unit", "quality", "battery", "seq",
                                  "kafka_ts", "n_messages")
