"""Topics: Kafka, or a "file topic" kept as a Parquet folder.

Both kinds expose the same row layout::

    topic string, partition int, offset bigint, kafka_ts timestamp,
    key binary, value binary, headers array<struct<key string, value binary>>

A file topic is written with Spark's Parquet writer and read with Spark's file
source (batch or stream), so it scales like any Parquet table.  Each file holds
at most ``records_per_file`` messages; a stream takes whole files per
micro-batch, which bounds a micro-batch in messages.  A file topic does not
imitate Kafka's offsets: published messages keep the offsets they carry (none
when they come straight from ``encode_rows``).

A file topic should have either batch writers or a single streaming writer:
rows batch-appended into a streaming sink's folder are invisible to readers of
that sink.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from plantstream.tables import SENSOR_MESSAGES

MESSAGE_COLUMNS = [f.name for f in SENSOR_MESSAGES.fields]

# Messages per file of a file topic, and so the granularity of its micro-batches.
RECORDS_PER_FILE = 10_000
# File streams skip files this much older than the newest one; files must never be skipped.
MAX_FILE_AGE = "36500d"
# Partition count used to place keyed messages of a file topic.
FILE_TOPIC_PARTITIONS = 12


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; needs the spark-sql-kafka connector on the classpath."""

    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)

    def reader_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": self.topic,
                "includeHeaders": "true", **self.options}


    def writer_options(self) -> dict:
        """Server, topic and the connection settings (``kafka.*``), such as those of a secured cluster."""
        connection = {k: v for k, v in self.options.items() if k.startswith("kafka.")}
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.topic, **connection}


Topic = KafkaTopic | str


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"), "key", "value",
        F.col("headers").cast(SENSOR_MESSAGES["headers"].dataType).alias("headers"))


def as_messages(df: DataFrame, n_partitions: int = FILE_TOPIC_PARTITIONS) -> DataFrame:
    """Complete a frame of (key, value[, topic, ...]) to the full message layout.

    Missing partitions are chosen like Kafka's default partitioner would: by key
    hash for keyed messages, spread for keyless ones.  Missing store times are
    the publish time; missing offsets stay null.
    """
    cols = set(df.columns)
    spread = F.pmod(F.spark_partition_id(), F.lit(n_partitions))
    exprs = {
        "topic": F.col("topic") if "topic" in cols else F.lit(None).cast("string"),
        "partition": F.col("partition") if "partition" in cols else F.when(
            F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(n_partitions))
        ).otherwise(spread).cast("int"),
        "offset": F.col("offset") if "offset" in cols else F.lit(None).cast("bigint"),
        "kafka_ts": F.col("kafka_ts") if "kafka_ts" in cols else F.current_timestamp(),
        "key": F.col("key"),
        "value": F.col("value"),
        "headers": F.col("headers") if "headers" in cols else F.lit(None).cast(
            SENSOR_MESSAGES["headers"].dataType),
    }
    return df.select(*[exprs[c].cast(SENSOR_MESSAGES[c].dataType).alias(c) for c in MESSAGE_COLUMNS])


def publish_topic(messages: DataFrame, dest: Topic, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Append messages to a topic.  Tasks on the executors write; nothing passes the driver."""
    if isinstance(dest, KafkaTopic):
        cols = [c for c in ("key", "value", "headers", "partition") if c in messages.columns]
        (messages.select(*cols).write.format("kafka").options(**dest.writer_options()).save())
        return
    (as_messages(messages).write.mode("append")
     .option("maxRecordsPerFile", records_per_file)
     .parquet(dest))


def stream_to_topic(messages: DataFrame, dest: Topic, checkpoint: str, trigger: dict | None = None):
    """Start a stream into a topic and return the running query.

    With a ``topic`` column, each message goes to the topic that it names; a file topic then
    keeps them in one folder with one log, so all topics of a micro-batch appear together."""
    if isinstance(dest, KafkaTopic):
        options = dest.writer_options()
        cols = [c for c in ("key", "value", "headers", "partition") if c in messages.columns]
        if "topic" in messages.columns:
            cols.append("topic")
            options.pop("topic")
        writer = messages.select(*cols).writeStream.format("kafka").options(**options)
    else:
        writer = as_messages(messages).writeStream.format("parquet").option("path", dest).partitionBy("topic")
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_topic(spark: SparkSession, source: Topic) -> DataFrame:
    """A topic's current contents, earliest to latest offset, as a bounded table."""
    if isinstance(source, KafkaTopic):
        df = (spark.read.format("kafka").options(**source.reader_options())
              .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
        return _from_kafka(df)
    return spark.read.schema(SENSOR_MESSAGES).parquet(source).select(*MESSAGE_COLUMNS)


def stream_topic(spark: SparkSession, source: Topic, max_messages_per_batch: int = 50_000,
                 records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Subscribe to a topic from its earliest message, bounding each micro-batch."""
    if isinstance(source, KafkaTopic):
        reader: DataStreamReader = (spark.readStream.format("kafka").options(**source.reader_options())
                                    .option("startingOffsets", "earliest")
                                    .option("maxOffsetsPerTrigger", max_messages_per_batch))
        return _from_kafka(reader.load())
    files = max(1, max_messages_per_batch // records_per_file)
    return (spark.readStream.schema(SENSOR_MESSAGES)
            .option("maxFileAge", MAX_FILE_AGE)
            .option("maxFilesPerTrigger", files).parquet(source))


def replay_table(df: DataFrame, dest: Topic, ts: str, slice_expr, encode, stage: str) -> list:
    """Backfill a topic from history in ascending event-time slices.

    The rows are staged once, partitioned by slice, so each slice is later read
    by partition pruning; slices are then encoded with ``encode`` and published
    one after another, each finishing before the next starts.  Kafka orders
    messages only within a partition, so order is promised between slices,
    not within one.  Only the list of slice values reaches the driver.  Rows
    whose ``ts`` is null are not replayed.  Returns the slices in order.
    """
    spark = df.sparkSession
    (df.where(F.col(ts).isNotNull()).withColumn("_slice", slice_expr)
     .write.mode("errorifexists").partitionBy("_slice").parquet(stage))
    staged = spark.read.parquet(stage).select(*df.columns, "_slice")
    slices = [r[0] for r in staged.select("_slice").distinct().orderBy("_slice").collect()]
    for value in slices:
        publish_topic(encode(staged.where(F.col("_slice") == F.lit(value)).drop("_slice")), dest)
    return slices
