"""One history of readings from the store, the topic and the landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.functions.cleaning import clean_value, code, in_percent, kind_code
from plantstream.operators.cleaning import latest_per_key
from plantstream.plans.common import distinct_readings, tables
from plantstream.plans.landing import duplicate_landed_files, land_csv_files
from plantstream.plans.relay import clean_messages
from plantstream.session import materialize, scratch_dir

COLUMNS = ["source", "reading_id", "file_path", "line_no", "sensor_id", "ts", "value", "quality", "battery",
           "site_id", "kind"]

# What identifies a record of any source, and why it can't be used.
QUARANTINE = {"source": "string", "reading_id": "bigint", "file_path": "string", "line_no": "bigint",
              "partition": "int", "offset": "bigint", "reason": "string"}


def missing_part() -> Column:
    """The first thing that a reading can't do without and that is null."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in ("reading_id", "sensor_id", "ts")])


def merge_sources(store: DataFrame, topic: DataFrame, files: DataFrame) -> DataFrame:
    """Usable readings of all sources.  The topic, which has corrections, comes before the store.

    ``topic`` may hold several messages for a reading; the one stored last counts."""
    latest = latest_per_key(topic, ["reading_id"], ["kafka_ts", "partition", "offset"])
    only_stored = distinct_readings(store).join(topic.select("reading_id"), "reading_id", "left_anti")
    fields = ["sensor_id", "ts", "value", "quality"]
    return (latest.select(F.lit("topic").alias("source"), "reading_id", *fields, "battery")
            .unionByName(only_stored.select(F.lit("store").alias("source"), "reading_id", *fields,
                                            F.col("battery_pct").alias("battery")))
            .unionByName(files.select(F.lit("file").alias("source"), "file_path", "line_no", *fields, "battery"),
                         allowMissingColumns=True))


def analysis_ready(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean values in Celsius, codes in one spelling, and the sensor's site and kind."""
    known = registry.select("sensor_id", "site_id", kind_code("sensor_kind").alias("kind"), "unit")
    value = clean_value("value")
    d = readings.join(known, "sensor_id", "left")
    return d.withColumns({
        "value": F.when(F.col("unit") == "F", (value - 32) / 1.8).otherwise(value),
        "quality": code("quality"), "battery": in_percent("battery")}).select(*COLUMNS)


def unified_sensor_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the history to ``<out>/history`` by UTC date, and what can't be used to
    ``<out>/quarantine`` by source with the reason; return the history."""
    readings, messages, registry = tables(spark, folder, "sensor_readings", "sensor_messages", "sensor_registry")
    out = out or scratch_dir(spark, "sensor-history")
    origin = ("kafka_ts", "partition", "offset")
    decoded = materialize(clean_messages(messages, origin), "decoded-messages")
    landed = land_csv_files(spark, folder, f"{out}/landing")
    copies = duplicate_landed_files(spark, folder).select("file_path")

    bad = [
        readings.where("ts IS NULL").withColumns({"source": F.lit("store"), "reason": missing_part()}),
        decoded.where("NOT usable").withColumns({"source": F.lit("topic"), "reason": missing_part()}),
        landed.where("reject_reason IS NOT NULL").withColumns({"source": F.lit("file"), "reason": F.col("reject_reason")}),
    ]
    for part in bad:
        named = [(F.col(c) if c in part.columns else F.lit(None)).cast(t).alias(c) for c, t in QUARANTINE.items()]
        part.select(*named).write.mode("append").partitionBy("source").parquet(f"{out}/quarantine")

    files = landed.where("reject_reason IS NULL").join(copies, "file_path", "left_anti")
    merged = merge_sources(readings.where("ts IS NOT NULL"), decoded.where("usable"), files)
    history = analysis_ready(merged, registry).withColumn("day", F.to_date("ts"))
    history.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history").select(*COLUMNS)
