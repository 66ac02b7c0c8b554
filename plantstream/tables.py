"""Declared schemas of the sensor tables and a reader for a folder of them.

A folder holds one Parquet file or directory per table, named ``<table>.parquet``.
Reading with a declared schema (never inference) keeps types stable between
runs and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("tz_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("opened_on", T.DateType()),
])

LOCATION = T.StructType([
    T.StructField("building", T.StringType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("room", T.StringType()),
])

SENSOR_REGISTRY = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("device_serial", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("sensor_kind", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("min_valid", T.DoubleType()),
    T.StructField("max_valid", T.DoubleType()),
    T.StructField("sample_period_s", T.IntegerType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("location", LOCATION),
    T.StructField("updated_at", T.TimestampType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("battery_pct", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

SENSOR_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

LANDED_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

SCHEMAS = {
    "sites": SITES,
    "sensor_registry": SENSOR_REGISTRY,
    "sensor_readings": SENSOR_READINGS,
    "sensor_messages": SENSOR_MESSAGES,
    "landed_lines": LANDED_LINES,
    "events": EVENTS,
    "lineitem": LINEITEM,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
