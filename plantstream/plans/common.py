"""Inputs shared by the jobs: the tables and the standard reading filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.functions.cleaning import is_clean, kind_code
from plantstream.session import use_utc
from plantstream.tables import read_table

# SQL form of a clean measurement (not null, finite, not the -9999 sentinel).
CLEAN_SQL = "(value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value) AND value <> -9999)"


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, n) for n in names]


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id; copies of a reading are identical."""
    return readings.dropDuplicates(["reading_id"])


def clean_series(readings: DataFrame) -> DataFrame:
    """Distinct readings with an event time and a clean value."""
    return distinct_readings(readings.where(F.col("ts").isNotNull() & is_clean("value")))


def with_kind(readings: DataFrame, registry: DataFrame, *extra: str) -> DataFrame:
    """Inner-join the registry, adding ``kind`` (normalised) and any extra registry columns."""
    reg = registry.select("sensor_id", kind_code("sensor_kind").alias("kind"), *extra)
    return readings.join(reg, "sensor_id")
