"""Loading datasets from files and delivering results as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstream.functions.messages import JSON_READ_OPTIONS, JSON_WRITE_OPTIONS

# CSV settings that round-trip every value: nulls unquoted and empty strings
# quoted, blanks kept, non-finite doubles spelled as Java prints them,
# timestamps with microseconds, and quoted fields that may span lines.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
}

# What the reader puts for a quoted empty string, to tell it from a null; it
# stands in no text, being a Unicode noncharacter.
EMPTY_MARK = "\ufdd0"

FORMATS = ("parquet", "csv", "json")


def _options(fmt: str, write: bool) -> dict:
    if fmt == "csv":
        opts = dict(CSV_OPTIONS)
        if not write:
            opts |= {"mode": "FAILFAST", "emptyValue": EMPTY_MARK}
        return opts
    if fmt == "json":
        return dict(JSON_WRITE_OPTIONS if write else {**JSON_READ_OPTIONS, "mode": "FAILFAST"})
    return {}


def load_table(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a dataset with its declared schema; never infers one."""
    table = spark.read.format(fmt).options(**_options(fmt, write=False)).schema(schema).load(path)
    if fmt != "csv":
        return table
    return table.withColumns({
        f.name: F.when(F.col(f"`{f.name}`") == EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`"))
        for f in schema.fields if isinstance(f.dataType, T.StringType)})


def save_table(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists",
               partition_by: tuple[str, ...] = ()) -> None:
    """Write a dataset so that ``load_table`` gives the same rows back."""
    w = df.write.format(fmt).options(**_options(fmt, write=True)).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_result(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Deliver an analysis result as files; by default refuses an existing folder."""
    save_table(df, path, fmt, mode=mode, partition_by=partition_by)
