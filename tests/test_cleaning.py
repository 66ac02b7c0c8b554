"""Cleaning operators and slice-ordered replay on rows built by the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from plantstream.functions.messages import encode_rows
from plantstream.operators.cleaning import cast_columns, drop_duplicates, fill_missing, filter_valid
from plantstream.sources.topics import read_topic, replay_table


def test_cast_columns_nulls_unusable(spark):
    df = spark.createDataFrame([("1.5", "7"), ("n/a", "x"), ("NaN", "3"), ("Infinity", None)], "a string, b string")
    rows = cast_columns(df, {"a": "double", "b": "bigint"}, rename={"a": "v"}).collect()
    assert [(r.v, r.b) for r in rows] == [(1.5, 7), (None, None), (None, 3), (None, None)]


def test_filter_valid_partitions_rows(spark):
    df = spark.createDataFrame([(1, 5.0), (2, -1.0), (3, None), (4, 200.0)], "id int, v double")
    rules = [("present", F.col("v").isNotNull()), ("positive", F.col("v") > 0), ("small", F.col("v") < 100)]
    valid, rejected = filter_valid(df, rules)
    assert [r.id for r in valid.collect()] == [1]
    got = {r.id: r.failed_rules for r in rejected.collect()}
    assert got == {2: ["positive"], 3: ["present", "positive", "small"], 4: ["small"]}
    assert valid.count() + rejected.count() == df.count()


def test_fill_missing_strategies(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", None, 2), ("b", 3.0, None), ("b", 5.0, None), ("c", None, None)],
                               "g string, x double, y int")
    overall = {r.g + str(r.x): r for r in fill_missing(df, {"x": "median", "y": ("const", 0)}).collect()}
    assert sorted(r.x for r in overall.values()) == [1.0, 3.0, 3.0, 3.0, 5.0]
    grouped = fill_missing(df, {"x": "mean"}, by=["g"]).collect()
    assert sorted((r.g, r.x) for r in grouped if r.g != "c") == [("a", 1.0), ("a", 1.0), ("b", 3.0), ("b", 5.0)]
    assert [r.x for r in grouped if r.g == "c"] == [None]


def test_drop_duplicates_keeps_first_by_order(spark):
    df = spark.createDataFrame([(1, 3, "late"), (1, 1, "first"), (2, 5, "only")], "k int, t int, s string")
    got = {r.k: r.s for r in drop_duplicates(df, ["k"], [F.col("t")]).collect()}
    assert got == {1: "first", 2: "only"}


def test_replay_publishes_slices_in_order(spark):
    root = tempfile.mkdtemp()
    day = dt.datetime(2026, 3, 2)
    rows = [(i, day + dt.timedelta(hours=7 * i), float(i)) for i in range(40)] + [(99, None, 1.0)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, v double")
    topic = f"{root}/topic"
    slices = replay_table(df, topic, "ts", F.to_date("ts"), lambda d: encode_rows(d, "t", key="id"), f"{root}/stage")
    assert slices == sorted(slices) and len(slices) == 12
    m = read_topic(spark, topic).select(F.get_json_object(F.col("value").cast("string"), "$.ts").alias("ts"),
                                        F.input_file_name().alias("f"))
    first_file = {}
    for r in m.collect():
        first_file.setdefault(r.ts[:10], set()).add(os.path.getmtime(r.f.replace("file:", "")))
    days = sorted(first_file)
    for a, b in zip(days, days[1:]):
        assert max(first_file[a]) <= min(first_file[b])
    assert m.count() == 40
