"""Statistics leave out null, NaN and infinity."""

import math

import pytest
from pyspark.sql import functions as F

from plantstream.operators.cleaning import fill_missing
from plantstream.operators.eda import flag_outliers, numeric_summary
from plantstream.streaming.stateful import running_stats, window_stats


@pytest.fixture(scope="module")
def values(spark):
    odd = [None, float("nan"), float("inf"), float("-inf")]
    rows = [(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 90.0, *odd])]
    return spark.createDataFrame(rows, "i int, v double").withColumn("ts", F.timestamp_seconds("i"))


def test_summary(values):
    for exact in (True, False):
        row = numeric_summary(values, F.col("v"), exact=exact).first()
        assert (row.n, row.mean, row.min_value, row.median, row.max_value) == (5, 20, 1, 3, 90)


def test_fill(values):
    for how, want in (("mean", 20), ("median", 3)):
        filled = {r.i: r.v for r in fill_missing(values, {"v": how}).collect()}
        assert filled[5] == want and math.isnan(filled[6]) and filled[7] == math.inf


def test_outliers(values):
    for exact in (True, False):
        assert [r.i for r in flag_outliers(values, "v", exact=exact).where("is_outlier").collect()] == [4]


def test_windows_and_running_state(values):
    for row in (window_stats(values, "ts", [], "v", "1 hour").first(), running_stats(values, [], "v", ["ts"]).first()):
        assert (row.n, row.mean, row.min_value, row.max_value) == (5, 20, 1, 90)
