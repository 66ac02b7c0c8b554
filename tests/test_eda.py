"""Exploration operators on small columns built by the test, including odd values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from plantstream.operators.eda import correlations, flag_outliers, histogram, numeric_summary, profile_columns, value_counts


def _col(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, None, float("nan")]
    return spark.createDataFrame([(v,) for v in vals], "v double")


def test_summary_of_small_column(spark):
    df = _col(spark)
    v = F.when(~F.isnan("v"), F.col("v"))
    row = numeric_summary(df, v).first()
    assert row.n == 5 and math.isclose(row.mean, 22.0)
    assert math.isclose(row.stddev, 43.6177, rel_tol=1e-5)
    assert (row.q1, row.median, row.q3) == (2.0, 3.0, 4.0)
    assert (row.min_value, row.max_value) == (1.0, 100.0)


def test_outliers_and_histogram(spark):
    df = _col(spark).where(F.col("v").isNotNull() & ~F.isnan("v"))
    flagged = flag_outliers(df, "v").where("is_outlier").collect()
    assert [r.v for r in flagged] == [100.0]
    bins = {r.bin: r.n for r in histogram(df, "v", 3).collect()}
    assert bins == {0: 4, 1: 0, 2: 1}


def test_histogram_constant_and_counts_sum(spark):
    const = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    rows = histogram(const, "v", 10).collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in rows] == [(0, 5.0, 5.0, 2)]
    df = spark.range(1000).select((F.col("id") * 0.37).alias("v"))
    assert sum(r.n for r in histogram(df, "v", 10).collect()) == 1000


def test_profile_counts_nan_once_and_nulls(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a "), (float("nan"), None), (None, "A")], "x double, s string")
    p = {r.column: r for r in profile_columns(df).collect()}
    assert (p["x"].type, p["x"].n_rows, p["x"].n_nulls, p["x"].n_distinct) == ("double", 4, 1, 2)
    assert (p["s"].n_nulls, p["s"].n_distinct) == (1, 3)


def test_value_counts_ties_and_share(spark):
    df = spark.createDataFrame([(k,) for k in [3, 3, 1, 1, 2, 5, 5, 5]], "k long")
    rows = value_counts(df, "k", 3).collect()
    assert [(r.rank, r.k, r.n) for r in rows] == [(1, 5, 3), (2, 1, 2), (3, 3, 2)]
    assert math.isclose(rows[0].share, 3 / 8)


def test_correlation_null_without_variance(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 6.5, 7.0), (None, 1.0, 7.0)],
                               "a double, b double, c double")
    r = {(x.col_a, x.col_b): x for x in correlations(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")].n == 3 and r[("a", "b")].corr > 0.99
    assert r[("a", "c")].corr is None and r[("b", "c")].n == 4
