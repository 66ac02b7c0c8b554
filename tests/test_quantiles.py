"""Exact quantiles against Spark's own exact percentile."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from plantstream.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]


def _data(spark):
    # Made-up groups: a large continuous one, one with a dense spike of equal
    # values, one tiny, one all-null and one with repeated values.
    big = spark.range(60_000).select(F.lit("big").alias("g"), (F.rand(3) * 1e6).alias("x"))
    spike = spark.range(30_000).select(F.lit("spike").alias("g"), F.when(
        F.col("id") % 10 < 8, F.lit(5.0)).otherwise(F.col("id") * 1e-9 + 5.0).alias("x"))
    small = spark.createDataFrame([("one", 2.5), ("none", None), ("rep", 1.0), ("rep", 1.0), ("rep", 3.0),
                                   (None, 4.0), (None, 8.0)], "g string, x double")
    return big.unionByName(spike).unionByName(small)


def _expected(df):
    return {r.g: r.q for r in df.where(F.col("x").isNotNull()).groupBy("g").agg(
        F.percentile("x", PROBS).alias("q")).collect()}


def _check(got, exp):
    assert set(got) == set(exp)
    for g, qs in exp.items():
        for a, b in zip(got[g], qs):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (g, a, b)


def test_matches_percentile(spark):
    df = _data(spark)
    got = {r.g: r.q for r in exact_quantiles(df, "x", ["g"], PROBS, "q").collect()}
    _check(got, _expected(df))


def test_infinite_values_keep_their_rank(spark):
    df = spark.createDataFrame([("a", float(i)) for i in range(9)] + [("a", math.inf), ("a", -math.inf)],
                               "g string, x double")
    (row,) = exact_quantiles(df, "x", ["g"], [0.0, 0.25, 0.5, 1.0], "q").collect()
    assert row.q == [-math.inf, 1.5, 4.0, math.inf]


def test_whole_table_and_no_rows(spark):
    df = spark.range(11).selectExpr("CAST(id AS double) AS x")
    assert exact_quantiles(df, "x", [], [0.5]).first().quantiles == [5.0]
    assert exact_quantiles(df.where("x < 0"), "x", [], [0.5]).count() == 0
