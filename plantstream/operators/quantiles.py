"""Exact quantiles that stay distributed for groups of any size.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which a large group of continuous values cannot afford.
Here equal values are counted first, and the counts are range-partitioned by
group and value.  A value's rank is then the number of rows in the earlier
ranges of its group plus a running total within its own range, so no task holds
more than one range.

Quantiles use linear interpolation between order statistics, as
``percentile`` and SQL ``quantile_cont`` do: position h = (n - 1) * p, and the
result interpolates the values of rank floor(h) and ceil(h).  Infinite values
rank like any others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantstream.session import materialize


def exact_quantiles(df: DataFrame, value: str, keys: Sequence[str], probs: Sequence[float],
                    name: str = "quantiles") -> DataFrame:
    """One row per group with at least one non-null value: keys and ``name``, an
    array with one exact quantile per entry of ``probs``."""
    names = list(keys)
    v = df.select(*names, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not names:
        # One group: a key computed from the rows (always 0) keeps every join an equi-join.
        v = v.withColumn("_all", F.when(F.col("_v").isNull(), 1).otherwise(0))
        names = ["_all"]
    counts = v.groupBy(*names, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Written once, so that a row keeps the number of its range in all later steps.
    counts = materialize(counts.repartitionByRange(*names, "_v").withColumn("_range", F.spark_partition_id()),
                         "quantile-counts")
    ranges = counts.groupBy(*names, "_range").agg(F.sum("_c").alias("_rows"))
    in_group = Window.partitionBy(*names)
    earlier = in_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*names, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_rows").over(in_group).alias("_n"))
    so_far = Window.partitionBy(*names, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = _join(counts.withColumn("_upto", F.sum("_c").over(so_far)), ranges, [*names, "_range"])
    upto = F.col("_before") + F.col("_upto")

    def at(rank):
        """The value of that rank, from the one row that covers it."""
        return F.max(F.when((rank >= upto - F.col("_c")) & (rank < upto), F.col("_v")))

    found = []
    for p in probs:
        pos = (F.col("_n") - 1) * F.lit(float(p))
        found.append(F.struct(at(F.floor(pos)).alias("lo"), at(F.ceil(pos)).alias("hi"),
                              F.max(pos - F.floor(pos)).alias("share")))
    out = ranked.groupBy(*names).agg(F.array(*found).alias("_found"))
    between = F.transform("_found", lambda x: F.when(x.lo == x.hi, x.lo).otherwise(
        (1 - x.share) * x.lo + x.share * x.hi))
    return out.select(*keys, between.alias(name))


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where a null key matches a null key (group keys may be null)."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    return left.join(r, [left[k].eqNullSafe(r[f"_rk_{k}"]) for k in keys]).drop(*[f"_rk_{k}" for k in keys])
