"""Exploratory analysis: profiles, summaries, frequencies, histograms,
correlations and outliers.  Each is one or a few aggregations; none loops on
the driver or collects rows beyond a bounded list of category names.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantstream.functions.cleaning import finite
from plantstream.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """One row per column: DDL type name, rows, nulls and distinct non-null values.

    Each column is profiled by its own aggregation reading only that column
    from the scan, so an exact distinct count shuffles one column at a time.
    """
    cols = list(cols or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    parts = []
    for c in cols:
        distinct = F.count_distinct(F.col(c)) if exact else F.approx_count_distinct(F.col(c))
        parts.append(df.select(c).agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.count(F.lit(1)) - F.count(F.col(c))).alias("n_nulls"),
            distinct.alias("n_distinct"),
        ).select(F.lit(c).alias("column"), F.lit(types[c]).alias("type"), "n_rows", "n_nulls",
                 F.col("n_distinct").cast("bigint").alias("n_distinct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def moment_aggs(v: Column) -> list[Column]:
    """n, mean, sample stddev, min and max over non-null ``v``."""
    return [F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min_value"), F.max(v).alias("max_value")]


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join per-group results on group keys, a null key matching a null key."""
    keys = list(keys)
    if not keys:
        row = right.select(F.struct(*right.columns).alias("_r")).scalar()
        return left.select("*", *[row[c].alias(c) for c in right.columns])
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_k_{k}" for k in keys])


def with_quartiles(stats: DataFrame, values: DataFrame, value: str, by: Sequence[str], exact: bool = True,
                   probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Add ``_q``, the quantiles of ``value`` per group, to one row per group of ``stats``."""
    if exact:
        q = exact_quantiles(values, value, by, probs, "_q")
    else:
        q = values.groupBy(*by).agg(F.percentile_approx(value, list(probs), 10_000).alias("_q"))
    return join_groups(stats, q, by)


def _unpack_quartiles(df: DataFrame) -> DataFrame:
    return (df.withColumn("q1", F.col("_q")[0]).withColumn("median", F.col("_q")[1])
            .withColumn("q3", F.col("_q")[2]).drop("_q"))


SUMMARY_COLUMNS = ["n", "mean", "stddev", "min_value", "q1", "median", "q3", "max_value"]


def numeric_summary(df: DataFrame, value: Column, by: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of ``value`` overall or per group.

    NaN and infinity count as null.  Groups whose values are all null still appear with n 0.
    """
    d = df.select(*by, finite(value).alias("_v"))
    stats = d.groupBy(*by).agg(*moment_aggs(F.col("_v")))
    return _unpack_quartiles(with_quartiles(stats, d, "_v", by, exact)).select(*by, *SUMMARY_COLUMNS)


def numeric_summary_long(df: DataFrame, measures: Sequence[str], by: Sequence[str] = (),
                         exact: bool = True, measure_col: str = "measure") -> DataFrame:
    """numeric_summary for several measures, one row per (group, measure).

    The measures are stacked into rows first so a single aggregation (one
    shuffle) computes every summary.
    """
    stacked = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(m).alias(measure_col), F.col(m).cast("double").alias("_v")) for m in measures
    ])))
    return numeric_summary(stacked, F.col("_v"), [*by, measure_col], exact)


def value_counts(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The k most frequent values with rank, count and share of all rows.

    Ties go to the smaller value.  The total is a scalar subquery, so no row
    set is cross-joined; ``orderBy`` + ``limit`` plans as a top-k.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(col).asc_nulls_last()).limit(k)
    total = df.select(F.count(F.lit(1))).scalar()
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col(col).asc_nulls_last())).cast("int"))
    return ranked.select("rank", col, "n", (F.col("n") / total).alias("share"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between the least and greatest value, empty bins included.

    Bin i covers [lo + i*w, lo + (i+1)*w); the last also holds the maximum.  A
    constant column gives the single bin 0.  Null, NaN and infinite values are left out.
    """
    vals = df.select(F.col(col).alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != F.lit(float("inf"))))
    lo = vals.select(F.min("v")).scalar()
    hi = vals.select(F.max("v")).scalar()
    w = (hi - lo) / F.lit(float(bins))
    idx = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - lo) / w), F.lit(bins - 1))).cast("int")
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .where((F.col("bin") == 0) | (hi != lo)))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    F.when(hi == lo, lo).otherwise(lo + F.col("bin") * w).alias("lo"),
                    F.when(hi == lo, hi).otherwise(lo + (F.col("bin") + 1) * w).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def pearson(a: Column, b: Column) -> tuple[Column, Column]:
    """(n, corr) over rows where both are present; corr null below two rows or
    when either side has no variance."""
    both = a.isNotNull() & b.isNotNull()
    a2, b2 = F.when(both, a), F.when(both, b)
    corr = F.try_divide(F.covar_samp(a2, b2), F.stddev_samp(a2) * F.stddev_samp(b2))
    return F.count(F.when(both, F.lit(1))), F.when(F.count(F.when(both, F.lit(1))) >= 2, corr)


def correlations(df: DataFrame, cols: Sequence[str], finite_only: bool = True) -> DataFrame:
    """Pearson correlation for every pair of columns, in one aggregation."""
    def fin(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v) if finite_only else v

    aggs, pairs = [], list(combinations(cols, 2))
    for i, (a, b) in enumerate(pairs):
        n, r = pearson(fin(a), fin(b))
        aggs += [n.alias(f"n{i}"), r.alias(f"r{i}")]
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(f"n{i}").cast("bigint").alias("n"), F.col(f"r{i}").alias("corr"))
        for i, (a, b) in enumerate(pairs)])))


def category_correlations(cells: DataFrame, key_cols: Sequence[str], category: str, value: str) -> DataFrame:
    """Correlation between categories across shared keys.

    ``cells`` holds one value per (key, category).  Categories are pivoted into
    columns - one row per key - and every pair is correlated in one
    aggregation, so no per-key pairs are ever materialised.  The category list
    is read first; it must be a small, bounded set of names.
    """
    names = sorted(r[0] for r in cells.select(category).distinct().collect())
    wide = cells.groupBy(*key_cols).pivot(category, names).agg(F.first(value))
    renamed = wide.select(*key_cols, *[F.col(f"`{n}`").alias(f"c{i}") for i, n in enumerate(names)])
    aggs, pairs = [], list(combinations(range(len(names)), 2))
    if not pairs:
        spark = cells.sparkSession
        return spark.createDataFrame([], "kind_a string, kind_b string, n_cells bigint, corr double")
    for j, (a, b) in enumerate(pairs):
        n, r = pearson(F.col(f"c{a}"), F.col(f"c{b}"))
        aggs += [n.alias(f"n{j}"), r.alias(f"r{j}")]
    row = renamed.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(names[a]).alias("kind_a"), F.lit(names[b]).alias("kind_b"),
                 F.col(f"n{j}").cast("bigint").alias("n_cells"), F.col(f"r{j}").alias("corr"))
        for j, (a, b) in enumerate(pairs)])))


def quartile_fences(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5, exact: bool = True) -> DataFrame:
    """q1 and q3 per group with the outlier fences q1 - k*IQR and q3 + k*IQR."""
    if exact:
        q = exact_quantiles(df, value, by, [0.25, 0.75], "_q")
    else:
        q = df.groupBy(*by).agg(F.percentile_approx(value, [0.25, 0.75], 10_000).alias("_q"))
    return q.select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
                    (F.col("_q")[0] - k * (F.col("_q")[1] - F.col("_q")[0])).alias("_lo"),
                    (F.col("_q")[1] + k * (F.col("_q")[1] - F.col("_q")[0])).alias("_hi"))


def flag_outliers(df: DataFrame, value: str, by: Sequence[str] = (), k: float = 1.5,
                  exact: bool = True) -> DataFrame:
    """Flag values strictly outside their group's [q1 - k*IQR, q3 + k*IQR].

    NaN and infinity count as missing: they don't move the fences and aren't flagged.
    Quartiles are approximate unless ``exact``.  The fences are one row per group and
    joined back with null-safe keys.
    """
    v = finite(value)
    joined = join_groups(df, quartile_fences(df.select(*by, v.alias(value)), value, by, k, exact), by)
    return (joined.withColumn("is_outlier", F.coalesce((v < F.col("_lo")) | (v > F.col("_hi")), F.lit(False)))
            .drop("_lo", "_hi"))
