"""Cleaning: typing, validation with named rules, filling and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstream.functions.cleaning import finite


def cast_columns(df: DataFrame, types: Mapping[str, str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select, rename and cast columns; unparseable and non-finite doubles become null."""
    rename = rename or {}
    out = []
    for name, typ in types.items():
        c = F.col(name).try_cast(typ)
        if typ in ("double", "float"):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        out.append(c.alias(rename.get(name, name)))
    return df.select(*out)


def check_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed_rules`` (names of failed rules, in rule order) and ``valid``.

    A rule passes only when its predicate is true; a null predicate fails.
    """
    failed = F.array_compact(F.array(*[
        F.when(F.coalesce(pred, F.lit(False)), F.lit(None)).otherwise(F.lit(name))
        for name, pred in rules
    ]))
    return df.withColumn("failed_rules", failed).withColumn("valid", F.size("failed_rules") == 0)


def filter_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected); rejected rows list the rules they failed."""
    checked = check_rules(df, rules)
    return checked.where("valid").drop("failed_rules", "valid"), checked.where(~F.col("valid"))


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median per group, by linear interpolation between order statistics.

    Computed with ``exact_quantiles``, which stays distributed for a hot group.
    """
    from plantstream.operators.quantiles import exact_quantiles

    return exact_quantiles(df, value, keys, [0.5], "_m").select(*keys, F.col("_m")[0].alias(name))


def fill_from_group_median(df: DataFrame, keys: Sequence[str], value: Column, filled: str,
                           flag: str) -> DataFrame:
    """Fill missing ``value`` with its group's median; flag rows that were filled."""
    med = group_median(df.select(*keys, value.alias("_v")), keys, "_v", "_median")
    out = df.join(med, list(keys), "left")
    v = value
    return (out.withColumn(filled, F.coalesce(v, F.col("_median")))
            .withColumn(flag, v.isNull() & F.col("_median").isNotNull())
            .drop("_median"))


def drop_duplicates(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` (which must break all ties), else any."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return latest_per_key(df, keys, order_by, first=True)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                   first: bool = False) -> DataFrame:
    """The row with the greatest (or least) ``order_by`` per key.

    An aggregate rather than a window: it combines map-side, so a hot key does
    not pull all its rows into one task.
    """
    cols = [c for c in df.columns]
    pick = F.min_by if first else F.max_by
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    return (df.groupBy(*keys).agg(pick(F.struct(*cols), order).alias("_row")).select("_row.*"))


def fill_missing(df: DataFrame, strategies: Mapping[str, object], by: Sequence[str] = ()) -> DataFrame:
    """Fill nulls per column with a constant, or the column's mean or median.

    ``strategies`` maps a column to ``"mean"``, ``"median"`` or ``("const", value)``.
    Statistics are taken overall or per ``by`` group; an all-null column (or
    group) has no mean or median and stays null.  NaN and infinity don't count in
    either, and aren't filled themselves.  Means come from one
    aggregation, medians from ``exact_quantiles``; both are joined back per
    group (overall statistics enter as scalar subqueries).
    """
    from plantstream.operators.eda import join_groups

    by = list(by)
    out = df
    means = [c for c, how in strategies.items() if how == "mean"]
    if means:
        out = join_groups(out, df.groupBy(*by).agg(*[F.avg(finite(c)).alias(f"_fill_{c}") for c in means]), by)
    for c, how in strategies.items():
        if how == "median":
            out = join_groups(out, group_median(df.select(*by, finite(c).alias(c)), by, c, f"_fill_{c}"), by)
    for c, how in strategies.items():
        if isinstance(how, tuple) and how[0] == "const":
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(how[1]).cast(df.schema[c].dataType)))
        elif how in ("mean", "median"):
            out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_fill_{c}").cast(df.schema[c].dataType)))
        else:
            raise ValueError(f"unknown fill strategy for {c}: {how!r}")
    return out.drop(*[f"_fill_{c}" for c in strategies if not isinstance(strategies[c], tuple)])
