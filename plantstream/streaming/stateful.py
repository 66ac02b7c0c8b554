"""Windowed, running and deduplicating stream operators.

Each works on a batch DataFrame as well as a stream, so the same code gives a
table's trend and a stream's live statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstream.functions.cleaning import finite


def value_stats(value: str | Column) -> list[Column]:
    """Count, sum, mean, minimum and maximum of a measure; null, NaN and infinity are left out."""
    v = finite(value)
    return [F.count(v).alias("n"), F.sum(v).alias("sum_value"), F.avg(v).alias("mean"),
            F.min(v).alias("min_value"), F.max(v).alias("max_value")]


def window_stats(df: DataFrame, ts: str, keys: Sequence[str], value: str, size: str,
                 slide: str | None = None, watermark: str | None = None) -> DataFrame:
    """Statistics per key and tumbling (or sliding) event-time window [start, end).

    With a watermark, state for windows older than it is dropped and later rows
    for them are ignored; without one every late row still counts.
    """
    if watermark or slide:
        if watermark:
            df = df.withWatermark(ts, watermark)
        win = F.window(ts, size, slide) if slide else F.window(ts, size)
        return (df.groupBy(*keys, win.alias("w"))
                .agg(*value_stats(value))
                .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "n", "sum_value", "mean", "min_value", "max_value"))
    # Tumbling windows by arithmetic keep rows without an event time as their own group.
    micros = F.lit(_interval_ms(size) * 1000)
    start = F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / micros) * micros)
    return (df.groupBy(*keys, start.alias("window_start"))
            .agg(*value_stats(value))
            .select(*keys, "window_start", F.timestamp_micros(F.unix_micros("window_start") + micros).alias("window_end"),
                    "n", "sum_value", "mean", "min_value", "max_value"))


def running_stats(df: DataFrame, keys: Sequence[str], value: str, order_by: Sequence[str]) -> DataFrame:
    """Count, mean, extremes and latest value per key since the stream began.

    The latest value belongs to the row greatest in ``order_by``; state holds one
    row per key.  NaN and infinity count as null.
    """
    v = finite(value)
    return (df.groupBy(*keys)
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.min(v).alias("min_value"),
                 F.max(v).alias("max_value"), F.max(order_by[0]).alias("last_" + order_by[0]),
                 F.max_by(v, F.struct(*order_by)).alias("last_value")))


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: str) -> DataFrame:
    """Activity sessions per key: a new one starts after a silence longer than ``gap``.

    session_end is the last event time plus the gap.
    """
    return (df.groupBy(*keys, F.session_window(ts, gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "n"))


def first_delivery(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The row least in ``order_cols`` of each group of copies.

    Used on every micro-batch and again when the sink is read, it finds first
    deliveries over the whole stream without keeping any state.
    """
    carried = [c for c in df.columns if c not in group_cols]
    first = F.min_by(F.struct(*carried), F.struct(*order_cols))
    return (df.groupBy(*group_cols).agg(first.alias("_f"))
            .select(*group_cols, *[F.col("_f")[c].alias(c) for c in carried]))


def _interval_ms(text: str) -> int:
    n, unit = text.split()
    scale = {"second": 1_000, "seconds": 1_000, "minute": 60_000, "minutes": 60_000,
             "hour": 3_600_000, "hours": 3_600_000, "day": 86_400_000, "days": 86_400_000}[unit]
    return int(n) * scale


def dedup_stream(df: DataFrame, keys: Sequence[str], ts: str, watermark: str) -> DataFrame:
    """Drop repeated deliveries (equal ``keys``) arriving within ``watermark`` of the
    first, keeping the first processed.  State per key lasts until the watermark
    on ``ts`` passes it, and rows older than the watermark are dropped unseen.
    Where late rows have to stay, use ``first_delivery`` on each micro-batch."""
    return df.withWatermark(ts, watermark).dropDuplicatesWithinWatermark(list(keys))
