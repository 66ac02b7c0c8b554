"""Operators over each key's rows in order (per-sensor time series).

Partitioning a window by the key alone would send a hot key - one sensor may
hold a third of all rows - to a single task.  These operators instead split
every key's series into slices (by default UTC hours of event time), work on
each (key, slice) in parallel, and stitch slice boundaries together through
small per-slice summaries.  Rows must be ordered by ``ts`` first and then by
a unique tie-breaker; slices are contiguous in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def time_slice(ts: str, seconds: int) -> Column:
    """Slice number of a timestamp: whole ``seconds``-long periods since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def _order(order: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in order]


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_col: Column,
                      carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: the value on the key's previous row.

    ``slice_col`` must not decrease along ``order``.  Within a slice a lag
    gives the previous row; a slice's first row takes the last row of the
    key's previous non-empty slice, found from one summary row per slice.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn("_slice", slice_col)
    w = Window.partitionBy(*keys, "_slice").orderBy(*_order(order))
    local = d.select("*", *[F.lag(c).over(w).alias("prev_" + c) for c in carry],
                     F.row_number().over(w).alias("_rn"))
    last = d.groupBy(*keys, "_slice").agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*_order(order))).alias("_last"))
    carry_in = last.select(*keys, "_slice", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_slice")).alias("_in"))
    out = local.join(carry_in, [*keys, "_slice"], "left")
    for c in carry:
        out = out.withColumn("prev_" + c, F.when(F.col("_rn") == 1, F.col("_in")[c]).otherwise(F.col("prev_" + c)))
    return out.drop("_in", "_rn", "_slice")


def ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_col: Column,
            name: str = "ordinal") -> DataFrame:
    """0-based position of every row within its key, in ``order``.

    Per-slice counts are accumulated over the key's slices (a small window,
    one row per slice), then offset the row number inside each slice.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn("_slice", slice_col)
    counts = d.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_m"))
    offsets = counts.select(*keys, "_slice", (F.sum("_m").over(
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )).alias("_off"))
    w = Window.partitionBy(*keys, "_slice").orderBy(*_order(order))
    local = d.withColumn("_rn", F.row_number().over(w))
    return (local.join(offsets, [*keys, "_slice"], "left")
            .withColumn(name, F.coalesce("_off", F.lit(0)) + F.col("_rn") - 1)
            .drop("_off", "_rn", "_slice"))


def exponential_smoothing(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                          alpha: float, slice_col: Column, block: int = 2048) -> DataFrame:
    """``smoothed`` = value on a key's first row, then alpha*value + (1-alpha)*previous.

    The recurrence is evaluated in blocks of ``block`` consecutive rows per key:
    within a block the smoothed value is decay^k * carry_in + a running sum of
    alpha * value * decay^(k-j); a block's carry-in is the previous block's
    result.  Because decay^block underflows double precision once the block is
    long enough, the carry-in needs only the two previous block summaries,
    found by equi-joins instead of a per-key window.
    """
    keys = list(keys)
    if block < 256:
        raise ValueError("block must be at least 256 rows so the carry reaches back only a few blocks")
    decay = 1.0 - alpha
    reach = 2
    while decay ** (block * reach) > 0.0:
        reach += 1
    d = ordinal(df, keys, order, slice_col, "_g")
    d = d.withColumn("_b", F.floor(F.col("_g") / block).cast("bigint")).withColumn(
        "_k", (F.col("_g") - F.col("_b") * block + 1).cast("int"))
    v = F.col(value)
    first = d.where(F.col("_g") == 0).select(*keys, v.alias("_first"))
    summ = _block_summaries(d, keys, value, alpha, decay)
    summ = summ.join(first, keys, "left").withColumn(
        "_out", F.when(F.col("_b") == 0, F.col("_z") + F.pow(F.lit(decay), F.col("_m")) * F.col("_first"))
        .otherwise(F.col("_z")))
    # carry_in(b) = out(b-1) + decay^m(b-1) * (out(b-2) + decay^m(b-2) * (...)), cut where it underflows.
    carry = summ.select(*keys, "_b", "_first").withColumn("_in", F.when(F.col("_b") == 0, F.col("_first")))
    acc = None
    for lag in range(1, reach + 1):
        prev = summ.select(*keys, (F.col("_b") + lag).alias("_b"),
                           F.col("_out").alias(f"_o{lag}"), F.col("_m").alias(f"_m{lag}"))
        carry = carry.join(prev, [*keys, "_b"], "left")
    for lag in range(reach, 0, -1):
        term = F.coalesce(F.col(f"_o{lag}"), F.lit(0.0))
        acc = term if acc is None else term + F.pow(F.lit(decay), F.coalesce(F.col(f"_m{lag}"), F.lit(0))) * acc
    carry = carry.select(*keys, "_b", F.coalesce("_in", acc).alias("_in"))
    w = Window.partitionBy(*keys, "_b").orderBy("_k")
    # Running sum rebased at the block start: decay^-k stays finite for k <= block.
    run = F.sum(F.lit(alpha) * v * F.pow(F.lit(decay), -F.col("_k"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    out = d.join(carry, [*keys, "_b"], "left").withColumn(
        "smoothed", F.pow(F.lit(decay), F.col("_k")) * (F.col("_in") + run))
    return out.drop("_g", "_b", "_k", "_in")


def _block_summaries(d: DataFrame, keys: list[str], value: str, alpha: float, decay: float) -> DataFrame:
    """Per (key, block): row count m and the block's result started from zero,
    decay^m * sum(alpha * v * decay^-k), finite because k <= block."""
    agg = d.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_m"),
        F.sum(F.lit(alpha) * F.col(value) * F.pow(F.lit(decay), -F.col("_k"))).alias("_s"))
    return agg.select(*keys, "_b", "_m", (F.pow(F.lit(decay), F.col("_m")) * F.col("_s")).alias("_z"))


def value_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, value: str,
               slice_col: Column) -> DataFrame:
    """Maximal runs of consecutive rows with an equal value, per key.

    Runs are found per (key, slice); only the first and last run of each slice
    can continue across a slice boundary, so those few rows are merged in a
    second, much smaller pass.  Returns keys, start_ts, end_ts, value, length.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn("_slice", slice_col)
    w = Window.partitionBy(*keys, "_slice").orderBy(*_order(order))
    marked = d.select(*keys, "_slice", *[c for c in order if c not in keys], value,
                      F.coalesce(F.lag(value).over(w) != F.col(value), F.lit(True)).alias("_new"))
    marked = marked.withColumn("_run", F.sum(F.col("_new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy(*keys, "_slice", "_run").agg(
        F.min_by(F.col(ts), F.struct(*_order(order))).alias("start_ts"),
        F.max_by(F.col(ts), F.struct(*_order(order))).alias("end_ts"),
        F.first(value).alias("value"), F.count(F.lit(1)).alias("length"))
    per_slice = Window.partitionBy(*keys, "_slice")
    runs = runs.withColumn("_first", F.col("_run") == 1).withColumn(
        "_last", F.col("_run") == F.max("_run").over(per_slice))
    inner = runs.where(~F.col("_first") & ~F.col("_last")).select(*keys, "start_ts", "end_ts", "value", "length")
    edge = runs.where(F.col("_first") | F.col("_last"))
    we = Window.partitionBy(*keys).orderBy("_slice", "_run")
    joined = edge.withColumn("_cont", F.col("_first") & F.coalesce(
        F.lag("value").over(we) == F.col("value"), F.lit(False)) & F.coalesce(
        F.lag("_last").over(we), F.lit(False)))
    joined = joined.withColumn("_island", F.sum((~F.col("_cont")).cast("int")).over(
        we.rowsBetween(Window.unboundedPreceding, 0)))
    merged = joined.groupBy(*keys, "_island").agg(
        F.min_by("start_ts", F.struct("_slice", "_run")).alias("start_ts"),
        F.max_by("end_ts", F.struct("_slice", "_run")).alias("end_ts"),
        F.first("value").alias("value"), F.sum("length").alias("length")).drop("_island")
    return inner.unionByName(merged)


def with_context(df: DataFrame, ts: str, span_seconds: int, slice_seconds: int) -> DataFrame:
    """Rows tagged with their slice, plus copies of each slice's last ``span`` of
    rows tagged with the next slice as context (``_ctx`` true)."""
    s = time_slice(ts, slice_seconds)
    own = df.withColumn("_slice", s).withColumn("_ctx", F.lit(False))
    tail_start = (s + 1) * F.lit(slice_seconds * 1_000_000) - F.lit(span_seconds * 1_000_000)
    ctx = (df.where(F.unix_micros(F.col(ts)) >= tail_start)
           .withColumn("_slice", s + 1).withColumn("_ctx", F.lit(True)))
    return own.unionByName(ctx)


def trailing_mean(df: DataFrame, keys: Sequence[str], ts: str, value: str, span_seconds: int,
                  slice_seconds: int = 6 * HOUR) -> DataFrame:
    """Per row: count and mean of the key's values with ts in [ts - span, ts].

    Rows with equal timestamps are in each other's window.  Each slice gets a
    copy of the previous slice's last ``span`` of rows so the frame never
    crosses a partition.
    """
    if slice_seconds < span_seconds:
        slice_seconds = span_seconds
    d = with_context(df, ts, span_seconds, slice_seconds)
    micros = F.unix_micros(F.col(ts))
    w = (Window.partitionBy(*keys, "_slice").orderBy(micros)
         .rangeBetween(-span_seconds * 1_000_000, 0))
    return (d.withColumn("n_window", F.count(value).over(w))
            .withColumn("mean_window", F.avg(value).over(w))
            .where(~F.col("_ctx")).drop("_slice", "_ctx"))


def grid_fill(hourly: DataFrame, keys: Sequence[str], hour: str, value: str, count: str,
              step: str = "1 hour") -> DataFrame:
    """Gap-free grid from each key's first to last bucket, carrying the last value forward.

    ``hourly`` holds one row per (key, bucket with data).  The grid is one row
    per bucket per key - as large as the output - and the fill is a running
    ``last(..., ignorenulls)`` over it.
    """
    keys = list(keys)
    spans = hourly.groupBy(*keys).agg(F.min(hour).alias("_lo"), F.max(hour).alias("_hi"))
    grid = spans.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr(f"interval {step}"))).alias(hour))
    g = grid.join(hourly, [*keys, hour], "left")
    w = Window.partitionBy(*keys).orderBy(hour).rowsBetween(Window.unboundedPreceding, 0)
    return g.select(*keys, hour,
                    F.last(value, ignorenulls=True).over(w).alias(value),
                    F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias(count),
                    F.col(count).isNull().alias("is_filled"))


def linear_trend(df: DataFrame, keys: Sequence[str], x: Column, y: str) -> DataFrame:
    """Ordinary least-squares slope of ``y`` on ``x`` per key (null when x is constant)."""
    return df.groupBy(*keys).agg(
        F.count(F.col(y)).alias("n"),
        F.try_divide(F.covar_pop(x, F.col(y)), F.var_pop(x)).alias("slope"),
        F.avg(y).alias("mean_y"))
