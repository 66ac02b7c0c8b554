"""As-of join: for each row, the latest row of another table up to its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantstream.operators.eda import join_groups
from plantstream.operators.sequences import HOUR, time_slice


def latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, tie: str,
                  carry: Sequence[str], seconds: int = HOUR) -> DataFrame:
    """The rows of ``left`` with ``latest``: a struct of the ``carry`` columns of the latest
    row of ``right`` with the same keys and a ``ts`` that is not later, null if there is none.

    Of rows with equal ``ts`` the one with the greatest ``tie`` counts.  Both tables have the
    keys and ``ts``, which must not be null in ``right``; null keys match each other.

    Each key's time is cut into slices, so a busy key is spread over many tasks.  What a
    slice takes over from the slices before it comes from one summary row per slice.
    """
    keys = list(keys)
    slot = time_slice(ts, seconds).alias("_slice")
    item = F.struct(*carry).alias("_item")
    rows = left.select(*keys, ts, slot, F.struct(*left.columns).alias("_row"))
    both = rows.unionByName(right.select(*keys, ts, slot, item, F.col(tie).alias("_tie")), allowMissingColumns=True)

    slices = both.groupBy(*keys, "_slice").agg(
        F.max_by("_item", F.when(F.col("_item").isNotNull(), F.struct(ts, "_tie"))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    # Of equal times, the rows of ``right`` come first.
    order = [F.col(ts), F.col("_row").isNotNull(), F.col("_tie")]
    so_far = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = both.withColumn("_own", F.last("_item", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    found = join_groups(local, carried, [*keys, "_slice"])
    return found.select("_row.*", F.coalesce("_own", "_carried").alias("latest"))
