"""Bloom filters of bounded size over columns, built by Spark and tested in tasks.

Spark's bitmap aggregates build the filter; it is broadcast, and each task tests its
rows without moving them.  A filter never exceeds ``MAX_BITS``.  Beyond the row counts
for which that is ample, more rows pass by chance, so callers treat a hit only as
"possibly" and check it by a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 128 MB, the most that is ever broadcast.
MAX_BITS = 1 << 30
MIN_BITS = 1 << 16
BITS_PER_ROW = 16
HASHES = 2


def filter_bits(rows: int) -> int:
    """Size of a filter for so many rows: a power of two within the bounds."""
    return min(MAX_BITS, max(MIN_BITS, 1 << (rows * BITS_PER_ROW).bit_length()))


def slots(key: Column, bits: int) -> Column:
    """The filter's positions for a key, as an array."""
    return F.array(*(F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits)) for i in range(HASHES)))


def collect_bitmap(positions: DataFrame, bits: int) -> np.ndarray:
    """Bitmap with the bits at the column ``slot`` set."""
    counted_from_one = F.col("slot") + 1
    parts = (
        positions.groupBy(F.bitmap_bucket_number(counted_from_one).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(counted_from_one)).alias("bitmap"))
        .collect()
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    for bucket, part in parts:
        width = len(part)
        bitmap[(bucket - 1) * width : bucket * width] = np.frombuffer(part, np.uint8)[: len(bitmap)]
    return bitmap


def possibly_in(df: DataFrame, key: Column, bitmap: np.ndarray) -> Column:
    """Condition for rows of ``df`` whose key may be among those in the filter."""
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def hit(positions: pd.Series) -> pd.Series:
        if not len(positions):
            return pd.Series([], dtype=bool)
        at = np.stack(positions.to_numpy())
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).all(axis=1))

    return hit(slots(key, len(bitmap) * 8))


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """Filter that holds every value of a column."""
    bits = filter_bits(keys.count())
    return collect_bitmap(keys.select(F.explode(slots(F.col(key), bits)).alias("slot")), bits)


def repeated_filter(keys: DataFrame, key: str) -> np.ndarray:
    """Filter that holds every value occurring at least twice in a column.

    The first pass counts how many rows hit each position; the filter keeps positions
    hit more than once.  A value that occurs twice hits all of its positions twice."""
    bits = filter_bits(keys.count())
    hits = keys.select(F.explode(slots(F.col(key), bits)).alias("slot")).groupBy("slot").count()
    return collect_bitmap(hits.where("count > 1"), bits)
