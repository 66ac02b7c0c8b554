"""Bounded samples of rows to fit models on, and the split into training and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows, chosen by a hash of their key so that every run agrees; all
    rows if there are no more."""
    n = rows.count()
    if n <= most:
        return rows
    steps = 1 << 30
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(steps)) < int(steps * most / n))
