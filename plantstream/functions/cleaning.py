"""Expressions that turn raw sensor fields into usable values and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Devices send -9999 when they have no measurement.
SENTINEL = -9999.0


# Every character that Unicode counts as white space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clean(c: str | Column) -> Column:
    """True for a usable measurement: not null, finite and not the sentinel."""
    v = _col(c)
    return (
        v.isNotNull()
        & ~F.isnan(v)
        & (v != F.lit(float("inf")))
        & (v != F.lit(float("-inf")))
        & (v != F.lit(SENTINEL))
    )


def finite(c: str | Column) -> Column:
    """The number, or null if it is NaN or infinite, so that statistics leave it out."""
    v = _col(c)
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def clean_value(c: str | Column) -> Column:
    """The value when it is clean, else null."""
    return F.when(is_clean(c), _col(c))


def in_percent(c: str | Column) -> Column:
    """The value when it lies in [0, 100] (a valid charge), else null."""
    v = _col(c)
    return F.when((v >= 0) & (v <= 100), v)


def trimmed(c: str | Column) -> Column:
    """Text without white space of any kind at either end."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def code(c: str | Column) -> Column:
    """Text code trimmed and lower-cased; empty text becomes null."""
    return F.nullif(F.lower(trimmed(c)), F.lit(""))


def kind_code(c: str | Column) -> Column:
    """Sensor kind as one spelling: trimmed and lower-cased."""
    return F.lower(trimmed(c))


def unit_code(c: str | Column) -> Column:
    """Unit trimmed and lower-cased, except Celsius and Fahrenheit stay 'C' and 'F'."""
    u = code(c)
    return F.when(u == "c", F.lit("C")).when(u == "f", F.lit("F")).otherwise(u)


def epoch_seconds(c: str | Column) -> Column:
    """Timestamp as fractional seconds since the epoch, microseconds kept."""
    return F.unix_micros(_col(c)) / F.lit(1_000_000.0)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in seconds as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
