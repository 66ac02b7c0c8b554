"""Column expressions shared by the operators; all are native Spark expressions."""

from plantstream.functions.cleaning import (
    clean_value,
    code,
    epoch_seconds,
    in_percent,
    is_clean,
    kind_code,
    seconds_between,
    unit_code,
)
