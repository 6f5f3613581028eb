"""Column expressions used across the warehouse; all are built-in Spark expressions."""
from marketlake.functions.numeric import (
    decimal_text,
    exact_mean_2dp,
    measure_to_int,
    money_cents,
    whole_units,
)
from marketlake.functions.text import canonical_city, is_valid_prefix, null_if_missing, zip_pad
from marketlake.functions.time import elapsed_days, elapsed_micros, month_start

__all__ = [
    "canonical_city",
    "decimal_text",
    "elapsed_days",
    "elapsed_micros",
    "exact_mean_2dp",
    "is_valid_prefix",
    "measure_to_int",
    "money_cents",
    "month_start",
    "null_if_missing",
    "whole_units",
    "zip_pad",
]
