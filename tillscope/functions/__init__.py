"""Column expressions shared by the operators."""

from tillscope.functions.expressions import (
    iso_weekday,
    nan_to_null,
    pct_change,
    round_half_even,
    year_month,
)

__all__ = ["iso_weekday", "nan_to_null", "pct_change", "round_half_even", "year_month"]
