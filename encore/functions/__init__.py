"""Column expressions shared by the cleaners, aggregates and marts."""

from encore.functions.text import (
    blank_to,
    fold_lower,
    fold_upper,
    is_blank,
    nonblank,
    strip,
    title_case,
    to_decimal,
)
from encore.functions.time import (
    date_key,
    minutes_between,
    month_start,
    week_start,
    weekday,
)
from encore.functions.numeric import capped_ratio, exact_mean_4, half_even_div, rate_units

__all__ = [
    "blank_to",
    "capped_ratio",
    "date_key",
    "exact_mean_4",
    "fold_lower",
    "fold_upper",
    "half_even_div",
    "is_blank",
    "minutes_between",
    "month_start",
    "nonblank",
    "rate_units",
    "strip",
    "title_case",
    "to_decimal",
    "week_start",
    "weekday",
]
