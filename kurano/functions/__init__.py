"""Column expressions shared by the operators (Column in, Column out)."""

from kurano.functions.columns import (
    ascii_trim,
    band,
    blank,
    completed_years,
    day_of_week_sun0,
    fractional_hours,
    minor_to_major,
    utc_date,
)

__all__ = [
    "ascii_trim",
    "band",
    "blank",
    "completed_years",
    "day_of_week_sun0",
    "fractional_hours",
    "minor_to_major",
    "utc_date",
]
