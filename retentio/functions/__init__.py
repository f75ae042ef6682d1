"""Column expressions shared by all analyses; each returns a ``Column``."""

from retentio.functions.amounts import monthly_amount, parse_amount, parse_number
from retentio.functions.dates import (
    days_between,
    month_floor,
    month_index,
    part_timestamp,
    shift_days,
    text_timestamp,
)
from retentio.functions.labels import (
    contains_any,
    is_monthly,
    offer_name,
    revenue_band,
    text_label,
)
from retentio.functions.rates import mean_of_rounded, percent_half_even, round_ratio_half_even

__all__ = [
    "contains_any",
    "days_between",
    "is_monthly",
    "mean_of_rounded",
    "month_floor",
    "month_index",
    "monthly_amount",
    "offer_name",
    "parse_amount",
    "parse_number",
    "part_timestamp",
    "percent_half_even",
    "revenue_band",
    "round_ratio_half_even",
    "shift_days",
    "text_label",
    "text_timestamp",
]
