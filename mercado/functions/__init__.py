"""Column expressions shared by the analyses."""

from mercado.functions.dates import (
    calendar_date,
    day_span,
    fractional_days,
    fractional_hours,
    month_diff,
    month_name,
    month_start,
    span_seconds,
)
from mercado.functions.numeric import (
    cents,
    rounded_mean,
    rounded_quotient,
    safe_ratio,
)

__all__ = [
    "calendar_date",
    "cents",
    "day_span",
    "fractional_days",
    "fractional_hours",
    "month_diff",
    "month_name",
    "month_start",
    "rounded_mean",
    "rounded_quotient",
    "safe_ratio",
    "span_seconds",
]
