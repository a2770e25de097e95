"""Reusable table operators."""

from mercado.operators.geo import (
    geo_rollup,
    great_circle_km,
    majority_state,
    zip_centres,
    zip_state_weights,
)
from mercado.operators.periods import compare_periods, period_change, running_total
from mercado.operators.ranking import global_position, rank_within, top_and_bottom, top_n
from mercado.operators.shares import grand_total, share_of_total

__all__ = [
    "compare_periods",
    "geo_rollup",
    "global_position",
    "grand_total",
    "great_circle_km",
    "majority_state",
    "period_change",
    "rank_within",
    "running_total",
    "share_of_total",
    "top_and_bottom",
    "top_n",
    "zip_centres",
    "zip_state_weights",
]
