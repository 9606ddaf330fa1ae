"""Scalar column expressions."""

from fleetrisk.functions.scalar import (
    english_date,
    round_digits,
    round_half_even_scaled,
    round_to_step,
    row_max,
    row_mean,
    safe_zscore,
    threshold_flag,
    whole_days_between,
)

__all__ = [
    "english_date",
    "round_digits",
    "round_half_even_scaled",
    "round_to_step",
    "row_max",
    "row_mean",
    "safe_zscore",
    "threshold_flag",
    "whole_days_between",
]
