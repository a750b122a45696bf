"""Column expressions shared by the operators (all JVM-side, inside codegen)."""

from lendscope.functions.columns import (
    axis_predicates,
    days_to_cover,
    fixed_text,
    flag_from_axes,
    intermediary_spread,
    minmax_scaled,
    nan_to_null,
    non_negative_or_zero,
    percent_change,
    position_value,
    rate_in_bps,
    reason_text,
    safe_div,
    true_or_false,
    utilization,
)

__all__ = [
    "days_to_cover",
    "intermediary_spread",
    "percent_change",
    "position_value",
    "rate_in_bps",
    "utilization",
    "axis_predicates",
    "fixed_text",
    "flag_from_axes",
    "minmax_scaled",
    "nan_to_null",
    "non_negative_or_zero",
    "reason_text",
    "safe_div",
    "true_or_false",
]
