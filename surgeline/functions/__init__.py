"""Column expressions shared by the jobs. Everything here stays inside Spark's code generation."""
from surgeline.functions.scalars import (
    clock_features,
    finite_or_zero,
    is_finite,
    nan_to_null,
    relative_change,
    risk_tier,
    trade_intensity,
)
from surgeline.functions.timefmt import display_text, epoch_millis, iso_text, millis_to_time

__all__ = [
    "clock_features",
    "display_text",
    "epoch_millis",
    "finite_or_zero",
    "is_finite",
    "iso_text",
    "millis_to_time",
    "nan_to_null",
    "relative_change",
    "trade_intensity",
]
