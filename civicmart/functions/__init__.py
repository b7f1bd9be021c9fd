"""Column expressions shared by the models: exact rounding, hour and week arithmetic."""

from civicmart.functions.exact import (
    idiv,
    mean_half_up,
    ratio_half_up,
    round_rational,
    scaled,
)
from civicmart.functions.timecols import (
    elapsed_micros,
    epoch_text_to_timestamp,
    load_number,
    timestamp_literal,
    week_start_sunday,
    whole_hours,
)

__all__ = [
    "idiv",
    "mean_half_up",
    "ratio_half_up",
    "round_rational",
    "scaled",
    "elapsed_micros",
    "epoch_text_to_timestamp",
    "load_number",
    "timestamp_literal",
    "week_start_sunday",
    "whole_hours",
]
