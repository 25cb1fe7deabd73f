"""Reusable column expressions, all built from Spark's native functions."""

from cartograph.functions.cleaning import (
    blank_to_null,
    round_half_up_int,
    trim_spaces,
    yes_no_to_bool,
)
from cartograph.functions.calendar import (
    AGE_GROUP_ORDER,
    day_of_week_sunday0,
    local_timestamp,
    month_abbr,
    month_start,
    weekday_abbr,
)
from cartograph.functions.joins import broadcast_if_small
from cartograph.functions.materialize import materialize

__all__ = [
    "AGE_GROUP_ORDER",
    "blank_to_null",
    "broadcast_if_small",
    "day_of_week_sunday0",
    "local_timestamp",
    "materialize",
    "month_abbr",
    "month_start",
    "round_half_up_int",
    "trim_spaces",
    "weekday_abbr",
    "yes_no_to_bool",
]
