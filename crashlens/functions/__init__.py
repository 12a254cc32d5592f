"""Column expressions shared by the analyses."""

from crashlens.functions.time import utc_day, utc_month
from crashlens.functions.text import (
    DAMAGE_LEVELS_ABOVE_FOUR,
    INSURED_RESPONSES,
    LICENSED_DRIVER_TYPES,
    NO_DAMAGE_PROPERTY_LABELS,
    add_text,
    all_in,
    casualties,
    contains_any,
    equals_all,
    has_outer_space,
    is_number,
    is_unknown_marker,
    non_numeric,
    present_and_not,
    to_integer,
    to_number,
)

__all__ = [
    "DAMAGE_LEVELS_ABOVE_FOUR",
    "INSURED_RESPONSES",
    "LICENSED_DRIVER_TYPES",
    "NO_DAMAGE_PROPERTY_LABELS",
    "add_text",
    "all_in",
    "casualties",
    "contains_any",
    "equals_all",
    "has_outer_space",
    "is_number",
    "is_unknown_marker",
    "non_numeric",
    "present_and_not",
    "to_integer",
    "to_number",
    "utc_day",
    "utc_month",
]
