"""Column-level helpers: each returns a Spark ``Column`` built from built-ins."""

from gestar.functions.columns import (
    calendar_years,
    diagnosis_date,
    join_sorted_distinct,
    round_half_up,
    sunday_weeks,
    trim_whitespace,
    unit_key,
    whole_word,
    without_accents,
    yes_no,
)

__all__ = [
    "calendar_years",
    "diagnosis_date",
    "join_sorted_distinct",
    "round_half_up",
    "sunday_weeks",
    "trim_whitespace",
    "unit_key",
    "whole_word",
    "without_accents",
    "yes_no",
]
