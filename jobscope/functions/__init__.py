"""Column-level building blocks: each function takes and returns a Column."""

from jobscope.functions.columns import col, row_key
from jobscope.functions.dates import parse_date, parse_posting_date
from jobscope.functions.salary import (
    band,
    is_positive,
    midpoint,
    range_width,
    salary_level,
    threshold_flag,
    zero_if_missing,
)
from jobscope.functions.text import (
    degree_level,
    first_token,
    flag_name,
    text_length,
    tokens,
    whole_word_pattern,
)

__all__ = [
    "col",
    "parse_date",
    "parse_posting_date",
    "band",
    "is_positive",
    "midpoint",
    "range_width",
    "row_key",
    "salary_level",
    "threshold_flag",
    "zero_if_missing",
    "degree_level",
    "first_token",
    "flag_name",
    "text_length",
    "tokens",
    "whole_word_pattern",
]
