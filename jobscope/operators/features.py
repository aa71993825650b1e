"""Derived columns: salary midpoint, width, level, posting period, flags and lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import col
from jobscope.functions.dates import parse_posting_date
from jobscope.functions.salary import midpoint, range_width, salary_level, threshold_flag
from jobscope.functions.text import flag_name, text_length, whole_word_pattern

# The default skill list, in its reporting order.
DEFAULT_SKILLS = (
    "Python", "Java", "SQL", "AWS", "Azure", "Machine Learning", "Data Science", "Cloud",
    "Kubernetes", "Docker", "AI", "Tableau", "Power BI", "Spark", "Hadoop", "React", "Angular",
)

# Name fragments that mark a free-text column to search for skills, in priority order.
TEXT_COLUMN_HINTS = ("description", "skill", "requirement")

FEATURE_COLUMNS = (
    "salary_midpoint", "salary_range_width", "salary_level", "posting_year",
    "posting_month", "is_high_salary", "title_length",
)


def add_features(
    df: DataFrame,
    low: str = "salary_range_from",
    high: str = "salary_range_to",
    date_col: str = "posting_date",
    title_col: str = "business_title",
) -> DataFrame:
    """Append the derived columns, keeping every input column.

    posting_year and posting_month are added only when date_col exists, and
    title_length only when title_col exists (names compared exactly).
    """
    mid = midpoint(col(low), col(high))
    new = [
        mid.alias("salary_midpoint"),
        range_width(col(low), col(high)).alias("salary_range_width"),
        salary_level(mid).alias("salary_level"),
    ]
    if date_col in df.columns:
        day = parse_posting_date(col(date_col))
        new += [F.year(day).alias("posting_year"), F.month(day).alias("posting_month")]
    new.append(threshold_flag(mid).alias("is_high_salary"))
    if title_col in df.columns:
        new.append(text_length(col(title_col)).alias("title_length"))
    return df.select(*[col(c) for c in df.columns], *new)


def find_text_column(df: DataFrame, hints: Sequence[str] = TEXT_COLUMN_HINTS) -> str:
    """First column, in schema order, whose lower-cased name contains one of the hints."""
    for name in df.columns:
        lowered = name.lower()
        if any(h in lowered for h in hints):
            return name
    raise ValueError(f"no column name contains any of {list(hints)}")


def skill_match(lower_text, skill: str, whole_word: bool = False):
    """Predicate on an already lower-cased text: substring, or whole-word match."""
    if whole_word:
        return lower_text.rlike(whole_word_pattern(skill))
    return lower_text.contains(skill.lower())


def skill_flags(
    df: DataFrame,
    skills: Sequence[str] = DEFAULT_SKILLS,
    text_col: str | None = None,
    whole_word: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """A 0/1 column has_<skill> per skill; null text gives 0.

    keep lists the input columns to carry along (all of them by default).
    """
    text_col = text_col or find_text_column(df)
    lowered = F.lower(col(text_col))
    carried = df.columns if keep is None else list(keep)
    flags = [
        F.when(F.coalesce(skill_match(lowered, s, whole_word), F.lit(False)), 1).otherwise(0).alias(flag_name(s))
        for s in skills
    ]
    return df.select(*[col(c) for c in carried], *flags)
