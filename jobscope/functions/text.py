"""Text expressions: lengths, skill matching and degree levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up a word when matching whole words: letters and digits.
WORD_CHAR = r"[\p{L}\p{Nd}]"
NON_WORD_RUN = r"[^\p{L}\p{Nd}]+"

# Degree levels, highest first, with the lower-case phrases that name them.
DEGREE_PHRASES = (
    (5, ("doctor", "ph.d")),
    (4, ("master",)),
    (3, ("bachelor", "baccalaureate")),
    (2, ("associate",)),
    (1, ("high school",)),
)


def text_length(text: Column) -> Column:
    """Number of Unicode characters."""
    return F.length(text)


def flag_name(skill: str) -> str:
    """Flag column for a skill: 'Power BI' -> 'has_power_bi'."""
    return "has_" + skill.lower().replace(" ", "_")


def _java_quote(literal: str) -> str:
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def whole_word_pattern(term: str) -> str:
    """Java regex matching the lower-cased term with no letter or digit on either side."""
    return "(?<!" + WORD_CHAR + ")" + _java_quote(term.lower()) + "(?!" + WORD_CHAR + ")"


def whole_word_pattern_column(term: Column) -> Column:
    """whole_word_pattern for a column of terms (used on a vocabulary table)."""
    quoted = F.concat(
        F.lit("\\Q"), F.replace(F.lower(term), F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E")
    )
    return F.concat(F.lit("(?<!" + WORD_CHAR + ")"), quoted, F.lit("(?!" + WORD_CHAR + ")"))


def tokens(lower_text: Column) -> Column:
    """Distinct runs of letters and digits in an already lower-cased text."""
    return F.array_distinct(F.filter(F.split(lower_text, NON_WORD_RUN), lambda t: t != ""))


def first_token(lower_term: Column) -> Column:
    """First run of letters and digits of a lower-cased term ('' when it has none)."""
    return F.regexp_extract(lower_term, "(" + WORD_CHAR + "+)", 1)


def degree_level(text: Column) -> Column:
    """Highest degree level named in the text, matched case-insensitively as substrings.

    5 doctorate, 4 master's, 3 bachelor's, 2 associate, 1 high school, else null.
    Words used in another sense count too ('Associate Analyst' names level 2).
    """
    lowered = F.lower(text)
    expr = None
    for level, phrases in DEGREE_PHRASES:
        cond = None
        for phrase in phrases:
            hit = lowered.contains(phrase)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, level) if expr is None else expr.when(cond, level)
    return expr
