"""Date parsing for posting dates delivered as text in mixed forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date yyyy-MM-dd, alone or followed by 'T' and a clock time.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"
# Month, day and year parted by slashes; day, English month and year parted by hyphens.
US_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
NAMED_MONTH_TEXT = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\z"

# Formats tried in order by parse_date when none are given.
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")


def parse_posting_date(text: Column) -> Column:
    """Date of an ISO date text (optionally with a 'T' time part), else null.

    Other forms ('03/15/2021', '15-MAR-2021', 'TBD', '', 'Unknown') and
    impossible dates give null instead of failing under ANSI mode.
    """
    return F.when(
        text.rlike(ISO_DATE_TEXT),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def parse_mixed_date(text: Column) -> Column:
    """Date of a text in any of the three forms above, without its outer spaces; else null."""
    text = F.trim(text)
    return F.coalesce(
        parse_posting_date(text),
        F.when(text.rlike(US_DATE_TEXT), F.try_to_date(text, "M/d/yyyy")),
        F.when(text.rlike(NAMED_MONTH_TEXT), F.try_to_date(text, "d-MMM-yyyy")),
    )


def parse_date(text: Column, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """First of the formats that parses the text, else null.

    An ISO 'T' time suffix is ignored, so '2021-03-15T00:00:00.000' parses
    with the 'yyyy-MM-dd' format.
    """
    day_part = F.regexp_replace(text, r"T[0-9:.]*$", "")
    return F.coalesce(*[F.try_to_date(day_part, fmt) for fmt in formats])
