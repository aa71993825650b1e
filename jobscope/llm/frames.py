"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


def free_name(df: DataFrame, base: str) -> str:
    """A column name that no column of the frame has, whatever the case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def text_groups(texts: pd.Series, chars: int) -> Iterator[list[str]]:
    """Consecutive texts in groups of about so many characters, null as ''.

    Bounds what an operator holds at once.  A longer text is a group of its own.
    """
    group: list[str] = []
    held = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if group and held + len(text) > chars:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group
