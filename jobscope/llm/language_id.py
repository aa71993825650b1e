"""Language identification by rank-order profiles of character n-grams.

A profile is a language's most frequent 1- to 3-grams in order of frequency.  A text
gets the language whose profile is nearest to its own most frequent n-grams by the
out-of-place distance: the sum of how far each n-gram's rank lies from its rank in the
profile, with the profile's size for n-grams it lacks.

N-grams are taken from lower-cased letters, with every run of other characters as one
space.  Ties in frequency are broken by the n-gram's code, ties in distance by the
language's name, so results do not depend on the order of rows.

Results for odd rows: a null text, or one without a letter, gets ``und`` and score 0.
Without labelled texts there are no profiles, and every text gets ``und``; those with a
letter are kept then, as nothing speaks against them.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.frames import free_name

PROFILE_SIZE = 400
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([unicodedata.category(chr(i))[0] == "L" for i in range(sys.maxunicode + 1)])


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as integers, and their counts.

    An n-gram packs its code points 21 bits each.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = letters()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.where(letter, points, 32)
    points = points[letter | np.concatenate(([False], letter[:-1]))]
    points = np.concatenate(([32], points, [] if points[-1] == 32 else [32])).astype(np.int64)
    two = points[:-1] << 21 | points[1:]
    found = np.sort(np.concatenate((points[points != 32], two, two[:-1] << 21 | points[2:])))
    first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
    return found[first], np.diff(np.concatenate((first, [len(found)])))


def profiles(labelled: DataFrame, text_col: str, lang_col: str, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams over all labelled texts, most frequent first.

    Tasks count their own texts before anything is shuffled; what returns to the driver
    is ``size`` numbers for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, own in totals.items():
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(own), "gram": list(own), "n": list(own.values())}, schema=schema
                )

        schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
        for batch in batches:
            texts: dict[str, list] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts.setdefault(lang, []).append(grams(text))
            for lang, found in texts.items():
                keys, inverse = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                sums = np.bincount(inverse, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)
                own = totals.setdefault(lang, {})
                for key, n in zip(keys.tolist(), sums.tolist(), strict=True):
                    own[key] = own.get(key, 0) + n
            if sum(map(len, totals.values())) > 1_000_000:
                yield from counted()
                totals.clear()
        yield from counted()

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        .select(text_col, lang_col)
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= size)
    )
    found: dict[str, list[int]] = {}
    for row in sorted(ranked.select("lang", "rank", "gram").collect()):
        found.setdefault(row["lang"], []).append(row["gram"])
    return found


def language(text: Column | str, known: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """A struct of lang_pred and score, by the nearest profile.

    The score is the share of the greatest possible distance that the text does not use.
    """
    names = sorted(known)
    # One table for all languages: the sorted n-grams, and each one's rank by language.
    codes = np.unique(np.array([g for own in known.values() for g in own], np.int64))
    ranks = np.full((len(names), len(codes) + 1), -1, np.int64)
    for row, name in zip(ranks, names, strict=True):
        row[np.searchsorted(codes, known[name])] = np.arange(len(known[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        found, counts = grams(text)
        if not len(found) or not names:
            return UNKNOWN, 0.0
        top = found[np.lexsort((found, -counts))[:size]]
        at = np.searchsorted(codes, top)
        at[at == len(codes)] = 0
        at = np.where(codes[at] == top, at, len(codes))
        own = ranks[:, at]
        distance = np.where(own < 0, size, np.abs(own - np.arange(len(top)))).sum(1)
        best = int(np.argmin(distance))
        return names[best], float(1 - distance[best] / (size * len(top)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([nearest(t) for t in batch], columns=["lang_pred", "score"])

    return predict(text)


def has_letter(text: Column | str) -> Column:
    @F.pandas_udf("boolean")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([len(grams(t)[0]) > 0 for t in batch], dtype=bool)

    return found(text)


def keep_identified(
    documents: DataFrame, known: dict[str, list[int]], text_col: str = "text", least_score: float = 0.0
) -> DataFrame:
    """The documents whose language can be told, all their columns unchanged.

    Drops texts without a letter, and those whose score is below ``least_score``.  Without
    profiles there are no scores, and every text with a letter stays.
    """
    if not known:
        return documents.filter(has_letter(text_col))
    found = free_name(documents, "found")
    return (
        documents.withColumn(found, language(text_col, known))
        .filter((F.col(f"{found}.lang_pred") != UNKNOWN) & (F.col(f"{found}.score") >= least_score))
        .drop(found)
    )
