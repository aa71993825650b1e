"""Licence texts and notices inside documents.

Text and templates are reduced to lower-case words.  Passages of every length are compared
with each template by the Dice coefficient of their word pairs, repeats included, so words
may be added, left out or changed.  A document with too few of a template's word pairs to
reach the threshold skips it.  A best passage begins and ends with a word pair of the
template, as any other end only lowers the coefficient, so only such passages are looked at.

Where passages overlap, the one with the best coefficient stands, then the longer, then
the one that begins first, then the first template.

Results for odd rows: a null or empty text has no licences.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.llm.decontamination import split_words
from jobscope.llm.licence_templates import TEMPLATES

SIMILARITY = 0.8
GATE_BITS = 20
RESULT = "array<struct<licence: string, similarity: double, first_word: long, n_words: long>>"


def word_pairs(words: list[bytes]) -> np.ndarray:
    """A hash for each two neighbouring words."""
    hashes = np.array([zlib.crc32(w) for w in words], np.uint64)
    return (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:]) * np.uint64(0xD6E8FEB86659FD93)


def gate_of(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(64 - GATE_BITS)).astype(np.int64)


@dataclass
class Template:
    licence: str
    pairs: Counter

    @classmethod
    def of(cls, licence: str, text: str) -> Template:
        return cls(licence, Counter(word_pairs(split_words(text)).tolist()))


class Shared:
    """The word pairs that a document shares with one template, in text order."""

    def __init__(self, places: np.ndarray, codes: np.ndarray, counts: np.ndarray, size: int, least: float):
        self.places, self.size, self.least = places, size, least
        self.longest = int(size * (2 - least) / least) + 1
        # A pair counts in a passage unless the passage has it as often before as the template
        # has it at all: unless it begins at or before that earlier place.
        order = np.argsort(codes, kind="stable")
        back = np.arange(len(order)) - counts[order]
        same = (back >= 0) & (codes[order[back]] == codes[order])
        self.surplus_from = np.full(len(order), -1)
        self.surplus_from[order[same]] = order[back[same]]

    def starts(self) -> list[int]:
        """Where a passage may begin, if all pairs up to some later one counted."""
        n = np.arange(len(self.places))
        ends = 2 * (n + 1) - self.least * (self.places + 1)
        best = np.maximum.accumulate(ends[::-1])[::-1]
        return np.flatnonzero(best - 2 * n + self.least * self.places >= self.least * self.size - 1e-6).tolist()

    def best(self, start: int, before: int) -> tuple[float, int, int] | None:
        """The best passage from a shared pair on that ends before a word: (-similarity, -pairs, first word)."""
        first = int(self.places[start])
        stop = np.searchsorted(self.places, min(first + self.longest, before - 1))
        if stop <= start:
            return None
        widths = self.places[start:stop] - first + 1
        similarity = 2 * np.cumsum(self.surplus_from[start:stop] < start) / (self.size + widths)
        at = len(widths) - 1 - int(np.argmax(similarity[::-1]))
        return (-float(similarity[at]), -int(widths[at]), first) if similarity[at] >= self.least else None


class Index:
    """All templates' word pairs, numbered together."""

    def __init__(self, templates: list[Template], least: float = SIMILARITY):
        self.templates, self.least = templates, least
        self.pairs = np.array(sorted({p for t in templates for p in t.pairs}), np.uint64)
        self.gate = np.zeros(1 << GATE_BITS, bool)
        self.gate[gate_of(self.pairs)] = True
        self.counts = np.zeros((len(templates), len(self.pairs)), np.int64)
        for row, template in zip(self.counts, templates, strict=True):
            row[np.searchsorted(self.pairs, np.array(list(template.pairs), np.uint64))] = list(template.pairs.values())
        self.sizes = self.counts.sum(1)
        self.needed = self.sizes * least / (2 - least) - 1e-6

    def licences_in(self, text: str | None) -> list[tuple]:
        """The licences found: (licence, similarity, first word, words), in text order."""
        words = split_words(text)
        if len(words) < 2:
            return []
        pairs = word_pairs(words)
        places = np.flatnonzero(self.gate[gate_of(pairs)])
        codes = np.minimum(np.searchsorted(self.pairs, pairs[places]), len(self.pairs) - 1)
        known = self.pairs[codes] == pairs[places]
        places, codes = places[known], codes[known]
        if len(codes) < self.needed.min(initial=np.inf):
            return []
        distinct, n = np.unique(codes, return_counts=True)
        shared: dict[int, Shared] = {}
        found = []
        for order in np.flatnonzero(np.minimum(self.counts[:, distinct], n).sum(1) >= self.needed).tolist():
            counts = self.counts[order, codes]
            own = counts > 0
            shared[order] = Shared(places[own], codes[own], counts[own], int(self.sizes[order]), self.least)
            for start in shared[order].starts():
                if passage := shared[order].best(start, len(words) + 1):
                    found.append((*passage, order, start))
        heapify(found)
        taken = bytearray(len(words))
        chosen = []
        while found:
            similarity, width, first, order, start = heappop(found)
            n_words = 1 - width
            other = taken.find(1, first, first + n_words)
            if other < 0:
                taken[first : first + n_words] = b"\1" * n_words
                chosen.append((self.templates[order].licence, -similarity, first, n_words))
            elif other > first and (passage := shared[order].best(start, other)):
                heappush(found, (*passage, order, start))
        return sorted(chosen, key=lambda c: c[2])


def licences_in(text: str | None, templates: list[Template], least: float = SIMILARITY) -> list[tuple]:
    """The licences found in one text: (licence, similarity, first word, words), in text order."""
    return Index(templates, least).licences_in(text)


def licences(text: Column | str, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = SIMILARITY) -> Column:
    """The licences in a text with their similarity and place, counted in words."""

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Index([Template.of(licence, wording) for licence, wording in templates], least)
        names = ("licence", "similarity", "first_word", "n_words")
        for batch in batches:
            yield pd.Series([[dict(zip(names, f, strict=True)) for f in known.licences_in(t)] for t in batch], dtype=object)

    return scan(text)
