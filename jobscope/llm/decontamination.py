"""Benchmark decontamination: find benchmark passages inside training documents.

Words are runs of ASCII letters, digits and non-ASCII bytes, with A-Z lower-cased.
A benchmark window is ten consecutive words of an item; an item of fewer words is
one window.  Every shard of documents gets a suffix array over word numbers, and
every benchmark suffix is looked up in it by binary search, which gives all verbatim
occurrences with their places.

Windows next to each other in an item and in a document are one longer match.

Items are dealt to blocks by a hash, about ``BLOCK_WORDS`` words to a block, and only one
block at a time is held by a worker.  One block is scanned without any
shuffle.  With more, each scan writes what it found by the text's digest, and the findings
are merged and joined to the documents at the end.  The driver holds two blocks at most.

Results for odd rows: a null or empty text has no words and is clean; a null item id
is written as ``null``; items that share an id count once; an empty benchmark leaves
every document clean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.frames import free_name, text_groups
from jobscope.plans.workspace import written

WINDOW = 10
#: Benchmark words held in one block, and characters of documents in one suffix array.
BLOCK_WORDS = 500_000
SHARD_CHARS = 8_000_000
#: Suffixes enter the array only if their first words begin some window.
GATE_WORDS = 4
GATE_BITS = 22

SCANNED = (
    "n_words long, starts array<int>, ends array<int>, "
    "items array<string>, places array<int>, item_places array<int>, lengths array<int>"
)
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

#: ASCII bytes that are neither letters nor digits part words; A-Z become a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class Block:
    """Part of the benchmark: its words' numbers, its distinct windows, and where these stand in its texts.

    The texts stand one after the other; ``bounds`` has each one's first place and ``names`` its item.
    """

    numbers: dict[bytes, int]
    windows: np.ndarray  # a row per distinct window: word numbers from 1, then zeros
    lengths: np.ndarray
    places: list[np.ndarray]  # for each window, where it stands
    bounds: np.ndarray
    names: list[str]


def make_block(rows: list[tuple[str, list[bytes]]], window: int) -> Block:
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], list[int]] = {}
    bounds = np.cumsum([0, *(len(words) + 1 for _, words in rows)])[:-1]
    for first, (_, words) in zip(bounds.tolist(), rows, strict=True):
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words]
        size = min(window, len(ids))
        for i in range(len(ids) - size + 1):
            found.setdefault(tuple(ids[i : i + size]), []).append(first + i)
    windows = np.zeros((len(found), window), np.int64)
    for row, ids in zip(windows, found, strict=True):
        row[: len(ids)] = ids
    return Block(numbers, windows, (windows > 0).sum(1), [np.array(p) for p in found.values()], bounds, [name for name, _ in rows])


def benchmark_blocks(items: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[Block]:
    """The benchmark in blocks, each gathered when it is asked for."""
    name = F.coalesce(F.col(item_col).cast("string"), F.lit("null"))
    texts = items.select(name.alias("name"), F.col(text_col).alias("text")).distinct()
    words = texts.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    blocks = max(1, math.ceil(words / BLOCK_WORDS))
    for block in range(blocks):
        own = texts.filter(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).orderBy("name", "text").collect()
        yield make_block([(row["name"], split) for row in own if (split := split_words(row["text"]))], window)


def gate_keys(ids: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    key = np.zeros(len(at), np.int64)
    for i in range(words):
        key = (key * 0x9E3779B1 + ids[at + i]) & 0xFFFFFFFFFF
    return (key ^ (key >> 18)) & ((1 << GATE_BITS) - 1)


def as_bytes(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    rows = np.ascontiguousarray(rows.astype(">u4"))
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def occurrences(block: Block, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of the block occur in the word numbers: places and window indexes."""
    width = block.windows.shape[1]
    starts = np.zeros(len(ids), bool)
    gated = np.minimum(block.lengths, GATE_WORDS)
    places = np.flatnonzero(ids)
    for words in np.unique(gated):
        own = block.windows[gated == words]
        gate = np.zeros(1 << GATE_BITS, bool)
        gate[gate_keys(own.ravel(), np.arange(len(own)) * width, words)] = True
        starts[places[gate[gate_keys(ids, places, words)]]] = True
    suffixes = np.flatnonzero(starts)
    if not len(suffixes):
        return suffixes, suffixes
    keys = as_bytes(ids[suffixes[:, None] + np.arange(width)])
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    last = np.where(np.arange(width) < block.lengths[:, None], block.windows, 0xFFFFFFFF)
    low = np.searchsorted(keys, as_bytes(block.windows), "left")
    count = np.searchsorted(keys, as_bytes(last), "right") - low
    window = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
    return suffixes[low[window] + within], window


def longest_matches(block: Block, places: np.ndarray, which: np.ndarray) -> list[tuple[str, int, int, int]]:
    """For each item with windows at these places of a document, its longest match, the first of equal ones.

    A match is (item, place, place in the item, words).
    """
    standing = [block.places[w] for w in which]
    counts = [len(p) for p in standing]
    there, here, size = np.concatenate(standing), np.repeat(places, counts), np.repeat(block.lengths[which], counts)
    text = np.searchsorted(block.bounds, there, "right") - 1
    order = np.lexsort((here, here - there, text))
    there, here, size, text = there[order], here[order], size[order], text[order]
    # A run ends where the next window isn't one word further in both.
    follows = (np.diff(here) == 1) & (np.diff(there) == 1) & (np.diff(text) == 0)
    first = np.flatnonzero(np.concatenate(([True], ~follows)))
    last = np.concatenate((first[1:], [len(here)])) - 1
    best: dict[str, tuple[int, int, int]] = {}
    for i, j in zip(first.tolist(), last.tolist(), strict=True):
        match = (int(here[i] - here[j] - size[j]), int(here[i]), int(there[i] - block.bounds[text[i]]))
        name = block.names[text[i]]
        best[name] = min(match, best.get(name, match))
    return [(name, place, there, -words) for name, (words, place, there) in sorted(best.items())]


def scan_shard(texts: list[str], block: Block, window: int) -> pd.DataFrame:
    """What of the block occurs in each text, from a suffix array over all of them."""
    words = [split_words(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    # Zeros after each document keep a match from running into the next one.
    first = np.cumsum(sizes + window) - sizes - window
    ids = np.zeros(int((sizes + window).sum()) + window, np.int64)
    number = block.numbers.get
    for at, own in zip(first, words, strict=True):
        ids[at : at + len(own)] = [number(w, 0) for w in own]
    places, which = occurrences(block, ids)
    order = np.argsort(places, kind="stable")
    places, which = places[order], which[order]
    ends = np.searchsorted(places, first + sizes)
    rows = []
    for at, size, low, high in zip(first, sizes, np.concatenate(([0], ends[:-1])), ends, strict=True):
        own, found = places[low:high] - at, which[low:high]
        if not len(own):
            rows.append((int(size), [], [], [], [], [], []))
            continue
        reach = np.maximum.accumulate(own + block.lengths[found])
        apart = np.flatnonzero(own[1:] > reach[:-1])
        matches = longest_matches(block, own, found)
        rows.append((int(size), own[np.concatenate(([0], apart + 1))], reach[np.concatenate((apart, [-1]))], *map(list, zip(*matches, strict=True))))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SCANNED.split(", ")])


def scan(text: Column | str, block: Block, window: int) -> Column:
    """A struct of the fields ``SCANNED``: hit words from starts to ends, and each item's longest match."""
    shared = SparkSession.active().sparkContext.broadcast(block)

    @F.pandas_udf(SCANNED)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [scan_shard(group, shared.value, window) for group in text_groups(batch, SHARD_CHARS)]
            yield pd.concat(parts, ignore_index=True)

    return apply(text)


def merged_scans(documents: DataFrame, text_col: str, blocks: Iterator[Block], window: int, name: str) -> DataFrame:
    """The documents with the scans of several blocks merged into one struct column."""
    digest = {"low": F.xxhash64("text"), "high": F.xxhash64(F.lit(1), "text")}
    scans = []
    for block in blocks:
        texts = documents.select(F.coalesce(text_col, F.lit("")).alias("text"))
        found = texts.select(*(v.alias(k) for k, v in digest.items()), scan("text", block, window).alias("found"))
        scans.append(written(found.filter(F.size("found.starts") > 0).dropDuplicates(list(digest)), "benchmark-hits"))
    # A text has a row per block at most.
    every = reduce(DataFrame.unionByName, scans).groupBy(*digest).agg(F.collect_list("found").alias("found"))
    joined = lambda field: F.flatten(F.transform("found", lambda f: f[field]))
    spans = F.array_sort(F.arrays_zip(joined("starts").alias("start"), joined("ends").alias("end")))
    low, high, merged = (free_name(documents, n) for n in ("low_", "high_", "merged_"))
    fields = ("items", "places", "item_places", "lengths")
    every = every.select(
        F.col("low").alias(low), F.col("high").alias(high),
        F.struct(spans["start"].alias("starts"), spans["end"].alias("ends"), *(joined(f).alias(f) for f in fields)).alias(merged),
    )
    text = F.coalesce(text_col, F.lit(""))
    same = (F.xxhash64(text) == F.col(low)) & (F.xxhash64(F.lit(1), text) == F.col(high))
    none = {f: F.array().cast(t) for f, t in (c.split() for c in SCANNED.split(", ")[1:])}
    whole = F.struct(
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        *(F.coalesce(F.col(f"{merged}.{f}"), empty).alias(f) for f, empty in none.items()),
    )
    return documents.join(every, same, "left").withColumn(name, whole).drop(low, high, merged)


def find_passages(
    documents: DataFrame, items: DataFrame, name: str = "found", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """The documents with one more struct column: what of the benchmark occurs in each text.

    Fields: n_words, n_hit (words inside an occurrence), items (ids as text, sorted),
    contaminated, and matches: for each of the items its longest verbatim match, as item,
    place (of its first word in the text), item_place (in the item) and words.
    """
    scanned = free_name(documents, "scanned_")
    blocks = benchmark_blocks(items, item_col, item_text_col, window)
    first = next(blocks)
    second = next(blocks, None)
    if second is None:
        found = documents.withColumn(scanned, scan(text_col, first, window))
    else:
        found = merged_scans(documents, text_col, chain((first, second), blocks), window, scanned)
    own = lambda field: F.col(f"{scanned}.{field}")
    # Spans in order of their starts; those of different blocks may overlap.
    hit = F.aggregate(
        F.arrays_zip(own("starts").alias("start"), own("ends").alias("end")),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach")),
        lambda total, s: F.struct(
            (total["n"] + F.greatest(s["end"] - F.greatest(s["start"], total["reach"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], total["reach"]).alias("reach"),
        ),
        lambda total: total["n"],
    )
    matches = F.array_sort(F.arrays_zip(
        own("items").alias("item"), own("places").alias("place"), own("item_places").alias("item_place"), own("lengths").alias("words")
    ))
    result = F.struct(
        own("n_words").alias("n_words"), hit.alias("n_hit"), F.array_sort(own("items")).alias("items"),
        (F.size(own("starts")) > 0).alias("contaminated"), matches.alias("matches"),
    )
    return found.withColumn(name, result).drop(scanned)


def remove_contaminated(documents: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents without any benchmark window, all their columns unchanged."""
    found = free_name(documents, "found")
    return find_passages(documents, items, found, text_col).filter(~F.col(f"{found}.contaminated")).drop(found)
