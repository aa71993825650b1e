"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if more than half of the text's word shingles
have it set in their hash.  Documents whose fingerprints differ in at most two bits are
linked, and linked documents form a component.

To find the links, a fingerprint is cut into 32 segments and embedded as its bits per
segment.  The Manhattan distance of two embeddings never exceeds the number of bits in
which the fingerprints differ.  The segments form four groups; points within a distance
of two agree wholly in two groups at least, so a join on the grid cells of each pair of
groups meets every pair in range.  The bound and then the exact distance are checked.
A cell with very many points, as thousands of near copies make, is linked through the
fingerprints one bit away instead of by pairs.

Results for odd rows: a null text, or one without words, has fingerprint zero and is
linked like any other; rows that share an id are separate documents with that id; null
ids never name a component unless it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.operators.components import components
from jobscope.llm.frames import free_name
from jobscope.plans.workspace import written

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
GROUP_BITS = 16
#: Points of a grid cell up to which its pairs are compared directly.
PAIRED_CELL = 1000


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words)), strict=False) if len(found) >= words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text, a long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, words) for t in batch], dtype="int64")

    return of(text)


def embedding(value: Column) -> Column:
    """Bits per two-bit segment, each count as so many ones from the segment's low end.

    In this form the Manhattan distance is the number of bits that differ.
    """
    low = F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned(value, 1)
    some, all_ = value.bitwiseOR(upper).bitwiseAND(low), value.bitwiseAND(upper).bitwiseAND(low)
    return some.bitwiseOR(F.shiftleft(all_, 1))


def near_pairs(points: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``points(value)`` within the distance."""
    if distance != 2:
        raise ValueError("the grid is laid out for a distance of two bits")
    masks = [(1 << GROUP_BITS) - 1 << GROUP_BITS * i for i in range(64 // GROUP_BITS)]
    signed = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(masks, 2)]
    cells = points.withColumn("point", embedding(F.col("value"))).select(
        "value",
        "point",
        F.posexplode(F.array(*(F.col("point").bitwiseAND(F.lit(m)) for m in signed))).alias("grid", "cell"),
    )
    sizes = cells.groupBy("grid", "cell").agg(F.count("*").alias("n")).filter("n > 1")
    shared = written(cells.join(written(sizes, "cell-sizes"), ["grid", "cell"]), "cells")
    few = shared.filter(F.col("n") <= PAIRED_CELL)
    left = few.select("grid", "cell", F.col("value").alias("a"), F.col("point").alias("p"))
    right = few.select("grid", "cell", F.col("value").alias("b"), F.col("point").alias("q"))

    def differ(x: str, y: str) -> Column:
        return F.bit_count(F.col(x).bitwiseXOR(F.col(y)))

    pairs = (
        left.join(right, ["grid", "cell"])
        .filter((F.col("a") < F.col("b")) & (differ("p", "q") <= distance) & (differ("a", "b") <= distance))
        .select("a", "b")
    )
    # Two fingerprints differ in at most two bits exactly if one lies within a bit of both.
    flips = [0] + [1 << i for i in range(63)] + [-(1 << 63)]
    around = (
        shared.filter(F.col("n") > PAIRED_CELL)
        .select("value")
        .distinct()
        .select("value", F.explode(F.array(*(F.col("value").bitwiseXOR(F.lit(f)) for f in flips))).alias("between"))
    )
    hubs = around.groupBy("between").agg(F.min("value").alias("a"))
    return pairs.union(around.join(hubs, "between").filter("value <> a").select("a", F.col("value").alias("b")))


def linked(prints: DataFrame, name: str) -> DataFrame:
    """Each fingerprint's ``component``, and the least value of a column among its documents."""
    found = components(near_pairs(prints.select(F.col("fingerprint").alias("value")).distinct()))
    return (
        prints.groupBy("fingerprint")
        .agg(F.min(name).alias("least"))
        .join(found, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    )


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS
) -> DataFrame:
    """Each document's id, ``fingerprint`` and ``component_id``, the least id it is linked to."""
    prints = written(documents.select(F.col(id_col), fingerprint(text_col, words).alias("fingerprint")), "fingerprints")
    groups = linked(prints, id_col)
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, the one with the least id, all columns unchanged.

    A digest of the text tells apart rows that share an id or have none.  A document without
    an id stands for its component only if no other has one.
    """
    found, digest = free_name(documents, "id_"), free_name(documents, "digest_")
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    prints = written(documents.select(row.alias("row"), fingerprint(text_col).alias("fingerprint")), "fingerprints")
    leaders = linked(prints, "row").groupBy("component").agg(F.min("least").alias("row"))
    leaders = leaders.select(F.col("row.id").alias(found), F.col("row.digest").alias(digest))
    same = F.col(id_col).eqNullSafe(F.col(found)) & (F.xxhash64(text_col) == F.col(digest))
    # Rows with the same id and text are copies of one document.
    return documents.join(leaders, same, "left_semi").dropDuplicates([id_col, text_col])
