"""Jobs published again under new numbers, found by the wording of their descriptions.

Two descriptions match when the three-word sequences they share are a given part of all
that either has.  Each text has a parity sketch: every sequence flips one bit.  Two sketches
differ in no more bits than the texts differ in sequences, so texts whose sketches differ in
more than a match allows are no match.  Every two texts of a group and of near size are held
against each other by their sketches, in blocks of bounded size; only the few pairs that
pass are compared by their sequences.  No match is lost.

Copies and near copies come in large groups, where every pair would pass.  Texts that agree
in the least hashes of their sequences are therefore linked first, each with one other, and
pairs that are already linked are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import col
from jobscope.functions.text import NON_WORD_RUN
from jobscope.operators.components import components
from jobscope.plans.workspace import written

WORDS = 3
# Texts of a block; two blocks are compared in one go.
BLOCK_TEXTS = 8192
# A text is looked up by so many bands, each made of so many least hashes.
BANDS, BAND_HASHES = 6, 8
# Pairs of sketches compared at a time, few enough for the processor's cache.
TILE_PAIRS = 1 << 15


def text_words(text: Column) -> Column:
    """The words of a text, in lower case."""
    return F.array_remove(F.split(F.lower(text), NON_WORD_RUN), "")


def word_sequences(text: Column, words: int = WORDS) -> Column:
    """The distinct runs of so many words in a text, as hashes in order; letter case is ignored."""
    found = text_words(text)

    def hashes(own: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(own) - words), lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(words))))
        return F.sort_array(F.array_distinct(runs))

    # The array of one element keeps the words from being found anew for every run.
    return F.element_at(
        F.transform(F.array(found), lambda own: F.when(F.size(own) >= words, hashes(own)).otherwise(F.array().cast("array<bigint>"))), 1
    )


def differing(min_share: float) -> float:
    """The part of two matching texts' sequences, counted together, that at most one of them has."""
    return (1 - min_share) / (1 + min_share)


def size_growth(min_share: float) -> float:
    """Logarithm of the width of a size class; matching texts are in the same class or in neighbours."""
    return math.log(1 / min_share) if min_share < 1 else 1.0


def sketch_bits(size_class: int, min_share: float) -> int:
    """Bits of a class's sketches: a power of two, some times what matching texts may differ in."""
    largest = math.exp((size_class + 1) * size_growth(min_share))
    return 1 << max(7, math.ceil(math.log2(8 * differing(min_share) * largest + 1)))


def sketches(hashes: np.ndarray, rows: np.ndarray, count: int, bits: int) -> np.ndarray:
    """A row of ``bits`` bits per text, as 64-bit words: the parity of its hashes that fall on each bit."""
    flips = np.zeros(count * bits, np.uint8)
    np.add.at(flips, rows * bits + (hashes % np.uint64(bits)).astype(np.int64), np.uint8(1))
    return np.packbits((flips & 1).reshape(count, bits), axis=1).view(np.uint64)


def bands(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """BANDS numbers per text, each likely to be equal for texts that share nearly all hashes."""
    slots = BANDS * BAND_HASHES
    least = np.full(count * slots, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, rows * slots + ((hashes >> np.uint64(32)) % np.uint64(slots)).astype(np.int64), hashes)
    least = least.reshape(count, BANDS, BAND_HASHES)
    mixed = np.zeros((count, BANDS), np.uint64)
    for k in range(BAND_HASHES):
        mixed = (mixed ^ least[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def stirred(numbers: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, equal for equal ones."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def sequence_hashes(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of WORDS words of each text, as hashes with their texts, from the hashes of its words."""
    count = max(0, len(words) - WORDS + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(WORDS):
        runs = stirred(runs + words[k : k + count])
    inside = rows[:count] == rows[WORDS - 1 :]
    runs, rows = runs[inside], rows[:count][inside]
    order = np.lexsort((runs, rows))
    runs, rows = runs[order], rows[order]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    return runs[first], rows[first]


def digests(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """A number per text that stands for its set of hashes."""
    total = np.zeros(count, np.uint64)
    np.add.at(total, rows, stirred(hashes))
    return total.view(np.int64)


def signed(rows: DataFrame, min_share: float) -> DataFrame:
    """``rows`` of at least WORDS words, with these replaced by the digest, size, size class, sketch and bands of their sequences."""
    growth = size_growth(min_share)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                batch = batch.filter(pc.greater_equal(pc.list_value_length(batch.column("words")), WORDS))
                if not batch.num_rows:
                    continue
                listed = batch.column("words")
                words = listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                hashes, rows_of = sequence_hashes(words, np.repeat(np.arange(len(listed)), pc.list_value_length(listed)))
                sizes = np.bincount(rows_of)
                classes = np.floor(np.log(sizes) / growth + 1e-9).astype(np.int32)
                own = np.empty(len(sizes), object)
                for c in np.unique(classes):
                    here = np.flatnonzero(classes == c)
                    place = np.full(len(sizes), -1)
                    place[here] = np.arange(len(here))
                    taken = place[rows_of] >= 0
                    bits = sketches(hashes[taken], place[rows_of[taken]], len(here), sketch_bits(int(c), min_share))
                    for i, w in zip(here, bits):
                        own[i] = w.tobytes()
                keys = pa.array(bands(hashes, rows_of, len(sizes)).ravel())
                offsets = pa.array(np.arange(0, BANDS * len(sizes) + 1, BANDS, dtype=np.int32))
                held = [batch.column(n) for n in ("owner", "job", "text")]
                new = [pa.array(digests(hashes, rows_of, len(sizes))), pa.array(sizes.astype(np.int32)), pa.array(classes)]
                new += [pa.array(own, pa.binary()), pa.ListArray.from_arrays(offsets, keys)]
                yield pa.RecordBatch.from_arrays(held + new, ["owner", "job", "text", "digest", "size", "class", "sketch", "bands"])

    kind = rows.schema["job"].dataType.simpleString()
    return rows.mapInArrow(sign, f"owner long, job {kind}, text string, digest long, size int, class int, sketch binary, bands array<long>")


def near_pairs(one: np.ndarray, two: np.ndarray, sizes_one: np.ndarray, sizes_two: np.ndarray, min_share: float) -> Iterator[tuple]:
    """Indices (i, j) of the texts whose sizes and sketches allow a match; both sides are in order of size."""
    width = min(one.shape[1], two.shape[1])
    # Bits of a wide sketch fall together in a narrow one as they would have been dealt to it.
    one, two = (np.bitwise_xor.reduce(s.reshape(len(s), -1, width), axis=1).T.copy() for s in (one, two))
    allowed_one, allowed_two = (np.ceil(differing(min_share) * s + 1e-9).astype(np.int32) for s in (sizes_one, sizes_two))
    begins = np.searchsorted(sizes_two, sizes_one * min_share - 1e-6, "left")
    ends = np.searchsorted(sizes_two, sizes_one / min_share + 1e-6, "right")
    i = 0
    while i < len(sizes_one):
        low = begins[i]
        upto = min(len(sizes_one), i + max(1, TILE_PAIRS // max(1, ends[i] - low)))
        high = ends[upto - 1]
        apart = np.zeros((upto - i, high - low), np.uint16)
        for a, b in zip(one, two):
            apart += np.bitwise_count(a[i:upto, None] ^ b[None, low:high])
        x, y = np.nonzero(apart <= allowed_one[i:upto, None] + allowed_two[None, low:high])
        yield x + i, y + low
        i = upto


def unlinked_pairs(texts: DataFrame, min_share: float) -> DataFrame:
    """Pairs (id, other) of texts in different components that may match, from owner, id, size, class, sketch and component.

    The texts of an owner and size class are dealt to blocks, and each text goes to every
    block of its own class and of the neighbouring ones.
    """
    blocks = texts.groupBy("owner", "class").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = texts
    for name, step in (("own", 0), ("above", 1), ("below", -1)):
        placed = placed.join(blocks.select("owner", (F.col("class") - step).alias("class"), F.col("blocks").alias(name)), ["owner", "class"], "left")
    block = F.pmod("id", "own").cast("int")
    upto = lambda n: F.when(F.col(n).isNull(), F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.col(n) - 1))

    def meeting(low: Column, high: Column, one: Column, two: Column, side: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"), one.alias("one"), two.alias("two"), side.alias("side"))

    c = F.col("class")
    meetings = F.concat(
        F.transform(upto("own"), lambda b: meeting(c, c, F.least(block, b), F.greatest(block, b), (block > b).cast("int"))),
        F.transform(upto("above"), lambda b: meeting(c, c + 1, block, b, F.lit(0))),
        F.transform(upto("below"), lambda b: meeting(c - 1, c, b, block, F.lit(1))),
    )
    met = placed.select("owner", "id", "size", "sketch", "component", F.inline(meetings))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("size")
        side, ids, sizes, component = (table.column(n).to_numpy() for n in ("side", "id", "size", "component"))
        same = table.column("low")[0] == table.column("high")[0] and table.column("one")[0] == table.column("two")[0]
        parts = [np.arange(len(ids))] * 2 if same else [np.flatnonzero(side == 0), np.flatnonzero(side == 1)]
        found = [np.empty((0, 2), np.int64)]
        if all(len(p) for p in parts):
            words = [np.stack([np.frombuffer(s.as_py(), np.uint64) for s in table.column("sketch").take(pa.array(p))]) for p in parts]
            for x, y in near_pairs(*words, *(sizes[p] for p in parts), min_share):
                x, y = parts[0][x], parts[1][y]
                kept = (component[x] != component[y]) & ((x < y) if same else True)
                found.append(np.stack([ids[x[kept]], ids[y[kept]]], axis=1))
        pairs = np.concatenate(found)
        return pa.table({"id": pairs[:, 0], "other": pairs[:, 1]})

    # Blocks are small but take long to compare, so their number decides over the tasks, not their bytes.
    keys = ["owner", "low", "high", "one", "two"]
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(tasks, *keys).groupBy(*keys).applyInArrow(compare, "id long, other long")


def links(pairs: DataFrame, rows: DataFrame, texts: DataFrame, min_share: float) -> DataFrame:
    """Edges (a, b) between the jobs of those pairs (id, other) of texts that match."""
    pairs = written(pairs.distinct(), "description-pairs")
    needed = pairs.select("id").union(pairs.select("other")).distinct()
    wordings = rows.join(needed, "id", "left_semi").select("id", "text").dropDuplicates(["id"])
    full = wordings.join(texts.select("id", "first_job"), "id").select("id", "first_job", word_sequences(F.col("text")).alias("sequences"))
    full = written(full, "compared-descriptions")
    one = full.select("id", F.col("first_job").alias("a"), F.col("sequences").alias("own"))
    two = full.select(F.col("id").alias("other"), F.col("first_job").alias("b"), F.col("sequences").alias("others"))
    shared = F.size(F.array_intersect("own", "others"))
    return (
        pairs.join(one, "id")
        .join(two, "other")
        .where(shared / (F.size("own") + F.size("others") - shared) >= min_share)
        .select("a", "b")
    )


def reposted_jobs(
    postings: DataFrame, min_share: float = 0.8, group: str = "agency", job: str = "job_id", text: str = "job_description"
) -> DataFrame:
    """A row per job that was published more than once: job_id, first_job_id (the least of its group) and group_size.

    Jobs of the same group value match when any of their texts do, and a group takes in all
    that match any of its jobs.  Texts of fewer than three words match nothing.
    """
    named = postings.where(col(job).isNotNull() & col(text).isNotNull())
    words = F.transform(text_words(col(text)), lambda w: F.xxhash64(w))
    own = named.select(F.xxhash64(col(group)).alias("owner"), col(job).alias("job"), col(text).alias("text"), words.alias("words"))
    rows = written(signed(own, min_share).withColumn("id", F.xxhash64("owner", "digest", "size")), "descriptions")
    # Equal texts are one, held by the least job that has it.
    held = ["owner", "size", "class", "sketch", "bands"]
    texts = written(rows.groupBy("id").agg(F.min("job").alias("first_job"), *[F.first(c).alias(c) for c in held]), "texts")
    copies = rows.select("id", "job").join(texts.select("id", "first_job"), "id").select(F.col("job").alias("a"), F.col("first_job").alias("b"))

    keys = texts.select("id", "owner", F.posexplode("bands").alias("band", "value")).select("id", F.xxhash64("owner", "band", "value").alias("key"))
    least = keys.groupBy("key").agg(F.min("id").alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = links(keys.join(least, "key").where("id <> other").select("id", "other"), rows, texts, min_share)
    known = written(copies.unionByName(stars).where("a <> b").distinct(), "reposts")

    linked = components(known).withColumnRenamed("node", "first_job")
    placed = texts.join(linked, "first_job", "left").withColumn("component", F.coalesce("component", "first_job"))
    rest = links(unlinked_pairs(placed, min_share), rows, texts, min_share)

    found = components(known.unionByName(rest))
    members = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct()).distinct()
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "component").select(
        F.col("node").alias("job_id"), F.col("component").alias("first_job_id"), "group_size"
    )
