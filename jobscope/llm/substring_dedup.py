"""Removal of long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts at another place,
in the same document or another.

All suffixes fall into buckets by their first bytes, and buckets are refined by the
identifiers of the buckets at later offsets: the identifier of ``2 n`` bytes at a place
comes from those of ``n`` bytes at the place and ``n`` further on, so each round reuses
the one before.  Only buckets with more than one suffix matter.  To find them without
shuffling every suffix, each string of ``length`` bytes is filed under its least
128-byte bucket (the last one if tied).  Equal strings have the same one, and neighbours
mostly share it, so runs of neighbouring strings travel as one row:

1. a run whose bucket occurs nowhere else holds nothing repeated;
2. a run whose whole surroundings occur elsewhere is repeated throughout;
3. of the remaining runs, at the edges of repeated passages, one of each kind sends its
   surroundings, and the strings in them are compared one by one.

Results for odd rows: a null text is empty; rows that share an id are separate texts, so
a repeated row loses every long passage, like any other copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.plans.workspace import written

LENGTH = 400
BUCKET = 128
#: Strings of one text whose buckets are refined together.
SEGMENT = 1 << 20
#: Kinds of runs up to which a bucket's strings are compared in one task.
LARGE_BUCKET = 10_000
#: A kind of run with more than one in so many of all runs is looked up without a shuffle.
FREQUENT_SHARE = 1000
#: Bytes of text whose strings one task compares at once.
COMPARED_BYTES = 4_000_000

MULTIPLY, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
BYTE = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def refine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of joined strings from those of their parts."""
    x = left * MULTIPLY
    x += right
    x ^= x >> np.uint64(29)
    x *= SPREAD
    x ^= x >> np.uint64(32)
    return x


def refined(text: np.ndarray, length: int) -> np.ndarray:
    """The bucket identifier of the ``length`` bytes at every place."""
    ids, size = BYTE[text], 1
    while 2 * size <= length:
        ids, size = refine(ids[:-size], ids[size:]), 2 * size
    return refine(ids[: len(ids) - length + size], ids[length - size :]) if size < length else ids


def runs(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Neighbouring strings that share their least bucket.

    For each run: its first string's place, its number of strings, the bucket's
    identifier, and that of the run's surroundings.
    """
    bucket = refined(text, BUCKET)
    wide = refine(bucket[:-BUCKET], bucket[BUCKET:])
    # The upper half of the identifier decides, then the place.
    least = (bucket & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(bucket) - 1, -1, -1, dtype=np.uint64)
    width, size = length - BUCKET + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[: len(least) - width + size], least[width - size :])
    at = len(bucket) - 1 - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(at)) + 1)
    count = np.diff(np.append(first, len(at)))
    own, last = at[first], first + count - 1 + length - 2 * BUCKET
    around = refine(refine(wide[first], wide[(first + last) // 2]), wide[last])
    return first, count, bucket[own], refine(around, ((own - first) * 2 * length + count).astype(np.uint64))


def signed(ids: np.ndarray) -> np.ndarray:
    return ids.view(np.int64)


def find_runs(texts: DataFrame, length: int) -> DataFrame:
    """All runs of the ``texts(id, digest, text)``: (id, digest, first, count, bucket, around)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for start in range(0, len(data) - length + 1, SEGMENT):
                    own = runs(data[start : start + SEGMENT + length - 1], length)
                    found.append((own[0] + start, *own[1:]))
                    rows.append(np.full(len(own[0]), i))
            if found:
                first, count, bucket, around = (np.concatenate(c) for c in zip(*found, strict=True))
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(at), batch.column("digest").take(at), pa.array(first),
                     pa.array(count.astype(np.int32)), pa.array(signed(bucket)), pa.array(signed(around))],
                    ["id", "digest", "first", "count", "bucket", "around"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    long_enough = texts.filter(F.octet_length("text") >= length)
    return long_enough.mapInArrow(scan, f"id {kind}, digest int, first long, count int, bucket long, around long")


def repeated_strings(pieces: pa.RecordBatch | pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The identifiers of all strings in the pieces, with each one's piece and place in it."""
    found, rows, places = [], [], []
    for i, piece in enumerate(pieces.column("piece").to_pylist()):
        own = refined(np.frombuffer(piece, np.uint8), length)
        found.append(own)
        rows.append(np.full(len(own), i))
        places.append(np.arange(len(own)))
    return np.concatenate(found), np.concatenate(rows), np.concatenate(places)


def whole_buckets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows sorted by bucket, in tables of whole buckets that hold about ``size`` bytes."""
    closed: list[pa.RecordBatch] = []
    current: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch.column("bucket").to_numpy()
        last = int(np.searchsorted(bucket, bucket[-1]))
        if last or (current and current[-1].column("bucket")[-1].as_py() != bucket[0]):
            closed += [*current, batch.slice(0, last)]
            current = []
        current.append(batch.slice(last))
        if sum(b.nbytes for b in closed) >= size:
            yield pa.Table.from_batches(closed)
            closed = []
    if closed or current:
        yield pa.Table.from_batches(closed + current)


def compare(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of strings that occur in more than one place of the pieces.

    All pieces of a bucket are in one partition, sorted by bucket.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches, COMPARED_BYTES):
            table = table.combine_chunks()
            ids, rows, places = repeated_strings(table, length)
            weight = np.where(table.column("many").to_numpy(), 2, 1)
            _, which = np.unique(ids, return_inverse=True)
            shared = np.bincount(which, weight[rows])[which] > 1
            rows, places = rows[shared], places[shared]
            if not len(rows):
                continue
            first = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(places) != 1)))
            at = pa.array(rows[first])
            count = np.diff(np.append(first, len(rows))).astype(np.int32)
            start = table.column("first").to_numpy()[rows[first]] + places[first]
            out = [table.column("id").take(at), table.column("digest").take(at), pa.array(start), pa.array(count)]
            yield from pa.Table.from_arrays(out, ["id", "digest", "first", "count"]).to_batches()

    kind = pieces.schema["id"].dataType.simpleString()
    return pieces.mapInArrow(scan, f"id {kind}, digest int, first long, count int")


def compare_spread(pieces: DataFrame, length: int) -> DataFrame:
    """As ``compare``, a row for each string: for buckets too large for one task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, places = repeated_strings(batch, length)
            at = pa.array(rows)
            start = batch.column("first").to_numpy()[rows] + places
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("digest").take(at), pa.array(start),
                 pa.array(signed(ids)), batch.column("many").take(at)],
                ["id", "digest", "first", "string", "many"],
            )

    kind = pieces.schema["id"].dataType.simpleString()
    strings = pieces.mapInArrow(scan, f"id {kind}, digest int, first long, string long, many boolean")
    weight = F.sum(F.when(F.col("many"), 2).otherwise(1))
    shared = strings.groupBy("string").agg(weight.alias("n")).filter("n > 1")
    return strings.join(shared, "string").select("id", "digest", "first", F.lit(1).alias("count"))


def cut_pieces(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """The surroundings of ``edges(id, digest, bucket, first, count, many)`` as bytes."""
    listed = edges.groupBy(F.col("id").alias("id_"), F.col("digest").alias("digest_")).agg(
        F.collect_list(F.struct("first", "count", "bucket", "many")).alias("edges")
    )
    same = F.col("id").eqNullSafe(F.col("id_")) & (F.col("digest") == F.col("digest_"))
    return (
        texts.join(listed.hint("shuffle_hash"), same)
        .select("id", "digest", "text", F.explode("edges").alias("edge"))
        .select(
            "id",
            "digest",
            "edge.*",
            F.substring("text", F.col("edge.first").cast("int") + 1, F.col("edge.count") + length - 1).alias("piece"),
        )
    )


def repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings of ``length`` bytes occur more than once: (id, digest, first, count).

    A row stands for ``count`` strings that start at ``first`` and the bytes after it.
    ``texts`` has id, digest (to tell apart rows that share an id) and text as bytes.
    """
    if length < 3 * BUCKET:
        raise ValueError(f"the length must be {3 * BUCKET} bytes at least")
    found = written(find_runs(texts, length), "runs")
    buckets = (
        found.groupBy("bucket")
        .agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("mixed"))
        .filter("n > 1")
        .select("bucket", "mixed")
    )
    # Written first, so that a join on them can split a bucket that holds much of the corpus.
    live = written(found.join(written(buckets, "buckets"), "bucket"), "live-runs")
    kinds = live.groupBy("bucket", "around", "mixed").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "digest", "first", "count")).alias("one")
    )
    kinds = written(kinds.filter("n > 1 or mixed"), "kinds")
    repeated, kind = kinds.filter("n > 1"), ["bucket", "around"]
    # At most FREQUENT_SHARE kinds are this frequent, so they fit in every task; a shuffle would send each to one.
    is_frequent = F.col("n") > live.count() / FREQUENT_SHARE
    frequent = F.broadcast(repeated.filter(is_frequent).select(*kind))
    rare = live.join(frequent, kind, "left_anti").join(repeated.filter(~is_frequent).select(*kind), kind)
    whole = live.join(frequent, kind).unionByName(rare)
    edges = kinds.filter("mixed").select("bucket", (F.col("n") > 1).alias("many"), "one.*")
    pieces = written(cut_pieces(texts, edges, length), "pieces")
    large = edges.groupBy("bucket").count().filter(F.col("count") > LARGE_BUCKET).select("bucket")
    spread = compare_spread(pieces.join(large, "bucket", "left_semi"), length)
    near = compare(pieces.join(large, "bucket", "left_anti").repartition("bucket").sortWithinPartitions("bucket"), length)
    columns = ["id", "digest", "first", "count"]
    return whole.select(*columns).unionByName(near).unionByName(spread)


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Each document's id, ``n_bytes``, ``spans`` that were removed, and the ``kept`` bytes.

    Spans are maximal: (start, end) in bytes, the end not included.
    """
    value = F.coalesce(F.col(text_col), F.lit(""))
    texts = documents.select(F.col(id_col).alias("id"), F.hash(value).alias("digest"), value.cast("binary").alias("text"))
    listed = (
        repeated_runs(texts, length)
        .groupBy(F.col("id").alias("id_"), F.col("digest").alias("digest_"))
        .agg(F.collect_list(F.struct("first", "count")).alias("repeats"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist(), strict=True):
                ends: list[list[int]] = []
                for start, count in sorted((r["first"], r["count"]) for r in repeats or ()):
                    end = start + count + length - 1
                    if ends and start <= ends[-1][1]:
                        ends[-1][1] = max(end, ends[-1][1])
                    else:
                        ends.append([start, end])
                spans.append([{"start": s, "end": e} for s, e in ends])
                edges = [0, *(x for span in ends for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            sizes = pa.array([len(t.as_buffer()) for t in batch.column("text")], pa.int64())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), sizes, pa.array(spans, span), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "spans", "kept"],
            )

    same = F.col("id").eqNullSafe(F.col("id_")) & (F.col("digest") == F.col("digest_"))
    kind = documents.schema[id_col].dataType.simpleString()
    return (
        texts.join(listed.hint("shuffle_hash"), same, "left")
        .select("id", "text", "repeats")
        .mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    )
