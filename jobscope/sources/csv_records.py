"""Whole CSV records from files of any size, also where quoted text spans lines.

Each task reads a block of a file, line by line.  Whether a block begins inside quoted
text is known only once the blocks before it are read, so a task follows both cases until
they agree, mostly a line or two.  The ends of all blocks then tell which case holds, and
records cut by the edge of a block are put together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from jobscope.plans.workspace import written

# A quote opens a field only at its start; after the closing quote the field goes on to the next comma.
_REST_OF_QUOTED = rb'[^"]*+(?:""[^"]*+)*+"[^,]*+'
_MORE_FIELDS = rb'(?:,(?:"' + _REST_OF_QUOTED + rb'|(?!")[^,]*+))*+'
_FROM_START = re.compile(rb'(?:"' + _REST_OF_QUOTED + rb'|(?!")[^,]*+)' + _MORE_FIELDS)
_FROM_QUOTED = re.compile(_REST_OF_QUOTED + _MORE_FIELDS)

# What a piece of text is: a whole record, its first lines, last lines or lines between, or
# the first lines of a header.  BREAK marks how the first line of a file ends: "\r", "" or, after a lone \r, more.
WHOLE, FIRST, LAST, BETWEEN, HEADER, BREAK = "whole", "first", "last", "between", "header", "break"


def ends_quoted(line: bytes, quoted: bool) -> bool:
    """Whether quoted text goes on after the line, which begins inside quoted text or not."""
    if b'"' not in line:
        return quoted
    return not (_FROM_QUOTED if quoted else _FROM_START).fullmatch(line)


class _Case:
    """The records of a block, if it begins inside quoted text or if not."""

    def __init__(self, quoted: bool, header: bool) -> None:
        self.quoted, self.header = quoted, header
        self.cut = quoted
        self.lines: list[bytes] = []

    def add(self, line: bytes) -> tuple[str, bytes] | None:
        """The piece that ends with the line, if one does."""
        self.lines.append(line)
        self.quoted = ends_quoted(line, self.quoted)
        if self.quoted:
            return None
        text, part = b"\n".join(self.lines), LAST if self.cut else WHOLE
        self.lines, self.cut = [], False
        if self.header:
            # Empty lines may stand before the header.
            self.header = not text.strip(b"\r")
            return None
        return part, text

    def end(self) -> tuple[str, bytes] | None:
        """The piece that goes on in the next block, if one does."""
        if not self.quoted:
            return None
        return HEADER if self.header else BETWEEN if self.cut else FIRST, b"\n".join(self.lines)


def _pieces(lines: Iterator[tuple[str, int, bytes]]) -> Iterator[tuple[str, int, bool | None, str, bytes]]:
    """(source, block, quoted, part, text); quoted is the case that a piece belongs to, null for both."""
    for (source, block), group in groupby(lines, lambda x: x[:2]):
        cases = [_Case(False, block == 0)] + [_Case(True, False)] * (block > 0)
        begun = False
        for _, _, line in group:
            if block == 0 and not begun:
                at = line.find(b"\r")
                yield source, block, None, BREAK, line[at : at + 2] if at >= 0 else b""
            begun = True
            for quoted, case in enumerate(cases):
                if piece := case.add(line):
                    yield source, block, bool(quoted) if len(cases) > 1 else None, *piece
            if len(cases) > 1 and not any(case.quoted for case in cases):
                # From here on both cases have the same records.
                del cases[1]
        for quoted, case in enumerate(cases):
            if piece := case.end():
                yield source, block, bool(quoted) if len(cases) > 1 else None, *piece


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["source", "block", "quoted", "part", "text"]
    kinds = [pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    lines = (
        line
        for b in batches
        for line in zip(*(b.column(n).to_pylist() for n in ("source", "block", "line")), strict=True)
    )
    rows, size = [], 0
    for row in _pieces(lines):
        rows.append(row)
        size += len(row[-1])
        if len(rows) == 10_000 or size > 16_000_000:
            yield batch(rows)
            rows, size = [], 0
    if rows:
        yield batch(rows)


def _follow(edges: list[Row]) -> Iterator[tuple[str, int, bool, int | None, str]]:
    """For each block: whether it begins inside quoted text, in which block that record begins, and the file's line break."""
    for source, rows in groupby(sorted(edges, key=lambda r: (r.source, r.block)), lambda r: r.source):
        quoted, owner, ending = False, None, ""
        for block, parts in groupby(rows, lambda r: r.block):
            own = [r for r in parts if r.quoted is None or r.quoted == quoted]
            ending = next((r.ending for r in own if r.part == BREAK), ending)
            yield source, block, quoted, owner, ending
            found = {r.part for r in own}
            quoted = bool(found & {FIRST, BETWEEN, HEADER})
            if FIRST in found:
                owner = block


def csv_records(lines: DataFrame) -> DataFrame | None:
    """The records of ``lines(source, block, line)`` without headers: (source, record).

    ``block`` is where the part of the file that a line was read with begins, and lines
    are in order within it.  None if a file ends its lines with a lone \\r.
    """
    pieces = written(
        lines.mapInArrow(_cut, "source string, block long, quoted boolean, part string, text binary"), "csv-records"
    )
    ending = F.when(F.col("part") == BREAK, F.col("text").cast("string")).alias("ending")
    edges = pieces.filter(F.col("part") != WHOLE).select("source", "block", "quoted", "part", ending).collect()
    if any(r.ending and r.ending != "\r" for r in edges):
        return None
    blocks = lines.sparkSession.createDataFrame(
        list(_follow(edges)), "source string, block long, begins_quoted boolean, owner long, ending string"
    )
    held = (
        pieces.filter(F.col("part") != BREAK)
        .join(F.broadcast(blocks), ["source", "block"])
        .filter(F.coalesce("quoted", "begins_quoted") == F.col("begins_quoted"))
        .withColumn("text", F.col("text").cast("string"))
    )
    whole = held.filter(F.col("part") == WHOLE).select("source", "ending", "text")
    first = F.when(F.col("part") == FIRST, F.col("block")).when(F.col("part") != HEADER, F.col("owner"))
    joined = (
        held.filter(F.col("part") != WHOLE)
        .withColumn("first", first)
        .filter("first is not null")
        .groupBy("source", "ending", "first")
        .agg(F.array_sort(F.collect_list(F.struct("block", "text"))).alias("parts"))
        .select("source", "ending", F.array_join("parts.text", "\n").alias("text"))
    )
    # Where lines end with \r\n, line breaks in quoted text become \n, as in Spark's own reader.
    plain = F.regexp_replace("text", r"\r(\n|\z)", "$1")
    record = F.when(F.col("ending") == "\r", plain).otherwise(F.col("text"))
    records = whole.unionByName(joined).select("source", record.alias("record"))
    return records.filter("record != ''")
