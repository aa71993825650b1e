"""Removal of lines that many documents share.

A line's key is the line without white space at its ends and with A-Z lower-cased.  A
key of at least ``LEAST_CHARS`` code points found in at least ``LEAST_DOCUMENTS``
documents stays only in the document with the greatest id; every other document loses
all lines with that key.

Common lines are found by hashes alone.  These are range-partitioned by hash, document and
position, so that one very common line spreads over many tasks, and sorted; each run of a
hash then folds into one row per task.  What returns to a document is a bitmap of its
lines.  The texts themselves are shuffled once, to meet their bitmaps.

Results for odd rows: a null or empty text is one empty line; rows that share an id count
as one document when documents are counted, and each loses its own lines; a null id is a
document of its own, lower than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.frames import free_name
from jobscope.plans.workspace import written

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shared_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """Bitmaps of the lines to drop: (id, digest, part, bits), a row per 64 lines that lose any.

    ``digest`` tells apart rows that share an id.  Bit ``i`` of part ``p`` is line ``64 p + i``.
    """
    key = F.translate(F.trim(F.col("line"), F.lit(SPACES)), UPPER, LOWER)
    # The digest reads the whole text, so it is taken before the split: once per text, not per line.
    lines = (
        documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
        .select("id", "digest", F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
        .withColumn("line", key)
        .filter(F.length("line") >= least_chars)
        .select("id", "digest", "pos", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    )
    lines = written(lines, "lines")
    runs = lines.repartitionByRange("h", "g", "id").sortWithinPartitions("h", "g", "id", "pos")
    # A document's rows of a hash are neighbours in one task: the first of them counts.
    common = (
        runs.select("h", "g", "id")
        .distinct()
        .groupBy("h", "g")
        .agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .filter(F.col("n") >= least_documents)
    )
    # Written first, so that the join can split a line that very many documents hold.
    common = written(common, "common-lines")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % 64)
    return (
        lines.join(common, ["h", "g"])
        .filter(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "digest", F.floor(F.col("pos") / 64).cast("int").alias("part"))
        .agg(F.bit_or(bit).alias("bits"))
    )


def drop_shared_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS, counts: str | None = None,
) -> DataFrame:
    """The documents with the remaining lines as text, all other columns unchanged.

    ``counts`` names a struct column to add: n_lines (before any was dropped) and n_dropped.
    """
    found, digest, line_bits, counts_ = (free_name(documents, n) for n in ("id_", "digest_", "bits_", "counts_"))
    bits = (
        shared_lines(documents, id_col, text_col, least_chars, least_documents)
        .groupBy(F.col("id").alias(found), F.col("digest").alias(digest))
        .agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias(line_bits))
    )
    lines = lines_of(F.col(text_col))

    def stays(line: Column, i: Column) -> Column:
        part = F.element_at(F.col(line_bits), F.floor(i / 64).cast("int"))
        return F.coalesce(F.getbit(part, i % 64) == 0, F.lit(True))

    kept = F.when(F.col(line_bits).isNull(), F.coalesce(text_col, F.lit(""))).otherwise(
        F.array_join(F.filter(lines, stays), "\n")
    )
    dropped = F.aggregate(
        F.map_values(line_bits), F.lit(0).cast("long"), lambda total, b: total + F.bit_count(b)
    )
    same = F.col(id_col).eqNullSafe(F.col(found)) & (F.xxhash64(text_col) == F.col(digest))
    joined = documents.join(bits, same, "left").withColumn(
        counts_, F.struct(F.size(lines).cast("long").alias("n_lines"), F.coalesce(dropped, F.lit(0)).alias("n_dropped"))
    )
    joined = joined.withColumn(text_col, kept).drop(found, digest, line_bits)
    return joined.withColumnRenamed(counts_, counts) if counts else joined.drop(counts_)
