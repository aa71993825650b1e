"""Which columns of a table determine which others.

A value of one column keeps the rows with the most frequent value of another column beside
it; all its other rows are exceptions.  Frequent values and the others are counted in two
ways, so that neither a row per pair of columns nor a group of unbounded size is ever shuffled:

* Two frequent values are counted together in a table of fixed size in every task.
* The rows of any other value are few.  They are brought together once, and the values of all
  columns beside it are counted there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import value_text
from jobscope.plans.workspace import written

# So many values of the table, over all columns, are counted as frequent ones.
FREQUENT_VALUES = 4000

KEPT = "code int, of int, on int, rows long"


def coded(hashes: np.ndarray, frequent: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``hashes``, a column per table column, with those of frequent values replaced by their codes."""
    out = hashes.copy()
    for i, (known, codes) in enumerate(frequent):
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes[:, i]), len(known) - 1)
            out[:, i] = np.where(known[at] == hashes[:, i], codes[at], hashes[:, i])
    return out


def matrix(values: pa.Array, width: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def kept_rows(code, of, on, rows) -> pa.RecordBatch:
    columns = [pa.array(np.asarray(c).astype(np.int32)) for c in (code, of, on)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.asarray(rows).astype(np.int64))], ["code", "of", "on", "rows"])


class RareGroups:
    """What the values of each column keep, added up over groups of rows that share a rare value."""

    def __init__(self, width: int, size: int) -> None:
        self.rare = np.zeros((width, width), np.int64)
        self.frequent = np.zeros((size, width), np.int64)
        self.size = size

    def add(self, of: np.ndarray, value: np.ndarray, rows: np.ndarray) -> None:
        """Take in whole groups, in order of ``of`` and ``value``."""
        starts = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (value[1:] != value[:-1])])
        group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(of)]))
        for on in range(rows.shape[1]):
            beside = rows[:, on]
            order = np.lexsort((beside, group))
            g, b = group[order], beside[order]
            runs = np.flatnonzero(np.r_[True, (g[1:] != g[:-1]) | (b[1:] != b[:-1])])
            n, g, b = np.diff(np.r_[runs, len(g)]), g[runs], b[runs]
            most = np.maximum.reduceat(n, np.flatnonzero(np.r_[True, g[1:] != g[:-1]]))
            np.add.at(self.rare[:, on], of[starts], most)
            known = (b >= 0) & (b < self.size)
            np.maximum.at(self.frequent, (b[known], of[starts][g[known]]), n[known])


def column_dependencies(df: DataFrame) -> DataFrame:
    """Per ordered pair of different columns: the determinant's distinct values and the exceptions.

    Exceptions are the rows to remove at least so that equal determinants always have equal
    dependents: all but those with the most frequent dependent of their determinant.  Null
    is a value.  0 exceptions mean that the determinant fixes the dependent.

    Values take part as 64-bit hashes.
    """
    names, width = df.columns, len(df.columns)
    hashed = df.select(F.array(*[F.xxhash64(value_text(f.name, f.dataType)) for f in df.schema.fields]).alias("values"))
    counts = written(hashed.select(F.posexplode("values").alias("of", "value")).groupBy("of", "value").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    top = counts.orderBy(F.desc("n"), "of", "value").limit(FREQUENT_VALUES).collect()
    size, column_of = len(top), np.array([r["of"] for r in top], np.int64)
    frequent = []
    for i in range(width):
        own = sorted((r["value"], code) for code, r in enumerate(top) if r["of"] == i)
        frequent.append((np.array([v for v, _ in own], np.int64), np.array([c for _, c in own], np.int64)))

    def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros(size * size, np.int64)
        for batch in batches:
            codes = coded(matrix(batch.column(0), width), frequent)
            known = (codes >= 0) & (codes < size)
            for i in range(width):
                for j in range(i + 1, width):
                    both = known[:, i] & known[:, j]
                    np.add.at(together, codes[both, i] * size + codes[both, j], 1)
        cells = np.flatnonzero(together)
        for part in np.array_split(cells, len(cells) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array((part // size).astype(np.int32)), pa.array((part % size).astype(np.int32)), pa.array(together[part])], ["a", "b", "n"]
            )

    def rare_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = coded(matrix(batch.column(0), width), frequent)
            for i in range(width):
                rows = codes[(codes[:, i] < 0) | (codes[:, i] >= size)]
                if len(rows):
                    offsets = pa.array(np.arange(0, width * len(rows) + 1, width, dtype=np.int32))
                    columns = [pa.array(np.full(len(rows), i, np.int32)), pa.array(rows[:, i]), pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))]
                    yield pa.RecordBatch.from_arrays(columns, ["of", "value", "values"])

    def count_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = RareGroups(width, size), None
        for batch in batches:
            new = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), width)
            of, value, rows = new if held is None else (np.concatenate(p) for p in zip(held, new))
            # The last group may go on in the next batch.
            whole = np.flatnonzero((of != of[-1]) | (value != value[-1]))
            end = whole[-1] + 1 if len(whole) else 0
            if end:
                groups.add(of[:end], value[:end], rows[:end])
            held = of[end:], value[end:], rows[end:]
        if held is not None:
            groups.add(*held)
        of, on = np.nonzero(groups.rare)
        yield kept_rows(np.full(len(of), -1), of, on, groups.rare[of, on])
        code, on = np.nonzero(groups.frequent)
        yield kept_rows(code, column_of[code], on, groups.frequent[code, on])

    spark = df.sparkSession
    columns = spark.createDataFrame([(c, int(of)) for c, of in enumerate(column_of)], "code int, column int")
    pairs = hashed.mapInArrow(count_frequent, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("rows"))
    sides = F.array(F.struct(F.col("a").alias("code"), F.col("b").alias("beside")), F.struct(F.col("b").alias("code"), F.col("a").alias("beside")))
    common = (
        pairs.select("rows", F.inline(sides))
        .join(F.broadcast(columns.withColumnRenamed("column", "of")), "code")
        .join(F.broadcast(columns.select(F.col("code").alias("beside"), F.col("column").alias("on"))), "beside")
        .select("code", "of", "on", "rows")
    )
    rare = hashed.mapInArrow(rare_values, "of int, value long, values array<long>").repartition("of", "value").sortWithinPartitions("of", "value")
    kept = (
        common.unionByName(rare.mapInArrow(count_rare, KEPT))
        .groupBy("code", "of", "on")
        # A frequent value keeps its most frequent companion; what rare values keep was added up.
        .agg(F.when(F.col("code") < 0, F.sum("rows")).otherwise(F.max("rows")).alias("rows"))
        .groupBy("of", "on")
        .agg(F.sum("rows").alias("kept"))
    )
    totals = counts.groupBy("of").agg(F.count(F.lit(1)).alias("determinant_values"), F.sum("n").alias("total"))
    named = spark.createDataFrame([(i, j, a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i != j], "of int, on int, determinant string, dependent string")
    return named.join(totals, "of", "left").join(kept, ["of", "on"], "left").select(
        "determinant",
        "dependent",
        F.coalesce("determinant_values", F.lit(0)).cast("bigint").alias("determinant_values"),
        F.coalesce(F.col("total") - F.col("kept"), F.lit(0)).cast("bigint").alias("exceptions"),
    )
