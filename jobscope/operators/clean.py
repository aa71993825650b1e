"""Cleaning: name normalisation, deduplication, fills, trims and column pruning.

The cleaning order is fixed: deduplicate, fill missing salary bounds with 0,
keep rows with a positive bound, fill missing text with 'Unknown', trim
spaces.  Because deduplication comes first, rows that differed only by
padding, or by null against the fill value, come out identical and all stay.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from jobscope.functions.columns import NUMERICAL_TYPE_NAMES, col, is_floating, row_key
from jobscope.functions.salary import is_positive, zero_if_missing

SALARY_FROM = "salary_range_from"
SALARY_TO = "salary_range_to"
FILL_TEXT = "Unknown"

# Columns the processing jobs need, with the class of type each must have.
REQUIRED_COLUMNS = (
    ("salary_range_from", "numeric"),
    ("salary_range_to", "numeric"),
    ("job_category", "string"),
    ("agency", "string"),
    ("business_title", "string"),
    ("minimum_qual_requirements", "string"),
    ("posting_date", "string"),
)


# ---------------------------------------------------------------- names


def normalized_names(columns: Sequence[str]) -> list[str]:
    """Names without outer white space and with each inner space as '_'.

    Raises ValueError when two names would become equal.
    """
    names = [c.strip().replace(" ", "_") for c in columns]
    seen: dict[str, str] = {}
    for original, new in zip(columns, names):
        if new in seen:
            raise ValueError(
                f"column names {seen[new]!r} and {original!r} both normalise to {new!r}"
            )
        seen[new] = original
    return names


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column at once; rows, values, order and types are unchanged."""
    return df.toDF(*normalized_names(df.columns))


# ---------------------------------------------------------------- validation


def _type_class(simple: str | None) -> str | None:
    if simple is None:
        return None
    if simple in NUMERICAL_TYPE_NAMES:
        return "numeric"
    if simple == "string":
        return "string"
    return "other"


def schema_report(
    spark: SparkSession, schema: StructType, required=REQUIRED_COLUMNS
) -> DataFrame:
    """A row per required column: expected class, type found (null if absent) and ok.

    Built from the schema alone; no table rows are read.
    """
    found = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = [
        (name, expected, found.get(name), _type_class(found.get(name)) == expected)
        for name, expected in required
    ]
    return spark.createDataFrame(
        rows, "column_name string, expected string, found_type string, ok boolean"
    )


def require_salary_columns(df: DataFrame, low: str = SALARY_FROM, high: str = SALARY_TO) -> None:
    """Fail when a salary bound column is missing or not numeric."""
    types = dict(df.dtypes)
    for name in (low, high):
        if name not in types:
            raise ValueError(f"salary column {name!r} is missing")
        if types[name] not in NUMERICAL_TYPE_NAMES:
            raise ValueError(f"salary column {name!r} has type {types[name]}, expected a number")


# ---------------------------------------------------------------- steps


def valid_salary(df: DataFrame, low: str = SALARY_FROM, high: str = SALARY_TO):
    """Predicate: some bound is above 0, with null and NaN read as 0."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return is_positive(col(low), fields[low]) | is_positive(col(high), fields[high])


def deduplicate(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one of each set of rows equal on every column (null = null, NaN = NaN).

    With columns, only those are returned, and the shuffle carries them and a
    key of the whole row instead of every column.
    """
    if columns is None:
        return df.dropDuplicates()
    kept = [col(c) for c in df.columns if c in set(columns)]
    return df.select(*kept, row_key(df.schema).alias("__row")).dropDuplicates().drop("__row")


def fill_numeric(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Null (and NaN in floating columns) becomes value in the listed columns.

    Nothing changes unless every listed column exists.
    """
    if any(c not in df.columns for c in cols):
        return df
    targets = set(cols)

    def filled(f):
        c = col(f.name)
        gap = (c.isNull() | F.isnan(c)) if is_floating(f.dataType) else c.isNull()
        return F.when(gap, F.lit(value).cast(f.dataType)).otherwise(c)

    return df.select(
        *[(filled(f) if f.name in targets else col(f.name)).alias(f.name) for f in df.schema.fields]
    )


def filter_valid_range(df: DataFrame, low: str = SALARY_FROM, high: str = SALARY_TO) -> DataFrame:
    """Keep rows where low > 0 or high > 0; negative or inverted ranges with one positive bound stay."""
    return df.where(valid_salary(df, low, high))


def fill_strings(df: DataFrame, value: str = FILL_TEXT) -> DataFrame:
    """Null in every string column becomes value."""
    return df.select(
        *[
            (F.coalesce(col(f.name), F.lit(value)) if isinstance(f.dataType, StringType) else col(f.name)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from every string column (tabs and NBSP stay)."""
    return df.select(
        *[
            (F.trim(col(f.name)) if isinstance(f.dataType, StringType) else col(f.name)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def clean(
    df: DataFrame,
    low: str = SALARY_FROM,
    high: str = SALARY_TO,
    fill_text: str = FILL_TEXT,
    dedupe: bool | Callable[[DataFrame], DataFrame] = True,
    missing_bound: str = "zero",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate, fill salary bounds, keep valid salaries, fill and trim text.

    The salary rule is also applied before deduplication: equal rows pass or
    fail it together, so the result is the same, and invalid rows are dropped
    before the full-row shuffle rather than after it.  The parts of the
    predicate that Parquet understands reach the scan.  Streaming callers pass
    their own deduplication (with a watermark) as dedupe.

    missing_bound="zero" (the default) fills a missing or NaN bound with 0;
    missing_bound="other" copies the other bound when it is known, so a
    posting with only an upper bound keeps a midpoint at that bound.

    columns names what a report needs beside the salary bounds; rows are then
    still told apart by every column, but only these are shuffled and returned.
    """
    if missing_bound not in ("zero", "other"):
        raise ValueError("missing_bound must be 'zero' or 'other'")
    require_salary_columns(df, low, high)
    types = {f.name: f.dataType for f in df.schema.fields}
    prefilter = (col(low) > 0) | (col(high) > 0)
    kept = df.where(prefilter & valid_salary(df, low, high))
    if callable(dedupe):
        kept = dedupe(kept)
    elif dedupe:
        kept = deduplicate(kept, None if columns is None else [low, high, *columns])

    def bound(name: str, other: str):
        if missing_bound == "other":
            gap = _missing(col(name), types[name])
            known = F.when(_missing(col(other), types[other]), F.lit(None)).otherwise(col(other))
            return zero_if_missing(F.when(gap, known).otherwise(col(name)), types[name])
        return zero_if_missing(col(name), types[name])

    projected = kept.select(
        *[
            (
                bound(f.name, high if f.name == low else low)
                if f.name in (low, high)
                else F.trim(F.coalesce(col(f.name), F.lit(fill_text)))
                if isinstance(f.dataType, StringType)
                else col(f.name)
            ).alias(f.name)
            for f in kept.schema.fields
        ]
    )
    return projected.where(
        is_positive(col(low), types[low]) | is_positive(col(high), types[high])
    )


def _missing(c, dtype):
    return (c.isNull() | F.isnan(c)) if is_floating(dtype) else c.isNull()


# ---------------------------------------------------------------- audit


def cleaning_audit(df: DataFrame, low: str = SALARY_FROM, high: str = SALARY_TO) -> DataFrame:
    """Rows in, duplicates removed, distinct rows failing the salary rule, rows kept.

    One shuffle: rows are grouped on a key of the whole row (combining copies
    on the map side), then the multiplicities are summed.
    """
    require_salary_columns(df, low, high)
    valid = valid_salary(df, low, high)
    keyed = df.select(row_key(df.schema).alias("__row"), valid.alias("__valid"))
    groups = keyed.groupBy("__row", "__valid").agg(F.count(F.lit(1)).alias("__copies"))
    return groups.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(~F.col("__valid")).cast("bigint").alias("invalid_rows"),
        F.count_if(F.col("__valid")).cast("bigint").alias("output_rows"),
    )


# ---------------------------------------------------------------- pruning


def null_counts_row(df: DataFrame) -> DataFrame:
    """One row: the row count, then the null count of every column (one scan)."""
    return df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
    )


def sparse_columns(df: DataFrame, max_null_pct: float = 50.0) -> list[str]:
    """Columns whose nulls are strictly more than max_null_pct percent of the rows.

    Runs one aggregate; an empty table has no sparse column.
    """
    row = null_counts_row(df).first()
    rows = row[0]
    if not rows:
        return []
    return [c for i, c in enumerate(df.columns) if row[i + 1] * 100.0 > max_null_pct * rows]


def drop_sparse(df: DataFrame, max_null_pct: float = 50.0) -> DataFrame:
    """Drop the sparse columns; the others keep their order, names, types and values."""
    drop = set(sparse_columns(df, max_null_pct))
    return df.select(*[col(c) for c in df.columns if c not in drop])


def kept_column_count(df: DataFrame, max_null_pct: float = 50.0) -> DataFrame:
    """One row, lazily: rows and the number of columns drop_sparse would keep."""
    counts = null_counts_row(df)
    keep = [
        F.when(
            (F.col("__rows") == 0) | (F.col(f"__n{i}") * 100.0 <= F.col("__rows") * max_null_pct), 1
        ).otherwise(0)
        for i in range(len(df.columns))
    ]
    total = keep[0] if keep else F.lit(0)
    for k in keep[1:]:
        total = total + k
    return counts.select(F.col("__rows").alias("row_count"), total.cast("int").alias("column_count"))


def _orderable(type_name: str) -> bool:
    return not type_name.startswith("map")


def _same(a, b) -> bool:
    """Equality of collected statistics, with NaN equal to NaN."""
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def redundant_columns(df: DataFrame) -> list[str]:
    """Constant columns, and columns equal (null-safe) on every row to an earlier column of the same type.

    Two passes, each one aggregate.  The first takes per-column statistics:
    non-null count, min, max and a sum of value hashes; equal columns always
    agree on all four, so only same-typed pairs that agree are candidates.
    The second, run only when there are candidates, confirms each candidate
    pair with bool_and of null-safe equality.  Nothing is redundant in an
    empty frame.
    """
    cols = df.columns
    types = [t for _, t in df.dtypes]
    usable = [i for i in range(len(cols)) if _orderable(types[i])]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i in usable:
        c = col(cols[i])
        aggs += [
            F.count(c).alias(f"__c{i}"),
            F.min(c).alias(f"__lo{i}"),
            F.max(c).alias(f"__hi{i}"),
            F.sum(F.xxhash64(c).cast("decimal(38,0)")).alias(f"__h{i}"),
        ]
    stats = df.agg(*aggs).first().asDict()
    rows = stats["__rows"]
    if not rows:
        return []

    def signature(i):
        return [stats[f"__c{i}"], stats[f"__lo{i}"], stats[f"__hi{i}"], stats[f"__h{i}"]]

    constant = {
        i for i in usable
        if stats[f"__c{i}"] == 0 or (stats[f"__c{i}"] == rows and _same(stats[f"__lo{i}"], stats[f"__hi{i}"]))
    }
    candidates = [
        (i, j)
        for j in usable
        for i in usable
        if i < j and types[i] == types[j] and all(_same(x, y) for x, y in zip(signature(i), signature(j)))
    ]
    copies = set()
    if candidates:
        checks = df.agg(
            *[F.bool_and(col(cols[i]).eqNullSafe(col(cols[j]))).alias(f"__eq{i}_{j}") for i, j in candidates]
        ).first().asDict()
        copies = {j for i, j in candidates if checks[f"__eq{i}_{j}"]}
    return [c for j, c in enumerate(cols) if j in constant or j in copies]


def drop_redundant(df: DataFrame) -> DataFrame:
    """Drop constant columns and exact copies of earlier columns."""
    drop = set(redundant_columns(df))
    return df.select(*[col(c) for c in df.columns if c not in drop])


# ---------------------------------------------------------------- quarantine

REJECT_MISSING_ID = "missing_job_id"
REJECT_INVALID_SALARY = "invalid_salary"


def reject_reason(df: DataFrame, id_col: str = "job_id", low: str = SALARY_FROM, high: str = SALARY_TO):
    """Why a raw row cannot be used, or null when it can."""
    return F.when(col(id_col).isNull(), F.lit(REJECT_MISSING_ID)).when(
        ~valid_salary(df, low, high), F.lit(REJECT_INVALID_SALARY)
    )


def split_invalid(
    df: DataFrame, id_col: str = "job_id", low: str = SALARY_FROM, high: str = SALARY_TO
) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows keep every column and gain reject_reason."""
    reason = reject_reason(df, id_col, low, high)
    rejected = df.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())
    accepted = df.where(reason.isNull())
    return accepted, rejected
