"""Profiling of a raw table: shape, types, nulls, duplicates, distinct values and quality rates.

Each report is one query whose statistics for all columns come from a single
aggregate, turned into a row per column afterwards, instead of one job per
column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobscope.functions.columns import NUMERICAL_TYPE_NAMES, col, row_key, value_digest
from jobscope.functions.dates import parse_posting_date
from jobscope.functions.salary import is_positive

# The key columns whose distinct values and most frequent values are reported.
KEY_COLUMNS = ("job_category", "full_time_part_time_indicator", "career_level", "agency")


def kind_of(type_name: str, numerical: Sequence[str] = NUMERICAL_TYPE_NAMES) -> str:
    """'categorical' for string, 'numerical' for the numerical types, else 'neither'."""
    if type_name == "string":
        return "categorical"
    if type_name in numerical:
        return "numerical"
    return "neither"


def shape(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Row and column counts (with a stage label when given)."""
    out = df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "*")
    return out


def column_classes(
    spark: SparkSession, df: DataFrame, numerical: Sequence[str] = NUMERICAL_TYPE_NAMES
) -> DataFrame:
    """A row per column: name, 1-based position, simple type name and class; reads no rows.

    numerical lists the simple type names classed as numerical.
    """
    rows = [
        (f.name, i + 1, f.dataType.simpleString(), kind_of(f.dataType.simpleString(), numerical))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, kind string")


def preview(df: DataFrame, cols: Sequence[str] | None = None, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows of the chosen columns; in no defined order unless order_by is given."""
    out = df.select(*[col(c) for c in cols]) if cols else df
    if order_by:
        out = out.orderBy(*[col(c) for c in order_by])
    return out.limit(n)


def _unpivot_structs(stats: DataFrame, structs: list) -> DataFrame:
    return stats.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def summary_stats(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numerical and string column.

    One aggregate for every column.  NaN is larger than every number, so one
    NaN makes mean, stddev and max NaN.
    """
    types = dict(df.dtypes)
    chosen = [c for c in (cols or df.columns) if types[c] in NUMERICAL_TYPE_NAMES or types[c] == "string"]
    aggs = []
    for i, c in enumerate(chosen):
        aggs.append(F.count(col(c)).alias(f"__n{i}"))
        if types[c] == "string":
            aggs += [F.min(col(c)).alias(f"__lo{i}"), F.max(col(c)).alias(f"__hi{i}")]
        else:
            v = col(c).cast("double")
            aggs += [
                F.avg(v).alias(f"__m{i}"), F.stddev_samp(v).alias(f"__s{i}"),
                F.min(v).alias(f"__lo{i}"), F.max(v).alias(f"__hi{i}"),
            ]
    if not chosen:
        return df.sparkSession.createDataFrame(
            [], "column_name string, value_count bigint, mean double, stddev double, "
            "min_number double, max_number double, min_text string, max_text string"
        )
    stats = df.agg(*aggs)
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    structs = []
    for i, c in enumerate(chosen):
        text = types[c] == "string"
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").cast("bigint").alias("value_count"),
                (null_d if text else F.col(f"__m{i}")).alias("mean"),
                (null_d if text else F.col(f"__s{i}")).alias("stddev"),
                (null_d if text else F.col(f"__lo{i}")).alias("min_number"),
                (null_d if text else F.col(f"__hi{i}")).alias("max_number"),
                (F.col(f"__lo{i}") if text else null_s).alias("min_text"),
                (F.col(f"__hi{i}") if text else null_s).alias("max_text"),
            )
        )
    return _unpivot_structs(stats, structs)


def null_counts(df: DataFrame) -> DataFrame:
    """One row with, per column, the number of rows where it is null (NaN and '' are not null)."""
    return df.agg(*[F.count_if(col(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def null_profile(df: DataFrame) -> DataFrame:
    """A row per column: null_count and null_pct (0 on an empty table)."""
    stats = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").cast("bigint").alias("null_count"),
            F.coalesce(F.try_divide(F.col(f"__n{i}") * 100.0, F.col("__rows")), F.lit(0.0)).alias("null_pct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return _unpivot_structs(stats, structs)


def duplicate_count(df: DataFrame) -> DataFrame:
    """All rows minus distinct rows (null = null, NaN = NaN); 0 for an empty table."""
    groups = df.groupBy(row_key(df.schema).alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
    return groups.agg(F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for every row and listed column, values as text."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in cols])
        ).alias("__r")
    ).select("__r.*")


def cardinality(df: DataFrame, cols: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Exact distinct values per listed column that exists, null counted as one value."""
    present = _present(df, cols)
    if not present:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count bigint")
    distinct = _long_values(df, present).distinct()
    return distinct.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_count"))


def value_counts(df: DataFrame, cols: Sequence[str] = KEY_COLUMNS, k: int = 10) -> DataFrame:
    """The k most frequent values of each listed column, null included; ties by value, null last."""
    present = _present(df, cols)
    if not present:
        return df.sparkSession.createDataFrame([], "column_name string, value string, count bigint")
    counts = _long_values(df, present).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    return counts.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k).drop("__rank")


def profile_columns(df: DataFrame) -> DataFrame:
    """A row per column: type, class, null count and percent, and exact distinct values.

    Values are counted per column first, then the counted values: two
    aggregates, of which the first combines repeated values before the
    shuffle.  Long texts take part as digests.  Null counts as one value and
    NaN as one value.
    """
    known = [(i, c, t, kind_of(t)) for i, (c, t) in enumerate(df.dtypes)]
    columns = df.sparkSession.createDataFrame(known, "at int, column_name string, data_type string, kind string")
    values = F.array(
        *[F.struct(F.lit(i).alias("at"), value_digest(f.name, f.dataType).alias("value")) for i, f in enumerate(df.schema.fields)]
    )
    counted = df.select(F.inline(values)).groupBy("at", "value").agg(F.count(F.lit(1)).alias("rows"))
    stats = counted.groupBy("at").agg(
        F.sum("rows").alias("all"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("nulls"),
        F.count(F.lit(1)).alias("distinct"),
    )
    nulls = F.coalesce("nulls", F.lit(0))
    return columns.join(stats, "at", "left").select(
        "column_name", "data_type", "kind", nulls.cast("bigint").alias("null_count"),
        F.coalesce(nulls * 100.0 / F.col("all"), F.lit(0.0)).alias("null_pct"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def quality_metrics(
    df: DataFrame,
    low: str = "salary_range_from",
    high: str = "salary_range_to",
    date_col: str = "posting_date",
) -> DataFrame:
    """Violations and their percentage of all rows for each data-quality rule.

    Rows are grouped on a key of the whole row and their flags first (copies
    combined on the map side); every rule is then a sum weighted by the copies, so duplicates and
    the row rules come from one shuffle.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    lo, hi = col(low), col(high)
    missing = lo.isNull() | hi.isNull() | F.isnan(lo) | F.isnan(hi)
    zero = F.coalesce(lo == 0, F.lit(False)) | F.coalesce(hi == 0, F.lit(False))
    invalid = ~(is_positive(lo, fields[low]) | is_positive(hi, fields[high]))
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    padded = F.lit(False)
    for s in strings:
        padded = padded | F.coalesce(col(s).startswith(" ") | col(s).endswith(" "), F.lit(False))
    bad_date = (
        col(date_col).isNotNull() & parse_posting_date(col(date_col)).isNull()
        if date_col in fields
        else F.lit(False)
    )
    keyed = df.select(
        row_key(df.schema).alias("__row"),
        missing.alias("missing_salary"), zero.alias("zero_salary"), invalid.alias("invalid_salary"),
        padded.alias("padded_text"), bad_date.alias("bad_posting_date"),
    )
    rules = ["missing_salary", "zero_salary", "invalid_salary", "padded_text", "bad_posting_date"]
    flagged = keyed.groupBy("__row", *rules).agg(F.count(F.lit(1)).alias("__copies"))
    stats = flagged.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).alias("__rows"),
        F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).alias("duplicate_rows"),
        *[F.coalesce(F.sum(F.when(F.col(r), F.col("__copies"))), F.lit(0)).alias(r) for r in rules],
    )
    order = ["missing_salary", "zero_salary", "invalid_salary", "duplicate_rows", "padded_text", "bad_posting_date"]
    structs = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(m).cast("bigint").alias("violations"),
            F.coalesce(F.try_divide(F.col(m) * 100.0, F.col("__rows")), F.lit(0.0)).alias("pct"),
        )
        for m in order
    ]
    return _unpivot_structs(stats, structs)


def batch_quality(
    df: DataFrame,
    batch_col: str = "batch_no",
    record_col: str = "record_id",
    id_col: str = "job_id",
    low: str = "salary_range_from",
    high: str = "salary_range_to",
    updated_col: str = "posting_updated",
    arrived_col: str = "arrived_at",
    late_after_hours: int = 24,
) -> DataFrame:
    """Per delivered batch: records, repeats, missing ids, missing or invalid salaries, late records."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    lo, hi = col(low), col(high)
    late = col(updated_col) < col(arrived_col) - F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    per_record = df.groupBy(col(batch_col), col(record_col)).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(col(id_col).isNull()).alias("__id"),
        F.count_if(lo.isNull() | hi.isNull() | F.isnan(lo) | F.isnan(hi)).alias("__miss"),
        F.count_if(~(is_positive(lo, fields[low]) | is_positive(hi, fields[high]))).alias("__bad"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("__late"),
    )
    return per_record.groupBy(col(batch_col)).agg(
        F.sum("__n").cast("bigint").alias("records"),
        (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("repeated_records"),
        F.sum("__id").cast("bigint").alias("missing_job_id"),
        F.sum("__miss").cast("bigint").alias("missing_salary"),
        F.sum("__bad").cast("bigint").alias("invalid_salary"),
        F.sum("__late").cast("bigint").alias("late_records"),
    )


def batch_alerts(
    quality: DataFrame,
    batch_col: str = "batch_no",
    history: int = 28,
    min_history: int = 7,
    deviations: float = 3.0,
    min_difference: float = 1.0,
) -> DataFrame:
    """Per batch and metric of batch_quality: value, usual value of the batches before, and whether it departs.

    The number of records counts as it is, the other metrics as percentages of
    it.  The usual value is the mean over the last history batches.  A batch
    raises an alert when at least min_history batches stand behind that mean
    and the value is off by more than the given number of their sample
    standard deviations, and by more than min_difference.
    """
    rates = [c for c in quality.columns if c not in (batch_col, "records")]
    metrics = [F.struct(F.lit("records").alias("metric"), F.col("records").cast("double").alias("value"))]
    metrics += [F.struct(F.lit(c).alias("metric"), (100.0 * col(c) / F.col("records")).alias("value")) for c in rates]
    values = quality.select(col(batch_col), F.inline(F.array(*metrics)))
    before = Window.partitionBy("metric").orderBy(col(batch_col)).rowsBetween(-history, -1)
    off = F.abs(F.col("value") - F.col("usual"))
    alert = (F.col("__n") >= min_history) & (off > deviations * F.col("__spread")) & (off > min_difference)
    return values.select(
        "*",
        F.avg("value").over(before).alias("usual"),
        F.stddev_samp("value").over(before).alias("__spread"),
        F.count("value").over(before).alias("__n"),
    ).select(col(batch_col), "metric", "value", "usual", F.coalesce(alert, F.lit(False)).alias("is_alert"))
