"""The batch job: read raw postings, normalise names, clean, derive features,
drop sparse columns and replace the output table; plus the report tables
behind the charts and an end-to-end run with a closing summary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from jobscope.functions.columns import col
from jobscope.operators.clean import clean, drop_sparse, normalize_names, require_salary_columns
from jobscope.operators.features import add_features
from jobscope.operators.insights import recent_activity, salary_trend
from jobscope.operators.kpis import (
    salary_by_qualification,
    salary_distribution,
    top_categories,
    top_posting_per_group,
)
from jobscope.operators.profile import duplicate_count, null_profile, shape
from jobscope.operators.skills import top_skills
from jobscope.plans.workspace import run_folder
from jobscope.sources.tables import publish_files, read_table


def posting_features(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Raw postings with normalised names, cleaned, with the derived columns appended.

    columns narrows the input columns kept, as in clean.
    """
    return add_features(clean(normalize_names(raw), columns=columns))


def process_postings(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    target_path: str | None = None,
    max_null_pct: float = 50.0,
) -> DataFrame:
    """Run the whole job and return the target table as written.

    All columns are written once, to target_path, a new folder.  Nulls are
    then counted in the files, and the table shows the columns that are not
    sparse.  An earlier table of that name stays until the files are complete.
    """
    raw = normalize_names(read_table(spark, source_table))
    require_salary_columns(raw)
    processed = add_features(clean(raw))
    path = target_path or run_folder(spark, target_table)
    processed.write.parquet(path)
    kept = drop_sparse(spark.read.schema(processed.schema).parquet(path), max_null_pct)
    return publish_files(spark, path, kept.schema, target_table)


def report_tables(processed: DataFrame) -> dict[str, DataFrame]:
    """The bounded tables behind the charts, computed from processed postings."""
    by_category = salary_distribution(processed, "job_category")
    top10 = by_category.limit(10)
    return {
        "top_categories": top_categories(processed),
        "salary_by_category": top10,
        "salary_by_category_ascending": top10.orderBy(F.col("avg_salary").asc(), F.col("job_category").desc()),
        "salary_by_qualification": salary_by_qualification(processed),
        "top_posting_per_agency": top_posting_per_group(processed, "agency").limit(15),
        "top_skills": top_skills(processed),
    }


def _long_rows(name: str, df: DataFrame, label: str, value: str, count: str | None) -> DataFrame:
    w = Window.orderBy("__order")
    indexed = df.select(
        F.monotonically_increasing_id().alias("__order"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
        (F.col(count).cast("bigint") if count else F.lit(None).cast("bigint")).alias("job_count"),
    )
    return indexed.select(
        F.lit(name).alias("report"),
        F.row_number().over(w).cast("int").alias("position"),
        "label", "value", "job_count",
    )


def report_table_rows(processed: DataFrame) -> DataFrame:
    """All report tables in one long table: report, position (1 = first row), label, value, job_count.

    Each report is bounded (at most 15 rows), so numbering its rows in one
    window is cheap.
    """
    t = report_tables(processed)
    parts = [
        _long_rows("top_categories", t["top_categories"], "job_category", "number_of_postings", "number_of_postings"),
        _long_rows("salary_by_category", t["salary_by_category"], "job_category", "avg_salary", "job_count"),
        _long_rows("salary_by_category_ascending", t["salary_by_category_ascending"], "job_category", "avg_salary", "job_count"),
        _long_rows("salary_by_qualification", t["salary_by_qualification"], "minimum_qual_requirements", "avg_salary", "job_count"),
        _long_rows("top_posting_per_agency", t["top_posting_per_agency"], "agency", "salary_range_to", None),
        _long_rows("top_skills", t["top_skills"], "Skill", "avg_salary", "job_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refreshed_kpi_rows(current: DataFrame) -> DataFrame:
    """All KPIs over the current postings in one long table: kpi, position, label, value, job_count."""
    reports = [
        ("top_categories", top_categories(current), "job_category", "number_of_postings", "number_of_postings"),
        ("salary_by_category", salary_distribution(current, "job_category"), "job_category", "avg_salary", "job_count"),
        ("salary_by_qualification", salary_by_qualification(current), "minimum_qual_requirements", "avg_salary", "job_count"),
        ("top_posting_per_agency", top_posting_per_group(current, "agency"), "agency", "salary_range_to", None),
        ("salary_trend", salary_trend(current).orderBy("posting_year"), "posting_year", "avg_salary", "job_count"),
        ("recent_hiring", recent_activity(current, "agency"), "agency", "avg_salary", "job_count"),
        ("top_skills", top_skills(current), "Skill", "avg_salary", "job_count"),
    ]
    return reduce(DataFrame.unionByName, [_long_rows(*report) for report in reports]).withColumnRenamed("report", "kpi")


def _measures(section: str, df: DataFrame, item: str) -> DataFrame:
    """A row per row and further column of a small table: section, position, item, measure, value, text."""
    rows = df.select(F.monotonically_increasing_id().alias("__order"), *[col(c) for c in df.columns])
    measures = []
    for f in df.schema.fields:
        number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
        if isinstance(f.dataType, NumericType):
            number = col(f.name).cast("double")
        else:
            text = col(f.name).cast("string")
        if f.name != item:
            measures.append(F.struct(F.lit(f.name).alias("measure"), number.alias("value"), text.alias("text")))
    return rows.select(
        F.lit(section).alias("section"),
        F.row_number().over(Window.orderBy("__order")).alias("position"),
        col(item).cast("string").alias("item"),
        F.inline(F.array(*measures)),
    )


def analysis_run(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    target_path: str | None = None,
) -> DataFrame:
    """Profile, process and save the postings, then compute every report table.

    Returns all of it in one long table: a row per section (the input's and
    output's shape, duplicates and null profile, then each report), row and
    measure.  Numbers are in value and other measures in text.
    """
    raw = normalize_names(read_table(spark, source_table))
    written = process_postings(spark, source_table, target_table, target_path)
    parts = [
        _measures("input", shape(raw, "input"), "stage"),
        _measures("input_duplicates", duplicate_count(raw).withColumn("stage", F.lit("input")), "stage"),
        _measures("input_nulls", null_profile(raw), "column_name"),
        _measures("output", shape(written, "output"), "stage"),
    ]
    # The reports scan the written table instead of cleaning the raw one again.
    parts += [_measures(name, table, table.columns[0]) for name, table in report_tables(written).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
