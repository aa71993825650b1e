"""The headline reports: demand per category, pay per category, qualification and agency.

Every grouping is one key with aggregates that Spark combines on the map side,
so a hot key (one agency holds a tenth of the postings) never gathers its rows
into one task.  Orderings always end in the group key, so top-k membership is
the same on every run and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import col
from jobscope.operators.rank import best_per_group, ranked, top_k, top_n_per_group

CATEGORY = "job_category"
MIDPOINT = "salary_midpoint"
SALARY_FROM = "salary_range_from"
SALARY_TO = "salary_range_to"
QUALIFICATION_COLUMNS = ("minimum_qual_requirements", "preferred_skills")


def top_categories(df: DataFrame, by: str = CATEGORY, k: int = 10) -> DataFrame:
    """The k groups with the most rows; ties broken by the group text ascending."""
    counts = df.groupBy(col(by)).agg(F.count(F.lit(1)).alias("number_of_postings"))
    return top_k(counts, "number_of_postings", k, tie_break=[by])


def salary_distribution(df: DataFrame, by: str = CATEGORY) -> DataFrame:
    """Per group: mean midpoint, lowest lower bound, highest upper bound, sample stddev, rows.

    Sorted by mean descending, ties by the group ascending; no limit.
    """
    stats = df.groupBy(col(by)).agg(
        F.avg(col(MIDPOINT)).alias("avg_salary"),
        F.min(col(SALARY_FROM)).alias("min_salary"),
        F.max(col(SALARY_TO)).alias("max_salary"),
        F.stddev_samp(col(MIDPOINT)).alias("salary_std_dev"),
        F.count(F.lit(1)).alias("job_count"),
    )
    return ranked(stats, "avg_salary", tie_break=[by])


def qualification_column(df: DataFrame) -> str:
    """minimum_qual_requirements when present, else preferred_skills."""
    for name in QUALIFICATION_COLUMNS:
        if name in df.columns:
            return name
    raise ValueError(f"none of {list(QUALIFICATION_COLUMNS)} is a column")


def salary_by_qualification(df: DataFrame, text_col: str | None = None, k: int = 15) -> DataFrame:
    """The k best-paid qualification texts (exact text, no degree parsing), with counts and bounds."""
    text_col = text_col or qualification_column(df)
    stats = df.groupBy(col(text_col)).agg(
        F.avg(col(MIDPOINT)).alias("avg_salary"),
        F.count(F.lit(1)).alias("job_count"),
        F.min(col(SALARY_FROM)).alias("min_salary"),
        F.max(col(SALARY_TO)).alias("max_salary"),
    )
    return top_k(stats, "avg_salary", k, tie_break=[text_col])


def salary_span(report: DataFrame) -> DataFrame:
    """Lowest min_salary and highest max_salary over the rows of a report (nulls when empty)."""
    return report.agg(
        F.min("min_salary").alias("min_salary"), F.max("max_salary").alias("max_salary")
    )


def top_posting_per_group(df: DataFrame, by: str = "agency") -> DataFrame:
    """One posting per group: highest upper bound, then higher lower bound, then lower title and category.

    Sorted by the upper bound descending, ties by the group ascending.
    """
    best = best_per_group(
        df,
        by=[by],
        order=[(SALARY_TO, True), (SALARY_FROM, True), ("business_title", False), (CATEGORY, False)],
        columns=["business_title", CATEGORY, SALARY_FROM, SALARY_TO, MIDPOINT],
    )
    return ranked(best, SALARY_TO, tie_break=[by])


def top_postings_per_category(df: DataFrame, n: int = 3, by: str = CATEGORY) -> DataFrame:
    """The n best-paid postings of each group, ranked 1..n without shared ranks."""
    top = top_n_per_group(
        df,
        by=[by],
        order=[(SALARY_TO, True), (SALARY_FROM, True), ("business_title", False), ("agency", False)],
        n=n,
    )
    return top.select(
        col(by), F.col("rank").cast("int").alias("rank"), "agency", "business_title",
        SALARY_FROM, SALARY_TO, MIDPOINT,
    )
