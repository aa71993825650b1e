"""Postings seen as a stock: how many are open on each day.

A row counts from its posting day to its closing day, but no longer than to the day on
which the table was extracted.  Days are never listed per row.  Each open span adds one on
its first day and takes one away on the day after its last, so a posting open for years
costs two events; a running sum over a group's few event days gives the stock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.columns import col


def merged_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the days from first_day to last_day that any of its spans covers, as spans that do not overlap."""
    own = Window.partitionBy(*[col(k) for k in keys]).orderBy("first_day", "last_day")
    reached = F.max("last_day").over(own.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("first_day") > reached).cast("int"), F.lit(0))
    return (
        spans.select(*[col(k) for k in keys], "first_day", "last_day", apart.alias("__apart"))
        .withColumn("__span", F.sum("__apart").over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*[col(k) for k in keys], "__span")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("__span")
    )


def open_per_day(
    postings: DataFrame, posted: str = "posting_date", until: str = "post_until", extracted: str = "process_date",
    group: str = "agency", job: str = "job_id",
) -> DataFrame:
    """Per day and group with open rows: the rows open that day, and the distinct jobs among them.

    posted is a date column.  Rows without it, or posted after their last day, are never
    open.  Rows without a job id count as rows but not as jobs.
    """
    last_day = F.least(col(until), F.to_date(col(extracted)))
    spans = postings.select(
        col(group).alias("group"), col(job).alias("job"), col(posted).alias("first_day"), last_day.alias("last_day")
    ).where(F.col("first_day") <= F.col("last_day"))
    jobs = merged_spans(spans.where(F.col("job").isNotNull()).distinct(), ["group", "job"])

    def changes(rows: DataFrame, of: str, other: str) -> DataFrame:
        ends = F.array(
            F.struct(F.col("first_day").alias("day"), F.lit(1).alias("by")),
            F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("by")),
        )
        return rows.select("group", F.inline(ends)).select("group", "day", F.col("by").alias(of), F.lit(0).alias(other))

    per_day = (
        changes(spans, "rows", "jobs")
        .unionByName(changes(jobs, "jobs", "rows"))
        .groupBy("group", "day")
        .agg(F.sum("rows").alias("rows"), F.sum("jobs").alias("jobs"))
    )
    own = Window.partitionBy("group").orderBy("day")
    steps = per_day.select(
        "group",
        "day",
        F.lead("day").over(own).alias("next_day"),
        F.sum("rows").over(own).alias("open_postings"),
        F.sum("jobs").over(own).alias("open_jobs"),
    ).where(F.col("open_postings") > 0)
    days = F.explode(F.sequence("day", F.date_sub("next_day", 1)))
    return steps.select(days.alias("day"), F.col("group").alias(group), "open_postings", "open_jobs")
