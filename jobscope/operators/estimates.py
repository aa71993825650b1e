"""Pay estimates for postings that state none, from the pay of postings already held.

The model is a chain of group means.  It starts at the mean pay of the posting's
frequency and refines it by career level, job category and posting number.  Each mean is
drawn towards the one before it, the more so the fewer postings stand behind it, so a
group of one posting never decides alone and an unknown group changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import col
from jobscope.operators.clean import FILL_TEXT

FREQUENCY = "salary_frequency"
#: The groups whose means refine the estimate, from the widest to the narrowest.
GROUPS = (
    (FREQUENCY,),
    (FREQUENCY, "career_level"),
    (FREQUENCY, "career_level", "job_category"),
    (FREQUENCY, "job_id"),
)


def stated_pay(low: str = "salary_range_from", high: str = "salary_range_to") -> Column:
    """The mean of both bounds where both are finite and above 0, else null."""
    finite = [(col(c) > 0) & (col(c) < float("inf")) for c in (low, high)]
    return F.when(finite[0] & finite[1], (col(low) + col(high)) / 2)


def _group_keys(df: DataFrame, groups: Sequence[Sequence[str]]) -> list[Column]:
    """The grouping columns, with text as cleaning leaves it."""
    names = dict.fromkeys(c for group in groups for c in group)
    types = dict(df.dtypes)
    return [
        (F.trim(F.coalesce(col(c), F.lit(FILL_TEXT))) if types[c] == "string" else col(c)).alias(f"__{c}") for c in names
    ]


def estimate_pay(
    records: DataFrame,
    postings: DataFrame,
    id_col: str = "record_id",
    groups: Sequence[Sequence[str]] = GROUPS,
    prior: float = 1.0,
    default: float = 1.0,
) -> DataFrame:
    """Per distinct record: its frequency, stated pay and estimated pay, in the frequency's unit.

    Only postings teach the estimate; the records' own bounds have no part in it.
    prior is the number of postings that the wider group's mean counts as.
    Without a single posting with pay every estimate is default.
    """
    held = postings.select(*_group_keys(postings, groups), stated_pay().alias("__pay")).where(F.col("__pay").isNotNull())
    # Copies of a record are equal, so any of them will do.
    found = records.select(
        col(id_col), col(FREQUENCY), stated_pay().alias("actual_salary"), *_group_keys(records, groups)
    ).dropDuplicates([id_col])
    found = found.withColumn("__estimate", held.agg(F.coalesce(F.avg("__pay"), F.lit(default))).scalar())
    for group in groups:
        keys = [f"__{c}" for c in group]
        means = held.groupBy(*keys).agg(F.sum("__pay").alias("__sum"), F.count(F.lit(1)).alias("__n"))
        refined = (F.col("__sum") + prior * F.col("__estimate")) / (F.col("__n") + prior)
        found = found.join(means, keys, "left").withColumn("__estimate", F.coalesce(refined, "__estimate")).drop("__sum", "__n")
    return found.select(col(id_col), col(FREQUENCY), "actual_salary", F.col("__estimate").alias("estimated_salary"))
