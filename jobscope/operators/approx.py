"""Approximate counts and quantiles for tables too large for exact answers.

All three are single aggregates with mergeable sketches (HyperLogLog++ and a
quantile summary), so each task sends one small sketch per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import col

# Relative standard deviation of the distinct-count sketch: 2% (4096
# registers), so a 5% error bound is 2.5 standard deviations away at large
# counts; small counts fall in the sketch's near-exact linear-counting range.
DISTINCT_RSD = 0.02

# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct values per listed column that exists; null counts as one value."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count bigint")
    stats = df.agg(
        *[F.approx_count_distinct(col(c), rsd).alias(f"__d{i}") for i, c in enumerate(present)],
        *[F.max(F.when(col(c).isNull(), 1).otherwise(0)).alias(f"__z{i}") for i, c in enumerate(present)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col(f"__d{i}") + F.coalesce(F.col(f"__z{i}"), F.lit(0))).cast("bigint").alias("distinct_count"),
                )
                for i, c in enumerate(present)
            ]
        )
    )
    return stats.select(rows.alias("__r")).select("__r.*")


def approx_quartiles(
    df: DataFrame, by: str = "job_category", value: str = "salary_midpoint",
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group: exact rows and approximate 25th, 50th and 75th percentiles of value."""
    stats = df.groupBy(col(by)).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.percentile_approx(col(value), [0.25, 0.5, 0.75], accuracy).alias("__q"),
    )
    return stats.select(
        col(by), "job_count",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
    )


def approx_distinct_per_group(
    df: DataFrame, by: str = "agency", value: str = "business_title", rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per group: exact rows and the estimated number of distinct values."""
    return df.groupBy(col(by)).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.approx_count_distinct(col(value), rsd).cast("bigint").alias("distinct_titles"),
    )
