"""Periods of steady pay, parted where the level changed.

Spark reduces each group to one row per month.  The best division of a
group's months is then found exactly, in one task per group; its input is
bounded by the months of the calendar, not by the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import col


def best_division(weight: np.ndarray, mean: np.ndarray, spread: float, penalty: float, least: float) -> list[int]:
    """First positions of the periods that minimise squared deviation / spread + penalty per period.

    Each period has a weight of at least least, which the whole must reach.  Of equally good
    divisions, the one whose last period starts earliest is taken, and so on backwards.
    """
    centred = mean - np.average(mean, weights=weight)
    w, s, q = (np.concatenate([[0.0], np.cumsum(weight * centred**p)]) for p in (0, 1, 2))
    best, start = np.zeros(len(mean) + 1), np.zeros(len(mean) + 1, dtype=int)
    for end in range(1, len(mean) + 1):
        deviation = q[end] - q[:end] - (s[end] - s[:end]) ** 2 / (w[end] - w[:end])
        cost = best[:end] + np.maximum(deviation, 0.0) / spread + penalty
        cost[w[end] - w[:end] < least] = np.inf
        start[end] = int(np.argmin(cost))
        best[end] = cost[start[end]]
    firsts, end = [], len(mean)
    while end:
        end = int(start[end])
        firsts.append(end)
    return firsts[::-1]


def steady_periods(df: DataFrame, group: str, month: str, value: str, strictness: float = 3.0, min_rows: int = 30) -> DataFrame:
    """Per group, the periods between which the mean value changed, each with its rows, mean and change.

    month is a date, the same for all rows of a month.  A new period must lower
    the squared deviations, measured against the variance inside months, by more
    than strictness * ln(number of months), and every period has at least min_rows
    rows.  A group with fewer rows, or in which no month has two, stays one period.
    Rows without month or value don't count.  change is relative to the period
    before, null for the first.
    """
    monthly = (
        df.where(col(month).isNotNull() & col(value).isNotNull() & ~F.isnan(col(value)))
        .groupBy(col(group).alias("name"), col(month).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(col(value)).alias("mean"), F.var_pop(col(value)).alias("variance"))
    )

    def divide(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month", ignore_index=True)
        n, mean = months["n"].to_numpy(float), months["mean"].to_numpy(float)
        freedom = n.sum() - len(n)
        firsts = [0]
        if freedom and n.sum() >= min_rows:
            spread = max(float((n * months["variance"]).sum() / freedom), 1e-9)
            firsts = best_division(n, mean, spread, strictness * np.log(len(n)), min_rows)
        rows, before = [], None
        for first, end in zip(firsts, [*firsts[1:], len(n)]):
            level = float(np.average(mean[first:end], weights=n[first:end]))
            change = level / before - 1 if before else None
            rows.append((months["name"][0], months["month"][first], months["month"][end - 1], int(n[first:end].sum()), level, change))
            before = level
        return pd.DataFrame(rows, columns=["name", "first_month", "last_month", "rows", "mean_value", "change"])

    schema = "name string, first_month date, last_month date, rows bigint, mean_value double, change double"
    periods = monthly.groupBy("name").applyInPandas(divide, schema)
    return periods.select(F.col("name").alias(group), "first_month", "last_month", "rows", "mean_value", "change")
