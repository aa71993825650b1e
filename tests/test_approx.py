"""Approximate answers stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from jobscope.plans import jobs


def _bound(exact: int) -> int:
    return math.ceil(0.05 * exact)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_cardinality_within_five_percent(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    exact = {r.column_name: r.distinct_count for r in jobs.cardinality(spark, data_dir).collect()}
    approx = {r.column_name: r.distinct_count for r in jobs.approx_cardinality(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= _bound(exact[c]) for c in exact)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_title_counts_within_five_percent(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    features = jobs.features(spark, data_dir)
    stats = features.groupBy("agency").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("business_title").alias("titles")
    )
    exact = {r.agency: (r.n, r.titles) for r in stats.collect()}
    for r in jobs.approx_title_counts(spark, data_dir).collect():
        n, titles = exact[r.agency]
        assert r.job_count == n
        assert abs(r.distinct_titles - titles) <= _bound(titles)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quartiles_within_one_percent_of_rank(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    values = {}
    for r in jobs.features(spark, data_dir).select("job_category", "salary_midpoint").collect():
        values.setdefault(r.job_category, []).append(r.salary_midpoint)
    for r in jobs.approx_salary_quantiles(spark, data_dir).collect():
        xs = sorted(values[r.job_category])
        n = len(xs)
        assert r.job_count == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            lo, hi = bisect.bisect_left(xs, v) + 1, bisect.bisect_right(xs, v)
            assert lo <= hi, "returned value is not one of the group's midpoints"
            assert lo - slack <= target <= hi + slack
