"""The refresh jobs: KPIs over the merged postings, what changed, unusual deliveries and pay estimates.

All rows built in these tests are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobscope.operators import estimates, insights, kpis, profile, skills
from jobscope.plans import jobs

PAY_SCHEMA = (
    "job_id bigint, salary_frequency string, career_level string, job_category string, "
    "salary_range_from double, salary_range_to double"
)


def test_refresh_saves_every_kpi_and_repeats_itself(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    found = jobs.refresh_kpis(spark, data_dir).collect()
    current = spark.table("latest_postings")
    trend = insights.salary_trend(current).orderBy("posting_year")
    for name, report, value, count in [
        ("top_categories", kpis.top_categories(current), "number_of_postings", "number_of_postings"),
        ("salary_by_category", kpis.salary_distribution(current), "avg_salary", "job_count"),
        ("salary_by_qualification", kpis.salary_by_qualification(current), "avg_salary", "job_count"),
        ("top_posting_per_agency", kpis.top_posting_per_group(current), "salary_range_to", None),
        ("salary_trend", trend, "avg_salary", "job_count"),
        ("recent_hiring", insights.recent_activity(current), "avg_salary", "job_count"),
        ("top_skills", skills.top_skills(current), "avg_salary", "job_count"),
    ]:
        expected = [(i, str(r[0]), pytest.approx(r[value]), r[count] if count else None) for i, r in enumerate(report.collect(), 1)]
        got = sorted((r.position, r.label, r.value, r.job_count) for r in found if r.kpi == name)
        assert got and got == expected
    assert sum(r.job_count for r in found if r.kpi == "salary_by_category") == current.count()
    rejected = spark.table("quarantined_feed").count()
    assert rejected == jobs.quarantine_invalid_postings(spark, data_dir, "again_rejected", "again_accepted").count() > 0
    assert spark.table("feed_batch_quality").count() == jobs.quality_metrics_per_batch(spark, data_dir).count()

    again = jobs.refresh_kpis(spark, data_dir).collect()
    assert {(r.kpi, r.position, r.label, r.job_count) for r in again} == {(r.kpi, r.position, r.label, r.job_count) for r in found}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_estimates_cover_every_record(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    rows = jobs.estimate_salaries(spark, data_dir)
    feed = jobs.raw_feed(spark, data_dir)
    assert rows.count() == feed.select("record_id").distinct().count()
    assert rows.where(F.col("estimated_salary") > 0).where(F.col("estimated_salary") < float("inf")).count() == rows.count()


def test_estimates_beat_the_mean_pay_of_a_category(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    group = ["salary_frequency", "job_category"]
    plain = estimates.estimate_pay(
        jobs.raw_feed(spark, data_dir), jobs.raw_postings(spark, data_dir).distinct(), groups=[group[:1], group], prior=0.0
    )
    off = F.avg(F.abs(F.col("estimated_salary") - F.col("actual_salary")))
    assert jobs.estimate_salaries(spark, data_dir).agg(off).first()[0] < 0.7 * plain.agg(off).first()[0]


def test_an_estimate_is_drawn_to_the_wider_group(spark):
    held = [(1, "Annual", "Manager", "Parks", 90.0, 110.0), (2, "Annual", "Student", "Parks", 40.0, 60.0),
            (3, "Hourly", None, None, 9.0, 11.0), (4, "Hourly", None, None, float("nan"), 11.0), (5, "Daily", "x", "y", 0.0, 5.0)]
    new = [(1, 9, "Annual", " Manager ", "Parks", None, None), (1, 9, "Annual", " Manager ", "Parks", None, None),
           (2, None, "Annual", None, None, 70.0, 80.0), (3, 5, "Daily", None, None, float("inf"), 1.0)]
    records = spark.createDataFrame(new, "record_id bigint, " + PAY_SCHEMA)
    groups = [["salary_frequency"], ["salary_frequency", "career_level"]]
    postings = spark.createDataFrame(held, PAY_SCHEMA)
    found = {r.record_id: tuple(r)[1:] for r in estimates.estimate_pay(records, postings, groups=groups).collect()}
    overall = (100 + 50 + 10) / 3
    annual = (150 + overall) / 3
    assert found[1] == ("Annual", None, pytest.approx((100 + annual) / 2))
    assert found[2] == ("Annual", 75.0, pytest.approx(annual))
    assert found[3] == ("Daily", None, pytest.approx(overall))
    # Without any posting the estimate is the default.
    unknown = estimates.estimate_pay(records, postings.limit(0), default=5.0)
    assert {r.estimated_salary for r in unknown.collect()} == {5.0}


def test_an_unusual_delivery_raises_an_alert(spark):
    # Nine ordinary deliveries, one five times as large, then an ordinary one.
    sizes = [100, 102, 98, 101, 99, 100, 103, 97, 100, 500, 100]
    quality = spark.createDataFrame([(i, n, n // 50) for i, n in enumerate(sizes, 1)], "batch_no bigint, records bigint, late_records bigint")
    found = {(r.batch_no, r.metric): r for r in profile.batch_alerts(quality).collect()}
    assert len(found) == 2 * len(sizes)
    assert [k for k, r in found.items() if r.is_alert] == [(10, "records")]
    assert found[1, "records"].usual is None and found[1, "records"].is_alert is False
    assert found[3, "records"].usual == 101.0
