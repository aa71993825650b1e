"""Physical plans: everything stays inside the JVM, and one-pass reports scan once."""

from __future__ import annotations

import re

import pytest

from jobscope.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# Jobs that only build a plan (they write nothing), checked here.
READ_ONLY = [
    "clean_postings", "cleaning_audit", "posting_features", "salary_level_distribution",
    "salary_level_by_category", "postings_per_period", "monthly_posting_growth",
    "high_salary_share_by_category", "skill_by_category", "skill_trend", "skill_cooccurrence",
    "top_skills_whole_word", "top_skills_from_vocabulary", "salary_trend", "salary_trend_by_category",
    "recent_hiring", "recent_hiring_by_category", "degree_premium", "degree_correlation", "skill_premium",
    "robust_salary", "category_share", "agency_salary_summary", "career_level_salary", "top_categories",
    "salary_by_category", "salary_by_qualification", "qualification_salary_span", "top_posting_per_agency",
    "top_postings_per_category", "top_skills", "skill_flags", "kpi_report_tables", "profile_raw_table",
    "table_shape", "summary_stats", "null_counts", "null_profile", "duplicate_count", "cardinality",
    "value_counts", "quality_metrics", "quality_metrics_per_batch", "approx_cardinality",
    "approx_salary_quantiles", "approx_title_counts", "posting_change_log", "salary_by_frequency",
    "title_demand_trend", "posting_duration", "feed_quality_alerts", "refresh_change_report", "estimate_salaries",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Joins that pair every row with every row of the other side.
PAIRING_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_pairing_joins_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIRING_JOINS if n in plan]


@pytest.mark.parametrize("name", ["top_skills", "null_profile", "skill_premium", "quality_metrics"])
def test_single_scan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan parquet") == 1


def test_salary_rule_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.salary_by_category(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [Or(GreaterThan(salary_range_from,0.0),GreaterThan(salary_range_to,0.0))]" in plan


@pytest.mark.parametrize("name", ["salary_by_category", "salary_trend", "duplicate_count", "cleaning_audit", "quality_metrics", "estimate_salaries"])
def test_long_texts_stay_out_of_the_shuffle(spark, data_root, name):
    execution = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", execution.explainString(mode))
    assert shuffled and "job_description" not in " ".join(shuffled)


def test_top_n_limits_before_the_shuffle(spark, data_root):
    df = jobs.top_postings_per_category(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_building_transforms_runs_no_job(spark, data_root):
    from jobscope.operators import insights, kpis, profile, skills
    from jobscope.operators.clean import clean, cleaning_audit, normalize_names
    from jobscope.operators.features import add_features, skill_flags

    raw = normalize_names(spark.read.parquet(f"{data_root}/sf0.001/job_postings.parquet"))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building plans")
    try:
        processed = add_features(clean(raw))
        built = [
            cleaning_audit(raw), profile.null_profile(raw), profile.profile_columns(raw), profile.quality_metrics(raw),
            kpis.top_categories(processed), kpis.salary_distribution(processed),
            kpis.top_posting_per_group(processed, "agency"), skills.top_skills(processed),
            skills.skill_cooccurrence(processed), skill_flags(processed), insights.robust_stats(processed),
            insights.salary_trend(processed), insights.recent_activity(processed),
        ]
        assert all(b.columns for b in built)
        assert tracker.getJobIdsForGroup("build-only") == []
        raw.limit(1).count()
        assert tracker.getJobIdsForGroup("build-only") != []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
