"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from jobscope.plans import jobs, reference_sql
from tests.compare import assert_same

# Jobs whose input is delivered by a stand-in step (files or streams) are
# tested beside that step instead.
DELIVERED = {
    "ingest_postings_csv", "incremental_refresh", "feed_deduplicate_stream", "stream_category_counts",
    "stream_salary_by_category", "arrival_window_counts", "stream_upsert_postings", "posting_expiry_notices",
}

# Reference SQL that names the columns pruned on the standard tables.
STANDARD_TABLES_ONLY = {
    "drop_sparse_columns", "process_postings", "drop_redundant_columns", "export_postings_files", "table_shape",
    "column_dependencies",
}

# The odd tables hold versions that tie, and this job may report either of them.
TIES_OPEN = {"refresh_change_report"}

# Results whose row order is part of the answer.
ORDERED = {
    "top_categories", "salary_by_category", "agency_salary_summary", "career_level_salary",
    "salary_by_qualification", "top_posting_per_agency", "top_skills", "top_skills_whole_word",
    "top_skills_from_vocabulary", "skill_premium", "recent_hiring", "recent_hiring_by_category",
    "salary_by_frequency", "posting_duration",
}

NAMES = sorted(set(reference_sql.QUERIES) - DELIVERED)
CASES = [(n, "sf0.01") for n in NAMES] + [(n, "odd") for n in NAMES if n not in STANDARD_TABLES_ONLY | TIES_OPEN]


@pytest.mark.parametrize("name,dataset", CASES)
def test_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = f"{data_root}/{dataset}"
    result = getattr(jobs, name)(spark, data_dir)
    assert_same(result, data_dir, reference_sql.QUERIES[name], ordered=name in ORDERED)
