"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from jobscope.__main__ import job_names, main


def test_job_names_cover_the_reports():
    names = job_names()
    assert {"salary_by_category", "process_postings", "top_skills"} <= set(names)
    assert "snapshot_and_feed_versions" not in names


def test_cli_writes_the_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "result")
    assert main(["top_categories", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
