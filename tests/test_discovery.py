"""New skills learned from the wording around known ones.  The small texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobscope.operators.discovery import discover_terms
from jobscope.plans import jobs


def test_terms_in_the_words_of_known_ones_are_found(spark):
    frames = ["Experience with {} is required.", "Strong {} skills!", "We value work in {} here"]
    known = ["Python", "SQL", "Power BI"]
    texts = [f.format(k) for f in frames for k in known]
    texts += [f.format(k) for f in frames[:2] for k in ("Node.js", "NODE.JS", "data entry for parks")]
    texts += ["Experience with patience is required.", "Bring strong shoes", None, "", " . "]
    frame = spark.createDataFrame([(t,) for t in texts], "job_description string")
    terms = spark.createDataFrame([(k.upper(),) for k in known], "skill string")
    assert sorted(r.skill.lower() for r in discover_terms(frame, terms).collect()) == ["data entry for parks", "node.js"]
    assert discover_terms(frame, terms.limit(0)).count() == discover_terms(frame.limit(0), terms).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_most_skills_of_the_vocabulary_are_discovered(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    rows = jobs.discover_skills(spark, data_dir).collect()
    found = {r.skill.lower() for r in rows}
    vocabulary = spark.read.parquet(f"{data_dir}/skill_vocabulary.parquet")
    default = {r[0] for r in vocabulary.where("is_default").select(F.lower("skill")).collect()}
    counted = {r.skill.lower(): r for r in jobs.top_skills_from_vocabulary(spark, data_dir).collect()}
    common = {s for s, r in counted.items() if r.job_count >= 20} - default
    assert len(found) == len(rows) and not found & default
    assert len(common & found) >= 0.8 * len(common) > 0
    assert len(found & set(counted)) >= 0.8 * len(found)
    assert all((r.job_count, r.avg_salary) == (counted[s].job_count, pytest.approx(counted[s].avg_salary)) for r in rows if (s := r.skill.lower()) in counted)
    assert [r.avg_salary for r in rows] == sorted((r.avg_salary for r in rows), reverse=True)
