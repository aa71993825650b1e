"""Operators on small tables built here, covering the rules and their edge cases.

All rows in these tests are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from jobscope.functions.columns import row_key
from jobscope.functions.dates import parse_date
from jobscope.operators import clean as cleaning
from jobscope.operators import insights, kpis, profile, skills
from jobscope.operators.features import add_features, skill_flags
from jobscope.plans.pipeline import posting_features

SALARY_SCHEMA = "job_category string, business_title string, salary_range_from bigint, salary_range_to bigint"


def test_clean_removes_duplicates_and_fills_bounds(spark):
    rows = [("Parks", "Gardener", 31000, 44500), ("Parks", "Gardener", None, 44500), ("Parks", "Gardener", 31000, 44500),
            ("Libraries", None, 27250, None), ("Libraries", " Archivist ", None, 0), ("Parks", "Gardener", None, 44500)]
    out = cleaning.clean(spark.createDataFrame(rows, SALARY_SCHEMA))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("Libraries", "Unknown", 27250, 0), ("Parks", "Gardener", 0, 44500), ("Parks", "Gardener", 31000, 44500)]


def test_features_of_one_row(spark):
    df = spark.createDataFrame([("Gardener", 31000, 44500)], "business_title string, salary_range_from bigint, salary_range_to bigint")
    r = add_features(df).first()
    assert (r.salary_midpoint, r.salary_range_width, r.salary_level, r.is_high_salary, r.title_length) == (
        37750.0, 13500, "Entry-Level", 0, 8)
    assert "posting_year" not in add_features(df).columns


def test_headline_reports(spark):
    rows = [("Parks", "Gardener", 31000, 45000, "North"), ("Parks", "Ranger", 36000, 52000, "North"),
            ("Libraries", "Archivist", 27000, 39000, "South")]
    df = add_features(spark.createDataFrame(rows, SALARY_SCHEMA + ", agency string"))
    assert [tuple(r) for r in kpis.top_categories(df).collect()] == [("Parks", 2), ("Libraries", 1)]
    k2 = kpis.salary_distribution(df).collect()
    assert [(r.job_category, r.avg_salary, r.min_salary, r.max_salary, r.job_count) for r in k2] == [
        ("Parks", 41000.0, 31000, 52000, 2), ("Libraries", 33000.0, 27000, 39000, 1)]
    assert math.isclose(k2[0].salary_std_dev, 4242.6407, rel_tol=1e-7) and k2[1].salary_std_dev is None
    k4 = kpis.top_posting_per_group(df, "agency").collect()
    assert [tuple(r) for r in k4] == [("North", "Ranger", "Parks", 36000, 52000, 44000.0),
                                      ("South", "Archivist", "Libraries", 27000, 39000, 33000.0)]


def test_padding_differences_survive_deduplication(spark):
    df = spark.createDataFrame([("IT", "x", 1, 1), (" IT", "x", 1, 1)], SALARY_SCHEMA)
    assert [r.job_category for r in cleaning.clean(df).collect()] == ["IT", "IT"]


def test_salary_rule(spark):
    rows = [("a", "t", 0.0, 0.0), ("b", "t", None, None), ("c", "t", -5.0, 0.0), ("d", "t", float("nan"), 0.0),
            ("e", "t", -5.0, 10.0), ("f", "t", 90000.0, 50000.0), ("g", "t", 80000.0, None)]
    df = spark.createDataFrame(rows, "job_category string, business_title string, salary_range_from double, salary_range_to double")
    out = {r.job_category: r for r in add_features(cleaning.clean(df)).collect()}
    assert sorted(out) == ["e", "f", "g"]
    g = out["g"]
    assert (g.salary_range_to, g.salary_midpoint, g.salary_range_width, g.salary_level) == (0.0, 40000.0, -80000.0, "Entry-Level")


def test_text_fill_then_trim(spark):
    df = spark.createDataFrame([(None, 1, 1), ("  ", 1, 2), ("\ta ", 1, 3), ("x ", 1, 4)],
                               "job_category string, salary_range_from bigint, salary_range_to bigint")
    got = {r.salary_range_to: r.job_category for r in cleaning.clean(df).collect()}
    assert got == {1: "Unknown", 2: "", 3: "\ta", 4: "x "}


def test_posting_dates(spark):
    texts = ["2019-03-15T00:00:00.000", "2019-03-15", "03/15/2019", "15-MAR-2019", "TBD", "", "Unknown",
             "2019-02-30", "2019", None]
    df = spark.createDataFrame([(t, 1, 1) for t in texts], "posting_date string, salary_range_from bigint, salary_range_to bigint")
    years = [r.posting_year for r in add_features(df).collect()]
    assert years == [2019, 2019] + [None] * 8
    parsed = df.select(parse_date(F.col("posting_date")).alias("d")).collect()
    assert [r.d.year if r.d else None for r in parsed][:3] == [2019, 2019, 2019]


def test_level_edges_and_high_flag(spark):
    df = spark.createDataFrame([(m,) for m in [49999.5, 50000.0, 80000.0, 120000.0, None, 99999.5, 100000.0]], "m double")
    from jobscope.functions.salary import salary_level, threshold_flag
    out = df.select(salary_level(F.col("m")).alias("l"), threshold_flag(F.col("m")).alias("h")).collect()
    assert [r.l for r in out][:5] == ["Entry-Level", "Mid-Level", "Senior-Level", "Executive-Level", "Executive-Level"]
    assert [r.h for r in out][4:] == [0, 0, 1]


def test_drop_sparse_boundary_and_empty(spark):
    rows = [(1, None, None), (2, None, None), (3, 3.0, None), (4, 4.0, 1.0)]
    df = spark.createDataFrame(rows, "a bigint, half double, mostly double")
    assert cleaning.drop_sparse(df).columns == ["a", "half"]
    assert cleaning.drop_sparse(df.limit(0)).columns == ["a", "half", "mostly"]


def test_processing_never_drops_text_columns(spark):
    df = spark.createDataFrame([(None, 1, 1), (None, 2, 2)], "note string, salary_range_from bigint, salary_range_to bigint")
    assert "note" in cleaning.drop_sparse(cleaning.clean(df)).columns
    assert "note" not in cleaning.drop_sparse(df).columns


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` Job Category ` int, `a.b` int")
    assert cleaning.normalize_names(df).columns == ["Job_Category", "a.b"]
    with pytest.raises(ValueError):
        cleaning.normalize_names(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))


def test_missing_salary_column_fails(spark):
    with pytest.raises(ValueError):
        cleaning.clean(spark.createDataFrame([("x", 1)], "job_category string, salary_range_from bigint"))
    with pytest.raises(ValueError):
        cleaning.clean(spark.createDataFrame([("x", "1")], "salary_range_from string, salary_range_to string"))


def test_substring_and_whole_word_matching(spark):
    rows = [(t, 100.0) for t in ["maintain records", "local laws", "JavaScript apps", "AI, (AWS) and Java"]]
    df = spark.createDataFrame(rows, "job_description string, salary_midpoint double")
    flags = skill_flags(df, ["AI", "AWS", "Java"]).collect()
    assert [(r.has_ai, r.has_aws, r.has_java) for r in flags] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1)]
    whole = skill_flags(df, ["AI", "AWS", "Java"], whole_word=True).collect()
    assert [(r.has_ai, r.has_aws, r.has_java) for r in whole] == [(0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 1, 1)]
    terms = spark.createDataFrame([(1, "AI"), (2, "AWS"), (3, "Java"), (4, "C#"), (5, ".NET")], "skill_id bigint, skill string")
    more = spark.createDataFrame([("we use c# and .net", 1.0), ("asp.net only", 2.0), ("C#.", 3.0)],
                                 "job_description string, salary_midpoint double")
    matched = skills.term_matches(df.unionByName(more), terms, "job_description").groupBy("skill").count().collect()
    assert {r.skill: r["count"] for r in matched} == {"AI": 1, "AWS": 1, "Java": 1, "C#": 2, ".NET": 1}


def test_top_skills_threshold_and_empty(spark):
    rows = [("hadoop", 1.0)] * 5 + [("kubernetes", 2.0)] * 6
    df = spark.createDataFrame(rows, "job_description string, salary_midpoint double")
    assert [r.Skill for r in skills.top_skills(df).collect()] == ["Kubernetes"]
    empty = skills.top_skills(df.where("false"))
    assert empty.count() == 0 and empty.columns == ["Skill", "avg_salary", "job_count"]
    with pytest.raises(ValueError):
        skills.top_skills(spark.createDataFrame([(1.0,)], "salary_midpoint double"))


def test_profile_cardinality_and_classes(spark):
    from decimal import Decimal

    df = spark.createDataFrame([("a", Decimal(1)), ("a", Decimal(2)), (None, Decimal(3))], "agency string, n decimal(10,2)")
    assert [tuple(r) for r in profile.cardinality(df).collect()] == [("agency", 2)]
    kinds = {r.column_name: r.kind for r in profile.column_classes(spark, df).collect()}
    assert kinds == {"agency": "categorical", "n": "neither"}


def test_robust_stats(spark):
    df = spark.createDataFrame([("c", float(v)) for v in list(range(1, 10)) + [1000]], "job_category string, salary_midpoint double")
    r = insights.robust_stats(df).first()
    assert (r.job_count, r.median_salary, r.trimmed_mean_salary) == (10, 5.5, 5.5)


def test_top_posting_ties_do_not_depend_on_partitioning(spark):
    rows = [("A", f"T{i % 3}", "C", 100.0, 200.0, 150.0) for i in range(30)] + [("B", "X", "C", 1.0, 5.0, 3.0)]
    schema = "agency string, business_title string, job_category string, salary_range_from double, salary_range_to double, salary_midpoint double"
    df = spark.createDataFrame(rows, schema)
    answers = {tuple(map(tuple, kpis.top_posting_per_group(df.repartition(n), "agency").collect())) for n in (1, 3, 7)}
    assert len(answers) == 1
    assert next(iter(answers))[0][:2] == ("A", "T0")


def test_empty_table_reports(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/job_postings.parquet").limit(0)
    assert [tuple(r) for r in cleaning.cleaning_audit(raw).collect()] == [(0, 0, 0, 0)]
    assert all(r.null_pct == 0.0 for r in profile.null_profile(raw).collect())
    assert posting_features(raw).count() == 0
    assert kpis.top_categories(posting_features(raw)).count() == 0


def test_missing_bound_can_copy_the_other(spark):
    df = spark.createDataFrame([("a", None, 60000.0), ("b", 40000.0, float("nan")), ("c", 1.0, 3.0)],
                               "job_category string, salary_range_from double, salary_range_to double")
    got = {r.job_category: (r.salary_range_from, r.salary_range_to) for r in cleaning.clean(df, missing_bound="other").collect()}
    assert got == {"a": (60000.0, 60000.0), "b": (40000.0, 40000.0), "c": (1.0, 3.0)}
    with pytest.raises(ValueError):
        cleaning.clean(df, missing_bound="mean")


def test_single_steps(spark):
    df = spark.createDataFrame([(None, " x ", None), ("y", None, 2.0)], "a string, b string, n double")
    assert [tuple(r) for r in cleaning.fill_strings(df).collect()] == [("Unknown", " x ", None), ("y", "Unknown", 2.0)]
    assert [tuple(r) for r in cleaning.trim_strings(df).collect()] == [(None, "x", None), ("y", None, 2.0)]
    assert [r.n for r in cleaning.fill_numeric(df, ["n"]).collect()] == [0.0, 2.0]
    assert cleaning.fill_numeric(df, ["n", "absent"]).collect() == df.collect()
    assert cleaning.filter_valid_range(
        spark.createDataFrame([(1, 0), (0, 0), (-1, 2)], "salary_range_from int, salary_range_to int")
    ).count() == 2


def test_ranking_helpers(spark):
    from jobscope.operators.rank import ranked, top_k, top_n_per_group

    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", None), ("d", 5.0)], "k string, v double")
    assert [r.k for r in ranked(df, "v", ["k"]).collect()] == ["d", "a", "b", "c"]
    assert [r.k for r in top_k(df, "v", 2, ["k"]).collect()] == ["d", "a"]
    groups = spark.createDataFrame([("g", i, float(i % 3)) for i in range(9)], "g string, i int, v double")
    top = top_n_per_group(groups, ["g"], [("v", True), ("i", False)], 2).collect()
    assert [(r.i, r["rank"]) for r in sorted(top, key=lambda r: r["rank"])] == [(2, 1), (5, 2)]


def test_report_tables_are_bounded(spark, data_root):
    from jobscope.plans.pipeline import report_tables

    tables = report_tables(posting_features(spark.read.parquet(f"{data_root}/sf0.01/job_postings.parquet")))
    sizes = {name: t.count() for name, t in tables.items()}
    assert sizes["top_categories"] == 10 and sizes["salary_by_qualification"] == 15
    assert sizes["salary_by_category"] == 10 and sizes["top_posting_per_agency"] == 15
    asc = [r.avg_salary for r in tables["salary_by_category_ascending"].collect()]
    assert asc == sorted(asc)


def _brute_robust(values, trim=0.1):
    xs = sorted(values)
    n = len(xs)
    k = int(n * trim)
    median = (xs[(n + 1) // 2 - 1] + xs[n // 2]) / 2
    kept = xs[k:n - k]
    return n, median, sum(kept) / len(kept)


@pytest.mark.parametrize("buckets", [1, 2, 4, 7, 1000])
def test_robust_stats_is_exact_for_any_bucketing(spark, buckets):
    import random

    rng = random.Random(buckets)
    groups = {
        "hot": [float(rng.choice([10, 20, 20, 20, 30, 40, 50, 1000])) for _ in range(301)],
        "wide": [rng.uniform(0, 1e5) for _ in range(200)],
        "one": [5.0],
        "two": [1.0, 4.0],
        "ties": [7.0] * 50,
    }
    rows = [(g, x) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "job_category string, salary_midpoint double").repartition(5)
    got = {r.job_category: r for r in insights.robust_stats(df, buckets=buckets).collect()}
    for g, xs in groups.items():
        n, median, trimmed = _brute_robust(xs)
        r = got[g]
        assert r.job_count == n
        assert math.isclose(r.median_salary, median, rel_tol=1e-12)
        assert math.isclose(r.trimmed_mean_salary, trimmed, rel_tol=1e-9)


def test_large_vocabulary_path_matches_broadcast_path(spark, data_root, monkeypatch):
    from jobscope.plans import jobs

    features = jobs.features(spark, f"{data_root}/sf0.01")
    terms = spark.read.parquet(f"{data_root}/sf0.01/skill_vocabulary.parquet").select("skill_id", "skill", "family")
    small = skills.term_matches(features, terms, "job_description").groupBy("skill_id").count()
    expected = sorted(map(tuple, small.collect()))
    monkeypatch.setattr(skills, "BROADCAST_TERMS", 2)
    large = skills.term_matches(features, terms, "job_description").groupBy("skill_id").count()
    assert sorted(map(tuple, large.collect())) == expected


def test_whole_word_counts_never_exceed_substring_counts(spark, data_root):
    from jobscope.plans import jobs

    features = jobs.features(spark, f"{data_root}/sf0.01")
    substring = {r.Skill: r.job_count for r in skills.skill_stats(features).collect()}
    whole = {r.Skill: r.job_count for r in skills.skill_stats(features, whole_word=True).collect()}
    assert set(whole) == set(substring)
    assert all(whole[s] <= substring[s] for s in whole)
    assert whole["AI"] < substring["AI"]


def test_posting_dates_in_all_forms(spark):
    from jobscope.functions.dates import parse_mixed_date, parse_posting_date

    dates = {
        "2021-03-15": True, "2021-03-15T23:59:59.5": True, " 3/15/2021 ": True, "03/15/2021": True, "15-MAR-2021": True,
        "15-mar-2021": True, "2021-03-15T99:99": False, "2021-03-15\n": False, "02/30/2021": False, "15/03/2021": False,
        "15-XYZ-2021": False, "TBD": False, "": False, "on 3/15/2021": False, None: False,
    }
    df = spark.createDataFrame([(t,) for t in dates], "t string")
    found = {r.t: r for r in df.select("t", parse_mixed_date(F.col("t")).alias("d"), parse_posting_date(F.col("t")).alias("iso")).collect()}
    for text, good in dates.items():
        assert str(found[text].d) == ("2021-03-15" if good else "None"), text
        assert found[text].iso is None or good


def test_robust_stats_of_the_null_group(spark):
    from jobscope.operators import insights

    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "job_category string, salary_midpoint double")
    got = {r.job_category: (r.median_salary, r.trimmed_mean_salary) for r in insights.robust_stats(df).collect()}
    assert got == {None: (2.0, 2.0), "a": (5.0, 5.0)}


def test_annualized_pay_uses_hours_and_days(spark, data_root):
    from jobscope.plans import jobs

    # The same columns make the same partitions, so that sums of doubles agree to the last bit.
    rows = jobs.features(spark, f"{data_root}/sf0.001", "job_category", "salary_frequency")
    plain = {r.job_category: r for r in kpis.salary_distribution(rows, "job_category").collect()}
    same = jobs.annualized_salary_by_category(spark, f"{data_root}/sf0.001", hours_per_year=1, days_per_year=1).collect()
    assert {r.job_category: r for r in same} == plain
    rows = jobs.clean_postings(spark, f"{data_root}/sf0.001").collect()
    scale = {"Hourly": 2080, "Daily": 260}
    for r in jobs.annualized_salary_by_category(spark, f"{data_root}/sf0.001").collect():
        own = [x for x in rows if x.job_category == r.job_category]
        assert r.job_count == len(own)
        assert r.max_salary == max(x.salary_range_to * scale.get(x.salary_frequency, 1) for x in own)


def test_rows_have_one_key_exactly_when_they_are_equal(spark):
    rows = [
        ("a", "bc", 0.0, None), ("ab", "c", 0.0, None), ("a", "bc", -0.0, None), (None, "-", 1.0, [1]), ("-", None, 1.0, [1]),
        (None, "-", 1.0, [2]), ("", None, float("nan"), []), ("", None, float("nan"), []), (None, "", float("nan"), []),
        ("1:a", "", None, None), ("", "1:a", None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c double, d array<int>")
    keyed = df.select("*", row_key(df.schema).alias("key"))
    assert keyed.select("key").distinct().count() == df.distinct().count() == keyed.distinct().count() == 9
    times = spark.sql("select timestamp_micros(id) as t from range(3)")
    assert cleaning.deduplicate(times.union(times), ["t"]).count() == 3


def test_preview_and_copied_columns(spark):
    df = spark.createDataFrame([(1, None, 1, "x"), (2, "b", 2, "x")], "a int, b string, c int, d string")
    assert profile.preview(df, n=1).count() == 1
    assert cleaning.drop_redundant(df).columns == ["a", "b"]
