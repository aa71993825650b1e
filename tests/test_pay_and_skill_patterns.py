"""Values valid at a moment, frequent sets and changes of level, each against a plain version.

All rows built in these tests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobscope.operators import asof, change_points, itemsets, skills
from jobscope.operators.profile import profile_columns
from jobscope.plans import jobs


def test_valid_at_equals_a_search_through_all_entries(spark):
    chance = random.Random(5)

    def moment():
        return chance.choice([None, *[dt.datetime(2024, 1, 1) + dt.timedelta(hours=chance.randrange(4000)) for _ in range(9)]])

    keys = ["a", "a", "a", "b", None]
    entries = [(chance.choice(keys), moment(), chance.choice([None, 1, 2, 3])) for _ in range(120)]
    # Two entries at one moment, exactly on a month's first instant.
    entries += [("a", dt.datetime(2024, 3, 1), 5), ("a", dt.datetime(2024, 3, 1), 7)]
    requests = [(i, chance.choice([*keys, "unknown"]), moment()) for i in range(150)] + [(150, "a", dt.datetime(2024, 3, 1))]
    held = spark.createDataFrame(entries, "key string, since timestamp_ntz, pay int")
    asked = spark.createDataFrame(requests, "id int, key string, at timestamp_ntz")

    expected = {}
    for i, key, at in requests:
        known = [(s, -1 if p is None else p, p) for k, s, p in entries if k == key and s is not None and at is not None and s <= at]
        expected[i] = (max(known)[0], max(known)[2]) if known else (None, None)
    found = asof.valid_at(asked, "at", held, "since", ["key"], ["pay"])
    assert found.columns == ["id", "key", "at", "since", "pay"]
    assert {r.id: (r.since, r.pay) for r in found.collect()} == expected and found.count() == len(requests)
    assert expected[150] == (dt.datetime(2024, 3, 1), 7)
    assert asof.valid_at(asked, "at", held.limit(0), "since", ["key"], ["pay"]).where("since is not null").count() == 0
    assert asof.valid_at(asked.limit(0), "at", held, "since", ["key"], ["pay"]).count() == 0


def test_frequent_sets_equal_counting_every_subset(spark):
    chance = random.Random(3)
    rows = [
        (sorted(i for i in "abcdef" if chance.random() < 0.6), chance.randrange(1, 4), float(chance.randrange(100))) for _ in range(60)
    ]
    expected = {}
    for items, n, total in rows:
        for size in range(1, len(items) + 1):
            for part in itertools.combinations(items, size):
                before = expected.get(part, (0, 0.0))
                expected[part] = (before[0] + n, before[1] + total)
    expected = {part: (n, total / n) for part, (n, total) in expected.items() if n >= 25}
    assert max(map(len, expected)) >= 4
    lists = spark.createDataFrame([(i, n, t, n) for i, n, t in rows], "items array<string>, rows bigint, total double, valued bigint")
    found = itemsets.frequent_sets(lists, 25)
    assert {tuple(r["items"]): (r["rows"], pytest.approx(r.mean_value)) for r in found.collect()} == expected
    assert itemsets.frequent_sets(lists.limit(0), 1).count() == 0

    all_rows = sum(n for _, n, _ in rows)
    for r in itemsets.with_lift(found, all_rows).collect():
        by_chance = math.prod(expected[(i,)][0] / all_rows for i in r["items"])
        assert r.lift == pytest.approx(r["rows"] / all_rows / by_chance)


def test_best_division_equals_trying_every_one():
    chance = np.random.default_rng(1)
    for _ in range(30):
        size = int(chance.integers(1, 9))
        weight, mean = chance.integers(1, 9, size).astype(float), chance.normal(0, 3, size)
        least = min(6.0, weight.sum())

        def cost(firsts):
            total = 0.0
            for a, b in zip(firsts, [*firsts[1:], size]):
                w, m = weight[a:b], mean[a:b]
                if w.sum() < least:
                    return math.inf
                total += float((w * (m - np.average(m, weights=w)) ** 2).sum()) / 2.0 + 4.0
            return total

        every = [(0, *rest) for n in range(size) for rest in itertools.combinations(range(1, size), n)]
        found = change_points.best_division(weight, mean, 2.0, 4.0, least)
        assert cost(found) == pytest.approx(min(map(cost, every)))


def test_steady_periods_part_where_pay_rose(spark):
    rows = [("Law", dt.date(2023, m, 1), (100.0 if m < 8 else 150.0) + i % 5) for m in range(1, 13) for i in range(10)]
    rows += [("Parks", dt.date(2023, m, 1), 80.0 + i % 5) for m in range(1, 13) for i in range(10)]
    rows += [(None, dt.date(2023, 1, 1), 10.0), (None, dt.date(2023, 2, 1), 90.0), ("Law", None, 9.0), ("Law", dt.date(2023, 1, 1), None)]
    frame = spark.createDataFrame(rows, "agency string, month date, pay double")
    found = change_points.steady_periods(frame, "agency", "month", "pay")
    assert {(r.agency, r.first_month.month, r.last_month.month): (r["rows"], r.mean_value, r.change) for r in found.collect()} == {
        ("Law", 1, 7): (70, pytest.approx(102.0), None), ("Law", 8, 12): (50, pytest.approx(152.0), pytest.approx(50 / 102)),
        ("Parks", 1, 12): (120, pytest.approx(82.0), None), (None, 1, 2): (2, pytest.approx(50.0), None),
    }
    assert change_points.steady_periods(frame.limit(0), "agency", "month", "pay").count() == 0


def test_frequent_pairs_of_skills_match_their_descriptions(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = [r[0].lower() for r in jobs.features(spark, data_dir, "job_description").select("job_description").collect()]
    found = jobs.frequent_skill_sets(spark, data_dir, min_share=0.02).collect()
    assert found
    for r in found:
        assert r.job_count <= sum(all(s.lower() in t for s in r.skills) for t in texts)
        assert r.share == pytest.approx(r.job_count / len(texts)) and r.share >= 0.02


def test_profile_tells_values_apart_by_content(spark):
    long = "x" * 40
    rows = [(0.0, long, [1]), (-0.0, long + "y", [1]), (float("nan"), "", None), (float("nan"), None, [1, 2]), (None, " ", [12])]
    frame = spark.createDataFrame(rows, "pay double, title string, steps array<int>")
    found = {r.column_name: (r.kind, r.null_count, r.null_pct, r.distinct_count) for r in profile_columns(frame).collect()}
    assert found == {
        "pay": ("numerical", 1, 20.0, 3), "title": ("categorical", 1, 20.0, 5), "steps": ("neither", 1, 20.0, 4),
    }
    assert {(r.null_count, r.distinct_count) for r in profile_columns(frame.where(F.lit(False))).collect()} == {(0, 0)}


def test_reports_find_the_same_skills_in_their_list_as_in_the_text(spark):
    """Made-up descriptions; 'Java' and 'R' are also found inside other terms."""
    terms = ["Java", "JavaScript", "R", "Power BI", "SQL"]
    texts = ["javascript and POWER BI", "Java, sql", "Power\nBI", "", None, "nothing", "SQ L", "writer"] * 3
    rows = spark.createDataFrame([(t, float(i + 1)) for i, t in enumerate(texts)], "job_description string, salary_midpoint double")
    short = rows.withColumn("job_description", skills.skills_named(F.col("job_description"), terms))
    expected = skills.skill_stats(rows, terms).collect()
    assert skills.skill_stats(short, terms).collect() == expected
    assert {r.Skill: r.job_count for r in expected} == {"Java": 6, "JavaScript": 3, "R": 9, "Power BI": 3, "SQL": 3}
