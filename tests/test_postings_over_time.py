"""Postings as a stock, their closing notices, past KPIs, repaired records, republished jobs and merged counts.

All rows built in these tests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobscope.operators import dependencies, expiry, openings, repair, reposts, sketches, versions
from jobscope.plans import jobs
from jobscope.streaming import feed
from tests.compare import duckdb_rows, normalized
from tests.test_streaming import _deliver, _waves
from jobscope.plans.reference_sql import POSTING_EXPIRY_NOTICES_SQL

POSTING = "agency string, job_id bigint, posting_date date, post_until date, process_date timestamp_ntz"
END = dt.datetime(2024, 3, 10, 6)


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def test_open_postings_count_jobs_once(spark):
    rows = [
        ("Parks", 1, day(1), day(3), END), ("Parks", 1, day(2), day(5), END), ("Parks", 1, day(7), day(7), END),
        ("Parks", 2, day(9), None, END), ("Parks", None, day(9), day(30), END), ("Law", 3, day(4), day(2), END),
        ("Law", 4, None, day(2), END), ("Law", 5, day(10), dt.date(2030, 1, 1), END), ("Law", 6, day(11), None, END),
        (None, 7, day(10), None, END),
    ]
    got = {(r.day.day, r.agency): (r.open_postings, r.open_jobs) for r in openings.open_per_day(spark.createDataFrame(rows, POSTING)).collect()}
    assert got == {
        (1, "Parks"): (1, 1), (2, "Parks"): (2, 1), (3, "Parks"): (2, 1), (4, "Parks"): (1, 1), (5, "Parks"): (1, 1),
        (7, "Parks"): (1, 1), (9, "Parks"): (2, 1), (10, "Parks"): (2, 1), (10, "Law"): (1, 1), (10, None): (1, 1),
    }
    assert openings.open_per_day(spark.createDataFrame([], POSTING)).count() == 0


def test_dependencies_count_the_rows_that_break_them(spark):
    rows = [(1, "a", None), (1, "a", None), (1, "b", None), (2, "b", None), (None, "c", None), (None, "c", None)]
    frame = spark.createDataFrame(rows, "code int, title string, nothing string")
    got = {(r.determinant, r.dependent): (r.determinant_values, r.exceptions) for r in dependencies.column_dependencies(frame).collect()}
    assert got == {
        ("code", "title"): (3, 1), ("title", "code"): (3, 1), ("code", "nothing"): (3, 0), ("title", "nothing"): (3, 0),
        ("nothing", "code"): (1, 3), ("nothing", "title"): (1, 4),
    }
    empty = dependencies.column_dependencies(frame.limit(0)).collect()
    assert len(empty) == 6 and {(r.determinant_values, r.exceptions) for r in empty} == {(0, 0)}


@pytest.mark.parametrize("frequent", [1, 7, 4000])
def test_dependencies_are_the_same_however_few_values_count_as_frequent(spark, monkeypatch, frequent):
    monkeypatch.setattr(dependencies, "FREQUENT_VALUES", frequent)
    draw = random.Random(3)
    rows = [(i // 2, draw.choice("aaab"), draw.choice([None, 1, 2, i]), i // 3 % 40, None) for i in range(400)]
    names = ["job", "kind", "pay", "place", "nothing"]
    expected = {}
    for i, of in enumerate(names):
        for j, on in enumerate(names):
            if i != j:
                most = {v: Counter(r[j] for r in rows if r[i] == v).most_common(1)[0][1] for v in {r[i] for r in rows}}
                expected[of, on] = len(most), len(rows) - sum(most.values())
    frame = spark.createDataFrame(rows, "job int, kind string, pay int, place int, nothing string").repartition(3)
    got = {(r.determinant, r.dependent): (r.determinant_values, r.exceptions) for r in dependencies.column_dependencies(frame).collect()}
    assert got == expected


def test_expiry_notices_come_once_after_a_restart(spark, data_root):
    data_dir, root, landing, start = _waves(spark, data_root)
    snapshot = jobs.raw_postings(spark, data_dir)

    def run():
        return feed.posting_expiry_notices(spark, snapshot, landing, f"{root}/held", f"{root}/ck", 30).collect()

    # The later half arrives first.
    _deliver(spark, data_dir, landing, 93, 184, start)
    run()
    _deliver(spark, data_dir, f"{landing}/late", 1, 92, start - 40 * 86400)
    _, expected = duckdb_rows(data_dir, POSTING_EXPIRY_NOTICES_SQL)
    assert len(expected) > 0
    assert normalized(run()) == normalized(expected) == normalized(run())


def test_an_extended_posting_gives_no_notice_for_its_old_day(spark):
    def version(job, updated, delivered, until, agency="Parks"):
        return job, "External", dt.datetime(2024, 3, updated), dt.datetime(2024, 3, delivered, 12), until and day(until), agency

    schema = "job_id bigint, posting_type string, posting_updated timestamp_ntz, delivered_at timestamp_ntz, post_until date, agency string"
    rows = [
        version(1, 1, 1, 5), version(1, 2, 4, 8),  # extended in time
        version(2, 1, 1, 5), version(2, 2, 6, 8),  # extended too late: both days count
        version(3, 3, 3, 2),  # delivered after its closing day
        version(4, 2, 2, 6), version(4, 1, 3, 4),  # an older version that came later changes nothing
        version(5, 1, 1, 5, "Law"), version(5, 1, 1, 5, "Fire"), version(6, 1, 1, None), version(None, 1, 1, 5), version(7, 1, 1, 30),
    ]
    latest = spark.createDataFrame([(dt.datetime(2024, 3, 20),)], "at timestamp_ntz")
    got = {(r.job_id, r.post_until.day, r.agency) for r in expiry.expiry_notices(spark.createDataFrame(rows, schema), latest).collect()}
    assert got == {(1, 8, "Parks"), (2, 5, "Parks"), (2, 8, "Parks"), (4, 6, "Parks"), (5, 5, "Fire")}


def test_past_months_keep_the_kpis_they_had(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    history = jobs.kpi_history(spark, data_dir).collect()
    months = sorted({r.month_end for r in history})
    assert months == [dt.date(2024, m, d) for m, d in ((7, 31), (8, 31), (9, 30), (10, 31), (11, 30), (12, 31))]
    spark.read.parquet(f"{data_dir}/job_postings.parquet").write.parquet(f"{tmp_path}/job_postings.parquet")
    deliveries = spark.read.parquet(f"{data_dir}/posting_feed.parquet")
    deliveries.where("arrived_at < timestamp_ntz'2024-10-01'").write.parquet(f"{tmp_path}/posting_feed.parquet")
    for month, folder in ((months[2], str(tmp_path)), (months[-1], data_dir)):
        expected = jobs.refresh_kpis(spark, folder).collect()
        assert normalized([tuple(r)[1:] for r in history if r.month_end == month]) == normalized(expected)
    earlier = jobs.kpi_history(spark, str(tmp_path)).collect()
    assert normalized(earlier) == normalized([r for r in history if r.month_end <= months[2]])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_repaired_records_are_merged_once(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    rows = jobs.reprocess_quarantine(spark, data_dir, "repair_target", "repair_quarantine").collect()
    target = {(r.job_id, r.posting_type): r for r in spark.table("repair_target").collect()}
    waiting = {r.record_id for r in spark.table("repair_quarantine").collect()}
    rejected = jobs.quarantine_invalid_postings(spark, data_dir, "plain_quarantine", "plain_accepted")
    assert sorted(r.record_id for r in rows) == sorted(r[0] for r in rejected.select("record_id").distinct().collect())
    assert {r.outcome for r in rows} == {"quarantined", "merged", "outdated"}
    for r in rows:
        held = target.get((r.job_id, r.posting_type))
        usable = r.job_id is not None and max(r.salary_range_from, r.salary_range_to) > 0
        assert (r.outcome == "quarantined") == (not usable) == (r.record_id in waiting)
        if usable:
            assert (r.outcome == "merged") == (held.version_record_id == r.record_id)
    again = jobs.reprocess_quarantine(spark, data_dir, "repair_target", "repair_quarantine")
    assert normalized(again.collect()) == normalized(rows)


def test_repairs_take_the_id_from_the_text_and_pay_from_the_posting(spark):
    nan = float("nan")
    columns = "record_id bigint, job_id bigint, posting_type string, to_apply string, salary_range_from double, salary_range_to double, salary_frequency string"
    rejected = spark.createDataFrame([
        (1, None, " External ", "See job ID x, then JOB ID 77.", 5.0, None, "Hourly"), (2, 8, "External", None, None, nan, "Daily"),
        (2, 8, "External", None, None, nan, "Daily"), (3, None, "External", "Job ID 8", 0.0, -1.0, "Daily"),
        (4, 8, "Internal", "Job ID 9", 0.0, 0.0, "Daily"), (5, None, "External", "Job ID 99999999999999999999", 1.0, 1.0, "Daily"),
    ], columns)
    current = spark.createDataFrame([(8, "External", 10.0, 20.0, "Annual")], "job_id bigint, posting_type string, salary_range_from double, salary_range_to double, salary_frequency string")
    got = {r.record_id: (r.job_id, r.posting_type, r.salary_range_to, r.salary_frequency, r.usable) for r in repair.repair_records(rejected, current).collect()}
    assert got == {
        1: (77, "External", None, "Hourly", True), 2: (8, "External", 20.0, "Annual", True), 3: (8, "External", 20.0, "Annual", True),
        4: (8, "Internal", 0.0, "Daily", False), 5: (None, "External", 1.0, "Daily", False),
    }


def sequences(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def reposted_plainly(rows: list, share: float) -> set:
    own = [(job, agency, sequences(text)) for agency, job, text in rows]
    first = {job: job for job, _, _ in own}
    changed = True
    matches = [
        (a, b) for a, g, s in own for b, h, t in own if a != b and g == h and s and t and len(s & t) / len(s | t) >= share
    ]
    while changed:
        changed = False
        for a, b in matches:
            if first[a] < first[b]:
                first[b], changed = first[a], True
    sizes = {f: sum(v == f for v in first.values()) for f in first.values()}
    return {(job, f, sizes[f]) for job, f in first.items() if sizes[f] > 1}


@pytest.mark.parametrize("share", [0.8, 0.5, 1.0])
def test_reposted_jobs_equal_a_comparison_of_all_pairs(spark, share):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for family in range(12):
        text = draw.choices(words, k=draw.choice([2, 3, 5, 12, 40, 150]))
        for copy in range(draw.randint(1, 7)):
            own = list(text)
            for _ in range(draw.choice([0, 0, 1, len(own) // 40, len(own) // 15])):
                own[draw.randrange(len(own))] = draw.choice(words)
            glue = draw.choice([" ", ", ", "\n- "])
            rows.append((draw.choice(["Parks", "Parks", "Law"]), 100 * copy + family, glue.join(own).upper() if copy % 2 else glue.join(own)))
    rows += [("Parks", 5000, None), ("Parks", 5001, "Unknown"), ("Parks", 5002, "Unknown"), rows[0]]
    frame = spark.createDataFrame(rows, "agency string, job_id bigint, job_description string")
    got = {tuple(r) for r in reposts.reposted_jobs(frame, share).collect()}
    assert got == reposted_plainly(rows, share)
    assert got


def test_texts_of_common_phrases_make_few_pairs_to_compare(spark, monkeypatch):
    """Texts put together from the same phrases are told apart by their sketches, and no match between blocks is lost."""
    monkeypatch.setattr(reposts, "BLOCK_TEXTS", 40)
    draw = random.Random(5)
    phrases = [" ".join(draw.choices([f"w{i}" for i in range(300)], k=6)) for _ in range(60)]
    texts = [draw.sample(phrases, draw.choice([20, 22, 25])) for _ in range(300)]
    rows = [("Parks", i, " ".join(text)) for i, text in enumerate(texts)]
    rows += [("Parks", 1000 + i, " ".join(texts[i]) + " and one more thing") for i in range(0, 300, 10)]
    frame = spark.createDataFrame(rows, "agency string, job_id bigint, job_description string")
    words = F.transform(reposts.text_words(F.col("job_description")), lambda w: F.xxhash64(w))
    own = frame.select(F.xxhash64("agency").alias("owner"), F.col("job_id").alias("job"), F.col("job_description").alias("text"), words.alias("words"))
    signed = reposts.signed(own, 0.8).withColumn("id", F.col("job")).withColumn("component", F.col("job"))
    pairs = {tuple(sorted(r)) for r in reposts.unlinked_pairs(signed, 0.8).collect()}
    assert {(i, 1000 + i) for i in range(0, 300, 10)} <= pairs
    assert len(pairs) < 300
    assert {tuple(r) for r in reposts.reposted_jobs(frame).collect()} == reposted_plainly(rows, 0.8)


def test_sketches_of_new_deliveries_merge_with_the_stored_ones(spark, data_root, tmp_path):
    deliveries, store = jobs.raw_feed(spark, f"{data_root}/sf0.1"), f"{tmp_path}/sketches"
    columns = ["agency", "job_id"]
    sketches.add_new_deliveries(deliveries.where("batch_no <= 100"), columns, store)
    # Deliveries already held are not read again: these rows would add agencies.
    others = deliveries.withColumn("agency", F.when(F.col("batch_no") <= 100, F.col("record_id").cast("string")).otherwise(F.col("agency")))
    held = sketches.add_new_deliveries(others, columns, store)
    rows = {(r.batch_no, r.column_name): r for r in sketches.distinct_to_date(held.unionByName(held)).collect()}
    days = deliveries.select("batch_no").distinct().count()
    assert len(rows) == 2 * days
    for upto in (100, 184):
        exact = deliveries.where(F.col("batch_no") <= upto).agg(F.countDistinct("agency"), F.countDistinct("job_id")).first()
        assert rows[upto, "agency"].distinct_to_date == pytest.approx(exact[0], rel=0.05)
        assert rows[upto, "job_id"].distinct_to_date == pytest.approx(exact[1], rel=0.05)


def test_few_updates_leave_the_other_rows_of_the_target_in_place(spark, monkeypatch):
    schema = "job_id bigint, posting_type string, posting_updated timestamp_ntz, version_source int, version_arrived_at timestamp_ntz, version_record_id bigint, pay double"

    def row(job, kind, updated, source, record, pay):
        return job, kind, dt.datetime(2024, 3, updated), source, END if source else None, record, pay

    target = spark.createDataFrame([row(j, k, 5, 0, None, 1.0) for j in (*range(40), None) for k in ("External", "Internal")], schema)
    updates = spark.createDataFrame(
        [row(3, "External", 6, 1, 1, 2.0), row(3, "External", 7, 1, 2, 3.0), row(4, "Internal", 4, 1, 3, 4.0), row(99, "External", 1, 1, 4, 5.0)], schema
    )
    expected = normalized(versions.merge(target, updates).collect())
    for slots in (1 << 20, 3, 1):
        monkeypatch.setattr(versions, "KEY_SLOTS", slots)
        assert normalized(versions.merge_few(target, updates).collect()) == expected
    assert len(expected) == 83
