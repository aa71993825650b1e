"""Stream jobs over feed files delivered in two waves, with a stop and restart between them."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from jobscope.operators import versions
from jobscope.operators.clean import clean, normalize_names
from jobscope.operators.features import add_features
from jobscope.plans import jobs, pipeline
from jobscope.sources.tables import write_table
from jobscope.streaming import feed
from tests.compare import normalized


def _deliver(spark, data_dir, landing, lo, hi, start):
    rows = spark.read.parquet(f"{data_dir}/posting_feed.parquet").where(F.col("batch_no").between(lo, hi))
    rows.withColumn("delivery", F.format_string("%05d", "batch_no")).write.mode("append").partitionBy("delivery").parquet(landing)
    for i, path in enumerate(sorted(glob.glob(os.path.join(landing, f"delivery=*", "*.parquet")))):
        os.utime(path, (start + i, start + i))


def _waves(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    start = time.time() - 100000
    return data_dir, root, landing, start


def test_incremental_refresh_equals_batch_after_restart(spark, data_root):
    data_dir, root, landing, start = _waves(spark, data_root)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    _deliver(spark, data_dir, landing, 1, 90, start)
    first = feed.incremental_refresh(spark, landing, out, ck, max_files_per_trigger=7).count()
    _deliver(spark, data_dir, landing, 91, 184, start)
    result = feed.incremental_refresh(spark, landing, out, ck, max_files_per_trigger=7)
    batch = pipeline.posting_features(spark.read.parquet(f"{data_dir}/posting_feed.parquet"))
    assert 0 < first < result.count()
    assert normalized(result.collect()) == normalized(batch.select(*result.columns).collect())
    again = feed.incremental_refresh(spark, landing, out, ck, max_files_per_trigger=7)
    assert again.count() == result.count()


def test_late_batches_and_old_files_lose_no_rows(spark, data_root):
    data_dir, root, landing, start = _waves(spark, data_root)
    old = start - 40 * 86400
    _deliver(spark, data_dir, landing, 93, 184, start)
    feed.incremental_refresh(spark, landing, f"{root}/out", f"{root}/ck", 20)
    _deliver(spark, data_dir, f"{landing}/late", 1, 92, old)
    result = feed.incremental_refresh(spark, landing, f"{root}/out", f"{root}/ck", 20)
    batch = pipeline.posting_features(spark.read.parquet(f"{data_dir}/posting_feed.parquet"))
    assert normalized(result.collect()) == normalized(batch.select(*result.columns).collect())


def test_record_dedup_and_running_counts(spark, data_root):
    data_dir, root, landing, start = _waves(spark, data_root)
    _deliver(spark, data_dir, landing, 1, 120, start)
    feed.deduplicate_feed(spark, landing, f"{root}/dedup", f"{root}/ck1", 5)
    feed.category_counts(spark, landing, f"{root}/counts", f"{root}/ck2", 5)
    _deliver(spark, data_dir, landing, 121, 184, start)
    dedup = feed.deduplicate_feed(spark, landing, f"{root}/dedup", f"{root}/ck1", 5)
    counts = feed.category_counts(spark, landing, f"{root}/counts", f"{root}/ck2", 5)
    raw = normalize_names(spark.read.parquet(f"{data_dir}/posting_feed.parquet"))
    assert dedup.count() == raw.select("record_id").distinct().count()
    expected = pipeline.posting_features(raw).groupBy("job_category").count().collect()
    assert normalized(counts.collect()) == normalized(expected)


def test_stream_upsert_equals_batch_merge(spark, data_root):
    data_dir, root, landing, start = _waves(spark, data_root)
    target = "stream_test_latest"
    snapshot = versions.snapshot_versions(add_features(clean(normalize_names(spark.read.parquet(f"{data_dir}/job_postings.parquet")))))
    write_table(snapshot, target, f"{root}/snapshot")
    batch = jobs.latest_postings_upsert(spark, data_dir, target="batch_test_latest")
    _deliver(spark, data_dir, landing, 1, 100, start)
    feed.merge_feed_into(spark, landing, target, f"{root}/ck", f"{root}/versions", f"{root}/c1", 9)
    _deliver(spark, data_dir, landing, 101, 150, start)
    # Portions appended but not yet compacted are already visible to readers.
    feed.append_feed_versions(spark, landing, target, f"{root}/versions", f"{root}/ck", 9)
    _deliver(spark, data_dir, landing, 151, 184, start)
    feed.append_feed_versions(spark, landing, target, f"{root}/versions", f"{root}/ck", 9)
    read_time = versions.without_version_columns(feed.latest_postings(spark, target, f"{root}/versions"))
    compacted = versions.without_version_columns(feed.compact_versions(spark, target, f"{root}/versions", f"{root}/c2"))
    expected = normalized(batch.select(*compacted.columns).collect())
    assert normalized(read_time.collect()) == expected
    assert normalized(compacted.collect()) == expected
    again = feed.compact_versions(spark, target, f"{root}/versions", f"{root}/c3")
    assert again.count() == compacted.count()


def test_merge_is_idempotent_and_order_free(spark, data_root):
    data_dir = f"{data_root}/odd"
    snapshot, updates = jobs.snapshot_and_feed_versions(spark, data_dir)
    a, b = updates.randomSplit([0.5, 0.5], seed=7)
    once = versions.merge(snapshot, updates)
    split = versions.merge(versions.merge(snapshot, b), a)
    twice = versions.merge(once, updates)
    rows = normalized(once.collect())
    assert normalized(split.collect()) == rows
    assert normalized(twice.collect()) == rows
    assert once.groupBy("job_id", "posting_type").count().where("count > 1").count() == 0


def test_pay_and_arrival_windows_after_restart(spark, data_root):
    data_dir, root, landing, start = _waves(spark, data_root)
    _deliver(spark, data_dir, landing, 1, 80, start)
    feed.salary_by_category(spark, landing, f"{root}/pay", f"{root}/ck1", 6)
    feed.arrival_windows(spark, landing, f"{root}/days", f"{root}/ck2", 6)
    _deliver(spark, data_dir, landing, 81, 184, start)
    pay = feed.salary_by_category(spark, landing, f"{root}/pay", f"{root}/ck1", 6)
    days = feed.arrival_windows(spark, landing, f"{root}/days", f"{root}/ck2", 6)

    raw = normalize_names(spark.read.parquet(f"{data_dir}/posting_feed.parquet"))
    from jobscope.operators.kpis import salary_distribution

    expected_pay = salary_distribution(pipeline.posting_features(raw), "job_category")
    assert normalized(pay.collect()) == normalized(expected_pay.collect())
    records = raw.dropDuplicates(["record_id"])
    late = F.col("posting_updated") < F.col("arrived_at") - F.expr("INTERVAL 24 HOURS")
    expected_days = records.groupBy(F.to_date("arrived_at").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late")
    )
    got = sorted((r.window_start.date(), r.record_count, r.late_count) for r in days.collect())
    assert got == sorted((r.d, r.n, r.late) for r in expected_days.collect())


def test_a_portion_is_prepared_without_a_shuffle(spark, data_root, capsys):
    portion = spark.read.parquet(f"{data_root}/sf0.001/posting_feed.parquet")
    feed._prepare_portion(portion).explain()
    assert "Exchange" not in capsys.readouterr().out
