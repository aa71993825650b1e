"""Structured Streaming over the postings feed: files of deliveries landing in a folder.

Every job reads the folder as a file stream, keeps its progress in a
checkpoint folder and runs with an available-now trigger, so a run processes
the files that have arrived and stops; a later run continues where the last
one stopped.  Sinks are exactly-once and append-only: the Parquet file sink
commits through its own log, complete-mode results are appended per
micro-batch and read back as the latest one, and the version merge is
idempotent, so a replayed portion changes nothing.

Files may arrive in any order and with old file times.  Deduplication
therefore remembers every record id and has no watermark: a watermark would
also discard late input.  Its state is one small key per record; on a large
feed keep it in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from jobscope.functions.columns import col
from jobscope.operators.clean import clean, normalize_names
from jobscope.operators.expiry import delivered_versions, expiry_notices
from jobscope.operators.features import add_features
from jobscope.operators.kpis import MIDPOINT, SALARY_FROM, SALARY_TO
from jobscope.operators.versions import VERSION_COLUMNS, feed_versions, merge
from jobscope.sources.files import FEED_SCHEMA
from jobscope.sources.tables import recover_table, replace_table

# The file source skips files this much older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def feed_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType = FEED_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The Parquet files under source_dir (any depth) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def distinct_records(stream: DataFrame, record_col: str = "record_id") -> DataFrame:
    """Each delivery record once, whenever its copies arrive."""
    return stream.dropDuplicates([record_col])


def processed_feed(stream: DataFrame, record_col: str | None = "record_id") -> DataFrame:
    """The feed stream cleaned as in batch (dedupe, fill, filter, trim) with the derived columns.

    Deliveries that share a record id are copies of one row, so deduplicating
    on it removes exactly the rows that full-row deduplication would, while
    the state holds a small key per record instead of whole postings.  With
    record_col=None every column is the key.
    """
    named = normalize_names(stream)
    if record_col is None:
        cleaned = clean(named, dedupe=lambda d: d.dropDuplicates())
    else:
        cleaned = clean(named, dedupe=lambda d: distinct_records(d, record_col))
    return add_features(cleaned)


def _run(writer, await_seconds: float | None = None) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(await_seconds)
    if query.exception() is not None:
        raise query.exception()


def _missing_path(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def _read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet files at path, or an empty frame when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if not _missing_path(exc):
            raise
        return spark.createDataFrame([], schema)


def incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean and derive features for newly arrived feed files and append them to the target folder.

    Returns the accumulated target, which equals posting_features over all
    files processed so far, however the files were split into runs.
    """
    out = processed_feed(feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    _run(writer)
    return _read_parquet_or_empty(spark, target_dir, out.schema)


def deduplicate_feed(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each delivery record once to the target folder; returns the accumulated target."""
    stream = normalize_names(feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    out = distinct_records(stream)
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    _run(writer)
    return _read_parquet_or_empty(spark, target_dir, out.schema)


RESULT_BATCH = "result_batch"
RESULT_RUN = "result_run"


def _complete_result(
    spark: SparkSession,
    aggregated: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Keep a streaming aggregate in complete mode; each micro-batch adds its full result under result_dir.

    Results are appended, never rewritten: every micro-batch writes its
    complete result to its own (batch, run) partition, and readers take the
    latest batch.  A replayed batch writes the same result again under a new
    run, and either copy is the answer.
    """
    run = uuid.uuid4().hex[:12]

    def save(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select("*", F.lit(int(batch_id)).cast("bigint").alias(RESULT_BATCH), F.lit(run).alias(RESULT_RUN))
        tagged.write.mode("append").partitionBy(RESULT_BATCH, RESULT_RUN).parquet(result_dir)

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(save).option("checkpointLocation", checkpoint_dir)
    _run(writer)
    return latest_result(spark, result_dir, aggregated.schema)


def latest_result(spark: SparkSession, result_dir: str, schema: StructType) -> DataFrame:
    """The newest complete result written by _complete_result (empty before the first batch)."""
    stored = StructType(schema.fields + [StructField(RESULT_BATCH, LongType()), StructField(RESULT_RUN, StringType())])
    results = _read_parquet_or_empty(spark, result_dir, stored)
    # Each step joins a one-row aggregate, broadcast on an equality.
    last_batch = results.agg(F.max(RESULT_BATCH).alias("__b"))
    at_last = results.join(F.broadcast(last_batch), F.col(RESULT_BATCH) == F.col("__b"))
    first_run = at_last.agg(F.min(RESULT_RUN).alias("__r"))
    return at_last.join(F.broadcast(first_run), F.col(RESULT_RUN) == F.col("__r")).select(*schema.names)


def category_counts(
    spark: SparkSession,
    source_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    by: str = "job_category",
) -> DataFrame:
    """Running rows per category of the processed feed."""
    rows = processed_feed(feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    counts = rows.groupBy(col(by)).agg(F.count(F.lit(1)).alias("job_count"))
    return _complete_result(spark, counts, result_dir, checkpoint_dir)


def salary_by_category(
    spark: SparkSession,
    source_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    by: str = "job_category",
) -> DataFrame:
    """The salary distribution per category kept current over the processed feed."""
    rows = processed_feed(feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    stats = rows.groupBy(col(by)).agg(
        F.avg(MIDPOINT).alias("avg_salary"),
        F.min(SALARY_FROM).alias("min_salary"),
        F.max(SALARY_TO).alias("max_salary"),
        F.stddev_samp(MIDPOINT).alias("salary_std_dev"),
        F.count(F.lit(1)).alias("job_count"),
    )
    result = _complete_result(spark, stats, result_dir, checkpoint_dir)
    return result.orderBy(F.col("avg_salary").desc_nulls_last(), col(by).asc())


def arrival_windows(
    spark: SparkSession,
    source_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    late_after_hours: int = 24,
) -> DataFrame:
    """Distinct records per arrival day, and how many were late (updated over a day before arrival).

    Days are midnight-to-midnight windows of arrived_at itself, independent
    of the session time zone.
    """
    stream = normalize_names(feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    records = distinct_records(stream)
    late = F.col("posting_updated") < F.col("arrived_at") - F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    per_day = records.select(
        F.to_date("arrived_at").cast("timestamp_ntz").alias("window_start"),
        F.coalesce(late, F.lit(False)).alias("__late"),
    )
    counts = per_day.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("record_count"), F.count_if("__late").alias("late_count")
    )
    result = _complete_result(spark, counts, result_dir, checkpoint_dir)
    return result.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        F.col("record_count").cast("bigint").alias("record_count"),
        F.col("late_count").cast("bigint").alias("late_count"),
    )


VERSION_BATCH = "version_batch"
COMPACTED_THROUGH = "jobscope.compacted_through"


def _prepare_portion(batch: DataFrame) -> DataFrame:
    """A delivered portion cleaned and derived as in batch, without rows lacking a posting id.

    Copies stay: the merge holds one of them, so they need no shuffle of their own.
    """
    named = normalize_names(batch)
    return add_features(clean(named.where(F.col("job_id").isNotNull()), dedupe=False))


def _target_columns(spark: SparkSession, target_table: str) -> list[str]:
    return [c for c in spark.table(target_table).columns if c not in VERSION_COLUMNS]


def compacted_through(spark: SparkSession, target_table: str) -> int:
    """Last micro-batch whose versions are already folded into the target (-1 for none)."""
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {target_table}").collect()}
    return int(props.get(COMPACTED_THROUGH, "-1"))


def append_feed_versions(
    spark: SparkSession,
    source_dir: str,
    target_table: str,
    versions_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append each arriving portion of the feed, as versions, to a folder partitioned by micro-batch.

    A portion costs a write of its own rows only; the target is not touched.
    Writes only append: a replayed portion adds its versions again, which
    the merge ignores because it keeps the greatest version per key.  Rows
    without a posting id are left out.
    """
    recover_table(spark, target_table)
    columns = _target_columns(spark, target_table)
    prep = prepare or _prepare_portion

    def save(batch: DataFrame, batch_id: int) -> None:
        rows = feed_versions(prep(batch), columns).withColumn(VERSION_BATCH, F.lit(int(batch_id)).cast("bigint"))
        rows.write.mode("append").partitionBy(VERSION_BATCH).parquet(versions_path)

    stream = feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint_dir))


def _pending_versions(spark: SparkSession, target_table: str, versions_path: str, through: int | None = None) -> DataFrame | None:
    mark = compacted_through(spark, target_table)
    try:
        versions = spark.read.parquet(versions_path)
    except AnalysisException as exc:
        if not _missing_path(exc):
            raise
        return None
    pending = versions.where(F.col(VERSION_BATCH) > mark)
    if through is not None:
        pending = pending.where(F.col(VERSION_BATCH) <= through)
    return pending.drop(VERSION_BATCH)


def latest_postings(spark: SparkSession, target_table: str, versions_path: str) -> DataFrame:
    """The latest version per key: the target merged, at read time, with versions not yet folded in."""
    recover_table(spark, target_table)
    target = spark.table(target_table)
    pending = _pending_versions(spark, target_table, versions_path)
    return target if pending is None else merge(target, pending.select(*target.columns))


def compact_versions(spark: SparkSession, target_table: str, versions_path: str, path: str | None = None) -> DataFrame:
    """Fold all appended versions into the target table once, and record how far it got.

    Runs one merge (an aggregate over the target and the new versions) per
    call rather than one per portion.  The merge is idempotent, so a
    compaction interrupted before its mark is recorded is simply repeated.
    """
    recover_table(spark, target_table)
    try:
        latest_batch = spark.read.parquet(versions_path).agg(F.max(VERSION_BATCH)).first()[0]
    except AnalysisException as exc:
        if not _missing_path(exc):
            raise
        latest_batch = None
    if latest_batch is None or latest_batch <= compacted_through(spark, target_table):
        return spark.table(target_table)
    target = spark.table(target_table)
    pending = _pending_versions(spark, target_table, versions_path, latest_batch).select(*target.columns)
    replace_table(spark, merge(target, pending), target_table, path)
    spark.sql(f"ALTER TABLE {target_table} SET TBLPROPERTIES ('{COMPACTED_THROUGH}' = '{int(latest_batch)}')")
    return spark.table(target_table)


def merge_feed_into(
    spark: SparkSession,
    source_dir: str,
    target_table: str,
    checkpoint_dir: str,
    versions_path: str,
    table_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply feed deliveries to a target of latest versions: append the portions, then compact once.

    The target must already exist with version columns (see
    operators.versions).  Returns the target after compaction, which holds
    the latest version of each posting and type over the snapshot and every
    delivered file.
    """
    append_feed_versions(spark, source_dir, target_table, versions_path, checkpoint_dir, max_files_per_trigger)
    return compact_versions(spark, target_table, versions_path, table_path)


def hold_versions(
    spark: SparkSession, source_dir: str, held_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append what expiry notices need of each delivered row to the held folder; returns all it holds."""

    def save(batch: DataFrame, batch_id: int) -> None:
        delivered_versions(normalize_names(batch), "arrived_at").write.mode("append").parquet(held_dir)

    stream = feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint_dir))
    schema = delivered_versions(spark.createDataFrame([], FEED_SCHEMA), "arrived_at").schema
    return _read_parquet_or_empty(spark, held_dir, schema)


def posting_expiry_notices(
    spark: SparkSession,
    snapshot: DataFrame,
    source_dir: str,
    held_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Notices of all postings that reached their closing day, up to the latest delivery that has arrived.

    snapshot holds the raw postings known before the first delivery.  Delivered versions
    stay in the held folder across runs.  A replayed portion appends its rows again, which
    changes no notice.
    """
    held = hold_versions(spark, source_dir, held_dir, checkpoint_dir, max_files_per_trigger)
    known = delivered_versions(snapshot, "process_date").unionByName(held)
    return expiry_notices(known, held.agg(F.max("delivered_at")))
