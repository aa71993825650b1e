"""Runnable jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding job_postings.parquet,
posting_feed.parquet and skill_vocabulary.parquet, and returns its result as
a DataFrame.  Jobs that write (tables, files) put their output in a new
folder under the session's checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import (
    approx, asof, change_points, clean as cleaning, dependencies, discovery, estimates, insights, itemsets, kpis, openings,
    profile, repair, reposts, sketches, skills, versions,
)
from jobscope.operators.features import DEFAULT_SKILLS, add_features
from jobscope.operators.features import skill_flags as flag_skills
from jobscope.plans import pipeline
from jobscope.plans.workspace import run_folder, written
from jobscope.sources.files import POSTINGS_SCHEMA, read_csv, write_csv, write_files
from jobscope.functions.dates import parse_mixed_date
from jobscope.functions.salary import zero_if_missing
from jobscope.sources.tables import publish_files, register_parquet, replace_table, write_table

POSTINGS = "job_postings"
FEED = "posting_feed"
VOCABULARY = "skill_vocabulary"


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """job_postings with normalised column names, not cleaned."""
    return cleaning.normalize_names(spark.read.parquet(_path(data_dir, POSTINGS)))


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """posting_feed with normalised column names, not cleaned."""
    return cleaning.normalize_names(spark.read.parquet(_path(data_dir, FEED)))


def features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """posting_features, or what follows from the named columns and the salary bounds alone.

    A report names the columns it reads, so that no others are shuffled.
    """
    return pipeline.posting_features(spark.read.parquet(_path(data_dir, POSTINGS)), columns or None)


# ---------------------------------------------------------------- cleaning and features


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_postings(spark, data_dir)


def parse_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw postings with posting_date as a date, read in all its forms, and its text as posting_date_text."""
    text = F.col("posting_date")
    return raw_postings(spark, data_dir).withColumns(
        {"posting_date": parse_mixed_date(text), "posting_date_text": text}
    )


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(raw_postings(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(raw_postings(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_sparse(raw_postings(spark, data_dir))


def posting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir)


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.schema_report(spark, raw_postings(spark, data_dir).schema)


def skill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_skills(
        features(spark, data_dir, "job_id", "posting_type", "job_description"), DEFAULT_SKILLS, "job_description",
        keep=["job_id", "posting_type", "job_description"],
    )


# ---------------------------------------------------------------- profiling


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_postings(spark, data_dir)
    output = cleaning.kept_column_count(features(spark, data_dir)).select(F.lit("output").alias("stage"), "*")
    return profile.shape(raw, "input").unionByName(output)


def column_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_classes(spark, raw_postings(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview(raw_postings(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_stats(raw_postings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(raw_postings(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(raw_postings(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_count(raw_postings(spark, data_dir))


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cardinality(raw_postings(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(raw_postings(spark, data_dir))


def profile_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(raw_postings(spark, data_dir))


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quality_metrics(raw_postings(spark, data_dir))


def quality_metrics_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.batch_quality(raw_feed(spark, data_dir))


def feed_distinct_to_date(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Distinct values of the key columns in each delivery and in all up to it, from stored sketches.

    With the store of an earlier run, only deliveries that it lacks are read.
    """
    held = sketches.add_new_deliveries(raw_feed(spark, data_dir), profile.KEY_COLUMNS, store or run_folder(spark, "feed-sketches"))
    return sketches.distinct_to_date(held)


def feed_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose size or quality rates depart from those of the deliveries before them."""
    return profile.batch_alerts(quality_metrics_per_batch(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct(raw_postings(spark, data_dir), profile.KEY_COLUMNS)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quartiles(features(spark, data_dir, "job_category"))


def approx_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_per_group(features(spark, data_dir, "agency", "business_title"), "agency", "business_title", rsd=0.01)


# ---------------------------------------------------------------- reports


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_categories(features(spark, data_dir, "job_category"))


def salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.salary_distribution(features(spark, data_dir, "job_category"), "job_category")


def annualized_salary_by_category(
    spark: SparkSession, data_dir: str, hours_per_year: int = 2080, days_per_year: int = 260
) -> DataFrame:
    """salary_by_category with hourly and daily bounds converted to annual pay first."""
    rows = cleaning.clean(raw_postings(spark, data_dir), columns=["job_category", "salary_frequency"])
    return kpis.salary_distribution(add_features(_annual(rows, hours_per_year, days_per_year)), "job_category")


def _annual(rows: DataFrame, hours_per_year: int = 2080, days_per_year: int = 260) -> DataFrame:
    """The rows with hourly and daily salary bounds converted to annual pay."""
    frequency = F.lower("salary_frequency")
    times = F.when(frequency == "hourly", hours_per_year).when(frequency == "daily", days_per_year).otherwise(1)
    return rows.withColumns({c: F.col(c) * times for c in (kpis.SALARY_FROM, kpis.SALARY_TO)})


def pay_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job category, the periods between which its annual pay changed level."""
    rows = cleaning.clean(raw_postings(spark, data_dir), columns=["job_category", "salary_frequency", "posting_date"])
    month = F.trunc(parse_mixed_date(F.col("posting_date")), "month")
    paid = add_features(_annual(rows)).withColumn("month", month)
    periods = change_points.steady_periods(paid, "job_category", "month", "salary_midpoint")
    return periods.withColumnsRenamed({"rows": "job_count", "mean_value": "avg_salary"})


def pay_against_last_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed record's annual pay beside what the last posting of its title offered when the record arrived.

    Of several postings of a title on one day, the best paid counts.
    """
    held = cleaning.clean(raw_postings(spark, data_dir), columns=["title_code_no", "salary_frequency", "posting_date"])
    posted = parse_mixed_date(F.col("posting_date")).cast("timestamp_ntz")
    offers = add_features(_annual(held)).select("title_code_no", posted.alias("last_posted"), F.col("salary_midpoint").alias("last_midpoint"))
    feed = cleaning.clean(raw_feed(spark, data_dir), columns=["record_id", "title_code_no", "salary_frequency", "arrived_at"])
    records = add_features(_annual(feed)).select("record_id", "title_code_no", "arrived_at", "salary_midpoint")
    compared = asof.valid_at(records, "arrived_at", offers, "last_posted", ["title_code_no"], ["last_midpoint"])
    return compared.select(
        "record_id", "title_code_no", "arrived_at", "salary_midpoint", F.to_date("last_posted").alias("last_posted"), "last_midpoint",
        (F.try_divide("salary_midpoint", "last_midpoint") - 1).alias("change"),
    )


def agency_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.salary_distribution(features(spark, data_dir, "agency"), "agency")


def career_level_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.salary_distribution(features(spark, data_dir, "career_level"), "career_level")


def salary_by_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.salary_by_qualification(features(spark, data_dir, "minimum_qual_requirements"))


def qualification_salary_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.salary_span(kpis.salary_by_qualification(features(spark, data_dir, "minimum_qual_requirements")))


def top_posting_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_posting_per_group(features(spark, data_dir, "agency", "business_title", "job_category"), "agency")


def top_postings_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_postings_per_category(features(spark, data_dir, "agency", "business_title", "job_category"), 3)


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.top_skills(features(spark, data_dir, "job_description"))


def top_skills_whole_word(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = skills.default_skill_terms(spark)
    return skills.top_terms(features(spark, data_dir, "job_description"), terms, ["Skill"], "job_description", "Skill").select(
        "Skill", "avg_salary", "job_count"
    )


def top_skills_from_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = spark.read.parquet(_path(data_dir, VOCABULARY)).select("skill_id", "skill", "family")
    top = skills.top_terms(features(spark, data_dir, "job_description"), terms, ["skill_id", "skill", "family"], "job_description", "skill")
    return top.select("skill_id", "skill", "family", "avg_salary", "job_count")


def discover_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills that descriptions ask for in the same words as the default ones, with demand and pay."""
    known = spark.read.parquet(_path(data_dir, VOCABULARY)).where("is_default").select("skill")
    postings = written(features(spark, data_dir, "job_description").select("job_description", "salary_midpoint"), "described-postings")
    found = written(discovery.discover_terms(postings, known), "discovered-skills")
    return skills.top_terms(postings, found, ["skill"], "job_description", "skill").select("skill", "job_count", "avg_salary")


def frequent_skill_sets(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sets of vocabulary skills that at least min_share of the postings ask for together, with their pay."""
    terms = spark.read.parquet(_path(data_dir, VOCABULARY)).select("skill")
    postings = written(features(spark, data_dir, "job_description").select("job_description", "salary_midpoint"), "described-postings")
    lists = written(skills.skill_lists(postings, terms), "skill-lists")
    all_rows = postings.count()
    found = itemsets.with_lift(itemsets.frequent_sets(lists, max(1, math.ceil(min_share * all_rows))), max(1, all_rows))
    return found.withColumnsRenamed({"items": "skills", "rows": "job_count", "mean_value": "avg_salary"})


def skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_premium(features(spark, data_dir, "job_description"))


def skill_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_by_group(features(spark, data_dir, "job_category", "job_description"), "job_category")


def skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features(spark, data_dir, "posting_date", "job_description").where(F.col("posting_year").isNotNull())
    return skills.skill_by_group(rows, "posting_year")


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_cooccurrence(features(spark, data_dir, "job_description"))


def salary_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.level_distribution(features(spark, data_dir, "salary_range_from"))


def salary_level_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.level_by_group(features(spark, data_dir, "job_category"), "job_category")


def postings_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.postings_per_period(features(spark, data_dir, "posting_date"))


def monthly_posting_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.monthly_growth(features(spark, data_dir, "posting_date"))


def high_salary_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.high_salary_share(features(spark, data_dir, "job_category"), "job_category")


def salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.salary_trend(features(spark, data_dir, "posting_date"))


def salary_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.salary_trend(features(spark, data_dir, "posting_date", "job_category"), by=["job_category"])


def recent_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.recent_activity(features(spark, data_dir, "posting_date", "agency"), "agency")


def recent_hiring_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.recent_activity(features(spark, data_dir, "posting_date", "job_category"), "job_category")


def degree_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.degree_premium(features(spark, data_dir, "minimum_qual_requirements"))


def degree_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.degree_correlation(features(spark, data_dir, "minimum_qual_requirements"))


def robust_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.robust_stats(features(spark, data_dir, "job_category"), "job_category")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.category_share(features(spark, data_dir, "job_category"), "job_category")


def salary_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.pay_by_frequency(features(spark, data_dir, "salary_frequency"))


def title_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.yearly_demand(features(spark, data_dir, "posting_date", "civil_service_title"), "civil_service_title")


def posting_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.posting_duration(features(spark, data_dir, "agency", "posting_date", "post_until"), "agency")


def open_postings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and jobs open on each day at each agency."""
    read = ["job_id", "agency", "posting_date", "post_until", "process_date"]
    rows = cleaning.clean(raw_postings(spark, data_dir), columns=read)
    return openings.open_per_day(rows.withColumn("posting_date", parse_mixed_date(F.col("posting_date"))))


def reposted_jobs(spark: SparkSession, data_dir: str, min_share: float = 0.8) -> DataFrame:
    """Jobs published again under new posting numbers, by the wording of their descriptions."""
    # Repeated rows change nothing here, so they are not removed first.
    rows = cleaning.clean(raw_postings(spark, data_dir), dedupe=False)
    return reposts.reposted_jobs(rows, min_share)


def kpi_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.report_table_rows(features(spark, data_dir, "job_category", "agency", "business_title", "minimum_qual_requirements", "job_description"))


# ---------------------------------------------------------------- batch job, tables and files


def process_postings(spark: SparkSession, data_dir: str, target: str = "processed_postings") -> DataFrame:
    register_parquet(spark, POSTINGS, _path(data_dir, POSTINGS))
    return pipeline.process_postings(spark, POSTINGS, target, run_folder(spark, target))


def analysis_run(spark: SparkSession, data_dir: str, target: str = "processed_postings") -> DataFrame:
    register_parquet(spark, POSTINGS, _path(data_dir, POSTINGS))
    return pipeline.analysis_run(spark, POSTINGS, target, run_folder(spark, target))


def drop_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_redundant(process_postings(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the processed postings determine which others, and how many rows break the rule."""
    return dependencies.column_dependencies(process_postings(spark, data_dir))


def export_postings_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed postings as year-partitioned Parquet and as CSV; return the Parquet copy."""
    processed = process_postings(spark, data_dir)
    root = run_folder(spark, "export")
    write_files(processed, f"{root}/parquet", "parquet", partition_by=["posting_year"])
    write_csv(processed, f"{root}/csv", compression="gzip")
    back = spark.read.schema(processed.schema).parquet(f"{root}/parquet")
    return back.select(*processed.columns)


# ---------------------------------------------------------------- feed versions


def snapshot_and_feed_versions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Processed snapshot rows and processed feed rows (with a posting id), each with version columns."""
    # The latest version is the same with or without copies, so nothing is deduplicated first.
    snapshot = versions.snapshot_versions(add_features(cleaning.clean(raw_postings(spark, data_dir), dedupe=False)))
    feed = raw_feed(spark, data_dir).where(F.col("job_id").isNotNull())
    columns = [c for c in snapshot.columns if c not in versions.VERSION_COLUMNS]
    updates = versions.feed_versions(add_features(cleaning.clean(feed, dedupe=False)), columns)
    return snapshot, updates


def latest_postings_upsert(spark: SparkSession, data_dir: str, target: str = "latest_postings") -> DataFrame:
    """Build the target from the snapshot, merge the feed into it, and return it."""
    snapshot, updates = snapshot_and_feed_versions(spark, data_dir)
    root = run_folder(spark, target)
    write_table(versions.latest_versions(snapshot), target, f"{root}/snapshot")
    merged = replace_table(spark, versions.merge(spark.table(target), updates), target, f"{root}/merged")
    return versions.without_version_columns(merged)


def posting_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot, updates = snapshot_and_feed_versions(spark, data_dir)
    return versions.change_log(snapshot.unionByName(updates))


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting that the feed added or altered, the columns that differ, and its pay before and after."""
    snapshot, updates = snapshot_and_feed_versions(spark, data_dir)
    # Every delivery renews these two.
    renewed = (versions.UPDATED, "process_date")
    compared = [c for c in raw_postings(spark, data_dir).columns if c not in (*versions.KEY, *renewed)]
    return versions.change_report(snapshot.unionByName(updates), compared)


def refresh_kpis(
    spark: SparkSession, data_dir: str, target: str = "latest_postings", quarantine: str = "quarantined_feed",
    batch_quality: str = "feed_batch_quality", results: str = "current_kpis",
) -> DataFrame:
    """The scheduled refresh: quarantine unusable records, merge the others, save and return all KPIs.

    Also saves the quality metrics of each delivery.  Every table replaces the
    one of the run before, and the same feed gives the same tables again.
    """
    feed = raw_feed(spark, data_dir)
    for table in (raw_postings(spark, data_dir), feed):
        cleaning.require_salary_columns(table)
    _, rejected = cleaning.split_invalid(feed)
    replace_table(spark, rejected, quarantine, run_folder(spark, quarantine))
    replace_table(spark, profile.batch_quality(feed), batch_quality, run_folder(spark, batch_quality))
    current = latest_postings_upsert(spark, data_dir, target)
    return replace_table(spark, pipeline.refreshed_kpi_rows(current), results, run_folder(spark, results))


def kpi_history(spark: SparkSession, data_dir: str, results: str = "kpi_history") -> DataFrame:
    """All KPIs as the refresh at the end of each month with deliveries would have reported them.

    Every posting's versions are put in order once; each month then reads those in force at
    its end.  The saved history replaces the one of the run before.
    """
    # In table order, by which the skill report picks its text.
    read = [
        "job_id", "agency", "posting_type", "business_title", "job_category", cleaning.SALARY_FROM, cleaning.SALARY_TO,
        "job_description", "minimum_qual_requirements", "posting_date", versions.UPDATED,
    ]
    feed, month = raw_feed(spark, data_dir), F.last_day("arrived_at")
    # The latest version is the same with or without copies, so nothing is deduplicated first.
    snapshot = versions.snapshot_versions(add_features(cleaning.clean(raw_postings(spark, data_dir).select(*read), dedupe=False)))
    columns = [c for c in snapshot.columns if c not in versions.VERSION_COLUMNS]
    delivered = feed.where(F.col("job_id").isNotNull()).select(*read, "arrived_at", "record_id")
    updates = versions.feed_versions(add_features(cleaning.clean(delivered, dedupe=False)), columns)
    deliveries = snapshot.unionByName(updates).withColumn("month_end", F.last_day(versions.ARRIVED))
    in_force = versions.versions_in_force(deliveries, "month_end")
    # Each description is searched for skills once, not again for every month.
    held = written(in_force.withColumn("job_description", skills.skills_named(F.col("job_description"))), "versions-in-force")

    path = run_folder(spark, results)
    schema = None
    for (end,) in feed.select(month.alias("month_end")).where("month_end is not null").distinct().orderBy("month_end").collect():
        current = versions.without_version_columns(versions.in_force_at(held, end))
        rows = pipeline.refreshed_kpi_rows(current).select(F.lit(end).alias("month_end"), "*")
        rows.write.mode("append").parquet(path)
        schema = rows.schema
    if schema is None:
        empty = pipeline.refreshed_kpi_rows(versions.without_version_columns(snapshot)).select(F.lit(None).cast("date").alias("month_end"), "*")
        return replace_table(spark, empty.limit(0), results, path)
    return publish_files(spark, path, schema, results)


def reprocess_quarantine(
    spark: SparkSession, data_dir: str, target: str = "latest_postings", quarantine: str = "quarantined_feed"
) -> DataFrame:
    """Repair the quarantined feed records, merge those that became usable and tell what became of each.

    The others stay in the quarantine table as they were delivered.  Repeating the run
    gives the same tables again.
    """
    rejected = quarantine_invalid_postings(spark, data_dir, quarantine)
    latest_postings_upsert(spark, data_dir, target)
    held = spark.table(target)
    repaired = written(repair.repair_records(rejected, held), "repaired-records")
    usable = add_features(cleaning.clean(repaired.where("usable").drop("usable", "reject_reason"), dedupe=False))
    columns = [c for c in held.columns if c not in versions.VERSION_COLUMNS]
    merged = versions.merge_few(held, versions.feed_versions(usable, columns))
    final = replace_table(spark, merged, target, run_folder(spark, target))
    remaining = rejected.join(repaired.where(~F.col("usable")).select("record_id"), "record_id", "left_semi").select(*rejected.columns)
    replace_table(spark, remaining, quarantine, run_folder(spark, quarantine))

    winners = final.select(*versions.KEY, F.col(versions.RECORD).alias("__held"))
    outcome = (
        F.when(~F.col("usable"), "quarantined").when(F.col("__held") == F.col("record_id"), "merged").otherwise("outdated")
    )
    types = {f.name: f.dataType for f in repaired.schema.fields}
    bounds = [zero_if_missing(F.col(c), types[c]).alias(c) for c in (cleaning.SALARY_FROM, cleaning.SALARY_TO)]
    return repaired.join(winners, list(versions.KEY), "left").select(
        "record_id", "reject_reason", outcome.alias("outcome"), "job_id", "posting_type", *bounds
    )


def estimate_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pay of each feed record as stated, and as the postings already held suggest."""
    return estimates.estimate_pay(raw_feed(spark, data_dir), raw_postings(spark, data_dir))


def quarantine_invalid_postings(
    spark: SparkSession, data_dir: str, table: str = "quarantined_feed", accepted_table: str = "accepted_feed"
) -> DataFrame:
    """Write rejected feed records to a quarantine table and return it; the others go on, cleaned, to a second table."""
    accepted, rejected = cleaning.split_invalid(raw_feed(spark, data_dir))
    write_table(cleaning.clean(accepted), accepted_table, run_folder(spark, accepted_table))
    write_table(rejected, table, run_folder(spark, table))
    return spark.table(table)


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Postings delivered as CSV files, read with the postings schema."""
    return read_csv(spark, path, POSTINGS_SCHEMA)
