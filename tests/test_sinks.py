"""Tables and files written by the jobs read back unchanged; reruns replace rather than append."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from jobscope.operators.clean import normalize_names, split_invalid
from jobscope.plans import jobs, pipeline
from jobscope.sources.files import read_csv, write_csv, write_files
from jobscope.sources.tables import register_parquet
from tests.compare import normalized


def test_export_round_trips_through_parquet_and_csv(spark, data_root):
    data_dir = f"{data_root}/odd"
    processed = jobs.process_postings(spark, data_dir)
    root = tempfile.mkdtemp(prefix="export-test-")
    write_files(processed, f"{root}/parquet", "parquet", partition_by=["posting_year"])
    write_csv(processed, f"{root}/csv")
    parquet = spark.read.schema(processed.schema).parquet(f"{root}/parquet").select(*processed.columns)
    csv = read_csv(spark, f"{root}/csv", processed.schema)
    expected = normalized(processed.collect())
    assert normalized(parquet.collect()) == expected
    assert normalized(csv.collect()) == expected
    assert glob.glob(f"{root}/parquet/posting_year=__HIVE_DEFAULT_PARTITION__")
    # This test owns the folder, so it may ask for it to be replaced.
    write_files(processed.limit(3), f"{root}/parquet", "parquet", partition_by=["posting_year"], mode="overwrite")
    assert spark.read.parquet(f"{root}/parquet").count() == 3
    with pytest.raises(Exception):
        write_files(processed, f"{root}/parquet", "parquet")


def test_csv_keeps_padding_empty_text_and_line_breaks(spark):
    # Invented rows with awkward text: padding, quotes, commas, tabs, NBSP and line breaks.
    rows = [(1, " a ", "", None, 'say "hi", ok\n2nd line\t '), (2, None, " ", "x", "")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string, d string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_process_postings_replaces_the_table(spark, data_root):
    register_parquet(spark, "job_postings", f"{data_root}/sf0.001/job_postings.parquet")
    root = tempfile.mkdtemp(prefix="table-test-")
    first = pipeline.process_postings(spark, "job_postings", "replace_test", f"{root}/a")
    n = first.count()
    spark.read.parquet(f"{data_root}/sf0.001/job_postings.parquet").limit(5).createOrReplaceTempView("few_postings")
    second = pipeline.process_postings(spark, "few_postings", "replace_test", f"{root}/b")
    assert second.count() < n and spark.table("replace_test").count() == second.count()
    assert "post_until" not in first.columns


def test_a_failed_run_leaves_the_old_table(spark, data_root):
    postings = spark.read.parquet(f"{data_root}/sf0.001/job_postings.parquet")
    postings.createOrReplaceTempView("good_postings")
    rows = pipeline.process_postings(spark, "good_postings", "kept_test").count()
    broken = F.when(F.col("agency").isNotNull(), F.raise_error(F.lit("unreadable")).cast("string"))
    postings.withColumn("agency", broken).createOrReplaceTempView("broken_postings")
    with pytest.raises(Exception, match="unreadable"):
        pipeline.process_postings(spark, "broken_postings", "kept_test")
    assert spark.table("kept_test").count() == rows > 0


def test_analysis_returns_the_profile_and_every_report(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    found = jobs.analysis_run(spark, data_dir).collect()
    values = {(r.section, r.item, r.measure): r.text if r.value is None else r.value for r in found}
    raw = spark.read.parquet(f"{data_dir}/job_postings.parquet")
    assert values["input", "input", "row_count"] == raw.count()
    assert values["input_duplicates", "input", "duplicate_rows"] == raw.count() - raw.distinct().count()
    assert values["input_nulls", "post_until", "null_count"] == raw.where(F.col("post_until").isNull()).count()
    assert values["output", "output", "row_count"] == jobs.posting_features(spark, data_dir).count()
    for section, job in [
        ("top_categories", jobs.top_categories), ("salary_by_qualification", jobs.salary_by_qualification),
        ("top_skills", jobs.top_skills),
    ]:
        rows = job(spark, data_dir).collect()
        assert rows and {r.item for r in found if r.section == section} == {str(r[0]) for r in rows}
        for row in rows:
            for name, value in list(row.asDict().items())[1:]:
                assert values[section, row[0], name] == pytest.approx(value)


def test_quarantine_splits_the_feed(spark, data_root):
    feed = normalize_names(spark.read.parquet(f"{data_root}/odd/posting_feed.parquet"))
    accepted, rejected = split_invalid(feed)
    assert accepted.count() + rejected.count() == feed.count()
    reasons = {r.reject_reason for r in rejected.select("reject_reason").distinct().collect()}
    assert reasons <= {"missing_job_id", "invalid_salary"}
    assert rejected.where(F.col("job_id").isNull() & (F.col("reject_reason") != "missing_job_id")).count() == 0


def test_exported_csv_is_compressed_and_reads_back_unchanged(spark, data_root):
    exported = jobs.export_postings_files(spark, f"{data_root}/sf0.001")
    root = os.path.dirname(os.path.dirname(os.path.dirname(exported.inputFiles()[0].removeprefix("file://"))))
    files = [f for f in os.listdir(f"{root}/csv") if f.startswith("part-")]
    assert files and all(f.endswith(".csv.gz") for f in files)
    back = read_csv(spark, f"{root}/csv", exported.schema)
    assert back.exceptAll(exported).count() == exported.exceptAll(back).count() == 0


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_large_csv_file_is_read_by_several_tasks(spark, tmp_path, small_blocks, line_end):
    # Made up for the test: text that looks like the end of a record, long text without one, and stray quotes.
    texts = ['a\n2,"b"\n', '","\n' * 100, 'say ""\n"",""\n', "", None, 'x",\n"y', " padded \n", "plain"] * 3
    quoted = ["" if t is None else '"' + t.replace('"', '""') + '"' for t in texts]
    lines = ['"id","text","size"', *(f'{i},{t},5" pipe' for i, t in enumerate(quoted))]
    (tmp_path / "large.csv").write_bytes("".join(line + "\n" for line in lines).replace("\n", line_end).encode())
    schema = spark.createDataFrame([], "id int, text string, size string").schema
    back = read_csv(spark, str(tmp_path), schema)
    assert sorted(map(tuple, back.collect())) == [(i, t, '5" pipe') for i, t in enumerate(texts)]
    assert back.select(F.spark_partition_id()).distinct().count() > 1


def test_divided_csv_files_keep_the_columns_of_their_folders(spark, tmp_path, small_blocks):
    df = spark.range(40).selectExpr("id", "concat('two\nlines ', id) AS text", "date'2024-01-01' + int(id % 2) AS day")
    write_files(df, f"{tmp_path}/csv", "csv", partition_by=["day"])
    back = read_csv(spark, f"{tmp_path}/csv")
    assert dict(back.dtypes) == {"id": "string", "text": "string", "day": "date"}
    assert sorted(map(tuple, back.selectExpr("int(id)", "text", "day").collect())) == sorted(map(tuple, df.collect()))


def test_csv_file_with_lone_carriage_returns_is_read(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b'id,text\r1,a\r2,"b, c"\r')
    assert sorted(map(tuple, read_csv(spark, str(tmp_path)).collect())) == [("1", "a"), ("2", "b, c")]
