"""File sources and sinks: CSV with exact text round trips, and Parquet.

CSV options are set so that text survives unchanged: outer spaces are kept,
an empty string is written as a quoted "" while null is an empty unquoted
field, quoted text may span lines, and inner quotes are doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from jobscope.sources.csv_records import csv_records

_TYPES = {
    "bigint": LongType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(spec: str) -> StructType:
    """StructType from 'name type, name type, ...' using the simple types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# The raw postings table, as delivered.
POSTINGS_SCHEMA = _schema(
    "job_id bigint, agency string, posting_type string, number_of_positions bigint, "
    "business_title string, civil_service_title string, title_classification string, "
    "title_code_no string, level string, job_category string, "
    "full_time_part_time_indicator string, career_level string, salary_range_from double, "
    "salary_range_to double, salary_frequency string, work_location string, "
    "division_work_unit string, job_description string, minimum_qual_requirements string, "
    "preferred_skills string, additional_information string, to_apply string, "
    "hours_shift string, work_location_1 string, recruitment_contact string, "
    "residency_requirement string, posting_date string, post_until date, "
    "posting_updated timestamp_ntz, process_date timestamp_ntz"
)

# Feed deliveries: a delivery record, its daily file and arrival time, then a posting.
FEED_SCHEMA = StructType(
    _schema("record_id bigint, batch_no bigint, arrived_at timestamp_ntz").fields + POSTINGS_SCHEMA.fields
)

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Read as null only for an empty unquoted field: the parser hands this marker
# for such fields, while a quoted "" stays the empty string.
_UNQUOTED_EMPTY = "\u0000"


_CSV_FORMAT = {
    "quote": '"',
    "escape": '"',
    "nullValue": _UNQUOTED_EMPTY,
    "emptyValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in fields)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header row, quoted multi-line text and a declared schema.

    Without a schema every column is read as text; no type inference pass is
    made over the data.  Files of any size are divided among tasks.  For this
    the call itself reads them once and writes their records to a new folder.
    """
    reader = spark.read.options(header=True, multiLine=True, **_CSV_FORMAT)
    # Spark's own reader gives a whole file to one task when text spans lines.
    undivided = (reader.schema(schema) if schema is not None else reader).csv(path)
    if not undivided.columns:
        return undivided
    lines = spark.read.text(path, lineSep="\n")
    # Columns that the names of folders add.
    folders = lines.schema.fields[1:]
    source = F.to_json(F.struct("_metadata.file_path", *(F.col(_quoted(f.name)) for f in folders)))
    records = csv_records(
        lines.select(
            source.alias("source"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").cast("binary").alias("line"),
        )
    )
    if records is None:
        return undivided
    added = {f.name for f in folders}
    fields = [f for f in undivided.schema if f.name not in added]
    row = records.select(F.from_csv("record", _ddl(fields), _CSV_FORMAT).alias("row"), "source")
    columns = ["row.*"]
    if folders:
        row = row.withColumn("folder", F.from_json("source", _ddl([f for f in undivided.schema if f.name in added])))
        columns.append("folder.*")
    return row.select(*columns).select(*map(_quoted, undivided.columns))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write CSV with a header that read_csv reads back unchanged, also when compressed (such as "gzip").

    By default the folder must not exist yet; pass mode="overwrite" only for
    a folder whose contents may be replaced.
    """
    (
        df.write.mode(mode)
        .option("compression", compression)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_files(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write Parquet or CSV files, optionally partitioned.

    By default the folder must not exist yet; mode="overwrite" replaces it
    and should only be passed for a folder whose contents may be replaced.
    No repartition is forced: each task writes its own rows, so a hot
    partition value never lands in a single task.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported file format: {fmt}")
    if fmt == "csv" and not partition_by:
        write_csv(df, path, mode)
        return
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
        return
    (
        writer.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
