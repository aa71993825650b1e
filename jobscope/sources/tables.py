"""Catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Postings are mostly text, which this makes a good deal smaller than the default.
COMPRESSION = "zstd"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table (or view) by its possibly qualified name."""
    return spark.table(name)


def register_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose Parquet files in the session catalog under a name, and return the table."""
    spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.table(name)


def write_table(df: DataFrame, name: str, path: str | None = None, mode: str = "overwrite") -> None:
    """Write a frame to a catalog table; overwrite replaces its rows and schema.

    With a path the table's files live there (an external table); without
    one they go to the session's warehouse folder.
    """
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace a table with a frame that may be computed from that same table.

    Spark cannot overwrite a table it is reading, so the result goes to a
    staging table first (with its files at path, when given), which then
    takes the target's name.  If an earlier run stopped between the two
    steps, the finished staging table is promoted before anything else.
    """
    staging = name + "__staging"
    recover_table(spark, name)
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    return spark.table(name)


def publish_files(spark: SparkSession, path: str, schema: StructType, name: str) -> DataFrame:
    """Make a table of finished Parquet files, showing the schema's columns, in place of an earlier one.

    The files are complete before this step, so the old table stays until
    the new one can take its name.
    """
    staging = name + "__staging"
    recover_table(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    spark.catalog.createTable(staging, path=path, source="parquet", schema=schema)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    return spark.table(name)


def recover_table(spark: SparkSession, name: str) -> None:
    """Promote a finished staging table left by an interrupted replace_table."""
    staging = name + "__staging"
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(staging):
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
