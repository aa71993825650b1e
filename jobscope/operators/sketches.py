"""Distinct counts that merge: one small sketch per delivery and column, kept in files.

Distinct counts do not add up, so a count over everything delivered so far would have to
read all of it again.  Sketches of single deliveries can be merged instead.  A run reads
only the deliveries that have no sketch yet, and merging a delivery twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.columns import value_text

#: Base-2 logarithm of a sketch's size; 12 gives a relative standard error of about 1.6% in at most 4 KB.
SKETCH_BITS = 12
STORED = "delivery bigint, column_name string, records bigint, nulls bigint, sketch binary"


def column_sketches(deliveries: DataFrame, columns: Sequence[str], delivery: str = "batch_no") -> DataFrame:
    """Per delivery and column: its records, its nulls and a sketch of its distinct values."""
    types = {f.name: f.dataType for f in deliveries.schema.fields}
    measures = [F.count(F.lit(1)).alias("records")]
    for i, c in enumerate(columns):
        value = value_text(c, types[c])
        measures += [F.count_if(value.isNull()).alias(f"n{i}"), F.hll_sketch_agg(value, SKETCH_BITS).alias(f"s{i}")]
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col("records"), F.col(f"n{i}").alias("nulls"), F.col(f"s{i}").alias("sketch"))
        for i, c in enumerate(columns)
    ]
    per_delivery = deliveries.groupBy(F.col(delivery).cast("bigint").alias("delivery")).agg(*measures)
    return per_delivery.select("delivery", F.inline(F.array(*rows)))


def add_new_deliveries(deliveries: DataFrame, columns: Sequence[str], store: str, delivery: str = "batch_no") -> DataFrame:
    """Append sketches of the deliveries that the store lacks, and return all it holds.

    A delivery must be complete when it is first seen.
    """
    spark = deliveries.sparkSession
    try:
        held = spark.read.schema(STORED).parquet(store)
        known = held.select(F.col("delivery").alias(delivery)).distinct()
        deliveries = deliveries.join(known, delivery, "left_anti")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    column_sketches(deliveries, columns, delivery).write.mode("append").parquet(store)
    return spark.read.schema(STORED).parquet(store)


def distinct_to_date(sketches: DataFrame) -> DataFrame:
    """Per delivery and column: distinct values in it, in all up to it, and how many of them it was first to bring."""
    once = sketches.dropDuplicates(["delivery", "column_name"])
    own = Window.partitionBy("column_name").orderBy("delivery")
    merged = once.withColumn("__all", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(own)))
    earlier = F.coalesce(F.lag("__all").over(own), F.lit(0))
    return merged.select(
        F.col("delivery").alias("batch_no"),
        "column_name",
        "records",
        "nulls",
        F.hll_sketch_estimate("sketch").alias("distinct_values"),
        F.col("__all").alias("distinct_to_date"),
        F.greatest(F.col("__all") - earlier, F.lit(0)).alias("new_values"),
    )
