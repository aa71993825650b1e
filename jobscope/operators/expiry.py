"""Notices of postings that reached their closing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION = ("job_id", "posting_type", "posting_updated", "delivered_at", "post_until", "agency")


def delivered_versions(postings: DataFrame, delivered: str) -> DataFrame:
    """What a notice needs of each delivered row; delivered names the time of its delivery."""
    return postings.select(
        "job_id", F.trim("posting_type").alias("posting_type"), "posting_updated", F.col(delivered).alias("delivered_at"),
        "post_until", F.trim("agency").alias("agency"),
    )


def expiry_notices(versions: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per posting and closing day that it reached while that day was still in force.

    At each midnight the version in force is the last updated of those delivered before;
    ties go to the later delivery, then the later closing day, then the lesser agency.  If
    its closing day just ended, there is a notice.  latest has one row and column: the time
    up to which midnights are looked at.

    The version in force changes only with a delivery, so a posting's deliveries are put in
    order and each is good until the next one.  The result depends on the set of versions
    alone: copies, order and portions of the deliveries do not matter.
    """
    posting = ["job_id", "posting_type"]
    ranked = F.struct("posting_updated", "delivered_at", "post_until", "agency")
    at_once = (
        versions.where(F.col("job_id").isNotNull())
        .groupBy(*posting, "posting_updated", "delivered_at", "post_until")
        .agg(F.min("agency").alias("agency"))
        .groupBy(*posting, "delivered_at")
        .agg(F.max(ranked).alias("version"))
    )
    in_order = Window.partitionBy(*posting).orderBy("delivered_at")
    in_force = at_once.select(
        *posting,
        "delivered_at",
        F.lead("delivered_at").over(in_order).alias("replaced_at"),
        F.max("version").over(in_order).alias("version"),
    )
    midnight = F.date_add("version.post_until", 1).cast("timestamp_ntz")
    reached = (F.col("delivered_at") < midnight) & (F.col("replaced_at").isNull() | (midnight <= F.col("replaced_at")))
    return (
        in_force.where(reached)
        .join(F.broadcast(latest.toDF("__latest")), midnight <= F.col("__latest"))
        .select(*posting, "version.post_until", "version.agency")
    )
