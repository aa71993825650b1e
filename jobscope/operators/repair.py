"""Repair of feed records that the quarantine set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.clean import SALARY_FROM, SALARY_TO, valid_salary

PAY = (SALARY_FROM, SALARY_TO, "salary_frequency")
#: How instructions to applicants name the posting, in any letter case.
ID_IN_TEXT = r"(?i)job id ([0-9]+)"


def repair_records(rejected: DataFrame, current: DataFrame) -> DataFrame:
    """The rejected records, once each, with what can be restored, and whether they are usable now.

    A missing job id is read from the instructions to applicants.  Records without pay take
    it from the current version of their posting and type.  usable is a new column.
    """
    named = F.regexp_extract("to_apply", ID_IN_TEXT, 1).try_cast("bigint")
    records = rejected.dropDuplicates(["record_id"]).withColumns(
        {"job_id": F.coalesce("job_id", named), "posting_type": F.trim("posting_type")}
    )
    known = current.select("job_id", "posting_type", F.struct(*PAY).alias("__pay"))
    joined = records.join(known, ["job_id", "posting_type"], "left")
    lacking = ~valid_salary(records) & F.col("__pay").isNotNull()
    repaired = joined.withColumns({c: F.when(lacking, F.col(f"__pay.{c}")).otherwise(F.col(c)) for c in PAY}).select(*records.columns)
    return repaired.withColumn("usable", F.col("job_id").isNotNull() & valid_salary(repaired))

