"""The value that was valid at a given moment.

Rows that ask and entries that answer are never paired.  Time is cut into
months.  Each month's last entry is carried forward over the months of its
key, one row per month; inside a month, a running window finds the entry in
force.  A key with a large share of all rows is thus spread over its months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.columns import col


def valid_at(
    requests: DataFrame, at: str, entries: DataFrame, since: str, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The requests with the latest entry of the same keys whose since is not after at.

    Adds since and the values, null where there is no such entry.  at and since
    have the same type.  Of several entries at the same moment, the greatest by
    the values, in their order, counts.  Null keys match each other.  Entries
    without since never hold, and requests without at find none.
    """
    month = F.date_trunc("month", "__at")
    entry = F.struct(col(since).alias("since"), *[col(v).alias(f"v{i}") for i, v in enumerate(values)])
    asked = F.struct(*[col(c) for c in requests.columns])
    own_keys = [f"__k{i}" for i in range(len(keys))]

    def named(df: DataFrame, moment: str):
        return [col(k).alias(name) for k, name in zip(keys, own_keys)] + [col(moment).alias("__at")]

    answers = entries.where(col(since).isNotNull()).select(*named(entries, since), entry.alias("__entry"))
    questions = requests.select(*named(requests, at), asked.alias("__asked"))
    events = answers.unionByName(questions, allowMissingColumns=True).withColumn("__month", month)

    # A month's greatest entry is its last one, as an entry begins with its moment.
    monthly = events.groupBy(*own_keys, "__month").agg(F.max("__entry").alias("__last"))
    before = Window.partitionBy(*own_keys).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    carried = monthly.select(*own_keys, "__month", F.max("__last").over(before).alias("__entry")).where("__entry is not null")

    within = Window.partitionBy(*own_keys, "__month").orderBy("__at")
    held = events.unionByName(
        carried.withColumn("__at", F.col("__month").cast(events.schema["__at"].dataType)), allowMissingColumns=True
    )
    # The default frame takes in all rows of the same moment.
    found = held.select("__asked", "__at", F.max("__entry").over(within).alias("__entry")).where("__asked is not null")
    valid = F.when(F.col("__at").isNotNull(), F.col("__entry"))
    return found.select(
        "__asked.*", valid["since"].alias(since), *[valid[f"v{i}"].alias(v) for i, v in enumerate(values)]
    )
