"""Keeping the latest version of each posting across a snapshot and later feed deliveries.

A version's precedence is the tuple (posting_updated, source, arrived_at,
record_id, every other column): later updates win, a feed row beats a
snapshot row, a later arrival beats an earlier one, and the remaining
columns make the order total.  The merge keeps, per key, the maximum of that
tuple.  Max is associative, commutative and idempotent, so merging portions
in any split or order, or the same portion twice, gives the same target; and
it is an aggregate, so Spark combines it on the map side.

The target keeps the three precedence columns (VERSION_COLUMNS) so that
later merges can compare against it; readers project them away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.columns import col

KEY = ("job_id", "posting_type")
UPDATED = "posting_updated"
SOURCE_RANK = "version_source"
ARRIVED = "version_arrived_at"
RECORD = "version_record_id"
VERSION_COLUMNS = (SOURCE_RANK, ARRIVED, RECORD)

SNAPSHOT = 0
FEED = 1

KEY_SLOTS = 1 << 20


def snapshot_versions(df: DataFrame) -> DataFrame:
    """Processed snapshot rows with their precedence columns (source 0, no arrival)."""
    return df.select(
        "*",
        F.lit(SNAPSHOT).alias(SOURCE_RANK),
        F.lit(None).cast("timestamp_ntz").alias(ARRIVED),
        F.lit(None).cast("bigint").alias(RECORD),
    )


def feed_versions(
    df: DataFrame,
    columns: Sequence[str],
    arrived_col: str = "arrived_at",
    record_col: str = "record_id",
) -> DataFrame:
    """Processed feed rows in the target's columns, with their precedence columns (source 1)."""
    return df.select(
        *[col(c) for c in columns],
        F.lit(FEED).alias(SOURCE_RANK),
        col(arrived_col).alias(ARRIVED),
        col(record_col).alias(RECORD),
    )


def _best_per(versions: DataFrame, group: Sequence[str], leading: Sequence[str]) -> DataFrame:
    """One row per group: the greatest by the leading columns, then every other column in table order."""
    others = [c for c in versions.columns if c not in group and c not in leading]
    order = [*leading, *others]
    best = versions.groupBy(*[col(g) for g in group]).agg(
        F.max(F.struct(*[col(c).alias(f"v{i}") for i, c in enumerate(order)])).alias("__best")
    )
    by_name = {c: F.col("__best")[f"v{i}"] for i, c in enumerate(order)}
    by_name.update({g: col(g) for g in group})
    return best.select(*[by_name[c].alias(c) for c in versions.columns])


def latest_versions(versions: DataFrame, key: Sequence[str] = KEY, updated: str = UPDATED) -> DataFrame:
    """One row per key: the row with the greatest precedence tuple."""
    return _best_per(versions, key, [updated, *VERSION_COLUMNS])


def merge(target: DataFrame, updates: DataFrame, key: Sequence[str] = KEY, updated: str = UPDATED) -> DataFrame:
    """The target after merging updates (both with precedence columns): newer versions replace, new keys are added."""
    return latest_versions(target.unionByName(updates), key, updated)


def merge_few(target: DataFrame, updates: DataFrame, key: Sequence[str] = KEY, updated: str = UPDATED) -> DataFrame:
    """As merge, for a target with one row per key of which the updates touch a small part.

    Only rows that may be updated are shuffled; the others pass as they are.  Which ones
    is told by a hash of the key with KEY_SLOTS values, so the list that every task gets is
    bounded.  Many updates touch most slots, which costs time but changes no row.
    """
    slot = F.pmod(F.xxhash64(*[col(k) for k in key]), F.lit(KEY_SLOTS)).alias("__slot")
    touched = F.broadcast(updates.select(slot).distinct())
    placed = target.select("*", slot)
    others = placed.join(touched, "__slot", "left_anti").drop("__slot")
    return others.unionByName(merge(placed.join(touched, "__slot", "left_semi").drop("__slot"), updates, key, updated))


def versions_in_force(versions: DataFrame, period: str, key: Sequence[str] = KEY, updated: str = UPDATED) -> DataFrame:
    """For each key, the version that the merge would hold after each period's deliveries, and until when.

    period names a column that orders the deliveries; it is null for what was held before
    the first.  The result has a row per key and period with deliveries, with the periods
    from (included) to (excluded) which it holds as in_force_from and in_force_to.
    """
    best = _best_per(versions, [*key, period], [updated, *VERSION_COLUMNS])
    own = Window.partitionBy(*[col(k) for k in key]).orderBy(col(period).asc_nulls_first())
    others = [c for c in best.columns if c not in (*key, period, updated, *VERSION_COLUMNS)]
    order = [updated, *VERSION_COLUMNS, *others]
    held = best.select(
        *[col(k) for k in key],
        col(period).alias("in_force_from"),
        F.lead(col(period)).over(own).alias("in_force_to"),
        F.max(F.struct(*[col(c).alias(f"v{i}") for i, c in enumerate(order)])).over(own).alias("__held"),
    )
    return held.select(
        *[col(k) for k in key], *[F.col("__held")[f"v{i}"].alias(c) for i, c in enumerate(order)], "in_force_from", "in_force_to"
    )


def in_force_at(held: DataFrame, period) -> DataFrame:
    """The rows of versions_in_force that hold after the deliveries of the period."""
    begun = F.col("in_force_from").isNull() | (F.col("in_force_from") <= F.lit(period))
    over = F.coalesce(F.col("in_force_to") <= F.lit(period), F.lit(False))
    return held.where(begun & ~over).drop("in_force_from", "in_force_to")


def without_version_columns(df: DataFrame) -> DataFrame:
    return df.drop(*VERSION_COLUMNS)


def change_log(
    versions: DataFrame,
    key: Sequence[str] = KEY,
    updated: str = UPDATED,
    values: Sequence[str] = ("salary_midpoint", "salary_range_to"),
) -> DataFrame:
    """One row per distinct (key, posting_updated): version number, count, current flag and values.

    Copies of a version count once; the values are those of the copy that
    the merge would prefer, by the same precedence.  The current version is
    the latest one, which is the version the merge keeps.
    """
    per_version = _best_per(versions, [*key, updated], list(VERSION_COLUMNS)).select(
        *[col(k) for k in key], col(updated), *[col(v) for v in values]
    )
    posting = Window.partitionBy(*[col(k) for k in key])
    positioned = per_version.withColumns(
        {
            "__version": F.row_number().over(posting.orderBy(col(updated))),
            "__versions": F.count(F.lit(1)).over(posting),
        }
    )
    numbered = positioned.select(
        *[col(k) for k in key],
        col(updated),
        F.col("__version").cast("int").alias("version"),
        F.col("__versions").cast("int").alias("versions"),
        *[col(v) for v in values],
    )
    return numbered.select(
        *[col(k) for k in key], col(updated), "version", "versions",
        (F.col("version") == F.col("versions")).alias("is_current"),
        *[col(v) for v in values],
    )


def change_report(
    versions: DataFrame,
    compared: Sequence[str],
    key: Sequence[str] = KEY,
    updated: str = UPDATED,
    value: str = "salary_midpoint",
) -> DataFrame:
    """What the feed changed: postings that it added, or altered in some compared column.

    versions holds snapshot and feed rows with their precedence columns, copies
    included.  One aggregate finds each posting's latest snapshot version and its
    latest version of all.  Long texts take part as digests, so they are not shuffled.
    """
    types = dict(versions.dtypes)

    def short(name: str) -> Column:
        text = col(name)
        if types[name] != "string":
            return text
        return F.when(F.octet_length(text) < 32, text.cast("binary")).otherwise(F.unhex(F.sha2(text.cast("binary"), 256)))

    version = F.struct(
        col(updated).alias("updated"), *VERSION_COLUMNS, col(value).alias("value"),
        *[short(c).alias(f"c{i}") for i, c in enumerate(compared)],
    )
    rows = versions.select(*[col(k) for k in key], version.alias("version"))
    from_snapshot = F.col(f"version.{SOURCE_RANK}") == SNAPSHOT
    latest = rows.groupBy(*[col(k) for k in key]).agg(
        F.max(F.when(from_snapshot, F.col("version"))).alias("old"), F.max("version").alias("new")
    )
    added = F.col("old").isNull()
    differing = [
        F.when(~F.col(f"old.c{i}").eqNullSafe(F.col(f"new.c{i}")), F.lit(c)) for i, c in enumerate(compared)
    ]
    changed = F.when(added, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    return (
        latest.where(F.col(f"new.{SOURCE_RANK}") == FEED)
        .select(
            *[col(k) for k in key],
            F.when(added, "added").otherwise("changed").alias("change"),
            changed.alias("changed_columns"),
            F.col("old.value").alias("old_midpoint"),
            F.col("new.value").alias("new_midpoint"),
        )
        .where((F.col("change") == "added") | (F.size("changed_columns") > 0))
    )
