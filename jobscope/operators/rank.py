"""Ordering, top-k and per-group top-n, with total tie-breaks so results never depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.columns import col

# An order key: (column name, True for descending).
OrderKey = tuple[str, bool]


def _sort_exprs(order: Sequence[OrderKey]) -> list[Column]:
    return [col(c).desc_nulls_last() if desc else col(c).asc_nulls_last() for c, desc in order]


def ranked(df: DataFrame, metric: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Sort by metric descending (nulls last), then the tie-break columns ascending."""
    return df.orderBy(*_sort_exprs([(metric, True)] + [(t, False) for t in tie_break]))


def top_k(df: DataFrame, metric: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The first k rows of ranked(); Spark plans this as a bounded top-k, not a full sort."""
    return ranked(df, metric, tie_break).limit(k)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[OrderKey],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n within each group by the order keys (no shared ranks).

    Spark inserts a partial per-group limit before the shuffle, so each map
    task sends at most n rows per group and a hot group stays small.
    """
    w = Window.partitionBy(*[col(b) for b in by]).orderBy(*_sort_exprs(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def best_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[OrderKey],
    columns: Sequence[str],
) -> DataFrame:
    """The single best row of each group as an aggregate, with its listed columns.

    The order keys form a struct whose minimum is the best row: descending
    keys must be numeric and are negated.  min is combined on the map side,
    so no group is ever gathered into one task.
    """
    keys = []
    for i, (c, desc) in enumerate(order):
        keys.append((-col(c) if desc else col(c)).alias(f"k{i}"))
    payload = [col(c).alias(f"v{i}") for i, c in enumerate(columns)]
    best = F.min(F.struct(*keys, *payload)).alias("__best")
    out = df.groupBy(*[col(b) for b in by]).agg(best)
    return out.select(
        *[col(b) for b in by],
        *[F.col("__best")[f"v{i}"].alias(c) for i, c in enumerate(columns)],
    )
