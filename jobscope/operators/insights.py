"""Further analyses of processed postings: levels, periods, trends, degrees, robust pay.

Windows here run over aggregated rows (one per group, year or month), never
over raw postings, except robust_stats, which works on (group, value) counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.columns import col
from jobscope.functions.dates import parse_posting_date
from jobscope.functions.text import degree_level

CATEGORY = "job_category"
MIDPOINT = "salary_midpoint"
LEVEL = "salary_level"
YEAR = "posting_year"
MONTH = "posting_month"



def _whole():
    """A window over all rows of a small aggregated frame."""
    return Window.partitionBy()


def _pct(part, whole):
    return F.try_divide(F.lit(100.0) * part, whole)


def level_distribution(df: DataFrame) -> DataFrame:
    """Rows per salary level and their share of all rows."""
    counts = df.groupBy(LEVEL).agg(F.count(F.lit(1)).alias("job_count"))
    return counts.select(LEVEL, "job_count", _pct(F.col("job_count"), F.sum("job_count").over(_whole())).alias("share_pct"))


def level_by_group(df: DataFrame, by: str = CATEGORY) -> DataFrame:
    """Rows per (group, salary level) and the level's share of its group."""
    counts = df.groupBy(col(by), F.col(LEVEL)).agg(F.count(F.lit(1)).alias("job_count"))
    group = Window.partitionBy(col(by))
    return counts.select(
        col(by), LEVEL, "job_count", _pct(F.col("job_count"), F.sum("job_count").over(group)).alias("pct_of_category")
    )


def postings_per_period(df: DataFrame) -> DataFrame:
    """Rows and mean midpoint per (posting_year, posting_month), unreadable dates as one null period."""
    return df.groupBy(YEAR, MONTH).agg(
        F.count(F.lit(1)).alias("job_count"), F.avg(MIDPOINT).alias("avg_salary")
    )


def monthly_growth(df: DataFrame) -> DataFrame:
    """Rows per month with the previous calendar month's rows and the growth over it."""
    counts = (
        df.where(F.col(YEAR).isNotNull())
        .groupBy(YEAR, MONTH)
        .agg(F.count(F.lit(1)).alias("job_count"))
        .withColumn("__idx", F.col(YEAR) * 12 + F.col(MONTH) - 1)
    )
    order = Window.orderBy("__idx")
    prev = F.when(F.lag("__idx").over(order) == F.col("__idx") - 1, F.lag("job_count").over(order))
    out = counts.withColumn("prev_count", prev)
    return out.select(
        YEAR, MONTH, "job_count", "prev_count",
        (F.try_divide(F.col("job_count"), F.col("prev_count")) - 1).alias("growth"),
    )


def high_salary_share(df: DataFrame, by: str = CATEGORY) -> DataFrame:
    """Rows, high-salary rows and their percentage per group."""
    stats = df.groupBy(col(by)).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_if(F.col("is_high_salary") == 1).alias("high_salary_count"),
    )
    return stats.withColumn("high_salary_pct", _pct(F.col("high_salary_count"), F.col("job_count")))


def _window_bounds(yearly: DataFrame, years: int, as_of_year: int | None):
    """(first, last) year of the recent window; last defaults to the latest year present."""
    last = F.lit(as_of_year) if as_of_year is not None else F.max(YEAR).over(_whole())
    return last - (years - 1), last


def salary_trend(
    df: DataFrame, years: int = 2, as_of_year: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Mean midpoint and rows per recent year, with growth over the previous calendar year.

    Growth uses all rows of the previous year, even outside the window, and is
    null when that year has no rows or a mean of 0.  as_of_year defaults to
    the latest year in the data, taken over all groups together.
    """
    keys = [col(b) for b in by]
    yearly = (
        df.where(F.col(YEAR).isNotNull())
        .groupBy(*keys, F.col(YEAR))
        .agg(F.avg(MIDPOINT).alias("avg_salary"), F.count(F.lit(1)).alias("job_count"))
    )
    order = Window.partitionBy(*keys).orderBy(YEAR)
    prev_avg = F.when(F.lag(YEAR).over(order) == F.col(YEAR) - 1, F.lag("avg_salary").over(order))
    first, last = _window_bounds(yearly, years, as_of_year)
    out = yearly.select(
        *keys, YEAR, "avg_salary", "job_count",
        (F.try_divide(F.col("avg_salary"), F.nullif(prev_avg, F.lit(0.0))) - 1).alias("yoy_growth"),
        first.alias("__first"), last.alias("__last"),
    )
    return out.where((F.col(YEAR) >= F.col("__first")) & (F.col(YEAR) <= F.col("__last"))).drop("__first", "__last")


def recent_activity(
    df: DataFrame, by: str = "agency", years: int = 2, as_of_year: int | None = None
) -> DataFrame:
    """Rows and mean midpoint per group over the recent years, most rows first.

    Rows are first combined per (group, year), so the window that finds the
    latest year runs over aggregates, not postings.
    """
    per_year = (
        df.where(F.col(YEAR).isNotNull())
        .groupBy(col(by), F.col(YEAR))
        .agg(F.count(F.lit(1)).alias("__n"), F.sum(MIDPOINT).alias("__s"), F.count(MIDPOINT).alias("__c"))
    )
    first, last = _window_bounds(per_year, years, as_of_year)
    bounded = per_year.select("*", first.alias("__first"), last.alias("__last"))
    recent = bounded.where((F.col(YEAR) >= F.col("__first")) & (F.col(YEAR) <= F.col("__last")))
    out = recent.groupBy(col(by)).agg(
        F.sum("__n").cast("bigint").alias("job_count"),
        F.try_divide(F.sum("__s"), F.sum("__c")).alias("avg_salary"),
    )
    return out.orderBy(F.col("job_count").desc(), col(by).asc())


def with_degree_level(df: DataFrame, text_col: str = "minimum_qual_requirements") -> DataFrame:
    return df.withColumn("degree_level", degree_level(col(text_col)))


def degree_premium(df: DataFrame, text_col: str = "minimum_qual_requirements") -> DataFrame:
    """Mean midpoint and rows per degree level, and each level's premium over level 3."""
    levels = with_degree_level(df, text_col).where(F.col("degree_level").isNotNull())
    stats = levels.groupBy("degree_level").agg(
        F.avg(MIDPOINT).alias("avg_salary"), F.count(F.lit(1)).alias("job_count")
    )
    base = F.max(F.when(F.col("degree_level") == 3, F.col("avg_salary"))).over(_whole())
    return stats.select(
        F.col("degree_level").cast("int").alias("degree_level"),
        "avg_salary",
        "job_count",
        (F.try_divide(F.col("avg_salary"), F.nullif(base, F.lit(0.0))) - 1).alias("premium_over_bachelor"),
    )


def degree_correlation(df: DataFrame, text_col: str = "minimum_qual_requirements") -> DataFrame:
    """Pearson r of degree level and midpoint over rows with a level; null when undefined."""
    levels = with_degree_level(df, text_col).where(F.col("degree_level").isNotNull())
    x = F.col("degree_level").cast("double")
    y = F.col(MIDPOINT)
    stats = levels.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("__cov"),
        F.stddev_samp(x).alias("__sx"),
        F.stddev_samp(y).alias("__sy"),
    )
    r = F.when(
        (F.col("n") >= 2) & (F.col("__sx") > 0) & (F.col("__sy") > 0),
        F.try_divide(F.col("__cov"), F.col("__sx") * F.col("__sy")),
    )
    return stats.select(F.col("n").cast("bigint").alias("n"), r.alias("pearson_r"))


def robust_stats(
    df: DataFrame,
    by: str = CATEGORY,
    value: str = MIDPOINT,
    trim: float = 0.1,
    buckets: int = 128,
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: rows, exact median and the mean after trimming floor(trim * n) values from each end.

    Exact, without ordering a whole group in one task:

    1. one aggregate gives each group's size, total and approximate bucket
       edges (quantile sketch at buckets - 1 fractions);
    2. distinct (group, value) counts are put into buckets and summed per
       bucket; a window over each group's at most `buckets` bucket totals
       gives every bucket's rank offset;
    3. buckets lying wholly inside the kept ranks contribute their sums;
       only the few buckets that hold a median rank or a trimming boundary
       are ordered value by value, and each holds about n / buckets ranks
       plus twice the sketch's n / accuracy error: under 1% of the group
       with the defaults.

    Each repeated value counts separately in the median and the trimmed mean.
    """
    g, v = col(by), col(value)
    fractions = [i / buckets for i in range(1, buckets)]
    # A struct, so that the joins below also match the null group.
    g = F.struct(g.alias("key"))
    groups = df.groupBy(g.alias("__g")).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count(v).alias("__n"),
        F.percentile_approx(v, fractions, accuracy).alias("__edges") if fractions else F.array().alias("__edges"),
    )
    groups = groups.select(
        "*",
        F.floor(F.col("__n") * F.lit(trim)).cast("bigint").alias("__k"),
        F.floor((F.col("__n") + 1) / 2).cast("bigint").alias("__r1"),
        (F.floor(F.col("__n") / 2) + 1).cast("bigint").alias("__r2"),
    )
    counts = (
        df.where(v.isNotNull())
        .groupBy(g.alias("__g"), v.alias("__v"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    edges = groups.select("__g", F.coalesce(F.col("__edges"), F.array().cast("array<double>")).alias("__edges"))
    bucketed = counts.join(edges, "__g").select(
        "__g", "__v", "__c",
        F.size(F.filter(F.col("__edges"), lambda e: e < F.col("__v"))).alias("__b"),
    )
    per_bucket = bucketed.groupBy("__g", "__b").agg(
        F.sum("__c").alias("__bn"), F.sum(F.col("__v") * F.col("__c")).alias("__bs")
    )
    order = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_bucket.withColumn("__lo", F.sum("__bn").over(order) - F.col("__bn")).join(
        groups.select("__g", "__n", "__k", "__r1", "__r2"), "__g"
    )
    hi = F.col("__lo") + F.col("__bn")
    kept_end = F.col("__n") - F.col("__k")
    inner = (F.col("__lo") >= F.col("__k")) & (hi <= kept_end)
    overlaps = (hi > F.col("__k")) & (F.col("__lo") < kept_end)
    holds_median = ((F.col("__lo") < F.col("__r1")) & (F.col("__r1") <= hi)) | (
        (F.col("__lo") < F.col("__r2")) & (F.col("__r2") <= hi)
    )
    flagged = ranked.select(
        "__g", "__b", "__bs", "__lo", "__n", "__k", "__r1", "__r2",
        inner.alias("__inner"), (overlaps & ~inner).alias("__partial"), holds_median.alias("__median"),
    )
    inner_sums = flagged.groupBy("__g").agg(F.sum(F.when(F.col("__inner"), F.col("__bs"))).alias("__inner_sum"))
    needed = flagged.where(F.col("__partial") | F.col("__median")).select(
        "__g", "__b", "__lo", "__n", "__k", "__r1", "__r2", "__partial"
    )
    within = Window.partitionBy("__g", "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = bucketed.join(needed, ["__g", "__b"]).select(
        "*", (F.col("__lo") + F.sum("__c").over(within)).alias("__cum")
    )
    values = values.withColumn("__prev", F.col("__cum") - F.col("__c"))

    def at_rank(r):
        return F.max(F.when((F.col("__prev") < F.col(r)) & (F.col("__cum") >= F.col(r)), F.col("__v")))

    kept = F.greatest(
        F.lit(0),
        F.least(F.col("__cum"), F.col("__n") - F.col("__k")) - F.greatest(F.col("__prev"), F.col("__k")),
    )
    edges_of_rank = values.groupBy("__g").agg(
        at_rank("__r1").alias("__m1"),
        at_rank("__r2").alias("__m2"),
        F.sum(F.when(F.col("__partial"), F.col("__v") * kept)).alias("__partial_sum"),
    )
    out = (
        groups.select("__g", "job_count", "__n", "__k")
        .join(inner_sums, "__g", "left")
        .join(edges_of_rank, "__g", "left")
    )
    trimmed_sum = F.coalesce(F.col("__inner_sum"), F.lit(0.0)) + F.coalesce(F.col("__partial_sum"), F.lit(0.0))
    return out.select(
        F.col("__g.key").alias(by),
        F.col("job_count").cast("bigint").alias("job_count"),
        ((F.col("__m1") + F.col("__m2")) / 2).alias("median_salary"),
        F.when(F.col("__n") > 0, F.try_divide(trimmed_sum, F.col("__n") - 2 * F.col("__k"))).alias("trimmed_mean_salary"),
    )


def category_share(df: DataFrame, by: str = CATEGORY) -> DataFrame:
    """Share of rows per group and its mean midpoint relative to the lowest group mean."""
    stats = df.groupBy(col(by)).agg(F.count(F.lit(1)).alias("job_count"), F.avg(MIDPOINT).alias("avg_salary"))
    lowest = F.min("avg_salary").over(_whole())
    return stats.select(
        col(by),
        "job_count",
        _pct(F.col("job_count"), F.sum("job_count").over(_whole())).alias("share_pct"),
        "avg_salary",
        F.try_divide(F.col("avg_salary"), F.nullif(lowest, F.lit(0.0))).alias("pay_ratio"),
    )


def pay_by_frequency(df: DataFrame, by: str = "salary_frequency") -> DataFrame:
    """Per pay unit (Annual, Hourly, Daily): rows, mean bounds and midpoint, lowest and highest bound.

    Bounds are never rescaled, so this shows how far apart the units are
    before any pay report mixes them.  Most rows first, ties by unit.
    """
    stats = df.groupBy(col(by)).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.avg("salary_range_from").alias("avg_salary_from"),
        F.avg("salary_range_to").alias("avg_salary_to"),
        F.avg(MIDPOINT).alias("avg_salary"),
        F.min("salary_range_from").alias("min_salary"),
        F.max("salary_range_to").alias("max_salary"),
    )
    return stats.orderBy(F.col("job_count").desc(), col(by).asc())


def yearly_demand(df: DataFrame, by: str = "civil_service_title") -> DataFrame:
    """Rows per (group, posting year) with the previous calendar year's rows and the growth over it.

    Rows with no readable year are left out.  The window runs per group over
    its yearly counts, at most one row per year.
    """
    counts = (
        df.where(F.col(YEAR).isNotNull())
        .groupBy(col(by), F.col(YEAR))
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    order = Window.partitionBy(col(by)).orderBy(YEAR)
    prev = F.when(F.lag(YEAR).over(order) == F.col(YEAR) - 1, F.lag("job_count").over(order))
    out = counts.withColumn("prev_count", prev)
    return out.select(
        col(by), YEAR, "job_count", "prev_count",
        (F.try_divide(F.col("job_count"), F.col("prev_count")) - 1).alias("growth"),
    )


def posting_duration(
    df: DataFrame, by: str = "agency", date_col: str = "posting_date", until_col: str = "post_until"
) -> DataFrame:
    """Per group: postings whose posting date and closing date are both readable, and the days between.

    Days are the closing date minus the posting date (negative when the
    closing date comes first).  Longest mean first, ties by group.
    """
    days = F.datediff(col(until_col), parse_posting_date(col(date_col)))
    spans = df.select(col(by), days.alias("__days")).where(F.col("__days").isNotNull())
    stats = spans.groupBy(col(by)).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.avg("__days").alias("avg_days"),
        F.min("__days").alias("min_days"),
        F.max("__days").alias("max_days"),
    )
    return stats.orderBy(F.col("avg_days").desc(), col(by).asc())
