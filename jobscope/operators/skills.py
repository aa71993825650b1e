"""Skill demand and pay from free-text job descriptions.

Small fixed lists (the seventeen default skills) are matched with one
expression per skill inside a single aggregate: one scan, map-side partial
aggregation, and only one row per group crosses the shuffle.  A vocabulary
table of any size is matched through its terms' first word: each posting's
distinct words are intersected with the vocabulary's first words, the few
candidates are joined to the terms, and an exact whole-word test confirms
each one.  No per-term expression and no pairing of every posting with every
term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import col
from jobscope.functions.text import first_token, tokens, whole_word_pattern_column
from jobscope.operators.features import DEFAULT_SKILLS, find_text_column, skill_match

MIDPOINT = "salary_midpoint"

# Vocabularies up to this many terms are matched through a broadcast lookup;
# larger ones through a shuffle join on the first word.
BROADCAST_TERMS = 10000


def _skill_aggs(lower_text, skills: Sequence[str], whole_word: bool, value):
    aggs = []
    for i, s in enumerate(skills):
        hit = F.coalesce(skill_match(lower_text, s, whole_word), F.lit(False))
        aggs += [F.count_if(hit).alias(f"__n{i}"), F.avg(F.when(hit, value)).alias(f"__a{i}")]
    return aggs


def _per_skill_rows(stats: DataFrame, skills: Sequence[str], by: Sequence[str]) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("Skill"),
                    F.col(f"__a{i}").alias("avg_salary"),
                    F.col(f"__n{i}").alias("job_count"),
                )
                for i, s in enumerate(skills)
            ]
        )
    )
    return stats.select(*[col(b) for b in by], rows.alias("__s")).select(
        *[col(b) for b in by], "__s.Skill", "__s.avg_salary", "__s.job_count"
    )


def skill_stats(
    df: DataFrame,
    skills: Sequence[str] = DEFAULT_SKILLS,
    by: Sequence[str] = (),
    text_col: str | None = None,
    whole_word: bool = False,
    value: str = MIDPOINT,
) -> DataFrame:
    """Per group and skill: matching rows (job_count) and their mean value (avg_salary).

    A row counts once for every skill it matches.  Groups with no match for a
    skill still get a row, with job_count 0.
    """
    text_col = text_col or find_text_column(df)
    narrow = df.select(*[col(b) for b in by], F.lower(col(text_col)).alias("__t"), col(value).alias("__v"))
    stats = narrow.groupBy(*[col(b) for b in by]).agg(
        *_skill_aggs(F.col("__t"), skills, whole_word, F.col("__v"))
    )
    return _per_skill_rows(stats, skills, by)


def top_skills(
    df: DataFrame,
    skills: Sequence[str] = DEFAULT_SKILLS,
    text_col: str | None = None,
    min_count: int = 5,
    whole_word: bool = False,
) -> DataFrame:
    """Skills with more than min_count matching rows and a non-zero mean, best paid first.

    With no qualifying skill the result is empty, with the same columns.
    """
    stats = skill_stats(df, skills, (), text_col, whole_word)
    kept = stats.where(
        (F.col("job_count") > min_count) & F.col("avg_salary").isNotNull() & (F.col("avg_salary") != 0)
    )
    return kept.select("Skill", "avg_salary", "job_count").orderBy(
        F.col("avg_salary").desc_nulls_last(), F.col("Skill").asc()
    )


def skills_named(text: Column, skills: Sequence[str] = DEFAULT_SKILLS) -> Column:
    """The skills found in a text, one to a line: a short text in which substring matching finds the same skills.

    For postings that several reports search for these skills.
    """
    lowered = F.lower(text)
    return F.concat_ws("\n", *[F.when(skill_match(lowered, s), F.lit(s)) for s in skills])


def skill_premium(
    df: DataFrame,
    skills: Sequence[str] = DEFAULT_SKILLS,
    text_col: str | None = None,
    min_count: int = 5,
) -> DataFrame:
    """top_skills plus premium = skill mean / mean over all rows - 1 (null when that mean is 0).

    The overall mean comes from the same single aggregate as the skills.
    """
    text_col = text_col or find_text_column(df)
    narrow = df.select(F.lower(col(text_col)).alias("__t"), col(MIDPOINT).alias("__v"))
    stats = narrow.agg(
        F.avg("__v").alias("__overall"), *_skill_aggs(F.col("__t"), skills, False, F.col("__v"))
    )
    rows = _per_skill_rows(stats, skills, ["__overall"])
    kept = rows.where(
        (F.col("job_count") > min_count) & F.col("avg_salary").isNotNull() & (F.col("avg_salary") != 0)
    )
    return kept.select(
        "Skill",
        "avg_salary",
        "job_count",
        (F.try_divide(F.col("avg_salary"), F.nullif(F.col("__overall"), F.lit(0.0))) - 1).alias("premium"),
    ).orderBy(F.col("avg_salary").desc_nulls_last(), F.col("Skill").asc())


def skill_by_group(
    df: DataFrame, by: str, skills: Sequence[str] = DEFAULT_SKILLS, text_col: str | None = None
) -> DataFrame:
    """Per (group, skill) with at least one matching row: job_count and avg_salary."""
    stats = skill_stats(df, skills, [by], text_col)
    return stats.where(F.col("job_count") > 0).select(col(by), "Skill", "job_count", "avg_salary")


def skill_cooccurrence(
    df: DataFrame, skills: Sequence[str] = DEFAULT_SKILLS, text_col: str | None = None
) -> DataFrame:
    """Every unordered pair of skills matched by the same row: pair_count and mean midpoint.

    Each row is reduced to the list of its skills and grouped on that, so the
    scan shuffles at most one row per distinct list per task; pairs are
    formed from the aggregated lists afterwards.
    """
    text_col = text_col or find_text_column(df)
    lowered = F.lower(col(text_col))
    matched = F.array_compact(F.array(*[F.when(skill_match(lowered, s), F.lit(s)) for s in sorted(set(skills))]))
    per_list = (
        df.select(matched.alias("__m"), col(MIDPOINT).alias("__v"))
        .groupBy("__m")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("__v").alias("__s"), F.count("__v").alias("__c"))
    )
    firsts = per_list.select("*", F.posexplode("__m").alias("__i", "skill_a"))
    found = firsts.select("*", F.explode(F.slice("__m", F.col("__i") + 2, F.size("__m"))).alias("skill_b"))
    return found.groupBy("skill_a", "skill_b").agg(
        F.sum("__n").cast("bigint").alias("pair_count"),
        F.try_divide(F.sum("__s"), F.sum("__c")).alias("avg_salary"),
    )


# ---------------------------------------------------------------- vocabulary


def prepare_terms(terms: DataFrame, term_col: str = "skill") -> DataFrame:
    """Terms with their lower-cased first word and whole-word pattern."""
    lowered = F.lower(col(term_col))
    return terms.select(
        *[col(c) for c in terms.columns],
        first_token(lowered).alias("__tok"),
        whole_word_pattern_column(col(term_col)).alias("__pat"),
    )


def term_matches(
    df: DataFrame,
    terms: DataFrame,
    text_col: str | None = None,
    term_col: str = "skill",
    carry: Sequence[str] = (MIDPOINT,),
) -> DataFrame:
    """One row per (posting, term) where the term occurs in the text as a whole word.

    Case does not matter; punctuation inside a term must match exactly.  The
    vocabulary's size is checked first: up to BROADCAST_TERMS terms, its
    first words are intersected with each posting's words and the terms are
    broadcast; beyond that, postings' words are joined to terms by a shuffle
    and nothing about the vocabulary is collected.
    """
    text_col = text_col or find_text_column(df)
    prepared = prepare_terms(terms, term_col)
    narrow = df.select(*[col(c) for c in carry], F.lower(col(text_col)).alias("__t"))
    words = tokens(F.col("__t"))
    # One bounded job checks the size: at most BROADCAST_TERMS + 1 first words reach the driver.
    sample = prepared.select("__tok").limit(BROADCAST_TERMS + 1).collect()
    if len(sample) <= BROADCAST_TERMS:
        firsts = sorted({r[0] for r in sample})
        candidates = F.array_intersect(words, F.array(*[F.lit(t) for t in firsts if t]).cast("array<string>"))
        if "" in firsts:
            # Terms without letters or digits have no first word: test them on every row.
            candidates = F.array_union(candidates, F.array(F.lit("")))
        exploded = narrow.select("*", F.explode(candidates).alias("__tok"))
        joined = exploded.join(F.broadcast(prepared), "__tok")
    else:
        exploded = narrow.select("*", F.explode(F.array_union(words, F.array(F.lit("")))).alias("__tok"))
        joined = exploded.join(prepared, "__tok")
    return joined.where(F.regexp_like(F.col("__t"), F.col("__pat"))).drop("__t", "__tok", "__pat")


def skill_lists(postings: DataFrame, terms: DataFrame, text_col: str = "job_description", term_col: str = "skill") -> DataFrame:
    """Per list of terms that some posting names: items, its rows, and sum and number of their midpoints.

    postings must come from a written table: its rows are told apart by their place in the files.
    """
    numbered = postings.withColumn("__row", F.monotonically_increasing_id())
    matches = term_matches(numbered, terms, text_col, term_col, carry=("__row", MIDPOINT))
    per_row = matches.groupBy("__row", MIDPOINT).agg(F.array_sort(F.collect_set(col(term_col))).alias("items"))
    return per_row.groupBy("items").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(MIDPOINT).alias("total"), F.count(MIDPOINT).alias("valued")
    )


def top_terms(
    df: DataFrame,
    terms: DataFrame,
    key: Sequence[str],
    text_col: str | None = None,
    term_col: str = "skill",
    min_count: int = 5,
    order_tie: str | None = None,
) -> DataFrame:
    """Per term (identified by the key columns): mean midpoint and matching rows.

    Keeps terms with more than min_count rows and a non-zero mean; ordered by
    mean descending, ties by order_tie (default the first key column).
    """
    matches = term_matches(df, terms, text_col, term_col)
    stats = matches.groupBy(*[col(k) for k in key]).agg(
        F.avg(col(MIDPOINT)).alias("avg_salary"), F.count(F.lit(1)).alias("job_count")
    )
    kept = stats.where(
        (F.col("job_count") > min_count) & F.col("avg_salary").isNotNull() & (F.col("avg_salary") != 0)
    )
    return kept.orderBy(F.col("avg_salary").desc_nulls_last(), col(order_tie or key[0]).asc())


def default_skill_terms(spark, skills: Sequence[str] = DEFAULT_SKILLS) -> DataFrame:
    """The default skill list as a small lookup table (Skill)."""
    return spark.createDataFrame([(s,) for s in skills], "Skill string")
