"""Quality rules for texts, evaluated as one Spark projection.

``RULES`` is a table of thresholds over measures of a text's length, signs, stop words
and lines.  It is compiled into a single boolean expression, so the rules run inside the
scan of the documents, without shuffles and without user functions.

Stop words are known for a few languages.  A text with letters that none of them has is in
another language; its share of stop words is null, and a null measure breaks no rule.

Results for odd rows: a null or empty text has no words, so all counts are zero and it
is not kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.frames import free_name

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Common words of English, German, French and Spanish, a few for each.
STOP_WORDS = (
    "a and as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine für ist mit nicht sich sie und von zu auf "
    "au aux avec dans de du elle en est et la le les par pour que qui sur un une "
    "con del el esto las lo los no para por se su una y"
).split()
#: Letters of these languages, and the share of other letters from which a text is in none of them.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâäæçèéêëíîïñóôöùúûüÿœ"
OTHER_LETTERS = 0.01
REPEAT_WORDS = 5

#: Measure, least and greatest value of a text worth keeping; None leaves a side open.
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_chars", 2, 12),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.08, None),
    ("upper_share", None, 0.3),
    ("letter_share", 0.4, None),
    ("duplicate_line_share", None, 0.5),
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def characters_of(text: Column, characters: str) -> Column:
    """How many of the text's characters are among the given ones."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(words: Column, size: int = REPEAT_WORDS) -> Column:
    """Words inside runs of ``size`` words that the text has more than once."""

    def covered(runs: Column) -> Column:
        """Runs as (hash, place), in order of the hash: count the words under repeated ones."""
        same = lambda i, j: F.get(runs, i)["h"] == F.get(runs, j)["h"]
        places = F.array_sort(
            F.transform(
                F.filter(runs, lambda r, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))),
                lambda r: r["i"],
            )
        )
        return bound(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - x, F.lit(size)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    def counted(found: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(found) - size),
            lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(size))),
        )
        return bound(
            runs,
            lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(
                bound(F.sort_array(F.transform(r, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)
            ),
        )

    return F.when(F.size(words) > size, bound(words, counted)).otherwise(F.lit(0).cast("long"))


def measure(documents: DataFrame, text_col: str = "text", measures: str = "measures") -> DataFrame:
    """The documents with one more struct column, ``measures``: the counts and the ratios of RULES.

    Raises ValueError if the documents have a column of that name already.
    """
    if measures.lower() in {c.lower() for c in documents.columns}:
        raise ValueError(f"the documents have a column {measures!r}; name another one for the measures")
    text, words, lines, letters, counts = (
        free_name(documents, n) for n in ("text_", "words_", "lines_", "letters_", "counts_")
    )
    value = F.col(text)
    spaced = F.trim(F.translate(value, SPACES, " " * len(SPACES)))
    measured = documents.withColumn(text, F.coalesce(F.col(text_col), F.lit(""))).withColumns(
        {
            words: F.array_remove(F.split(spaced, " +"), ""),
            lines: F.filter(F.split(value, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0),
            letters: F.regexp_replace(value, r"[^\p{L}]+", ""),
        }
    )
    n_words = F.size(words).cast("long")
    stops = F.size(F.filter(words, lambda w: F.lower(F.translate(w, ".,;:!?", "")).isin(STOP_WORDS)))
    measured = measured.withColumn(
        counts,
        F.struct(
            n_words.alias("n_words"),
            F.length(F.translate(value, SPACES, "")).cast("long").alias("word_chars"),
            characters_of(value, SYMBOLS).alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col(words)).alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            stops.alias("n_stops"),
            F.length(F.regexp_replace(value, r"[^\p{Lu}]+", "")).alias("n_upper"),
            F.length(letters).alias("n_letters"),
            F.length(F.translate(letters, LETTERS + LETTERS.replace("ß", "").upper(), "")).alias("n_other_letters"),
        ),
    )
    of = lambda name: F.col(f"{counts}.{name}")
    ratios = {
        "mean_word_chars": ratio(of("word_chars"), of("n_words")),
        "symbols_per_word": ratio(of("n_symbols"), of("n_words")),
        "stop_word_share": F.when(
            of("n_other_letters") <= OTHER_LETTERS * of("n_letters"), ratio(of("n_stops"), of("n_words"))
        ),
        "upper_share": ratio(of("n_upper"), of("n_letters")),
        "letter_share": ratio(of("n_letters"), of("word_chars")),
        "duplicate_line_share": ratio(of("n_dup_lines"), of("n_lines")),
    }
    return measured.withColumn(
        measures,
        F.struct(
            *(of(n).alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            *(v.alias(k) for k, v in ratios.items()),
        ),
    ).drop(text, words, lines, letters, counts)


def too_short_or_repetitive(measures: str = "measures") -> Column:
    """Under ten words, or over a fifth of the words in repeated five-word runs."""
    of = lambda name: F.col(f"{measures}.{name}")
    return (of("n_words") < 10) | (100 * of("n_repeat_words") > 20 * of("n_words"))


def passes(rules: tuple[tuple[str, float | None, float | None], ...] = RULES, measures: str = "measures") -> Column:
    """The table of thresholds as one boolean expression; a null measure passes."""
    verdict = F.lit(True)
    for name, least, most in rules:
        value = F.col(f"{measures}.{name}")
        if least is not None:
            verdict = verdict & F.coalesce(value >= least, F.lit(True))
        if most is not None:
            verdict = verdict & F.coalesce(value <= most, F.lit(True))
    return verdict
