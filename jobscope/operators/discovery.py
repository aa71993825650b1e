"""New skill terms, learned from how job descriptions name known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import col

#: A term's longest length in words, and the words before and after it that make its surroundings.
TERM_WORDS = 4
BEFORE, AFTER = 3, 2
#: Ends of a sentence; a point inside a term, as in Node.js, is not one.
SENTENCE_END = r"[.!?:;](?=\s|$)|[\r\n]+"


def fillings(texts: DataFrame, text_col: str) -> DataFrame:
    """Every run of up to TERM_WORDS words in the texts' distinct sentences, with its surroundings: (frame, term)."""
    sentences = texts.select(F.explode(F.split(col(text_col), SENTENCE_END)).alias("sentence")).distinct()
    words = F.filter(F.split("sentence", r"[\s,()]+"), lambda w: w != "")
    edge = lambda mark, n: F.array(*[F.lit(mark)] * n)
    runs = (
        sentences.select(words.alias("words"))
        .where(F.size("words") > 0)
        .select("words", F.concat(edge("<", BEFORE), F.transform("words", F.lower), edge(">", AFTER)).alias("padded"))
        .select("words", "padded", F.posexplode("words").alias("at", "word"))
        .select("words", "padded", "at", F.explode(F.sequence(F.lit(1), F.lit(TERM_WORDS))).alias("n"))
        .where(F.col("at") + F.col("n") <= F.size("words"))
    )
    before = F.slice("padded", F.col("at") + 1, BEFORE)
    after = F.slice("padded", F.col("at") + F.col("n") + BEFORE + 1, AFTER)
    term: Column = F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " ")
    return runs.select(F.xxhash64(before, after).alias("frame"), term.alias("term"))


def discover_terms(
    texts: DataFrame, known: DataFrame, text_col: str = "job_description", term_col: str = "skill", min_known: int = 3, min_frames: int = 2
) -> DataFrame:
    """Terms that stand where known terms do, under the name term_col.

    Surroundings count once min_known known terms were found in them, and a term once it
    stands in min_frames of those.  Letter case is ignored; a term is returned as some text
    writes it.
    """
    own = fillings(texts, text_col).groupBy("frame", F.lower("term").alias("lowered")).agg(F.min("term").alias("term"))
    names = known.select(F.lower(col(term_col)).alias("lowered")).distinct().withColumn("known", F.lit(True))
    marked = own.join(names, "lowered", "left")
    frames = marked.groupBy("frame").agg(F.count("known").alias("n")).where(F.col("n") >= min_known).select("frame")
    return (
        marked.where("known is null")
        .join(frames, "frame")
        .groupBy("lowered")
        .agg(F.min("term").alias(term_col), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_frames)
        .select(term_col)
    )
