"""Quality scores from how well a text compresses beside good and beside bad texts.

One zstandard dictionary is built from texts labelled good and one from texts labelled
bad.  A text is compressed with each, piece by piece, so that a long text leans on the
dictionaries to its end.  The difference of the two sizes, per byte of text, becomes a
probability by a logistic curve fitted to labelled texts that neither dictionary holds.

Results for odd rows: a null or empty text has the score of an average text; labels other
than 0 and 1 are ignored; a document labelled more than once counts as bad if any label
says so; where a class has no labels, every score is the share of good ones (0.5 without
any label).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most labelled documents of each class to learn from: those with the smallest hashed ids.
LABELLED_ROWS = 12_000
#: Bytes of a piece, most pieces of each class in its dictionary's sample, and the dictionary's size.
PIECE_BYTES = 512
SAMPLE_PIECES = 16_384
DICTIONARY_BYTES = 262_144
LEVEL = 3
#: An average text of so many bytes is added to each text, so that a few words decide little.
AVERAGE_BYTES = 32


@dataclass
class Model:
    good: bytes
    bad: bytes
    typical: float
    intercept: float
    slope: float


def pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of what the samples repeat; the samples themselves if they are too few to tell."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=False, write_content_size=False,
        write_dict_id=False,
    )


def compressed_difference(text: Column | str, good: bytes, bad: bytes) -> Column:
    """Struct of a text's bytes, and how many more of them the bad dictionary leaves than the good one."""

    @F.pandas_udf("bytes long, saved long")
    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with_good, with_bad = compressor(good), compressor(bad)
        for batch in batches:
            rows = []
            for text in batch:
                parts = pieces(text)
                saved = sum(len(with_bad.compress(p)) - len(with_good.compress(p)) for p in parts)
                rows.append((sum(map(len, parts)), saved))
            yield pd.DataFrame(rows, columns=["bytes", "saved"], dtype="int64")

    return compare(text)


def fit_logistic(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the label's log-odds, by Newton's method with a weak pull to 0."""
    inputs, weights = np.column_stack((np.ones(len(x)), x)), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -35, 35)))
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        weights = weights + np.linalg.solve(curvature, inputs.T @ (label - p) - 1e-3 * weights)
    return float(weights[0]), float(weights[1])


def labelled_texts(
    documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int
) -> DataFrame:
    """Distinct labelled texts with their digest and label, from a bounded number of documents per class."""
    known = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(label_col).cast("int").alias("good"))
    )
    good, bad = (known.filter(F.col("good") == g).orderBy(F.xxhash64("id"), "id").limit(rows) for g in (1, 0))
    chosen = good.unionByName(bad)
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (
        texts.join(F.broadcast(chosen), "id")
        .groupBy(F.xxhash64("text").alias("digest"))
        .agg(F.first("text").alias("text"), F.min("good").alias("good"))
    )


def dictionaries(texts: DataFrame) -> dict[int, bytes]:
    """A dictionary per class, each built in a task of its own from a bounded number of pieces."""
    cut = F.pandas_udf(lambda batch: batch.map(pieces), "array<binary>")
    by_class = Window.partitionBy("good").orderBy(F.xxhash64("piece"), "piece")
    sample = (
        texts.select("good", F.explode(cut("text")).alias("piece"))
        .distinct()
        .withColumn("place", F.row_number().over(by_class))
        .filter(F.col("place") <= SAMPLE_PIECES)
    )

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        samples = [bytes(p) for p in rows.sort_values("place")["piece"]]
        return pd.DataFrame({"good": rows["good"].iloc[:1], "dictionary": [build_dictionary(samples)]})

    built = sample.groupBy("good").applyInPandas(build, "good int, dictionary binary")
    return {row["good"]: bytes(row["dictionary"]) for row in built.collect()}


def train(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", rows: int = LABELLED_ROWS,
) -> Model:
    """Both dictionaries from one half of the labelled texts, and the curve from the other half."""
    texts = labelled_texts(documents, labels, id_col, text_col, label_col, rows)
    in_dictionary = F.col("digest") % 2 == 0
    built = dictionaries(texts.filter(in_dictionary))
    good, bad = built.get(1, b""), built.get(0, b"")
    measured = (
        texts.filter(~in_dictionary)
        .select("good", compressed_difference("text", good, bad).alias("sizes"))
        .select("good", "sizes.*")
        .toPandas()
    )
    label, size, saved = (measured[c].to_numpy(np.float64) for c in ("good", "bytes", "saved"))
    typical = float(saved.sum() / max(size.sum(), 1))
    if not built or not len(label) or label.min() == label.max():
        share = label.mean() if len(label) else 0.5
        return Model(good, bad, typical, float(np.log((share + 1e-9) / (1 - share + 1e-9))), 0.0)
    return Model(good, bad, typical, *fit_logistic((saved + AVERAGE_BYTES * typical) / (size + AVERAGE_BYTES), label))


def quality(text: Column | str, model: Model) -> Column:
    """The probability, from 0 to 1, that a text is good."""
    sizes = compressed_difference(text, model.good, model.bad)
    per_byte = (sizes["saved"] + AVERAGE_BYTES * model.typical) / (sizes["bytes"] + AVERAGE_BYTES)
    return 1 / (1 + F.exp(-(model.intercept + model.slope * per_byte)))
