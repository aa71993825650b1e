"""Ranked lexical search for many items at once over all documents.

The search runs in reverse: the items' terms form an inverted index that every task
holds, and the documents stream through it.  Each task keeps the best documents of each
item in a bounded heap, and the tasks' heaps are merged at the end.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
A term weighs more the fewer documents hold it; its count in a document adds less with
each repetition, and less in documents that are longer than the average.  All scores are
integers, so they do not depend on how the documents are split.

Items are dealt to blocks by a hash so that an index holds about ``BLOCK_TERMS`` terms of
items; the documents are read twice for each block.

Results for odd rows: a null or empty text has no terms, is never found and finds nothing;
documents that share an id are ranked each on its own, one without an id after the others
of its score; texts of items that share an id (or have none) form one item, equal texts once.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.decontamination import split_words
from jobscope.plans.workspace import written

BEST = 20
#: Distinct terms of items, counted per item, that one index holds.
BLOCK_TERMS = 500_000

#: Rows of the statistics that are not about a term.
DOCUMENTS, TERMS = -1, -2


@dataclass
class Index:
    """An inverted index over items: each term's number, and by that number its items and uses in them."""

    numbers: dict[bytes, int]
    items: list[np.ndarray]
    uses: list[np.ndarray]
    size: int


def item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """How often each item uses each of its terms: (item, term, uses)."""
    count = F.pandas_udf(lambda batch: batch.map(lambda text: dict(Counter(split_words(text)))), "map<binary,long>")
    return (
        items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
        .distinct()
        .select("item", F.explode(count("text")).alias("term", "uses"))
        .groupBy("item", "term")
        .agg(F.sum("uses").alias("uses"))
    )


def make_index(rows: pd.DataFrame, size: int) -> Index:
    """The index of so many items from rows (number, term, uses), where number is that of the item."""
    numbers, items, uses = {}, [], []
    for term, own in rows.groupby("term", sort=False):
        numbers[bytes(term)] = len(items)
        items.append(own["number"].to_numpy(np.int64))
        uses.append(own["uses"].to_numpy(np.int64))
    return Index(numbers, items, uses, size)


def term_statistics(documents: DataFrame, index: Index) -> dict[int, int]:
    """By term number, the documents that hold it; and how many documents and terms there are."""
    shared = documents.sparkSession.sparkContext.broadcast(index.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found = shared.value, Counter()
        for batch in batches:
            for text in batch.column("text"):
                words = split_words(text.as_py())
                if words:
                    found[DOCUMENTS] += 1
                    found[TERMS] += len(words)
                    found.update(numbers[w] for w in numbers.keys() & set(words))
        yield pa.RecordBatch.from_pydict({"term": pa.array(found, pa.int64()), "n": pa.array(found.values(), pa.int64())})

    counted = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {row["term"]: row["n"] for row in counted.toLocalIterator()}


def weighted(index: Index, statistics: dict[int, int]) -> Index:
    """The index with the terms' weights multiplied into their uses."""
    documents = statistics.get(DOCUMENTS, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * statistics.get(t, 0) + 1))) for t in range(len(index.uses))]
    return Index(index.numbers, index.items, [u * w for u, w in zip(index.uses, weights, strict=True)], index.size)


def best_documents(documents: DataFrame, index: Index, statistics: dict[int, int], best: int) -> DataFrame:
    """Each task's best documents of each item: (number, doc, score)."""
    shared = documents.sparkSession.sparkContext.broadcast(index)
    n_documents, n_terms = statistics.get(DOCUMENTS, 0), statistics.get(TERMS, 0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        heaps: list[list[tuple[int, float]]] = [[] for _ in range(known.size)]
        least = np.zeros(known.size, np.int64)
        for batch in batches:
            for doc, text in zip(batch.column("doc"), batch.column("text"), strict=True):
                words = split_words(text.as_py())
                counts = Counter(words)
                length = 75 + 25 * len(words) * n_documents // max(n_terms, 1)
                scores = np.zeros(known.size, np.int64)
                for word in known.numbers.keys() & counts.keys():
                    term, uses = known.numbers[word], counts[word]
                    scores[known.items[term]] += known.uses[term] * (10**9 * uses // (1000 * uses + 12 * length))
                doc = doc.as_py()
                place = -math.inf if doc is None else -doc
                for item in np.flatnonzero((scores > 0) & (scores >= least)):
                    heap, entry = heaps[item], (int(scores[item]), place)
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == best:
                        least[item] = heap[0][0]
        found = [(i, None if place == -math.inf else -place, score) for i, heap in enumerate(heaps) for score, place in heap]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["number", "doc", "score"])

    return documents.mapInArrow(search, "number long, doc long, score long")


def search(
    documents: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The best documents of each item: (item, rank, doc, score), rank 1 first.

    Document ids are integers.  Equal scores are ranked by ascending id.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    terms = written(item_terms(items, item_col, item_text_col), "item-terms")
    blocks = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    results = []
    for block in range(blocks):
        own = terms.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        names = own["item"].combine_chunks().dictionary_encode("encode")
        rows = {"number": names.indices.to_numpy(), "term": own["term"].to_pylist(), "uses": own["uses"].to_numpy()}
        index = make_index(pd.DataFrame(rows), len(names.dictionary))
        statistics = term_statistics(texts, index)
        heaps = best_documents(texts, weighted(index, statistics), statistics, best)
        ranked = heaps.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
        named = items.sparkSession.createDataFrame(
            pa.table({"number": np.arange(len(names.dictionary)), "item": names.dictionary})
        )
        results.append(written(ranked.join(F.broadcast(named), "number").select("item", "rank", "doc", "score"), "ranked"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
