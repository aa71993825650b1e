"""Whitening, ranked search and compression quality against plain versions.  All rows are made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobscope.llm import compression_quality, ranked_search, whitening

VECTORS = "vec_id long, embedding array<double>, component string, x string"


def whitened(spark, vectors: list) -> dict[int, list]:
    rows = spark.createDataFrame([(i, v, "a", "b") for i, v in enumerate(vectors)], VECTORS)
    found: dict[int, list] = {}
    for row in sorted(whitening.whiten(rows).collect(), key=lambda r: r["component"]):
        found.setdefault(row["id"], []).append(row)
    return found


def test_whitening_equals_the_covariances_eigenvectors(spark):
    draw = np.random.default_rng(5)
    usable = (draw.normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    usable += usable[:20]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1.0] * 5]
    found = whitened(spark, usable + odd)
    assert sorted(found) == list(range(len(usable)))

    x = np.floor(256 * np.array(usable)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert [int(rows[0]["deviation"]) for rows in found.values()] == ((n * x - sums) ** 2).sum(1).tolist()
    for k in range(whitening.COMPONENTS):
        expected = (x - sums / n) @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        got = np.array([found[i][k]["whitened"] for i in range(len(usable))])
        assert np.abs(got * np.sign(got @ expected) - expected).max() < 1e-9
        row = found[0][k]
        assert (row["component"], row["n"]) == (k + 1, n)
        assert row["explained"] == pytest.approx(values[-1 - k] / values.sum())
        assert row["identity_error"] < 1e-9


def test_repeated_and_missing_variance(spark):
    # Two directions of equal variance, a third without any.
    square = whitened(spark, [[1.0, 1.0, 7.0], [1.0, -1.0, 7.0], [-1.0, 1.0, 7.0], [-1.0, -1.0, 7.0]])
    points = np.array([[r["whitened"] for r in rows] for rows in square.values()])
    assert points.shape == (4, 2)
    assert np.allclose(points.T @ points / 4, np.eye(2))
    line = whitened(spark, [[0.0, 0.0], [3.0, 4.0]])
    assert [abs(r["whitened"]) for rows in line.values() for r in rows] == pytest.approx([1.0, 1.0])
    assert whitened(spark, [[1.0, 2.0]] * 3) == whitened(spark, [None]) == whitened(spark, []) == {}


def test_the_polynomial_and_its_largest_roots_are_exact(spark):
    # Roots 9, 9, 4 and 0 in a basis that hides them, times 36 to stay whole.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = turn.dot(np.diag([81, 81, 36, 0]).astype(object)).dot(turn.T)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    expected = [1]
    for root in (324, 324, 144, 0):
        expected = [a - root * b for a, b in zip([0, *expected], [*expected, 0], strict=True)]
    assert polynomial == expected
    assert whitening.largest_roots(polynomial, 9) == [324, 324, 144, 0]


def test_very_large_entries_keep_sums_exact():
    x = np.array([[2**62, 3], [2**62, -5]], np.int64)
    assert whitening.exact_product(x).tolist() == [[2**125, -2 * 2**62], [-2 * 2**62, 34]]


WORDS = re.compile(r"[^\x00-/:-@\[-`{-\x7F]+")


def terms(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_plainly(documents: list, items: dict, best: int) -> set:
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    sizes = [sum(c.values()) for _, c in counted]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, c in counted for t in c)
    found = set()
    for item, words in items.items():
        scores = []
        for (doc, count), size in zip(counted, sizes, strict=True):
            length = 100 - 25 + 25 * size * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * length))
                for t in words
            )
            if score:
                scores.append((-score, math.inf if doc is None else doc))
        found |= {(item, i, None if doc == math.inf else doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:best], 1)}
    return found


@pytest.mark.parametrize("block_terms", [500_000, 4])
def test_search_ranks_as_a_plain_scan_does(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    draw = random.Random(3)
    vocabulary = ["the", "The", "of", "GRÜßE", "x1", "naïve", *(f"w{i}" for i in range(40))]
    documents = [(i // 2 if i < 8 else i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 60)))) for i in range(80)]
    documents += [(200 + i, "the same, the same!") for i in range(9)]
    documents += [(None, "w1 w2 w3"), (300, None), (301, ""), (302, "-- --"), (303, "w7 " * 30_000)]
    items = [(1, "the w1 w1, x1"), (2, "Naïve grÜße"), (3, "absent"), (4, None), (5, "same"), (5, "same"), (6, "w2"), (6, "w3"), (None, "w7")]
    pooled = {1: terms(items[0][1]), 2: terms(items[1][1]), 5: ["same"], 6: ["w2", "w3"], None: ["w7"]}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in documents], "doc_id long, text string, item string, term string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.search(docs.repartition(5), asked, best=7)
    assert {tuple(r) for r in got.collect()} == ranked_plainly(documents, pooled, 7)
    assert ranked_search.search(docs.limit(0), asked).count() == ranked_search.search(docs, asked.limit(0)).count() == 0


def made_up(good: bool, seed: int) -> str:
    draw = random.Random(seed)
    words = ["river", "stone", "house", "walks", "under", "green", "evening", "light"]
    if good:
        return " ".join(f"The {draw.choice(words)} {draw.choice(words)} the {draw.choice(words)}." for _ in range(draw.randint(5, 60)))
    return " | ".join(draw.choice(words).upper() + "$$" for _ in range(draw.randint(10, 150)))


def test_compression_tells_good_from_bad_texts(spark):
    texts = [(i, made_up(i % 3 > 0, i)) for i in range(300)] + [(900, None), (901, ""), (902, made_up(True, 7) * 300)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, good string")
    labels = [(i, int(i % 3 > 0)) for i in range(200)] + [(0, 1), (5, 7), (6, None), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")

    def scores(known) -> dict[int, float]:
        model = compression_quality.train(documents, known)
        return {r[0]: r[1] for r in documents.select("doc_id", compression_quality.quality("text", model)).collect()}

    found = scores(labels)
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert found[900] == found[901] and found[902] > 0.5
    assert all(0 <= s <= 1 for s in found.values())
    assert set(scores(labels.limit(0)).values()) == {0.5}
    assert min(scores(labels.filter("quality = 1 and doc_id > 0")).values()) > 0.99
    assert documents.limit(0).select(compression_quality.quality("text", compression_quality.train(documents.limit(0), labels))).count() == 0
