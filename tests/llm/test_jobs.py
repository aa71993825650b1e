"""The corpus jobs over a folder of small tables against their definitions, written out plainly.

All texts, labels and pages are made up here.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken
import xxhash

from jobscope.llm import decontamination, html_extraction, jobs, labelled_pages

WORD = re.compile(r"[^ \t-\r]+")
PLAIN = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, found string, h long, bits string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(words))


def texts() -> list[str | None]:
    passage, line, item = prose(1, 120), prose(2, 12), prose(3, 25)
    near = passage.split()
    return [
        None, "", " \n\t\n", "É", passage, passage.upper(), f"{passage} {passage}", prose(4, 30) + passage + prose(5, 30),
        " ".join([*near[:60], "changed", *near[61:]]), "a" * 900, "one # two\n\n\none # two\n" * 40,
        *(f"{prose(10 + i, 20)}\r\n\x0b {line.upper() if i % 2 else line}\t\n{line}" for i in range(7)),
        f"{prose(6, 40)}, {item.upper()}! {prose(7, 5)}", f"x {' '.join(item.split()[5:17])} y", "Short-Item", prose(8, 9000),
        "Größe, naïve café! " * 3, "日本語のテキスト 123   it's we'll",
    ]


ITEMS = [(7, prose(3, 25)), (7, prose(3, 25)), (10, "short item"), (2, " ".join(prose(3, 25).split()[4:18])), (5, None), (6, "...")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = [(i, t, ("en", "de", None)[i % 3], "s", 1, "x", 2, "y") for i, t in enumerate(texts())]
    rows = {
        "documents": documents, "benchmark": ITEMS,
        "labels": [(i, i % 2, (i + 1) % 2) for i in range(len(documents))],
        "pages": [(1, None, None), (2, "u", "<p>x")],
        "embeddings": [(i, [float(i), float(i * i)], None) for i in range(9)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def check(frame, expected: dict) -> None:
    got = {row["doc_id"]: tuple(row[c] for c in frame.columns[1:]) for row in frame.collect()}
    assert len(got) == len(expected)
    for doc, values in expected.items():
        assert got[doc][: len(values)] == values, doc


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages(spark, folder):
    data = [(t or "").encode() for t in texts()]
    starts = Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    expected = {}
    for doc, b in enumerate(data):
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if starts[b[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        expected[doc] = (len(b), sum(gone), len(re.findall(b"\1+", gone)), sha(kept))
    assert sum(e[1] > 0 for e in expected.values()) > 4
    check(jobs.repeated_passages(spark, folder), expected)


def test_near_duplicate_groups(spark, folder):
    prints = []
    for text in texts():
        words = WORD.findall((text or "").translate(PLAIN))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints.append(sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(g for g, q in zip(group, prints, strict=True) if (p ^ q).bit_count() <= 2) for p in prints]
    assert len(set(group)) < len(group)
    check(jobs.near_duplicate_groups(spark, folder), {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))})


def test_token_round_trip(spark, folder):
    ranks = dict(zip(jobs.vocabulary(), range(10**6)))
    split = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding("plain", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for doc, text in enumerate(texts()):
        ids = encoding.encode_ordinary(text or "")
        expected[doc] = (len(ids), sha(b"".join(i.to_bytes(4, "little") for i in ids)), sha((text or "").encode()))
    check(jobs.token_round_trip(spark, folder), expected)


def test_benchmark_passages(spark, folder):
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-/:-`{-\x7F]+", (text or "").translate(PLAIN))

    windows = set()
    for item, text in ITEMS:
        own = words(text)
        size = min(10, len(own))
        windows |= {(str(item), tuple(own[i : i + size])) for i in range(len(own) - size + 1) if own}
    expected = {}
    for doc, text in enumerate(texts()):
        own, items = words(text), set()
        hit = [False] * len(own)
        for item, window in windows:
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit[i : i + len(window)] = [True] * len(window)
                    items.add(item)
        expected[doc] = (len(own), sum(hit), len(items), sha(",".join(sorted(items)).encode()), any(hit))
    assert sum(e[4] for e in expected.values()) == 3
    check(jobs.benchmark_passages(spark, folder), expected)


def test_document_quality(spark, folder):
    expected = {}
    for doc, text in enumerate(texts()):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, run in enumerate(runs) if Counter(runs)[run] > 1 for k in range(5)} if len(runs) < 2000 else set()
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        expected[doc] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
    found = jobs.document_quality(spark, folder)
    check(found, expected)
    assert found.filter("base_failed and kept or kept is null").count() == 0


def test_shared_line_removal(spark, folder):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\f\r").translate(PLAIN)

    lines = {doc: (text or "").split("\n") for doc, text in enumerate(texts())}
    holders: dict[str, set[int]] = {}
    for doc, own in lines.items():
        for line in own:
            holders.setdefault(key(line), set()).add(doc)
    gone = {k: max(docs) for k, docs in holders.items() if len(k) >= 40 and len(docs) >= 5}
    expected = {}
    for doc, own in lines.items():
        kept = [line for line in own if gone.get(key(line), doc) == doc]
        expected[doc] = (len(own), len(own) - len(kept), sha("\n".join(kept).encode()))
    assert sum(e[1] > 0 for e in expected.values()) == 6
    check(jobs.shared_line_removal(spark, folder), expected)


@pytest.mark.parametrize("name, folds, out", [("document_languages", 4, 2), ("document_toxicity", 5, 0), ("document_quality_scores", 3, 1)])
def test_models_score_every_document(spark, folder, name, folds, out):
    found = getattr(jobs, name)(spark, folder)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert sorted(rows) == list(range(len(texts())))
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % folds == out) and 0 <= r["score"] <= 1 for i, r in rows.items())
    if "predicted" in found.columns:
        assert all(r["predicted"] == (r["score"] >= 0.5) for r in rows.values())
    else:
        assert rows[0]["lang_pred"] == rows[2]["lang_pred"] == "und"


def test_every_job_takes_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (
        jobs.repeated_passages, jobs.near_duplicate_groups, jobs.token_round_trip, jobs.document_languages, jobs.benchmark_passages,
        jobs.document_quality, jobs.shared_line_removal, jobs.document_toxicity, jobs.page_texts, jobs.document_licences,
        jobs.whitened_embeddings, jobs.benchmark_search, jobs.document_quality_scores,
    ):
        assert job(spark, str(tmp_path)).collect() == [], job.__name__


def test_a_clean_text_in_a_language_without_stop_words_is_kept(spark, tmp_path):
    polish = "Wczoraj późnym wieczorem zobaczyliśmy nad rzeką trzy łodzie, które powoli płynęły w stronę miasta. Nikt się nie śpieszył."
    listed = " ".join(f"river{i} stone green" for i in range(9))
    spark.createDataFrame([(1, polish), (2, listed)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["doc_id"]: r["kept"] for r in jobs.document_quality(spark, str(tmp_path)).collect()} == {1: True, 2: False}


def test_a_line_costs_no_digest_of_the_whole_text(spark):
    from jobscope.llm import line_dedup

    lines = 60_000
    text = "\n".join(prose(i % 50, 12) for i in range(lines))
    documents = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
    [row] = line_dedup.drop_shared_lines(documents, counts="found").filter("doc_id = 0").collect()
    assert row["found"]["n_lines"] == lines and row["found"]["n_dropped"] > 0.9 * lines


@pytest.fixture(scope="module")
def page_model():
    return html_extraction.train(labelled_pages.labelled_pages())


def test_marginals_equal_enumeration(page_model):
    page = '<div class="post"><p>Some text here</p><a>link</a></div><div class="menu">Home</div>'
    nodes = html_extraction.Tree(page).nodes
    own = [sum(page_model.weight.get(t, 0.0) for t in traits) for traits in html_extraction.traits(nodes)]

    total, content = 0.0, [0.0] * len(nodes)
    for states in itertools.product((0, 1), repeat=len(nodes) - 1):
        states = (0, *states)
        weight = math.exp(sum(w for w, s in zip(own[1:], states[1:], strict=True) if s))
        weight *= math.prod(page_model.step[states[n.parent]][s] for n, s in zip(nodes[1:], states[1:], strict=True))
        total += weight
        content = [c + weight * s for c, s in zip(content, states, strict=True)]
    assert html_extraction.marginals(nodes, page_model)[1:] == pytest.approx([c / total for c in content[1:]])


def test_comments_under_unknown_names_are_dropped(page_model):
    body = f"<h1>Title</h1><p>{prose(1, 60)}</p><p>{prose(2, 40)}</p>"
    expected = f"Title\n{prose(1, 60)}\n{prose(2, 40)}"
    for name in ("responses", "visitor-voices", "jp-relatedposts", "wall"):
        comments = f'<section class="{name}"><h2>Voices</h2><div class="entry-x"><p>{prose(3, 30)}</p></div><div><p>ok</p></div></section>'
        for page in (f"<article>{body}</article>{comments}", f"<main><article>{body}</article>{comments}</main>"):
            assert html_extraction.main_text(f"<html><body><nav><a>x</a></nav>{page}</body></html>", page_model) == expected, name


def test_stray_tags_take_no_time(page_model):
    assert html_extraction.main_text("<i>" * 50_000 + "</b>" * 50_000 + "<hr>" * 50_000, page_model) == ""


def longest_plainly(text: list[str], item: list[str]) -> tuple[int, int, int] | None:
    """Words, place in the text and place in the item of their longest common run, the first of equal ones."""
    best = None
    for i in range(len(text)):
        for j in range(len(item)):
            n = 0
            while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]:
                n += 1
            if n and (best is None or n > best[0]):
                best = (n, i, j)
    return best


@pytest.mark.parametrize("block_words", [10**6, 40])
def test_longest_matches_have_their_item_and_place(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    draw = random.Random(9)
    items = {str(i): prose(50 + i, 30).split() for i in range(5)} | {"5": ["two", "words"]}
    documents = []
    for doc in range(12):
        parts = prose(80 + doc, 9).split()
        for own in draw.choices(list(items.values()), k=3):
            low = draw.randrange(15)
            parts += own[low : low + draw.randint(8, 30)] + prose(100 + doc, draw.choice([0, 0, 3])).split()
        documents.append((doc, " ".join(parts), "x", "y", "z"))
    documents += [(12, None, "x", "y", "z"), documents[0]]
    frame = spark.createDataFrame(documents, "doc_id long, text string, low_ string, merged_ string, scanned_ string")
    asked = spark.createDataFrame([(int(i), " ".join(own)) for i, own in items.items()], "item_id long, text string")
    found = decontamination.find_passages(frame, asked)
    assert found.columns == [*frame.columns, "found"]
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(d[0] for d in documents)
    for row in rows:
        words, hit, expected = (row["text"] or "").split(), set(), []
        for name, own in items.items():
            size = min(10, len(own))
            at = [i for i in range(len(words)) for j in range(len(own) - size + 1) if words[i : i + size] == own[j : j + size]]
            hit.update(i + k for i in at for k in range(size))
            if at:
                n, place, item_place = longest_plainly(words, own)
                expected.append((name, place, item_place, n))
        assert [tuple(m) for m in row["found"]["matches"]] == expected
        assert (row["found"]["n_words"], row["found"]["n_hit"]) == (len(words), len(hit))
