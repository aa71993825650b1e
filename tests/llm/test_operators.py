"""Corpus operators against brute-force versions over small texts, all made up here."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from jobscope.llm import (
    bpe, decontamination, html_extraction, jobs, language_id, licence_scan, line_dedup, quality_rules, simhash_dedup,
    substring_dedup, toxicity,
)
from jobscope.operators.components import components
from jobscope.llm.labelled_pages import labelled_pages

SCHEMA = "doc_id long, text string, ids string, found string, h long, n_lines string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def texts() -> list[str | None]:
    passage, line = prose(1, 120), prose(2, 12)
    near = passage.split()
    return [
        None, "", " \n\t", "é", "word", passage, passage, passage + " tail", prose(3, 40) + passage + prose(4, 40),
        " ".join([*near[:60], "changed", *near[61:]]), "a" * 3000, "ab" * 900 + "\n" + "=" * 700,
        *(f"{prose(10 + i, 30)}\n  {line.upper() if i % 2 else line}\t\n{line}" for i in range(7)),
        prose(5, 30_000), "Größe, naïve café!\r\n" * 3, "日本語のテキスト 123   it's we'll",
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x", "y", 1, "z") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def test_repeated_passages_go_wherever_they_stand(documents):
    length, found = 400, Counter()
    data = [(t or "").encode() for t in texts()]
    for b in data:
        found.update(b[i : i + length] for i in range(len(b) - length + 1))
    got = by_id(substring_dedup.remove_repeats(documents))
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for at in range(len(b) - length + 1):
            if found[b[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        assert got[i]["kept"] == bytes(c for c, g in zip(b, gone, strict=True) if not g)
        assert [(s["start"], s["end"]) for s in got[i]["spans"]] == [m.span() for m in re.finditer(b"\1+", gone)]


@pytest.mark.parametrize("name, value", [("LARGE_BUCKET", 0), ("COMPARED_BYTES", 0), ("FREQUENT_SHARE", 10**9), ("FREQUENT_SHARE", 1)])
def test_split_work_gives_the_same_runs(documents, monkeypatch, name, value):
    plain = by_id(substring_dedup.remove_repeats(documents))
    monkeypatch.setattr(substring_dedup, name, value)
    assert by_id(substring_dedup.remove_repeats(documents)) == plain


@pytest.mark.parametrize("paired", [1000, 1])
def test_near_duplicates_link_all_close_fingerprints(documents, monkeypatch, paired):
    monkeypatch.setattr(simhash_dedup, "PAIRED_CELL", paired)
    prints = [simhash_dedup.simhash(t) for t in texts()]
    group = list(range(len(prints)))
    for _ in prints:
        group = [
            min(g for g, q in zip(group, prints, strict=True) if ((p ^ q) & (2**64 - 1)).bit_count() <= 2) for p in prints
        ]
    got = by_id(simhash_dedup.near_duplicates(documents))
    assert [got[i]["component_id"] for i in range(len(prints))] == group
    kept = simhash_dedup.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_one_document_stays_of_each_group_whatever_the_ids(spark):
    a, b, c, d = (prose(i, 80) for i in range(20, 24))
    rows = [(1, a), (1, b), (1, b), (2, a), (None, b), (None, c), (None, c), (None, d), (3, d), (None, None)]
    kept = simhash_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (1, b), (None, c), (3, d), (None, None)])


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert all(found[i] == 0 for i in range(1, 61)) and found[100] == 99


def test_tokens_equal_those_of_the_public_encoder(documents):
    tokens = jobs.vocabulary()
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    both = documents.select("doc_id", bpe.round_trip("text", tokens).alias("r"), bpe.encode("text", tokens).alias("e"))
    got = by_id(both.withColumn("d", bpe.decode("e", tokens)))
    for i, text in enumerate(texts()):
        want = b"".join(t.to_bytes(4, "little") for t in known.encode_ordinary(text or ""))
        assert got[i]["r"]["ids"] == got[i]["e"] == want
        assert got[i]["r"]["decoded"] == got[i]["d"] == (text or "").encode()


@pytest.mark.parametrize("block", [1_000_000, 20])
def test_benchmark_passages_are_found_with_their_places(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    words = texts()[5].upper().split()
    items = [(1, " - ".join(words[20:45])), (1, "word"), (None, " ".join(words[40:52])), (2, None), (3, prose(99, 30))]
    windows = defaultdict(set)
    for name, text in items:
        own = decontamination.split_words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add("null" if name is None else str(name))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontamination.find_passages(documents, bench, "r"))
    for i, text in enumerate(texts()):
        own, hit, names = decontamination.split_words(text), set(), set()
        for window, found in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= found
        assert (got[i]["r"]["n_words"], got[i]["r"]["n_hit"], got[i]["r"]["items"]) == (len(own), len(hit), sorted(names))
    clean = decontamination.remove_contaminated(documents, bench)
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i in got if not got[i]["r"]["contaminated"]}


def test_quality_measures_count_whole_texts(documents):
    got = by_id(quality_rules.measure(documents.select("doc_id", "text")))
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        under = {j + k for j in range(len(words) - 4) if runs[tuple(words[j : j + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        own = got[i]["measures"]
        assert (own["n_words"], own["word_chars"]) == (len(words), sum(map(len, words)))
        assert (own["n_dup_lines"], own["n_repeat_words"]) == (len(lines) - len(set(lines)), len(under))


def test_shared_lines_stay_in_the_last_document(documents):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\r\x0b\x0c"))

    held = defaultdict(set)
    for i, text in enumerate(texts()):
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    kept = line_dedup.drop_shared_lines(documents, counts="counts")
    got = by_id(kept)
    assert kept.columns == [*documents.columns, "counts"]
    for i, text in enumerate(texts()):
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or max(held[key(x)]) == i]
        assert got[i]["text"] == "\n".join(stay)
        assert tuple(got[i]["counts"]) == (len(lines), len(lines) - len(stay))


def test_language_distances_equal_ranks_compared_one_by_one(spark):
    size = 30

    def ranked(written: list[str]) -> list[str]:
        counts: Counter[str] = Counter()
        for text in written:
            plain = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
            counts.update(plain[i : i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1))
        del counts[" "]
        return sorted(counts, key=lambda g: (-counts[g], len(g), g))[:size]

    # Made-up languages that share letters but not their frequencies.
    draw = random.Random(8)
    letters = {"aa": "aaabcdé", "bb": "abbbcdß", "cc": "abcccdж"}

    def sentence(of: str, words: int) -> str:
        return ", ".join("".join(draw.choices(letters[of], k=draw.randint(1, 6))) for _ in range(words))

    labelled = [(lang, sentence(lang, 40)) for lang in letters for _ in range(5)]
    rows = [(i, sentence(draw.choice(list(letters)), draw.randint(1, 12))) for i in range(60)]
    known = language_id.profiles(spark.createDataFrame(labelled, "lang string, text string"), "text", "lang", size)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(frame.select("doc_id", language_id.language("text", known, size).alias("r")))

    profile = {lang: ranked([t for own, t in labelled if own == lang]) for lang in letters}
    for doc_id, text in rows:
        own = ranked([text])
        distances = {
            lang: sum(abs(at - ranks.index(g)) if g in ranks else size for at, g in enumerate(own)) for lang, ranks in profile.items()
        }
        nearest = min(sorted(distances), key=distances.get)
        assert got[doc_id]["r"]["lang_pred"] == nearest
        assert got[doc_id]["r"]["score"] == pytest.approx(1 - distances[nearest] / (size * len(own)))


def test_languages_of_unseen_texts(spark):
    learn = [("aa", "bababa baba bab"), ("bb", "xyxy yxyx xyxyxy"), (None, "bab"), ("aa", None), ("bb", "!")]
    known = language_id.profiles(spark.createDataFrame(learn, "lang string, text string"), "text", "lang")
    rows = spark.createDataFrame([(1, "Baba!"), (2, "yxy"), (3, None), (4, "12 ²"), (5, "")], "doc_id long, text string")
    got = by_id(rows.select("doc_id", language_id.language("text", known).alias("r")))
    assert [got[i]["r"]["lang_pred"] for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= got[i]["r"]["score"] <= 1 for i in got)
    assert {r["doc_id"] for r in language_id.keep_identified(rows, known).collect()} == {1, 2}


def test_toxic_words_are_learnt(spark):
    rows = [(i, prose(1000 + i, 40) + (" vile" if i % 4 == 0 else "")) for i in range(200)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    got = by_id(documents.select("doc_id", toxicity.toxicity("text", model).alias("s")))
    assert all((got[i]["s"] >= 0.5) == (i % 4 == 0) for i in range(150, 200))
    assert got[900]["s"] == got[901]["s"] < 0.5
    none = toxicity.train(documents, labels.filter("false"))
    assert by_id(documents.select("doc_id", toxicity.toxicity("text", none).alias("s")))[0]["s"] == 0.5


def test_weights_follow_the_update_rule_of_each_slot():
    rows = [([0, 1, 2], 1), ([0, 2, 5], 0), ([0, 1], 1), ([0], 0), ([0, 1, 5], 1)] * 4
    z, n, rate = Counter(), Counter(), toxicity.LEARNING_RATE

    def weight(slot: int) -> float:
        if abs(z[slot]) <= toxicity.L1:
            return 0.0
        shrunk = z[slot] - math.copysign(toxicity.L1, z[slot])
        return -shrunk / ((toxicity.SMOOTHING + math.sqrt(n[slot])) / rate + toxicity.L2)

    for _ in range(toxicity.PASSES):
        for slots, label in rows:
            own = {s: weight(s) for s in slots}
            slope = 1 / (1 + math.exp(-sum(own.values()))) - label
            for s in slots:
                z[s] += slope - (math.sqrt(n[s] + slope**2) - math.sqrt(n[s])) / rate * own[s]
                n[s] += slope**2
    got = toxicity.fit([np.array(slots) for slots, _ in rows], [label for _, label in rows])
    assert got[[0, 1, 2, 5]].tolist() == pytest.approx([weight(s) for s in (0, 1, 2, 5)])
    assert np.count_nonzero(got) > 0


def test_insults_are_learnt_across_their_forms():
    def inflected(i: int) -> str:
        return " ".join(f"grolnix{prose(5000 + 9 * i + k, 1)}" for k in range(4 if i % 3 == 0 else 1))

    found = [f"{prose(3000 + i, 40)} {inflected(i)}" for i in range(400)]
    weights = toxicity.fit([toxicity.slots(t) for t in found[:300]], [int(i % 3 == 0) for i in range(300)])
    assert all((weights[toxicity.slots(found[i])].sum() >= 0) == (i % 3 == 0) for i in range(300, 400))


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><div class="menu"><a href="/">Home</a></div>
<div id="content" class="post"><h1>A&amp;B</h1><p>First   para<br>graph %s</p><p>Second &eacute;</div>
<div class="comments"><div class="comment"><p>Nice post</p></div></div><div class="footer">Contact</div></body></html>"""


def test_main_text_without_menus_comments_and_footers():
    model = html_extraction.train(labelled_pages())
    body = prose(7, 50)
    assert html_extraction.main_text(PAGE % body, model) == f"A&B\nFirst para graph {body}\nSecond é"
    assert [html_extraction.main_text(h, model) for h in (None, "", "</p><", "<nav><a>x</a></nav>")] == ["", "", "", ""]


def test_licences_with_their_places():
    templates = [licence_scan.Template.of(*t) for t in licence_scan.TEMPLATES]
    full = dict(reversed(licence_scan.TEMPLATES))["MIT"].replace("Software", "Program", 1)
    text = f"{prose(8, 20)}\nReleased under the MIT License.\n{prose(9, 20)} {full} {prose(6, 9)}"
    found = licence_scan.licences_in(text, templates)
    assert [(f[0], f[2]) for f in found] == [("MIT", 20), ("MIT", 45)]
    assert found[0][1] == 1 and 0.95 < found[1][1] < 1
    assert licence_scan.licences_in(None, templates) == licence_scan.licences_in(prose(8, 400), templates) == []


def test_licences_with_words_added_or_left_out():
    templates = [licence_scan.Template.of(*t) for t in licence_scan.TEMPLATES]
    full = dict(reversed(licence_scan.TEMPLATES))["MIT"].split()
    for own in ([*full[:80], prose(7, 40), *full[80:]], full[:60] + full[105:]):
        text = f"{prose(8, 200)} {' '.join(own)} {prose(9, 200)}"
        [(licence, similarity, first, n)] = licence_scan.licences_in(text, templates)
        assert (licence, first) == ("MIT", 200) and similarity > 0.82
        assert n == len(decontamination.split_words(" ".join(own)))


def test_licences_are_the_best_of_all_passages():
    draw = random.Random(4)
    for least in (0.5, 0.8):
        for _ in range(60):
            wordings = [("x", "a b a b c a b"), ("y", "b c d a"), ("z", " ".join(draw.choices("abcd", k=9)))]
            templates = [licence_scan.Template.of(*t) for t in wordings]
            words = draw.choices("abcde", k=40)
            pairs = licence_scan.word_pairs([w.encode() for w in words]).tolist()
            found = []
            for order, template in enumerate(templates):
                for first in range(len(pairs)):
                    for end in range(first + 1, len(pairs) + 1):
                        both = (Counter(pairs[first:end]) & template.pairs).total()
                        similarity = 2 * both / (end - first + template.pairs.total())
                        if similarity >= least:
                            found.append((-similarity, first - end, first, order))
            chosen, taken = [], set()
            for similarity, width, first, order in sorted(found):
                own = set(range(first, first + 1 - width))
                if not own & taken:
                    taken |= own
                    chosen.append((wordings[order][0], -similarity, first, len(own)))
            assert licence_scan.licences_in(" ".join(words), templates, least) == sorted(chosen, key=lambda c: c[2])


def test_similar_licences_are_told_apart():
    known = licence_scan.Index([licence_scan.Template.of(*t) for t in licence_scan.TEMPLATES])
    notice = (
        "This {0} is free software; you can redistribute it and/or modify it under the terms of the {1} as published by the "
        "Free Software Foundation; either version {2} of the License, or (at your option) any later version. This {0} is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {1} for more details. You should have received a copy "
        "of the {1} along with this {0}; if not, write to the Free Software Foundation, Inc."
    )
    for text, licence in (
        (notice.format("program", "GNU General Public License", "2"), "GPL-2.0"),
        (notice.format("program", "GNU General Public License", "3"), "GPL-3.0"),
        (notice.format("library", "GNU Lesser General Public License", "2.1"), "LGPL-2.1"),
        (notice.format("program", "GNU Affero General Public License", "3"), "AGPL-3.0"),
        ("Licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This project is licensed under the BSD 3-Clause License.", "BSD-3-Clause"),
        ("Released under the GPL, version 2.", "GPL-2.0"),
        ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        ("Released under the Mozilla Public License 2.0.", "MPL-2.0"),
        ("Released under the ISC License.", "ISC"),
    ):
        assert [f[0] for f in known.licences_in(f"{prose(8, 20)} {text} {prose(9, 20)}")] == [licence]
    for text in ("This work is licensed under the", "Licensed under the terms of the owner", "License-Identifier: none", "under the GNU project"):
        assert known.licences_in(text) == []


def test_texts_without_any_language_label_stay(spark):
    import corpus_pipeline

    rows = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, rows, "")
    assert kept.columns == rows.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_empty_tables(spark, documents):
    empty = documents.filter("false")
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert simhash_dedup.near_duplicates(empty).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert language_id.profiles(empty, "text", "found") == {}
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_contaminated(documents, bench).count() == documents.count()


def test_small_tables_pass_the_pipeline(spark, data_root):
    import corpus_pipeline

    got = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert got.filter("round_trip").count() == got.count() > 0
