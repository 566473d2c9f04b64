"""Operators that look for repeats, against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import contamination, lines, near_duplicates, repeated_strings
from marquee.llm.components import connected_components
from tests.llm.conftest import edits, linked_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_suffix_intervals_find_all_repeats():
    draw = np.random.default_rng(4)
    for _ in range(60):
        text = np.append(draw.integers(1, 4, draw.integers(2, 150)), 0)
        length = int(draw.integers(1, 10))
        strings = [tuple(text[i : i + length]) for i in range(len(text) - length)]
        count = Counter(strings)
        found = repeated_strings.repeated_suffixes(text, length)
        assert found[found < len(strings)].tolist() == [i for i, s in enumerate(strings) if count[s] > 1]


@pytest.mark.parametrize("contexts", [1000, 1])
def test_repeated_strings(docs, rows, contexts, monkeypatch):
    monkeypatch.setattr(repeated_strings, "CONTEXTS_PER_ANCHOR", contexts)
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    count = Counter(b[k : k + 400] for b in texts.values() for k in range(len(b) - 399))
    for row in repeated_strings.remove_repeated_strings(docs).collect():
        raw = texts[row.doc_id]
        cut = {j for k in range(len(raw) - 399) if count[raw[k : k + 400]] > 1 for j in range(k, k + 400)}
        assert bytes(row.kept) == bytes(b for j, b in enumerate(raw) if j not in cut)
        assert (row.n_bytes, row.n_removed) == (len(raw), len(cut))
        assert row.n_spans == sum(j - 1 not in cut for j in cut)


def test_benchmark_hits(spark, docs, rows):
    text = {i: t for i, t, *_ in rows}
    items = [(1, " ".join(text[9].split(" ")[50:90])), (2, "ONE, two"), (3, ""), (None, None), (10, text[12].split("\n")[1].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for item, phrase in items:
        own = WORD.findall(lower(phrase))
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).add(str(item))
    judged = contamination.contamination(contamination.benchmark_hits(docs, benchmark)).collect()
    for row in judged:
        own, hit, found = WORD.findall(lower(row.text)), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        assert (row.n_words, row.n_hit, row.hit_items) == (len(own), len(hit), sorted(found) or None)
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(own))
    assert sum(r.contaminated for r in judged) >= 3


def test_spans_are_cut_from_the_text(spark):
    docs = spark.createDataFrame([(1, "Keep this. Drop é these, words now!"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "drop É these words"), (2, "drop é these words")], "item_id long, text string")
    hits = contamination.benchmark_hits(docs, benchmark)
    assert {r.doc_id: r.text for r in contamination.without_spans(hits).collect()} == {1: "Keep this.  now!", 2: None}


def test_near_duplicates(docs, rows):
    sets, parent = {}, {i: i for i, *_ in rows}
    for i, text, *_ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(own[k : k + 2]) for k in range(max(1, len(own) - 1))} if own else set()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root_a, root_b = parent[a], parent[b]
                parent = {i: min(root_a, root_b) if p in (root_a, root_b) else p for i, p in parent.items()}
    found = near_duplicates.near_duplicates(docs, width=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(sets[i]), parent[i], parent[i] == i) for i in sets
    }
    assert sum(not r.kept for r in found) >= 3


def test_near_duplicates_among_many_similar_texts(spark):
    # Made-up texts: all share 71% of their words' pairs, too few to be linked, and 2k and 2k + 1 share 85%.
    def own(name: str, n: int) -> str:
        return " ".join(f"{name}-{k}" for k in range(n))

    texts = [(i, f"{own('all', 600)} {own(f'pair{i // 2}', 60)} {own(f'own{i}', 60)}") for i in range(200)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), width=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(200)}


def test_near_duplicates_among_many_edits_of_one_text(spark, monkeypatch):
    # Most pairs of these made-up texts are just too different to be linked, yet share buckets.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1 << 17)
    texts = edits(1500, changed=12)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, width=2).collect()}
    assert found == dict(enumerate(linked_texts(texts, width=2)))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}


@pytest.mark.parametrize("a,b,near", [
    ("a b c", "a b c", True), ("a b c", "a x c", True), ("a b c", "b c", True), ("a b", "a b c", True),
    ("a b c", "c a b", False), ("a b c d", "a x y d", False), ("a", "b", True), ("a b c", "a", False),
])
def test_within_one_word(spark, a, b, near):
    pair = spark.createDataFrame([(a.split(), b.split())], "a array<string>, b array<string>")
    assert pair.select(lines.within_one_word(F.col("a"), F.col("b"))).first()[0] == near


def test_repeated_lines(spark):
    base = "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9 w10"
    texts = {
        1: f"{base}\nshort line",
        2: f"short line\nnew text here\n{base}",
        3: base.replace("w4", "other"),
        4: base.replace("w4 ", ""),
        5: base.replace("w4 w5", "two others"),
        6: "w1 w0 " + base.removeprefix("w0 w1 "),
        7: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = lines.repeated_lines(docs)
    found_rows = found.select("doc_id", "line_no", "edits", "earlier_doc_id", "earlier_line_no").collect()
    assert sorted(map(tuple, found_rows)) == [(2, 0, 0, 1, 1), (2, 2, 0, 1, 0), (3, 0, 1, 1, 0), (4, 0, 1, 1, 0)]
    left = {r.doc_id: (r.text, r.n_removed) for r in lines.without_lines(docs, found).collect()}
    assert left[2] == ("new text here", 2) and left[3] == ("", 1) and left[7] == (None, 0)


def test_short_lines_and_scripts_without_spaces(spark):
    # Made-up lines: one word, a short sentence, and a sentence without spaces, each with copies.
    sentence = "今日はとても天気がいいので散歩に行きます"
    texts = {
        1: f"Menu\n\nThe cat sat on the mat.\n{sentence}\nHe came.\n \u3000",
        2: f"Menu\n\nThe dog sat on the mat.\n{sentence}\nHe went.\n \u3000",
        3: f"Home\n\nThe dog lay on the mat!\n{sentence.replace('今', '明')}\nShe came.",
        4: "東京都の新しい図書館は来月から開館します",
    }
    found = lines.repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert sorted((r.doc_id, r.line_no, r.edits, r.earlier_doc_id) for r in found.collect()) == [
        (2, 0, 0, 1), (2, 2, 1, 1), (2, 3, 0, 1), (3, 3, 1, 1),
    ]


def test_a_line_is_measured_once_not_for_each_word(spark, capsys):
    near = spark.createDataFrame([(1, "one line of words")], "place long, line string")
    lines._neighbourhood(near, 12).explain()
    plan = capsys.readouterr().out  # the last step comes first
    assert 0 <= plan.find("Generate posexplode(") < plan.find("replace(line")


def test_empty_tables(no_docs, spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert repeated_strings.remove_repeated_strings(no_docs).count() == 0
    assert contamination.benchmark_hits(no_docs, benchmark).count() == 0
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert lines.repeated_lines(no_docs).count() == 0
