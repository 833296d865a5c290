"""Near copies, repeated passages and shared lines against brute force on small rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from forecastpool.llm.boilerplate import remove_boilerplate
from forecastpool.llm.components import connected_components
from forecastpool.llm.copies import near_copies
from forecastpool.llm.passages import remove_repeated_passages
from forecastpool.llm.quality import ledger
from forecastpool.llm.text import brought_back
from forecastpool.llm.words import as_bytes, window_hashes, words_of


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = {d: shingles(t) for d, t in rows}
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def edited(text, *places):
    words = text.split(" ")
    for p in places:
        words[p] = f"other{p}"
    return " ".join(words)


def test_near_copies_match_brute_force(texts, prose):
    base = prose(0, 200)
    rows = [(5, base), (3, base.upper()), (9, edited(base, 50)), (11, edited(base, 20, 90, 150)), (12, edited(base, *range(0, 200, 9)))]
    rows += [(20, None), (21, ""), (22, " \n"), (23, "two words"), (24, "Two\tWords"), (25, "two other"), (30, prose(5000, 3000))]
    # A chain: each text is close to the next one only.
    rows += [(40 + k, edited(prose(900, 100), *range(2, 2 + 4 * k, 4))) for k in range(8)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(texts(rows)).collect()}
    assert got == expected_groups(rows)


@pytest.mark.parametrize("empty", [None, "", " \n"])
def test_a_first_text_without_words_takes_nothing_from_the_next(texts, prose, empty):
    rows = [(1, empty), (2, prose(0, 5)), (3, prose(0, 5)), (4, f"{prose(50, 13)} end"), (5, f"{prose(50, 13)} other")]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(texts(rows).coalesce(1)).collect()}
    assert got == expected_groups(rows)
    rows = [rows[0], *rows[3:]]
    cut = remove_repeated_passages(texts(rows).coalesce(1)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in cut} == brute_passages(rows)
    words = words_of(as_bytes(pa.array([empty, prose(0, 6), "two words", None, prose(9, 5)])))
    assert window_hashes(words, 5)[1].tolist() == [0, 1, 8]


def test_near_copies_of_nothing_and_of_repeated_rows(texts, prose):
    assert near_copies(texts([])).count() == 0
    got = near_copies(texts([(1, prose(0, 30)), (1, prose(0, 30)), (None, prose(0, 30))])).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got)[1:] == [(1, True), (1, True)]


def brute_passages(rows, size=13):
    words = {d: (t or "").encode().split() for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][i : i + size]), d)
    out = {}
    for d, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            if first[tuple(w[i : i + size])] < d:
                gone[i : i + size] = [True] * size
        out[d] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    return out


def test_repeated_passages_match_brute_force(texts, prose):
    shared = prose(100, 40)
    rows = [(2, f"start {shared} end"), (7, f"{prose(400, 20)}\n{shared}"), (4, shared.upper()), (8, f"{shared} {shared}"), (9, prose(105, 13))]
    rows += [(10, prose(100, 12)), (11, None), (12, ""), (13, "\t \n"), (14, "one"), (15, prose(0, 9000))]
    got = remove_repeated_passages(texts(rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == brute_passages(rows)
    cut = next(r for r in got if r.doc_id == 7)
    assert [tuple(i) for i in cut.intervals] == [(20, 60)]
    assert remove_repeated_passages(texts([])).count() == 0


def test_shared_lines_go_but_for_their_first_place(spark):
    rows = [(d, f"own line {d}\n  All rights reserved. \n\nend {d % 2}", f"site{d}") for d in range(12)]
    rows += [(50, None, "site1"), (51, "All rights reserved.", None), (52, "", "site2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in remove_boilerplate(docs, least_sites=12).collect()}
    assert got[0].text == rows[0][1] and got[0].n_removed == 0
    assert got[3].text == "own line 3\n\nend 1" and got[3].n_removed == 1
    assert got[50].text is None and got[51].text == "" and got[52].text == ""
    assert all(r.n_removed == 0 for r in remove_boilerplate(docs, least_sites=13).collect())


def brute_boilerplate(rows, least_sites):
    sites, first = {}, {}
    for d, text, site in sorted(rows, key=lambda r: r[0]):
        for at, line in enumerate((text or "").split("\n")):
            line = line.strip(" \t\n\x0b\f\r")
            first.setdefault(line, (d, at))
            sites.setdefault(line, set()).update([site] if site is not None else [])
    gone = {line for line, found in sites.items() if line and len(found) >= least_sites}
    keep = lambda d, at, line: line.strip(" \t\n\x0b\f\r") not in gone or first[line.strip(" \t\n\x0b\f\r")] == (d, at)
    return {d: text and "\n".join(line for at, line in enumerate(text.split("\n")) if keep(d, at, line)) for d, text, _ in rows}


def test_shared_lines_match_brute_force(spark):
    random.seed(6)
    some = ["", " ", "a", "a ", "\tb", "b", *(f"line {k}" for k in range(12))]
    rows = [(d, "\n".join(random.choices(some, k=random.randint(0, 6))), random.choice([None, *"stuvwxyz"])) for d in range(150)] + [(900, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for least in (3, 7, 8):
        assert {r.doc_id: r.text for r in remove_boilerplate(docs, least_sites=least).collect()} == brute_boilerplate(rows, least)
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_columns_named_like_results_are_kept_apart(spark):
    rows = [(d, f"shared\nown {d}", f"site{d}", 70 + d, "x", "y") for d in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_removed long, _gone string, input_n_removed string")
    clean = remove_boilerplate(docs)
    assert {(r.doc_id, r.input_input_n_removed, r.n_removed) for r in clean.collect()} == {(d, 70 + d, int(d > 0)) for d in range(12)}
    assert brought_back(clean, docs).columns == docs.columns
    measured = ledger(docs.withColumnRenamed("n_removed", "N_Words"))
    assert {(r.input_N_Words, r.n_words) for r in measured.collect()} == {(70 + d, 3) for d in range(12)}


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(k, k + 1) for k in range(30)] + [(100, 90), (90, 95), (None, 3)], [(7, k) for k in range(8, 60)]])
def test_components(spark, edges):
    group = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            group.setdefault(a, a), group.setdefault(b, b)
    for _ in group:
        for a, b in edges:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == group and got.count() == len(group)
