"""Source distances, clusters and personal data against plain versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from forecastpool.llm.centroids import cluster_vectors
from forecastpool.llm.divergence import divergence
from forecastpool.llm.privacy import find_personal_data, reliabilities

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least_docs, top):
    """All pairs of sources over all terms, one by one."""
    rows = [tuple(c or "" for c in r) for r in rows]
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    out = set()
    for lang in {r[1] for r in rows}:
        # The test texts have no capitals beyond A-Z.
        mine = [(s, TERM.findall(t.lower())) for t, l, s in rows if l == lang]
        docs = Counter(w for _, words in mine for w in set(words))
        kept = sorted(w for w, n in docs.items() if n >= least_docs)
        used = {s: Counter(w for t, words in mine if s in (t, None) for w in words) for s in {None, *(s for s, _ in mine)}}
        share = {s: [1 + 10**9 * (c[w] + 2) // (sum(c[v] for v in kept) + 2 * len(kept)) for w in kept] for s, c in used.items()}
        for s in used.keys() - {None}:
            pairs = sorted((-sum(map(apart, share[s], share[t])), t.encode()) for t in used if t not in (None, s))
            terms = sorted((-apart(p, q), w.encode()) for w, p, q in zip(kept, share[s], share[None]) if used[s][w] and p > q)
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


def test_divergence_equals_all_pairs(spark):
    random.seed(5)
    words = [f"t{chr(97 + k)}é" for k in range(20)]
    rows = [(" ".join(random.choices(words, k=random.randint(0, 30))), random.choice("xy"), f"s{random.choice([0, 0, 0, 1, 2, 3, 4])}") for _ in range(120)]
    rows += [(None, "x", "silent"), ("Tab,tab-TAB 9tab", None, None), ("alone", "z", "a"), ("", "z", "b"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string")
    got = {tuple(r) for r in divergence(table, least_docs=3, top=4).collect()}
    assert got == plain_divergence(rows, 3, 4)
    assert divergence(table.where("false")).count() == 0


def plain_clusters(ids, x, k, rounds):
    """Every distance in every round."""
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    c = x[order[:k]]
    for turn in range(rounds + 1):
        d = ((x[:, None] - c) ** 2).sum(2)
        nearest = d.argmin(1)
        if turn < rounds:
            c = np.array([x[nearest == j].sum(0) // (nearest == j).sum() if (nearest == j).any() else c[j] for j in range(len(c))])
    return {i: (int(j), int(row[j])) for i, j, row in zip(ids, nearest, d)}


def test_clusters_equal_all_distances(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(m, 1.0, (150, 4)) for m in (-3, 0, 2)] + [np.zeros((30, 4))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [1.0, 2.0], 1), (902, [1.0, None, 1.0, 1.0], 1), (903, [float("nan")] * 4, 1), (904, [float("inf")] * 4, 1), (905, [1e300] * 4, 1)]
    table = spark.createDataFrame(rows + odd, "key long, v array<double>, distance long").repartition(3)
    got = cluster_vectors(table, "key", "v", k=5, rounds=7, size=4).collect()
    expected = plain_clusters(range(len(x)), np.floor(x * 1024).astype(np.int64), 5, 7)
    assert {r.key: (r.cluster, r.distance) for r in got} == expected
    assert {r.inertia for r in got} == {sum(d for _, d in expected.values())}
    assert cluster_vectors(spark.createDataFrame(odd, table.schema), "key", "v", size=4).count() == 0
    assert {r.cluster for r in cluster_vectors(table.where("key < 3"), "key", "v", size=4).collect()} == {0, 1, 2}


# All addresses and numbers below are made up.
def test_personal_data_of_exact_and_loose_form(spark):
    texts = {
        1: "😀 a.b@c.d+x@y.z.w, 1.2.3.4.5.6.7.8 and 999.1.1.1, +49 30 (12) 345-67; 4111 1111 1111 1111, 4111 1111 1111 1112",
        2: None,
        3: "",
        4: "call me at (415) 555-2671 or 415-555-2671 on 2021-03-04 2022, for 1 000 000 people on 12.10.2020",
        5: "write to jane dot doe at example dot com. Look at the dot. We meet at noon.",
        6: "x" * 200_000 + " a@b" + ".c" * 20_000 + " +1" + " ." * 20_000,
    }
    table = spark.createDataFrame([(k, t, "spans") for k, t in texts.items()] + [(3, "", "")], "doc_id long, text string, found string")
    got = find_personal_data(table).collect()
    shown = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in got}
    assert len(got) == 7 and shown[2] == shown[3] == []
    assert shown[1] == [("email", "a.b@c.d"), ("email", "+x@y.z.w"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+49 30 (12) 345-67")]
    assert shown[4] == [("phone", "(415) 555-2671"), ("phone", "415-555-2671")]
    assert shown[5] == [("email", "jane dot doe at example dot com")]
    assert shown[6] == [("email", "a@b" + ".c" * 20_000)]
    assert find_personal_data(table.where("false")).count() == 0


def test_reliabilities_follow_agreement():
    """The third labeler says the opposite of two that agree, so its votes come to count for little."""
    counts = [("phone", "loose", 1, 1, -1, 0, 9, 500), ("phone", "loose", -1, -1, 1, 0, 9, 500), ("phone", "loose", 0, 0, 1, 0, 9, 10)]
    yes, no, alone = reliabilities(counts)
    assert yes > 0.9 and no < 0.1 and alone < yes
