"""Weights of terms that mark abusive texts, learned from labelled documents of any language.

A term is the beginning of a word, 4 to 8 characters long, so that inflected forms count too.
Its weight grows with how much larger a share of the toxic documents holds it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .saved import saved
from .text import letter_words

SHORTEST, LONGEST = 4, 8
DOCS_PER_CLASS = 5_000
LEAST_DOCS = 5
LEAST_WEIGHT = 2
MOST_TERMS = 2_000


@dataclass(frozen=True)
class ToxicTerms:
    """``weights`` of terms, and the ``limit`` from which a text's weight per word marks it as toxic."""

    weights: dict[str, int]
    limit: float


NO_TERMS = ToxicTerms({}, float("inf"))


def toxicity(text: Column, n_words: Column, terms: ToxicTerms) -> Column:
    """Sum of the weights of a text's words, per word; a word has the weight of its heaviest beginning."""
    if not terms.weights:
        return F.lit(0.0)
    begins = lambda w, known: [F.substring(w, 1, k).isin(some) for k in range(SHORTEST, LONGEST + 1) if (some := [t for t in known if len(t) == k])]
    # Few words share their first letters with a term; only those are weighed.
    candidates = F.filter(letter_words(text), lambda w: F.substring(w, 1, SHORTEST).isin(sorted({t[:SHORTEST] for t in terms.weights})))

    def weight(w):
        found = F.lit(0)
        for level in sorted(set(terms.weights.values())):
            fits = begins(w, [t for t, v in terms.weights.items() if v == level])
            found = F.when(F.array_contains(F.array(*fits), True), level).otherwise(found)
        return found

    total = F.aggregate(candidates, F.lit(0), lambda s, w: s + weight(w))
    return F.coalesce(total / F.nullif(n_words, F.lit(0)), F.lit(0.0))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``toxic``, ``held`` and ``stands_for`` of about ``DOCS_PER_CLASS`` toxic and as many other documents.

    They are drawn by a hash of ``doc_id``; each stands for so many labelled ones. A third is held out.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    times = {r.toxic: max(1.0, r["count"] / DOCS_PER_CLASS) for r in known.groupBy("toxic").count().collect()}
    known = known.withColumn("stands_for", F.when(F.col("toxic"), times.get(True, 1.0)).otherwise(times.get(False, 1.0)))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("drawn"), "doc_id"), F.lit(1 << 32)) * F.col("stands_for") < F.lit(1 << 32))
    held = F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(3)) == 0
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic", "stands_for", held.alias("held"))


def learn_terms(docs: DataFrame, labels: DataFrame) -> ToxicTerms:
    """Terms from a bounded sample of labelled documents, and a limit set on those held out.

    Takes ``doc_id`` and ``text``, and ``doc_id`` and ``toxic`` (0 or 1). Without toxic
    documents on both sides there are no terms, and no text counts as toxic.
    """
    texts = saved(labelled_texts(docs, labels), "labelled-texts")
    n = {(r.held, r.toxic): r["count"] for r in texts.groupBy("held", "toxic").count().collect()}
    if len(n) < 4:
        return NO_TERMS
    whole = F.filter(F.array_distinct(letter_words(F.col("text"))), lambda w: F.length(w) >= SHORTEST)
    begins = F.transform(whole, lambda w: F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST))), lambda k: F.substring(w, F.lit(1), k)))
    each = texts.where("not held").select("toxic", F.explode(F.array_distinct(F.flatten(begins))).alias("term"))
    counts = each.groupBy("term").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")).where(F.col("bad") >= LEAST_DOCS)
    odds = F.log2((F.col("bad") + 0.5) / (n[False, True] + 1)) - F.log2((F.col("good") + 0.5) / (n[False, False] + 1))
    weighed = counts.withColumn("weight", F.floor(odds / 2).cast("int")).where(F.col("weight") >= LEAST_WEIGHT)
    rows = weighed.orderBy(F.desc(F.col("weight") * F.col("bad")), "term").limit(MOST_TERMS).collect()
    found = ToxicTerms(distinct_terms([(r.term, r.weight, r.bad) for r in rows]), float("inf"))
    rates = texts.where("held").select(toxicity(F.col("text"), F.size(letter_words(F.col("text"))), found).alias("rate"), "toxic", "stands_for")
    return ToxicTerms(found.weights, best_limit(*(np.array(c) for c in zip(*rates.collect()))))


def distinct_terms(rows: list[tuple[str, int, int]]) -> dict[str, int]:
    """Weights without beginnings that say nothing new.

    Of ``path`` and ``pathetic`` the longer one stays if it accounts for nearly all toxic documents
    of the shorter, and otherwise the shorter one alone if it weighs as much.
    """
    longer: dict[str, int] = {}
    for term, _, bad in rows:
        for k in range(SHORTEST, len(term)):
            longer[term[:k]] = max(longer.get(term[:k], 0), bad)
    weights: dict[str, int] = {}
    for term, weight, bad in sorted(rows, key=lambda r: len(r[0])):
        if 10 * longer.get(term, 0) < 9 * bad and all(weights.get(term[:k], 0) < weight for k in range(SHORTEST, len(term))):
            weights[term] = weight
    return weights


def best_limit(rates: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray) -> float:
    """The limit of the best F-measure in which precision counts twice as much as recall, as a wrong hit costs a good text."""
    order = np.argsort(-rates, kind="stable")
    rates, toxic, stands_for = rates[order], toxic[order], stands_for[order]
    right, all_hits = np.cumsum(stands_for * toxic), np.cumsum(stands_for)
    score = 1.25 * right / (all_hits + 0.25 * right[-1])
    score[np.append(rates[1:] == rates[:-1], False) | (rates <= 0)] = 0
    best = int(np.argmax(score))
    if score[best] <= 0:
        return float("inf")
    # Half way to the next lower rate, as no held-out text lies between them.
    return float(rates[best] + (rates[best + 1] if best + 1 < len(rates) else 0.0)) / 2
