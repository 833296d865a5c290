"""Scoring texts with a word-pair language model learned from the corpus itself.

The model is a weighted automaton. Its states are the words seen in training; a state has an
arc for every word that followed it there, with the logarithm of the smoothed probability of
that pair, and a failure arc that gives up the history at a fixed price and goes on with the
probability of the word alone. A text is read once, from left to right; the state after a
token depends on that token only, so all texts of a block advance together.

The counts of the whole corpus would fit neither a broadcast nor one task. Each block of
documents asks for the counts of its own words and pairs, and so builds the part of the
automaton that its texts can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .blocks import answer, apply_answers, ask, ask_in_place, hashed_blocks, pack_counts, unpack_counts
from .words import WINDOW_BASE, as_bytes, mix, words_of

END = np.uint64(0x51ED270B7A2D3C19)
PAIR = np.uint64(0x2545F4914F6CDD1D)
ADDED = 0.1
PAIR_SHARE = 0.3
SCORED = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with one end after each, and where each text's tokens begin."""
    words = words_of(texts, fold_case=True)
    bounds = words.bounds + np.arange(len(words.bounds))
    tokens = np.full(bounds[-1], END, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.owners()] = words.hashes
    return tokens, bounds


def pairs_of(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The state before every token, an end before the first of a text, and the hash of state and token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = END
    return before, mix(before * WINDOW_BASE + tokens + PAIR)


def counted(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs where ``learned`` holds."""
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(which, weights=learned, minlength=len(distinct)).astype(np.uint64)


def totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every key of every block, one after another, which distinct key it is; the sums of those."""
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return which, np.bincount(which, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.uint64)


def training_size(docs: DataFrame) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in the texts that are not held out."""

    def words(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, bounds = tokens_of(as_bytes(group["text"]))
        learned = np.repeat(~group["held_out"].to_numpy(), np.diff(bounds))
        return counted(tokens[learned], np.ones(learned.sum()))

    def sizes(keys: list[np.ndarray], counts: list[np.ndarray]) -> list[bytes]:
        _, sums = totals(keys, counts)
        first = f"{int(sums.sum())},{len(sums)}".encode()
        return [first] + [b"0,0"] * (len(keys) - 1)

    parts = F.split(F.col("answer").cast("string"), ",")
    row = answer(ask_in_place(docs, words), sizes).agg(F.sum(parts[0].cast("long")), F.sum(parts[1].cast("long"))).first()
    return row[0] or 0, row[1] or 0


def score_texts(docs: DataFrame, held_out: str = "pmod(crc32(cast(doc_id as string)), 10) = 0", pair_share: float = PAIR_SHARE) -> DataFrame:
    """Log10 probability of every whole text under the pair model and under single words.

    Takes ``doc_id`` and ``text``; other columns are ignored. Learns from the rows where
    the SQL condition ``held_out`` is not true. Tokens are words with A-Z lower-cased and
    one end per text; a missing text is empty and has the end only. ``base_score`` uses
    the words' counts plus 0.1, with one such share for all unknown words. ``score`` mixes
    ``pair_share`` of a pair's frequency after its state into that probability. Repeated
    rows count as often as they occur. With nothing to learn from, both scores rest on the
    unknown words' share alone.
    """
    marked = docs.select("doc_id", "text").withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    n, v = training_size(marked)
    scale = n + ADDED * (v + 1)

    def words_and_pairs(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, bounds = tokens_of(as_bytes(group["text"]))
        learned = np.repeat(~group["held_out"].to_numpy(), np.diff(bounds)).astype(float)
        return counted(np.concatenate([tokens, pairs_of(tokens, bounds)[1]]), np.concatenate([learned, learned]))

    def sums(keys: list[np.ndarray], counts: list[np.ndarray]) -> list[bytes]:
        which, total = totals(keys, counts)
        ends = np.cumsum([len(k) for k in keys])
        return [pack_counts(total[which[e - len(k) : e]]) for k, e in zip(keys, ends)]

    def read(group: pa.Table, replies: list[bytes]) -> pa.Table:
        tokens, bounds = tokens_of(as_bytes(group["text"]))
        states, pairs = pairs_of(tokens, bounds)
        known = np.unique(np.concatenate([tokens, pairs]))
        counts = np.concatenate([unpack_counts(r) for r in replies]).astype(float)
        count = counts[np.searchsorted(known, tokens)]
        state = np.empty_like(count)
        state[1:] = count[:-1]
        state[bounds[:-1]] = count[bounds[1:] - 1]
        pair = counts[np.searchsorted(known, pairs)]
        single = (count + ADDED) / scale
        arc = np.where(state > 0, pair_share * pair / np.maximum(state, 1) + (1 - pair_share) * single, single)
        total = lambda x: np.add.reduceat(x, bounds[:-1])
        return pa.table({
            "doc_id": group["doc_id"], "held_out": group["held_out"], "n_tokens": np.diff(bounds),
            "n_known": total((count > 0).astype(np.int64)), "train_tokens": np.full(len(bounds) - 1, n),
            "base_score": total(np.log10(single)), "score": total(np.log10(arc)),
        })

    blocked = hashed_blocks(marked, "doc_id")
    return apply_answers(blocked, answer(ask(blocked, words_and_pairs), sums), read, SCORED)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document beside that of single words."""
    return score_texts(read_table(spark, data_dir, "documents"))
