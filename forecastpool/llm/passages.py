"""Removing passages that an earlier document already holds.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. Over all documents Spark
finds the windows that also start in a document with a smaller id; such windows merge into
maximal intervals of words, which are cut out. Windows are judged on the texts as they came.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .blocks import answer, apply_answers, ask, ordered_blocks
from .words import as_bytes, window_hashes, words_of

WINDOW_WORDS = 13
CUT = "doc_id long, n_words long, n_removed long, intervals array<struct<start: int, end: int>>, text string"


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word covered by a window that starts in a document with a smaller id.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns per document its
    number of words, of removed words, the removed intervals (first word, word after the
    last) and the kept words joined by one space. A missing text has no words. Documents
    with fewer words than a window keep them all. Rows with the same id count as one
    document's rows: neither removes the other's words. A row without an id comes after
    all others. Two different windows share a 64-bit hash about once in 10**19 pairs.
    """
    blocked = ordered_blocks(docs.select("doc_id", "text"), "doc_id")

    def windows(group: pa.Table) -> tuple[np.ndarray, None]:
        return np.unique(window_hashes(words_of(as_bytes(group["text"])), size)[0]), None

    def seen_before(keys: list[np.ndarray], _: list) -> list[bytes]:
        joined = np.concatenate(keys)
        order = np.argsort(joined, kind="stable")
        again = np.zeros(len(joined), dtype=bool)
        again[order[1:]] = joined[order[1:]] == joined[order[:-1]]
        ends = np.cumsum([len(k) for k in keys])
        return [np.packbits(again[e - len(k) : e]).tobytes() + len(k).to_bytes(8, "little") for k, e in zip(keys, ends)]

    def cut(group: pa.Table, replies: list[bytes]) -> pa.Table:
        texts = as_bytes(group["text"])
        words = words_of(texts)
        hashes, at = window_hashes(words, size)
        earlier = [np.unpackbits(np.frombuffer(r[:-8], np.uint8), count=int.from_bytes(r[-8:], "little")) for r in replies]
        known = np.concatenate(earlier).astype(bool) if earlier else np.empty(0, bool)
        ids = group["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        keys, which = np.unique(hashes, return_inverse=True)
        owner = ids[np.searchsorted(words.bounds, at, "right") - 1] if len(at) else np.empty(0, np.int64)
        first = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(first, which, owner)
        hit = at[known[which] | (first[which] < owner)] if len(at) else at
        steps = np.zeros(len(words.hashes) + 1, np.int64)
        steps[hit] += 1
        steps[hit + size] -= 1
        gone = np.cumsum(steps)[:-1] > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        removed = removed[words.bounds[1:]] - removed[words.bounds[:-1]]
        kept, intervals = [], []
        for i, text in enumerate(texts.to_pylist()):
            if removed[i]:
                mask = gone[words.bounds[i] : words.bounds[i + 1]]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
                intervals.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                kept.append(b" ".join(compress(text.split(), ~mask)))
            else:
                intervals.append([])
                kept.append(b" ".join(text.split()))
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table({
            "doc_id": group["doc_id"], "n_words": words.counts, "n_removed": removed,
            "intervals": pa.array(intervals, spans), "text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    return apply_answers(blocked, answer(ask(blocked, windows), seen_before), cut, CUT)


def repeated_passage_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words removed as repeats of earlier documents, and a digest of what is kept."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
