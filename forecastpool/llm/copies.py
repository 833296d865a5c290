"""Finding documents that are nearly the same, whatever the size of their groups.

Minima of many hash functions agree for two sets as often as their elements do. Instead of
drawing new minima for each of the hundreds of tables that a safe search needs, two small
collections of keys are drawn, and every pair of one key from each names a table: 16 times
16 tables cost 96 hash functions rather than 1,536. Documents that meet in a table are
compared on their full sets before they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .components import connected_components
from .saved import saved
from .words import WINDOW_BASE, as_bytes, mix, window_hashes, words_of

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
KEYS_PER_SIDE = 16
MINIMA_PER_KEY = 3
SLICE = 1 << 16
PART = 512
COLUMNS = 4096
SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2 * KEYS_PER_SIDE * MINIMA_PER_KEY, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and where each text's set begins.

    A text of fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    words = words_of(texts, fold_case=True)
    hashes, at = window_hashes(words, size)
    counts = words.counts
    bounds = np.searchsorted(at, words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        on = counts[short] > k
        whole[on] = whole[on] * WINDOW_BASE + words.hashes[words.bounds[short[on]] + k]
    hashes = np.insert(hashes, bounds[short], mix(whole + counts[short].astype(np.uint64)))
    sizes = np.diff(bounds)
    sizes[short] = 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return hashes[fresh], kept[bounds]


def table_keys(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Both collections of keys of every set that is not empty, one row per set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    keys = np.zeros((len(starts), 2 * KEYS_PER_SIDE), np.uint64)
    cuts = [0]
    while cuts[-1] < len(starts):
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(starts, starts[cuts[-1]] + SLICE))))
    for a, b in zip(cuts, cuts[1:]):
        part = sets[starts[a] : starts[b] if b < len(starts) else len(sets)]
        for i, (seed, odd) in enumerate(_SEEDS):
            least = np.minimum.reduceat((part ^ seed) * odd, starts[a:b] - starts[a])
            keys[a:b, i // MINIMA_PER_KEY] = mix(keys[a:b, i // MINIMA_PER_KEY] * WINDOW_BASE + least)
    return keys


def signatures(docs: DataFrame) -> DataFrame:
    """Size, fingerprint and table keys of every document's shingle set."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, bounds = shingle_sets(as_bytes(batch["text"]))
            sizes = np.diff(bounds)
            some = sizes > 0
            prints = np.zeros((2, len(sizes)), np.uint64)
            if some.any():
                for k, odd in enumerate((WINDOW_BASE, _SEEDS[0, 0])):
                    prints[k, some] = np.add.reduceat(mix(sets * odd), bounds[:-1][some])
            offsets = pa.array(np.concatenate([[0], np.cumsum(some * 2 * KEYS_PER_SIDE)]), pa.int32())
            keys = pa.ListArray.from_arrays(offsets, pa.array(table_keys(sets, bounds).view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints), keys],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SIGNED)


def meetings(signed: DataFrame) -> DataFrame:
    """``table`` and ``doc_id`` for every table place that more than one document takes.

    A key of one collection that no other document has cannot meet anyone, so such keys go
    before the pairs are formed.
    """
    single = signed.select("doc_id", F.posexplode("keys").alias("slot", "key"))
    shared = single.groupBy("slot", "key").agg(F.count("*").alias("n")).where("n > 1").select("slot", "key")
    left = single.join(shared, ["slot", "key"], "left_semi")
    side = F.collect_list(F.when(F.col("slot") < KEYS_PER_SIDE, F.xxhash64("slot", "key")))
    other = F.collect_list(F.when(F.col("slot") >= KEYS_PER_SIDE, F.xxhash64("slot", "key")))
    sides = left.groupBy("doc_id").agg(side.alias("a"), other.alias("b"))
    return sides.select("doc_id", "b", F.explode("a").alias("a")).select("doc_id", "a", F.explode("b").alias("b")).select("doc_id", F.xxhash64("a", "b").alias("table"))


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                (x, at), (y, to) = (shingle_sets(as_bytes(part[c])) for c in ("text_a", "text_b"))
                for i in range(part.num_rows):
                    p, q = x[at[i] : at[i + 1]], y[to[i] : to[i + 1]]
                    both = np.concatenate([p, q])
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    keep[lo + i] = common > 0 and 100 * common >= SIMILAR_PERCENT * (len(both) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    texts = docs.select("doc_id", "text")
    first = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = first.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def linked(sets: list[np.ndarray], classes: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Pairs of similar sets that join what ``classes`` leaves apart, no more than there are sets.

    Sets are sorted and distinct. Where ``side`` has both values, only pairs across count.
    """
    sizes = np.array([len(s) for s in sets], np.float32)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes.astype(int))
    values, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    often = seen > 1
    number = np.cumsum(often) - 1
    keep = often[column]
    column, owner = number[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(often.sum()), COLUMNS):
        a, b = np.searchsorted(column, [lo, lo + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - lo] = 1
        common += holds @ holds.T
    alike = 100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None, :] - common)
    alike &= classes[:, None] != classes[None, :]
    if side.any() and not side.all():
        alike &= side[:, None] != side[None, :]
    found, new = [], np.ones(len(sets), dtype=bool)
    for root in range(len(sets)):
        reached = [root] if new[root] and alike[root].any() else []
        new[root] = False
        while reached:
            at = reached.pop()
            near = np.flatnonzero(alike[at] & new)
            new[near] = False
            found.extend((at, k) for k in near.tolist())
            reached.extend(near.tolist())
    return np.array(found, np.int64).reshape(-1, 2)


def links_between(signed: DataFrame, docs: DataFrame, apart: DataFrame) -> DataFrame:
    """Links between documents of ``apart`` that have a key of the first collection in common but no class.

    A key's documents are dealt into parts of about ``PART`` and each pair of parts is
    compared in one task, which returns links but never the pairs it has looked at.
    """

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, bounds = shingle_sets(as_bytes(batch["text"]))
            short = sets.astype(np.uint32)
            packed = [np.unique(short[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "members"])

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint32) for s in group["members"].to_pylist()]
        found = linked(sets, group["class"].to_numpy(), (group["part"].to_numpy() == group["low"].to_numpy()))
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    keys = signed.join(apart, "doc_id").select("doc_id", "class", F.posexplode(F.slice("keys", 1, KEYS_PER_SIDE)).alias("slot", "key"))
    shared = keys.groupBy("slot", "key").agg(F.count("*").alias("n"), F.min("class").alias("first"), F.max("class").alias("last"))
    shared = shared.where("first < last").select("slot", "key", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    dealt = keys.join(shared, ["slot", "key"]).withColumn("part", F.pmod(F.hash("doc_id"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("doc_id", "class", "slot", "key", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    sets = docs.select("doc_id", "text").join(apart.select("doc_id"), "doc_id", "left_semi").mapInArrow(sets_of, "doc_id long, members binary")
    return dealt.join(sets, "doc_id").groupBy("slot", "key", "low", "high").applyInArrow(compare, "a long, b long")


def near_copy_links(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that connect all similar documents.

    Every table first compares its members with the smallest document in it, which joins
    most groups with one comparison a member. Documents that share a table but no group
    after that are compared with each other. Two documents of exactly 75 % similarity
    share no table once in 3,000 times.
    """
    met = saved(meetings(signed), "meetings")
    first = met.groupBy("table").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last").drop("last")
    met = saved(met.join(first, "table"), "meetings")
    stars = met.where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()
    links = saved(similar_pairs(stars, docs), "links")
    classes = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("class"))
    now = met.join(classes, "doc_id", "left").select("table", "doc_id", F.coalesce("class", "doc_id").alias("class"))
    mixed = now.groupBy("table").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("table")
    apart = saved(now.join(mixed, "table", "left_semi").select("doc_id", "class").distinct(), "apart")
    return links.union(links_between(signed, docs, apart))


def near_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 75 % alike.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words have A-Z lower-cased; a
    text of fewer than five words has its whole word sequence as its one shingle; a missing
    text and one without words have none and belong to no group. Returns per row the size
    of its set, ``component_id``, the smallest ``doc_id`` of its group, and ``kept``:
    whether the row is that document. Documents with equal sets are one document to the
    search, so a text copied a million times costs no more than one. Rows that repeat an id
    with the same text are alike in the result. A row without an id is its own group and
    is kept.
    """
    signed = saved(signatures(docs), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    sets = full.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    sets = saved(sets, "sets")
    once = full.join(sets.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    single = docs.select("doc_id", "text").where("doc_id is not null")
    classes = connected_components(near_copy_links(once.select("doc_id", "keys"), single))
    copied = sets.join(classes, F.col("first") == F.col("node"), "left").where("first < last or component is not null")
    copied = copied.select("set_a", "set_b", "n_shingles", F.coalesce("component", "first").alias("component"))
    found = signed.join(copied, ["set_a", "set_b", "n_shingles"], "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", group.alias("component_id"), F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    return near_copies(read_table(spark, data_dir, "documents"))
