"""Looking up facts about the whole corpus from blocks of documents.

Many questions about a text need a count or a first place over all texts: has this passage
been seen before, how often does this pair of words occur? One row per passage or pair
would multiply the corpus many times over, and a passage found in a third of all documents
would land in one task. Instead the documents are dealt into blocks. Each block asks about
each of its distinct keys once, in one row for each share of the key space; each share is
answered by one task; and each block applies its answers to its own documents. A key costs
eight bytes a block however often it occurs, and no task holds more than a block of
documents or a share of the keys. The number of blocks and shares is
``spark.sql.shuffle.partitions``, the setting that already says how finely a cluster cuts
its data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUESTIONS = "block int, share int, keys binary, counts binary"
ANSWERS = "block int, share int, answer binary"


def shares(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def ordered_blocks(docs: DataFrame, key: str) -> DataFrame:
    """Add ``block``: ranges of ``key`` with about as many rows each, in the order of the key.

    Rows without a key form a last block of their own.
    """
    n = shares(docs.sparkSession)
    marks = [i / n for i in range(1, n)]
    cuts = docs.select(F.percentile_approx(F.col(key).cast("double"), marks, 100 * n)).first()[0] if marks else []
    edges = [-float("inf"), *sorted(set(cuts or [])), float("inf")]
    numbered = docs.withColumn("_key", F.col(key).cast("double"))
    if len(edges) == 2:
        return numbered.withColumn("block", F.when(F.col("_key").isNull(), n).otherwise(0)).drop("_key")
    cut = Bucketizer(splits=edges, inputCol="_key", outputCol="_bucket", handleInvalid="keep").transform(numbered)
    return cut.withColumn("block", F.when(F.col("_key").isNull(), n).otherwise(F.col("_bucket")).cast("int")).drop("_key", "_bucket")


def hashed_blocks(docs: DataFrame, key: str) -> DataFrame:
    """Add ``block`` by a hash of ``key``; rows without a key go to block 0."""
    return docs.withColumn("block", F.coalesce(F.pmod(F.xxhash64(key), F.lit(shares(docs.sparkSession))), F.lit(0)).cast("int"))


def split_keys(keys: np.ndarray, n: int) -> np.ndarray:
    """Where each of n equal shares of the key space begins in sorted keys, and the end."""
    width = (1 << 64) // n + 1
    return np.append(np.searchsorted(keys, np.array([i * width for i in range(n)], np.uint64)), len(keys))


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as the bytes of their differences, all first bytes first, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(raw: bytes) -> np.ndarray:
    steps = np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def questions(block: int, keys: np.ndarray, counts: np.ndarray | None, n: int) -> pa.Table:
    """One row per share for a block's sorted distinct keys, with a count per key if given."""
    cuts = split_keys(keys, n)
    rows = [i for i in range(n) if cuts[i + 1] > cuts[i]]
    each = lambda i: slice(cuts[i], cuts[i + 1])
    return pa.table({
        "block": pa.array([block] * len(rows), pa.int32()),
        "share": pa.array(rows, pa.int32()),
        "keys": pa.array([pack(keys[each(i)]) for i in rows], pa.binary()),
        "counts": pa.array([None if counts is None else pack_counts(counts[each(i)]) for i in rows], pa.binary()),
    })


def pack_counts(counts: np.ndarray) -> bytes:
    return counts.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_counts(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def ask(blocked: DataFrame, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]) -> DataFrame:
    """Questions of all blocks; ``keys_of`` gives a block's sorted distinct keys and their counts."""
    n = shares(blocked.sparkSession)

    def run(group: pa.Table) -> pa.Table:
        return questions(group["block"][0].as_py(), *keys_of(group), n)

    return blocked.groupBy("block").applyInArrow(run, QUESTIONS)


def answer(asked: DataFrame, reply: Callable[[list[np.ndarray], list[np.ndarray | None]], Iterator[bytes]]) -> DataFrame:
    """Answer each share of the key space: ``reply`` gets the blocks' keys in the order of the blocks."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        keys = [unpack(k) for k in group["keys"].to_pylist()]
        counts = [c and unpack_counts(c) for c in group["counts"].to_pylist()]
        return pa.table({"block": group["block"], "share": group["share"], "answer": pa.array(list(reply(keys, counts)), pa.binary())})

    return asked.groupBy("share").applyInArrow(run, ANSWERS)


def apply_answers(blocked: DataFrame, answers: DataFrame, use: Callable[[pa.Table, list[bytes]], pa.Table], schema: str) -> DataFrame:
    """Give each block its documents and its answers, in the order of its sorted keys."""

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        return use(docs, replies.sort_by("share")["answer"].to_pylist())

    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def ask_in_place(docs: DataFrame, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]) -> DataFrame:
    """Questions of each Arrow batch of documents where it lies, for answers about the corpus as a whole."""
    n = shares(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from questions(0, *keys_of(pa.Table.from_batches([batch])), n).to_batches()

    return docs.mapInArrow(run, QUESTIONS)
