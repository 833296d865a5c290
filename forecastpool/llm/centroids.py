"""Clustering vectors around centroids, where most distances are never worked out.

Vectors and centroids are whole numbers, so that sums, distances and ties are exact in any order.
For every vector and centroid the last distance worked out is kept, with its round. Since then
the centroid may have moved to and fro; the distance can have changed by no more than the length
of its whole displacement from where it stood in that round, which is less than the sum of its steps.
A vector stays in its cluster if the bounds so loosened leave no other centroid as near; for the rest,
the distances that the bounds cannot decide are worked out anew.

The state of the vectors stays where they are, in blocks of an Arrow batch each. A round sends the
centroids out and brings back, per cluster, the sum of the vectors that joined less those that left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..session import ship_package
from ..sources.tables import read_table

SCALE = 1024
# Squared distances of vectors within these bounds fit 64 bits.
LARGEST = 1 << 27
# Bounds are in floating point; this share of them covers its errors.
SLACK = 1e-9
BLOCK = "ids binary, missing binary, vectors binary, cluster binary, near binary, seen binary, moved array<long>"


def whole_vectors(df: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``v`` of the vectors that can be clustered: ``size`` finite numbers that fit the bounds."""
    fits = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where((F.size("v") == size) & fits)


def first_centroids(vectors: DataFrame, k: int, seed: int, scale: int) -> np.ndarray:
    """The ``k`` vectors of the least digests of seed and id, or all if there are fewer."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "v").limit(k).collect()
    return np.array([np.floor(np.array(r.v, float) * scale) for r in rows]).astype(np.int64)


def _numbers(raw: pa.Scalar, kind) -> np.ndarray:
    return np.frombuffer(raw.as_py(), kind)


def _squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors.astype(np.int64) - centroid
    return np.einsum("ij,ij->i", apart, apart)


def assign(vectors: np.ndarray, cluster: np.ndarray, near: np.ndarray, seen: np.ndarray, history: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector; ``near`` and ``seen`` are brought up to date in place.

    ``near[i, j]`` is the distance of vector i to centroid j in round ``seen[i, j]``; ``history`` holds the
    centroids of all rounds so far.
    """
    now = len(history) - 1
    drift = np.linalg.norm((history - history[now]).astype(float), axis=2)
    each = np.arange(history.shape[1])
    loose = drift[seen, each]
    least = (near - loose) * (1 - SLACK) - SLACK
    rows = np.arange(len(vectors))
    most = (near + loose)[rows, cluster] * (1 + SLACK) + SLACK
    rival = least <= most[:, None]
    rival[rows, cluster] = False
    open_rows = np.flatnonzero(rival.any(1))
    squared = np.full((len(open_rows), len(each)), np.iinfo(np.int64).max)

    def look(j: int, which: np.ndarray) -> None:
        found = _squared(vectors[open_rows[which]], history[now, j])
        squared[which, j] = found
        near[open_rows[which], j] = np.sqrt(found.astype(float))
        seen[open_rows[which], j] = now

    own = cluster[open_rows]
    for j in each:
        look(j, np.flatnonzero(own == j))
    exact = near[open_rows, own] * (1 + SLACK) + SLACK
    for j in each:
        look(j, np.flatnonzero((own != j) & (least[open_rows, j] <= exact)))
    changed = cluster.copy()
    changed[open_rows] = squared.argmin(1)
    return changed


def _round(history: np.ndarray):
    """One round over blocks: new clusters, and what each cluster gained, as counts and sums in a row."""
    k, size = history.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, missing, raw, was, near, seen, _ in zip(*batch.columns):
                vectors, was = _numbers(raw, np.int32).reshape(-1, size), _numbers(was, np.int16)
                near, seen = _numbers(near, np.float64).reshape(-1, k).copy(), _numbers(seen, np.int16).reshape(-1, k).copy()
                first = len(history) == 1
                if first:
                    squared = np.stack([_squared(vectors, c) for c in history[0]], 1)
                    near, cluster = np.sqrt(squared.astype(float)), squared.argmin(1).astype(np.int16)
                else:
                    cluster = assign(vectors, was, near, seen, history)
                moved = np.zeros((k, size + 1), np.int64)
                changed = np.flatnonzero(cluster != was) if not first else np.arange(len(cluster))
                for j in range(k):
                    to, back = changed[cluster[changed] == j], changed[was[changed] == j] if not first else changed[:0]
                    moved[j, 0] = len(to) - len(back)
                    moved[j, 1:] = vectors[to].sum(0, dtype=np.int64) - vectors[back].sum(0, dtype=np.int64)
                row = [ids.as_py(), missing.as_py(), raw.as_py(), cluster.tobytes(), near.tobytes(), seen.tobytes(), moved.ravel()]
                yield pa.record_batch([pa.array([v], t) for v, t in zip(row, [pa.binary()] * 6 + [pa.list_(pa.int64())])], [c.split()[0] for c in BLOCK.split(", ")])

    return run


def _blocks(k: int, size: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ids = batch.column(0)
            vectors = np.floor(batch.column(1).flatten().to_numpy().astype(float) * scale).astype(np.int32)
            row = [ids.fill_null(0).to_numpy().tobytes(), ids.is_null().to_numpy(zero_copy_only=False).tobytes(), vectors.tobytes(), np.full(n, -1, np.int16).tobytes(), np.zeros((n, k)).tobytes(), np.zeros((n, k), np.int16).tobytes(), []]
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row, [pa.binary()] * 6 + [pa.list_(pa.int64())])], [c.split()[0] for c in BLOCK.split(", ")])

    return run


def cluster_vectors(df: DataFrame, key: str, vector: str, k: int = 8, rounds: int = 10, size: int = 64, scale: int = SCALE, seed: int = 3) -> DataFrame:
    """``key``, ``cluster``, squared ``distance``, the cluster's and the whole inertia and the centroid's digest, per vector.

    Numbers are multiplied by ``scale`` and rounded down. Vectors of another size, with a missing or endless number, or with
    numbers of ``LARGEST`` or more after scaling are left out. Repeated rows and rows without a key count as vectors each. With
    fewer vectors than ``k`` each starts a cluster; none give no rows. Other columns are left aside.
    """
    spark = df.sparkSession
    ship_package(spark)
    vectors = whole_vectors(df, key, vector, size, scale)
    centroids = first_centroids(vectors, k, seed, scale)
    out = f"`{key}` long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], out)
    k = len(centroids)
    state = vectors.mapInArrow(_blocks(k, size, scale), BLOCK)
    history, sums = centroids[None], np.zeros((k, size + 1), object)
    for _ in range(rounds + 1):
        # A lost block is worked out again from the vectors; the chain is no longer than the rounds.
        older, state = state, state.mapInArrow(_round(history), BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
        gained = state.select(F.posexplode("moved").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
        for r in gained:
            sums[r["at"] // (size + 1), r["at"] % (size + 1)] += r["n"]
        older.unpersist()
        if len(history) <= rounds:
            new = [[int(x) // int(row[0]) for x in row[1:]] if row[0] else list(old) for row, old in zip(sums, history[-1])]
            history = np.concatenate([history, np.array(new, np.int64)[None]])
    final = history[-1]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, missing, raw, cluster in zip(*batch.columns):
                cluster, all_vectors = _numbers(cluster, np.int16), _numbers(raw, np.int32).reshape(-1, size)
                keys = pa.array(_numbers(ids, np.int64), mask=_numbers(missing, bool))
                yield pa.record_batch([keys, pa.array(cluster, pa.int32()), pa.array(_squared(all_vectors, final[cluster]))], ["id", "cluster", "distance"])

    rows = state.select("ids", "missing", "vectors", "cluster").mapInArrow(measured, "id long, cluster int, distance long")
    inertia = {r["cluster"]: r["d"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.tolist()]
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return rows.select(
        F.col("id").alias(key), "cluster", "distance", pick([inertia.get(j, 0) for j in range(k)]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), pick(digests).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
