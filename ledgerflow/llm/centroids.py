"""Exact centroid clustering of integer vectors (k-means) through subvector dictionaries.

Vectors are cut into blocks of few dimensions. In each batch of vectors, a block
takes far fewer distinct values than there are vectors, so a batch is stored once as
the distinct subvectors of each block and, for each vector, their codes; nothing is
lost. A round then computes the distance of every distinct subvector to each
centroid once, and a vector's distances are sums of those by code. New centroids
come from how often each cluster uses each code.

All arithmetic is on integers, so results don't depend on how vectors are dealt to
tasks. A dictionary never holds more entries than its batch has vectors. Only the
sums of each cluster reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

#: Dimensions whose values share one dictionary.
BLOCK_DIMENSIONS = 2
#: Codes have 16 bits, so a dictionary serves at most so many vectors.
CODED_TOGETHER = 2**16
#: Squared distances of larger components could leave the range of 64 bits.
LARGEST = 2**26

_CODED = "vec_ids array<long>, codes binary, sizes array<int>, entries array<long>"


def integer_vectors(embeddings: DataFrame, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x).

    Rows whose column embedding is null, has another number of components, or holds a
    null, NaN or infinity are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = embeddings.where((F.size("embedding") == dimensions) & finite)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def first_centroids(vectors: DataFrame, number: int = 16, seed: int = 1) -> list[list[int]]:
    """The vectors with the ``number`` smallest SHA-256 values of ``<seed>:<vec_id>``, in that order; all, if fewer."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    return [list(row.vector) for row in vectors.orderBy(order, "vector").limit(number).select("vector").collect()]


def encode(vectors: DataFrame, dimensions: int) -> DataFrame:
    """One row for each batch of ``vectors``: ids, dictionaries of all blocks, and codes block by block."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, CODED_TOGETHER):
                batch = whole.slice(start, CODED_TOGETHER)
                matrix = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
                if np.abs(matrix).max() >= LARGEST:
                    raise ValueError(f"a component of {LARGEST} or more is too large for exact distances")
                codes, sizes, entries = [], [], []
                for first in range(0, dimensions, BLOCK_DIMENSIONS):
                    block = np.ascontiguousarray(matrix[:, first : first + BLOCK_DIMENSIONS])
                    key = np.zeros(len(block), np.int64)
                    for column in block.T:
                        key = key * (2 * LARGEST) + column + LARGEST
                    _, at, code = np.unique(key, return_index=True, return_inverse=True)
                    codes.append(code.astype(np.uint16).tobytes())
                    sizes.append(len(at))
                    entries.append(block[at].ravel())
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["vec_id"])
                columns = [ids, pa.array([b"".join(codes)]), pa.array([sizes], pa.list_(pa.int32()))]
                yield pa.record_batch([*columns, pa.array([np.concatenate(entries)])], ["vec_ids", "codes", "sizes", "entries"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(rows, _CODED)


def _blocks(batch: pa.RecordBatch, i: int, dimensions: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(dimensions, distinct subvectors, code of each vector) of each block of row ``i``."""
    sizes, entries = batch["sizes"][i].values.to_numpy(), batch["entries"][i].values.to_numpy()
    codes = np.frombuffer(batch["codes"][i].as_buffer(), np.uint16).reshape(len(sizes), -1)
    at = 0
    for block, size in enumerate(sizes):
        first = block * BLOCK_DIMENSIONS
        width = min(BLOCK_DIMENSIONS, dimensions - first)
        yield slice(first, first + width), entries[at : at + size * width].reshape(-1, width), codes[block]
        at += size * width


def _nearest(batch: pa.RecordBatch, i: int, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    total: np.ndarray | int = 0
    for where, distinct, code in _blocks(batch, i, centroids.shape[1]):
        apart = ((distinct[:, None, :] - centroids[None, :, where]) ** 2).sum(axis=2)
        total = total + apart[code]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _moved(coded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; those without vectors stay."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                cluster, _ = _nearest(batch, i, centroids)
                number += np.bincount(cluster, minlength=k)
                for where, distinct, code in _blocks(batch, i, dimensions):
                    used = np.bincount(cluster * len(distinct) + code, minlength=k * len(distinct))
                    total[:, where] += used.reshape(k, -1) @ distinct
        columns = [pa.array(np.arange(k, dtype=np.int32)), pa.array(number), pa.array(list(total), pa.list_(pa.int64()))]
        yield pa.record_batch(columns, ["cluster", "number", "total"])

    parts = coded.mapInArrow(sums, "cluster int, number long, total array<long>")
    each = [F.sum(F.col("total")[d]).alias(f"d{d}") for d in range(dimensions)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("number").alias("number"), *each).collect():
        if row.number:
            moved[row.cluster] = [row[f"d{d}"] // row.number for d in range(dimensions)]
    return moved


def cluster_vectors(vectors: DataFrame, centroids: list[list[int]], rounds: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) for every row of ``vectors`` (vec_id, vector), and the final centroids.

    Each round assigns all vectors to the nearest of the centroids, by squared
    Euclidean distance and then by number, and moves the centroids to the floor of
    their vectors' means. Afterwards the vectors are assigned once more. Repeated
    rows count as often as they occur; without centroids, there must be no vectors.
    """
    if not centroids:
        return vectors.limit(0).selectExpr("cast(vec_id as long) vec_id", "0 cluster", "0L distance"), []
    now = np.array(centroids, np.int64)
    coded = stored(encode(vectors, now.shape[1]), "vector-codes")
    for _ in range(rounds):
        now = _moved(coded, now)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cluster, distance = _nearest(batch, i, now)
                columns = [batch["vec_ids"][i].values, pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    return coded.mapInArrow(assign, "vec_id long, cluster int, distance long"), now.tolist()


def with_inertia(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``assigned`` with the distances summed over its cluster and over all, and a digest of its centroid."""
    assigned = stored(assigned, "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(cluster, total, sum(inertia.values()), digests[cluster]) for cluster, total in inertia.items()]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    clusters = assigned.sparkSession.createDataFrame(rows, schema)  # one row for each centroid
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
