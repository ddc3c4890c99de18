"""Clustering vectors around centroids, in exact whole numbers.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps
distances up to the factor of their length and gathers what changes slowly along
a vector in few coefficients. The squared differences of the coefficients are
added up from coarse to fine. The sum so far can only grow, so a centroid
whose sum is above the full distance of another one is out; the others go on to
the last coefficient.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import lists, map_batches, stored

#: Vectors that are searched in one step.
BLOCK = 4096
#: Largest component, in size, whose squared distances surely fit into 64 bits after the transform.
LARGEST = 1 << 24


def coarse_to_fine(length: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for a power of two, rows by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < length:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(1))]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, steps: tuple[int, ...] = (8, 24)) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number.

    ``steps`` are the numbers of coefficients after which centroids are given up.
    """
    length = vectors.shape[1]
    matrix = coarse_to_fine(length)
    x, c = vectors @ matrix.T, centroids @ matrix.T
    rows = np.arange(len(x))
    cuts = [0, *(s for s in steps if s < length), length]
    sums = ((x[:, None, :cuts[1]] - c[None, :, :cuts[1]]) ** 2).sum(2)
    # The most promising centroid's full distance is the bound for all others.
    bound = ((x - c[sums.argmin(1)]) ** 2).sum(1)
    row, centroid = np.nonzero(sums <= bound[:, None])
    so_far = sums[row, centroid]
    for a, b in zip(cuts[1:], cuts[2:]):
        so_far = so_far + ((x[row, a:b] - c[centroid, a:b]) ** 2).sum(1)
        left = so_far <= bound[row]
        row, centroid, so_far = row[left], centroid[left], so_far[left]
    order = np.lexsort((centroid, so_far, row))
    first = order[np.searchsorted(row[order], rows)]
    return centroid[first], so_far[first] // length


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, length: int = 64,
                    scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of each usable row of ``vectors`` (``vec_id, embedding``), and the centroids.

    Components become ``floor(scale * x)``. Rows take no part whose vector is null,
    has another number of components than ``length`` (a power of two) or holds null
    or non-finite ones. The first centroids are the ``k`` vectors with the smallest
    checksum of ``seed`` and id; each round moves every centroid to the floor of
    its vectors' mean, and one without vectors stays. Fewer than ``k`` rows give fewer
    centroids, none give an empty table. Distances are squared. Components
    beyond 65,536 in size raise an error, as sums might not be exact.
    """
    spark = vectors.sparkSession
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.where((F.size("embedding") == length) & ~odd)
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")))

    def whole(column: pa.Array) -> np.ndarray:
        found = np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale)
        if len(found) and np.abs(found).max() > LARGEST:
            raise ValueError(f"a vector has a component beyond {LARGEST // scale}")
        return found.astype(np.int64).reshape(-1, length)

    # A fixed number of rows: the centroids to start with.
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    start = usable.orderBy(order, "vec_id", "embedding").limit(k).select("embedding").toArrow()["embedding"].combine_chunks()
    centroids = whole(start)

    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for i in range(0, batch.num_rows, BLOCK):
            part = batch.slice(i, BLOCK)
            yield part, whole(part.column(1))

    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(centroids)

        def add_up(batch: pa.RecordBatch, sent=sent) -> dict:
            sums, counts = np.zeros((len(sent.value), length), np.int64), np.zeros(len(sent.value), np.int64)
            for _, x in blocks(batch):
                cluster, _ = nearest_centroids(x, sent.value)
                np.add.at(sums, cluster, x)
                counts += np.bincount(cluster, minlength=len(counts))
            return {"cluster": pa.array(np.arange(len(counts), dtype=np.int32)), "n": pa.array(counts), "sums": lists(list(sums), pa.int64())}

        # One row per cluster and batch comes out; one per cluster and component is collected.
        parts = map_batches(usable, add_up, "cluster int, n bigint, sums array<bigint>") if len(centroids) else None
        if parts is None:
            break
        moved = parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(length)]).collect()
        centroids = centroids.copy()
        for cluster, n, *sums in moved:
            if n:
                centroids[cluster] = np.array(sums, np.int64) // n
    last = spark.sparkContext.broadcast(centroids)

    def assign(batch: pa.RecordBatch) -> Iterator[dict]:
        for part, x in blocks(batch):
            cluster, distance = nearest_centroids(x, last.value)
            yield {"vec_id": part.column(0), "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance)}

    return map_batches(usable, assign, "vec_id bigint, cluster int, distance bigint"), centroids


def cluster_report(vectors: DataFrame, **settings) -> DataFrame:
    """``cluster_vectors`` with, for each row, its cluster's and all clusters' summed distances and its centroid's checksum."""
    assigned, centroids = cluster_vectors(vectors, **settings)
    assigned = stored(assigned, "clusters")
    sums = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))  # one row per centroid
    named = [(i, sums.get(i, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest())
             for i, x in enumerate(centroids.tolist())]
    clusters = vectors.sparkSession.createDataFrame(named, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
