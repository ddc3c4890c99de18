"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the space again and again, by the plane between two random
vectors of a sample. A query walks all trees at once through one priority queue
of branches, nearest plane first, and visits a set number of leaves. The vectors
of those leaves are then ranked by their exact distance.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.tables import lists, map_batches, stored

#: Vectors that the planes are drawn from at most; every vector is indexed.
SAMPLE = 50_000
#: Vectors of a leaf that are compared in one step.
BLOCK = 4096


def grow_tree(sample: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Normal and offset of each inner node, node n having children 2n and 2n + 1."""
    random = np.random.default_rng(seed)
    normals, offsets = np.zeros((1 << depth, sample.shape[1])), np.zeros(1 << depth)
    node = np.ones(len(sample), np.int64)
    for n in range(1, 1 << depth):
        inside = np.flatnonzero(node == n)
        if len(inside) > 1:
            a, b = sample[random.choice(inside, 2, replace=False)]
            normals[n] = (a - b) / (np.linalg.norm(a - b) or 1)
            along = sample[inside] @ normals[n]
            offsets[n] = np.median(along)
            node[inside] = 2 * n + (along > offsets[n])
    return normals, offsets


def leaf_of(vectors: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The leaf, from 0, that each vector falls into."""
    normals, offsets = tree
    node = np.ones(len(vectors), np.int64)
    while len(node) and node[0] < len(normals):
        node = 2 * node + (np.einsum("ij,ij->i", vectors, normals[node]) > offsets[node])
    return node - len(normals)


def nearest_leaves(query: np.ndarray, trees: list[tuple[np.ndarray, np.ndarray]], visits: int, held: np.ndarray, least: int) -> list[int]:
    """The ``visits`` most promising leaves over all trees, as tree * leaves + leaf.

    ``held`` says how many vectors each leaf has; empty ones don't count. The search
    goes on until one tree's leaves, which share no vector, have ``least`` vectors.
    """
    aside = [normals @ query - offsets for normals, offsets in trees]
    size = len(aside[0])
    queue, found, reached = [(0.0, t, 1) for t in range(len(trees))], [], [0] * len(trees)
    while queue and (len(found) < visits or max(reached) < least):
        far, tree, node = heapq.heappop(queue)
        if node >= size:
            leaf = tree * size + node - size
            if held[leaf]:
                found.append(leaf)
                reached[tree] += held[leaf]
            continue
        side = aside[tree][node]
        heapq.heappush(queue, (far, tree, 2 * node + (side > 0)))
        heapq.heappush(queue, (max(far, abs(side)), tree, 2 * node + (side <= 0)))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 8, depth: int = 5, visits: int = 40,
            sample: int = SAMPLE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` found for each of ``queries``.

    Both have ``vec_id`` and ``embedding``. The score is the Euclidean distance
    in double precision; ties go to the smaller vec_id, and a query's own id is
    no answer. Vectors that are null, zero, hold null or non-finite
    components, or differ in length from most others take no part. An id that is
    repeated with the same vector counts once. ``visits`` of the
    ``trees * 2 ** depth`` leaves are read per query, and more if they hold fewer than ``k`` others.
    """
    def usable(df: DataFrame) -> DataFrame:
        odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                .where("vec_id is not null and embedding is not null").where(~odd & F.exists("embedding", lambda x: x != 0)))

    vectors, queries = usable(vectors), usable(queries).distinct()
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    kinds = "query_id bigint, rank int, vec_id bigint, score double"
    if lengths is None:
        return spark.createDataFrame([], kinds)
    length, total = lengths
    vectors, queries = (x.where(F.size("embedding") == length) for x in (vectors, queries))
    # Equal vectors are one entry; no answer needs more than the k + 1 smallest ids of it.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = stored(vectors.distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1)
                     .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    share = min(1.0, sample / max(1, entries.count()))
    drawn = entries.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) < int(share * (1 << 20))).select("embedding")
    drawn = _matrix(drawn.limit(2 * sample).toArrow()["embedding"])
    order = np.lexsort(drawn.T)
    forest = spark.sparkContext.broadcast([grow_tree(drawn[order], depth, seed) for seed in range(trees)])
    # Large leaves are dealt into blocks, each of which meets the leaf's queries.
    blocks = max(1, round(total / (1 << depth) / BLOCK))

    def placed(batch: pa.RecordBatch) -> dict:
        x = _matrix(batch.column(0))
        leaves = np.stack([leaf_of(x, tree) + (t << depth) for t, tree in enumerate(forest.value)], 1)
        return {"embedding": batch.column(0), "ids": batch.column(1), "leaves": lists(list(leaves), pa.int64())}

    def asked(batch: pa.RecordBatch) -> dict:
        leaves = [np.array(nearest_leaves(x, forest.value, visits, held, k + 1)) for x in _matrix(batch.column(1))]
        return {"query_id": batch.column(0), "embedding": batch.column(1), "leaves": lists(leaves, pa.int64())}

    leafed = stored(map_batches(entries, placed, "embedding array<double>, ids array<bigint>, leaves array<bigint>"), "leaves")
    held = np.zeros(trees << depth, np.int64)
    for leaf, n in leafed.select(F.explode("leaves").alias("leaf"), F.size("ids").alias("n")).groupBy("leaf").agg(F.sum("n")).collect():
        held[leaf] = n  # one number for each leaf of the forest
    index = (leafed
             .select("embedding", "ids", F.explode("leaves").alias("leaf"),
                     F.pmod(F.xxhash64("embedding"), F.lit(blocks)).alias("block")))
    probes = (map_batches(queries, asked, "query_id bigint, embedding array<double>, leaves array<bigint>")
              .select("query_id", "embedding", F.explode("leaves").alias("leaf"))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

    def ranked(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            items, ids = _matrix(right["embedding"]), right["ids"].to_pylist()
            norms = (items ** 2).sum(1)
            for query, x in zip(left["query_id"].to_pylist(), _matrix(left["embedding"])):
                rough = norms - 2 * (items @ x)
                # All that may tie with the last one stay; the rough distances are off by rounding only.
                last = np.partition(rough, k)[k] if len(rough) > k else np.inf
                near = np.flatnonzero(rough <= last + 1e-9 * (norms.max() + x @ x))
                exact = np.sqrt(((items[near] - x) ** 2).sum(1))
                out += [(query, v, s) for s, v in sorted(
                    (s, v) for s, i in zip(exact.tolist(), near.tolist()) for v in ids[i] if v != query)[:k]]
        return pa.table({"query_id": pa.array([x[0] for x in out], pa.int64()),
                         "vec_id": pa.array([x[1] for x in out], pa.int64()),
                         "score": pa.array([x[2] for x in out], pa.float64())})

    found = (probes.groupBy("leaf", "block").cogroup(index.groupBy("leaf", "block"))
             .applyInArrow(ranked, "query_id bigint, vec_id bigint, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
