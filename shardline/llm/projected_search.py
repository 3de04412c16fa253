"""Nearest neighbours by largest inner product through low-dimensional projections.

Vectors get one more coordinate that makes their lengths equal, which turns the
largest inner product into the smallest distance. Gaussian projections to eight
dimensions are indexed by a kd-tree. A query visits the leaves in the order of
their projected distance and compares the original vectors it finds there. It
stops when a chi-square test says that a vector beyond the next leaf is closer
than the k-th one found only with a small probability (SRS, Sun et al. 2014).

The stated queries meet blocks of vectors of bounded size in separate tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
LEAF = 64
#: Vectors, and queries, that meet in one task.
BLOCK = 16_384
QUERY_BLOCK = 2_048


def chi_square_quantile(p: float, dimensions: int = DIMENSIONS) -> float:
    """Quantile for an even number of dimensions, by bisection."""
    lo, hi = 0.0, 1_000.0
    for _ in range(80):
        x = (lo + hi) / 4
        below = 1 - math.exp(-x) * sum(x**i / math.factorial(i) for i in range(dimensions // 2))
        lo, hi = ((lo + hi) / 2, hi) if below < p else (lo, (lo + hi) / 2)
    return lo


class ProjectionIndex:
    """kd-tree over the projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, confidence: float) -> None:
        width = vectors.shape[1]
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.largest = float(norms.max())
        self.plane = np.random.Generator(np.random.PCG64(width)).standard_normal((width + 1, DIMENSIONS))
        points = vectors @ self.plane[:-1] + np.sqrt(np.maximum(self.largest - norms, 0))[:, None] * self.plane[-1]
        leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            spread = np.ptp(points[rows], axis=0)
            if len(rows) <= LEAF or not spread.max():
                leaves.append(rows)
                continue
            order = np.argsort(points[rows, spread.argmax()], kind="stable")
            half = len(rows) // 2
            todo += [rows[order[:half]], rows[order[half:]]]
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.bounds = np.concatenate([[0], np.cumsum([len(x) for x in leaves])])
        self.low = np.array([points[x].min(axis=0) for x in leaves])
        self.high = np.array([points[x].max(axis=0) for x in leaves])
        self.reach = chi_square_quantile(confidence)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest found, ties to smaller ids."""
        point = query @ self.plane[:-1]
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        gap = np.einsum("ij,ij->i", gap, gap)
        order = np.argsort(gap, kind="stable")
        length = float(query @ query)
        found, scores, done, step = np.empty(0, np.int64), np.empty(0), 0, 4
        while done < len(order):
            if len(scores) >= k:
                worst = np.partition(scores, -k)[-k]
                farthest = max(length + self.largest - 2 * worst, 0.0)
                if gap[order[done]] > self.reach * farthest:
                    break
                near = scores >= worst - 1e-9 * max(1.0, abs(worst))
                found, scores = found[near], scores[near]
            rows = np.concatenate([np.arange(self.bounds[x], self.bounds[x + 1]) for x in order[done : done + step]])
            rows = rows[self.ids[rows] != query_id]
            found = np.concatenate([found, rows])
            scores = np.concatenate([scores, self.vectors[rows] @ query])
            done, step = done + step, step * 2
        # Products summed in coordinate order, so equal vectors score exactly the same.
        exact = np.cumsum(self.vectors[found] * query, axis=1)[:, -1] if len(found) else scores
        best = np.lexsort((self.ids[found], -exact))[:k]
        return self.ids[found][best], exact[best]


def _answer(k: int, confidence: float):
    def run(batches):
        task, ids, vectors, index = None, [], [], None
        for batch in batches:
            keys = batch.column("task").to_numpy()
            asks = batch.column("is_query").to_numpy(zero_copy_only=False)
            numbers = batch.column("id").to_numpy()
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.concatenate([[0], np.cumsum(batch.column("vector").value_lengths().to_numpy())])
            out: list[tuple] = []
            for i in range(batch.num_rows):
                if keys[i] != task:
                    task, ids, vectors, index = keys[i], [], [], None
                vector = flat[ends[i] : ends[i + 1]]
                if not asks[i]:
                    ids.append(numbers[i]), vectors.append(vector)
                elif ids:
                    index = index or ProjectionIndex(np.array(ids), np.array(vectors), confidence)
                    near, score = index.search(numbers[i], vector, k)
                    out.append((np.full(len(near), numbers[i]), near, score))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    return run


def search(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", confidence: float = 0.98
) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``(query_id, rank, id, score)``.

    ``is_query`` selects the rows that ask; they are found by others, never by
    themselves. Scores are inner products in double precision. Vectors that are
    null, empty, zero or hold null or non-finite components take no part, and
    only vectors of equal width meet. Ids are 64-bit integers: rows without one take
    no part, and of several vectors under one id the smallest counts.
    """
    wide = F.col(vector_col).cast("array<double>")
    usable = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), wide.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(usable & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).withColumn("width", F.size("vector"))
    sizes = rows.groupBy("width").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
        F.greatest(F.ceil(F.sum(F.col("asks").cast("int")) / QUERY_BLOCK), F.lit(1)).cast("int").alias("groups"),
    )
    rows = rows.join(sizes, "width")
    number = F.xxhash64("id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored_side = rows.withColumn("group", every("groups")).withColumn("block", F.pmod(number, F.col("blocks")).cast("int"))
    asking_side = rows.where("asks").withColumn("block", every("blocks")).withColumn("group", F.pmod(number, F.col("groups")).cast("int"))
    side = lambda df, flag: df.select(F.xxhash64("width", "block", "group").alias("task"), F.lit(flag).alias("is_query"), "id", "vector")
    found = (
        side(stored_side, False).unionByName(side(asking_side, True))
        .repartition("task").sortWithinPartitions("task", "is_query", "id")
        .mapInArrow(_answer(k, confidence), "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every one whose id is divisible by 20."""
    return search(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
