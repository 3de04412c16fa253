"""Search over passages that answers with documents.

A long document has a vector per passage; its score for a request is that of its
best passage. Keeping the best passage of every document *before* ranking is what
makes the answer whole: a top-k over passages could hold one document k times.

The best passage is kept per task first. A document among a request's best k is
also among the best k of the task that holds its best passage, so each task passes
on k documents per request and the one shuffle stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.operators.best_rows import BLOCK_ROWS, SCORES, BestRows, names_of, request_blocks
from shardline.operators.search import DEFAULT_K, exact_scores, rounding_slack

_FOUND = "query_id long, k long, shard string, member_idx long, passage_no int, score double"
_NAMES = ["shard", "member_idx", "passage_no"]


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted passages, never cut inside a document, and the first row of every document."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held = batch if held is None else pa.concat_batches([held, batch])
        place = held.select(_NAMES[:2]).to_pandas()
        starts = np.flatnonzero((place != place.shift()).any(axis=1))
        if len(starts) > 1:
            yield held.slice(0, starts[-1]), starts[:-1]
            held = held.slice(starts[-1])
    if held is not None:
        yield held, np.zeros(1, np.int64)


def _add_documents(best: BestRows, requests: np.ndarray, block: np.ndarray, vectors: np.ndarray, starts: np.ndarray, first_row: int) -> None:
    """Add the first best passage of every document that may be among a request's best."""
    asked = requests[block]
    rough, slack = asked @ vectors.T, rounding_slack(asked, vectors)
    top = np.maximum.reduceat(rough, starts, axis=1)
    request, document = np.nonzero(best.near(block, top, slack))
    # All passages of these documents, then those that can be the best one.
    size = np.diff(starts, append=len(vectors))[document]
    pair = np.repeat(np.arange(len(document)), size)
    row = starts[document][pair] + np.arange(len(pair)) - (np.cumsum(size) - size)[pair]
    maybe = rough[request[pair], row] >= (top[request, document] - 2 * slack[request])[pair]
    pair, row = pair[maybe], row[maybe]
    score = exact_scores(asked, vectors, request[pair], row)
    order = np.lexsort((row, -score, pair))
    chosen = order[np.flatnonzero(np.diff(pair[order], prepend=-1))]
    best.add(block[request[pair[chosen]]], first_row + row[chosen], score[chosen])


def _local_best(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, ks, requests = sent.value
        best, names, n_rows = BestRows(ks), [], 0
        for table, starts in _whole_documents(batches):
            vectors = table.column("embedding").flatten().to_numpy(zero_copy_only=False)
            vectors = vectors.reshape(table.num_rows, -1).astype(np.float64)
            step = max(1, SCORES // len(vectors))
            for first in range(0, len(ids), step):
                _add_documents(best, requests, np.arange(first, min(first + step, len(ids))), vectors, starts, n_rows)
            names.append(names_of(table, _NAMES))
            n_rows += table.num_rows
        yield from best.found(ids, names)

    return run


def search_passages(passages: DataFrame, requests: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` documents whose best passage matches each request.

    ``passages``: ``shard, member_idx, passage_no, passage, embedding``, as
    :func:`shardline.plans.embed_jobs.embed_passages` stores them. ``requests``:
    ``query_id, k, embedding`` of the same encoder; a null ``k`` means 10, a null
    vector or a ``k`` of 0 or less asks for nothing.

    Returns ``query_id, rank, shard, member_idx, passage_no, passage, score``.
    Ranks follow the score, ties the shard and the member; of equal passages the
    first counts. Passages are read where they lie, once per ``block_rows`` requests.
    """
    spark = passages.sparkSession
    asked = requests.select("query_id", F.coalesce(F.col("k").cast("int"), F.lit(DEFAULT_K)).alias("k"), "embedding")
    rows = asked.where("k > 0 AND embedding IS NOT NULL").toLocalIterator()
    vectors = passages.where("embedding IS NOT NULL").select("shard", "member_idx", "passage_no", "embedding")
    vectors = vectors.sortWithinPartitions(*_NAMES)
    found = [spark.createDataFrame([], _FOUND)]
    for block in request_blocks(rows, block_rows):
        block.sort(key=lambda r: r["k"])
        sent = spark.sparkContext.broadcast((
            np.array([r["query_id"] for r in block], np.int64), np.array([r["k"] for r in block], np.int64),
            np.array([r["embedding"] for r in block], np.float64),
        ))
        found.append(vectors.mapInArrow(_local_best(sent), _FOUND))
    best = reduce(DataFrame.unionByName, found).groupBy("query_id", "k", "shard", "member_idx").agg(
        F.max(F.struct("score", (-F.col("passage_no")).alias("before"))).alias("m")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("m.score"), "shard", "member_idx")
    best = best.withColumn("rank", F.row_number().over(order)).where("rank <= k").select(
        "query_id", "rank", "shard", "member_idx", (-F.col("m.before")).alias("passage_no"), F.col("m.score").alias("score")
    )
    texts = passages.select("shard", "member_idx", "passage_no", "passage")
    return best.join(texts, ["shard", "member_idx", "passage_no"]).select(
        "query_id", "rank", "shard", "member_idx", "passage_no", "passage", "score"
    )
