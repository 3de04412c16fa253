"""Embedding text columns with a registered encoder (vectorised through Arrow).

The encoder runs in an iterator Pandas UDF: each Arrow batch is cut into slices
of ``batch_size`` texts, one encoder call per slice, and the model is loaded
once per Python worker. Values never depend on the batch size or on
partitioning. The UDF is marked non-deterministic so Spark evaluates it once
per row even when later steps both filter on and select the vector; apply input
filters before embedding.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.operators.encoders import MPNET, check_encoder, get_encoder
from shardline.operators.members import BATCH_BLOCK
from shardline.operators.ordinals import positions
from shardline.operators.timings import REPORT_EVERY, publish_batches
from shardline.session import bounded_broadcast

DEFAULT_BATCH_SIZE = 128
#: Member indexes per join key when documents look up their batches.
_STRETCH = 4096


def _embed_udf(model_name: str, batch_size: int, half: bool):
    @F.pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = get_encoder(model_name, half)
        for texts in batches:
            out = np.empty(len(texts), dtype=object)
            present = np.flatnonzero(texts.notna().to_numpy())
            values = texts.to_numpy()
            for start in range(0, len(present), batch_size):
                idx = present[start:start + batch_size]
                vecs = enc.encode([values[i] for i in idx])
                for j, i in enumerate(idx):
                    out[i] = vecs[j]
            yield pd.Series(out)

    return embed.asNondeterministic()


def embed_text(
    df: DataFrame,
    text_col: str,
    model_name: str = MPNET,
    batch_size: int = DEFAULT_BATCH_SIZE,
    half: bool = False,
    out_col: str = "embedding",
) -> DataFrame:
    """Add ``out_col``: the encoder's vector for ``text_col`` as given.

    No trimming or case change; the encoder truncates at its own input limit.
    Null text gives a null vector, empty text is encoded. ``half=True`` runs the
    encoder in half precision and widens the result to float32. An unknown
    encoder name raises before any work starts.
    """
    check_encoder(model_name)
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    return df.withColumn(out_col, _embed_udf(model_name, batch_size, half)(F.col(text_col)))


def embed_text_half(
    df: DataFrame,
    text_col: str,
    model_name: str = MPNET,
    batch_size: int = DEFAULT_BATCH_SIZE,
    out_col: str = "embedding",
) -> DataFrame:
    """:func:`embed_text` with the encoder in half precision, widened to float32."""
    return embed_text(df, text_col, model_name, batch_size, half=True, out_col=out_col)


def _count_udf(model_name: str):
    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = get_encoder(model_name)
        for texts in batches:
            values = texts.to_numpy(dtype=object)
            present = np.flatnonzero(texts.notna().to_numpy())
            out = [None] * len(values)
            if len(present):
                for i, n in zip(present, enc.count_tokens([values[i] for i in present])):
                    out[i] = int(n)
            yield pd.Series(out, dtype="Int64")

    return count


def token_limit(model_name: str) -> int:
    """The encoder's maximum input length in tokens (loaded on the driver)."""
    return int(get_encoder(model_name).max_tokens)


def token_counts(df: DataFrame, text_col: str, model_name: str = MPNET, out_col: str = "n_tokens") -> DataFrame:
    """Add ``out_col``: the number of tokens the encoder's tokenizer gives the text."""
    check_encoder(model_name)
    return df.withColumn(out_col, _count_udf(model_name)(F.col(text_col)))


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole batches from frames ordered by shard and batch."""
    held = None
    for frame in frames:
        if frame.empty:
            continue
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        place = frame[["shard", "batch_idx"]]
        starts = np.flatnonzero((place != place.shift()).any(axis=1))
        for first, end in pairwise(starts):
            yield frame.iloc[first:end]
        held = frame.iloc[starts[-1]:]
    if held is not None:
        yield held


def _embed_stream(model_name: str, batch_size: int, half: bool, text_col: str, out_col: str, log_path: str, run_id: str, every: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = get_encoder(model_name, half)
        done: list[dict] = []
        for batch in _batches(frames):
            texts = batch[text_col]
            present = np.flatnonzero(texts.notna().to_numpy())
            out = np.empty(len(batch), dtype=object)
            start = time.perf_counter()
            if len(present):
                for i, vec in zip(present, enc.encode([texts.iat[i] for i in present])):
                    out[i] = vec
            seconds = max(time.perf_counter() - start, 1e-9)
            shard, number = batch["shard"].iat[0], int(batch["batch_idx"].iat[0])
            if done and (done[-1]["shard"], done[-1]["batch_idx"]) != (shard, number - 1):
                publish_batches(log_path, done)
                done = []
            done.append({
                "run_id": f"{run_id}/{shard}", "shard": shard, "batch_size": batch_size, "batch_idx": number, "n_rows": len(batch),
                "seconds": seconds, "logged_at": datetime.now(timezone.utc), "n_members": int(batch["n_members"].iat[0]),
            })
            if number and number % every == 0:
                publish_batches(log_path, done)
                done = []
            yield batch.drop(columns=["n_members"]).assign(**{out_col: out})
        publish_batches(log_path, done)

    return run


def embed_in_batches(
    docs: DataFrame,
    counts: DataFrame,
    log_path: str,
    run_id: str,
    text_col: str = "document",
    model_name: str = MPNET,
    batch_size: int = DEFAULT_BATCH_SIZE,
    half: bool = False,
    out_col: str = "embedding",
    every: int = REPORT_EVERY,
) -> DataFrame:
    """Embed ``docs`` (``shard, member_idx, ...``) in batches and log each while the run goes on.

    Documents of a shard are cut into consecutive batches of ``batch_size`` in
    member order; a batch is one encoder call. Adds ``out_col`` and ``batch_idx``.
    ``counts`` (``shard, n_members``) goes into the log, whose layout is
    :data:`shardline.operators.timings.RUN_LOG`.

    Runs of ``every`` batches go to one task each, so a large shard spreads over
    the cluster, and a task publishes its log rows once it has finished such a
    run. Only ids are numbered; the texts are shuffled once.
    """
    check_encoder(model_name)
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    block = F.floor(F.col("member_idx") / BATCH_BLOCK)
    ids = positions(docs.select("shard", "member_idx", block.alias("_block")), ["shard"], ["_block"], [F.col("_block").asc()], [F.col("member_idx").asc()])
    run = F.greatest(F.lit(1), F.ceil(F.floor(F.col("position") / batch_size) / every)).alias("_run")
    runs = ids.groupBy("shard", run).agg(F.min("member_idx").alias("_first"), F.max("member_idx").alias("_last"), F.min("position").alias("_start"))
    # A run of batches is found through the stretches of member indexes that it touches.
    stretch = lambda idx: F.floor(F.col(idx) / _STRETCH)
    runs = runs.join(counts.select("shard", "n_members"), "shard").withColumn("_stretch", F.explode(F.sequence(stretch("_first"), stretch("_last"))))
    placed = docs.withColumn("_stretch", stretch("member_idx")).join(bounded_broadcast(runs), ["shard", "_stretch"])
    placed = placed.where(F.col("member_idx").between(F.col("_first"), F.col("_last")))
    # A stated number of partitions keeps small inputs spread: encoding costs far more than moving text.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = Window.partitionBy("shard", "_run").orderBy("member_idx")
    batch = F.floor((F.col("_start") + F.row_number().over(order) - 1) / batch_size)
    batched = placed.repartition(tasks, "shard", "_run").withColumn("batch_idx", batch).select(*docs.columns, "n_members", "batch_idx")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batched.schema.fields if f.name != "n_members")
    return batched.mapInPandas(
        _embed_stream(model_name, batch_size, half, text_col, out_col, log_path, run_id, every), f"{schema}, `{out_col}` array<float>"
    )
