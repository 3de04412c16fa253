"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs, one of target text and
one of the raw corpus, give every document the ratio of its likelihoods. Adding
Gumbel noise to the log ratios and keeping the largest values draws a sample
without replacement in proportion to them (DSIR, Xie et al. 2023).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm import texthash as th
from shardline.llm.grouping import stored

#: Buckets that words and word pairs are hashed to.
BUCKETS = 100_000
#: Labelled documents, at most, that the model of target text is made from.
SAMPLE_DOCS = 100_000


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket, text)`` of every word and every pair of neighbouring words."""
    starts, ends, first = th.word_spans(data, offsets)
    words = th.span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pairs = th.mix(words[:-1] * np.uint64(3) + words[1:])[text[1:] == text[:-1]]
    bucket = np.concatenate([words, pairs]) % np.uint64(BUCKETS)
    return bucket.astype(np.int64), np.concatenate([text, text[1:][text[1:] == text[:-1]]])


def _count(batches):
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        target = batch.column("target").to_numpy(zero_copy_only=False)
        for row, data, offsets in th.text_chunks(batch.column("text")):
            bucket, text = _features(th.LOWER[data], offsets)
            total[0] += np.bincount(bucket, minlength=BUCKETS)
            total[1] += np.bincount(bucket[target[row + text]], minlength=BUCKETS)
    some = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[0, some]), pa.array(total[1, some])], names=["bucket", "raw", "target"])


def log_ratio(docs: DataFrame, is_target: Column, text: Column) -> Column:
    """Mean log likelihood ratio, target to raw, per word and word pair of ``text``.

    The ratio is a mean so that long documents do not win by length alone. Texts
    without words get null. The two models hold ``BUCKETS`` counts each, whatever
    the size of the corpus.
    """
    rows = docs.select(text.cast("string").alias("text"), F.coalesce(is_target, F.lit(False)).alias("target"))
    counts = rows.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, r, t in counts:
        raw[bucket] += r
        target[bucket] += t
    # Both models get the same prior, so a bucket the target sample lacks is not punished for its size.
    prior = raw / raw.sum()
    target = (target - 1 + 0.1 * target.sum() * prior) / (1.1 * target.sum())
    ratio = docs.sparkSession.sparkContext.broadcast(np.log(np.maximum(target, 1e-300) / prior).astype(np.float32))

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), np.nan)
        for row, data, offsets in th.text_chunks(texts):
            bucket, owner = _features(th.LOWER[data], offsets)
            n = np.bincount(owner, minlength=len(offsets) - 1)
            total = np.bincount(owner, ratio.value[bucket], len(offsets) - 1)
            out[row : row + len(n)] = np.where(n > 0, total / np.maximum(n, 1), np.nan)
        return pa.array(out, from_pandas=True)

    return weigh(text.cast("string"))


def largest(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Exactly the ``count`` rows with the largest ``key``, without a global sort.

    Counts per interval of the key locate the limit; the interval that holds it
    is divided again until its rows are few or its keys equal.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None or count <= 0:
        return rows.limit(0)
    above = 0
    while True:
        width = (high - low) / 1_000
        inside = rows.where(F.col(key).between(low, high))
        if width <= 0 or low + width == low:
            break
        part = F.least(F.floor((F.col(key) - low) / width), F.lit(999))
        tally = sorted(inside.groupBy(part.alias("part")).agg(F.count(F.lit(1)), F.min(key), F.max(key)).collect(), reverse=True)
        for _, n, first, last in tally:
            if above + n >= count:
                low, high = first, last
                break
            above += n
        else:
            return rows
        if n <= 10_000:
            break
    rest = rows.where(F.col(key).between(low, high)).orderBy(F.desc(key)).limit(count - above)
    return rows.where(F.col(key) > high).unionByName(rest)


def resample(
    docs: DataFrame, is_target: Column, share: float, id_col: str = "doc_id", text_col: str = "text", strength: float = 100.0, seed: int = 0
) -> DataFrame:
    """Draw ``share`` of the documents in proportion to how likely they are target text.

    Returns ``(id, log_weight)`` of the drawn documents. ``strength`` multiplies
    the mean log ratio, as if every document had that many words. Texts without
    words are never drawn and do not count for the share. The noise is a hash of
    id and seed, so a repeated run draws the same documents. Ids must be unique.
    """
    weight = log_ratio(docs, is_target, F.col(text_col)) * strength
    uniform = (F.xxhash64(F.col(id_col), F.lit(seed)).cast("double") / 2.0**64 + 0.5) * (1 - 1e-12) + 5e-13
    rows = stored(docs.select(F.col(id_col), weight.alias("log_weight")).where("log_weight IS NOT NULL"), "log-weights")
    keyed = rows.withColumn("_key", F.col("log_weight") - F.log(-F.log(uniform)))
    return largest(keyed, "_key", round(share * rows.count())).drop("_key")


def selected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` most like those labelled as good, as large a share as the labels say is good.

    The target model takes ``SAMPLE_DOCS`` good documents, spread by a hash of
    their ids; being that few, their ids go to every task and no text is shuffled.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality IN (0, 1)")
    share = labels.agg(F.avg("quality")).first()[0]
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).withColumn("good", F.lit(True))
    joined = docs.join(F.broadcast(good), "doc_id", "left")
    return resample(joined, F.col("good"), share=1.0 if share is None else share)
