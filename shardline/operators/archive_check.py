"""Comparing written embedding archives with the documents they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.functions.naming import output_archive_name
from shardline.functions.vectors import all_finite
from shardline.operators.members import BATCH_BLOCK, decode_documents
from shardline.operators.ordinals import positions
from shardline.session import work_dir

PAIR = ["archive", "name", "occurrence"]


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once, so that archives are not read and decoded again for every later step."""
    path = work_dir(rows.sparkSession, "archive-check")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _numbered(rows: DataFrame, index: str) -> DataFrame:
    """Adds ``occurrence``: 1 for the first row of a name in its archive, and so on."""
    blocked = rows.withColumn("_block", F.floor(F.col(index) / BATCH_BLOCK))
    counted = positions(blocked, ["archive", "name"], ["_block"], [F.col("_block").asc()], [F.col(index).asc()], "occurrence")
    return counted.withColumn("occurrence", F.col("occurrence") + 1).drop("_block")


def _document_before(pairs: DataFrame) -> DataFrame:
    """Adds ``before``: the document index of the archive's nearest earlier pair.

    Looks back inside blocks of record indexes and, from a block's first pair,
    at the last pair of the block before, so a huge archive is many tasks.
    """
    pairs = pairs.withColumn("_block", F.floor(F.col("record_idx") / BATCH_BLOCK))
    last = pairs.groupBy("archive", "_block").agg(F.max_by("document_idx", "record_idx").alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy("archive").orderBy("_block"))
    last = last.select("archive", "_block", earlier.alias("_earlier"))
    inside = Window.partitionBy("archive", "_block").orderBy("record_idx")
    found = pairs.withColumn("_inside", F.lag("document_idx").over(inside)).join(last, ["archive", "_block"])
    return found.withColumn("before", F.coalesce("_inside", "_earlier")).drop("_block", "_inside", "_earlier", "_last")


def archive_faults(
    records: DataFrame, members: DataFrame, archives: DataFrame | None = None, suffix: str = ".pth", width: int = 64
) -> DataFrame:
    """One row per fault of an embedding archive: ``archive, name, occurrence, problem``.

    ``records``: ``archive, member_idx, name, url, document, embedding``;
    ``members``: the shards' members. An archive should hold one record
    ``<member name><suffix>`` per document, in order. Equal names pair up in
    order. Problems are ``missing`` (no record), ``extra`` (no document),
    ``order`` (the pair before has a later document), ``url`` and ``document``
    (the field differs) and ``embedding`` (not ``width`` finite values).
    ``archives`` (``archive``) names those to check, by default all with records.
    """
    if archives is None:
        archives = records.select("archive").distinct()
    # Digests stand for the texts, which need not be shuffled then.
    digest = F.sha2(F.col("document"), 256)
    vector = F.col("embedding")
    usable = vector.isNotNull() & (F.size(vector) == width) & all_finite(vector)
    found = _numbered(_stored(records.select(
        "archive", "name", F.col("member_idx").alias("record_idx"), F.col("url").alias("record_url"),
        digest.alias("record_text"), F.coalesce(usable, F.lit(False)).alias("usable"),
    )), "record_idx")
    documents = decode_documents(members, "drop").select(
        output_archive_name(F.col("shard")).alias("archive"), F.concat("key", F.lit(suffix)).alias("name"),
        F.col("member_idx").alias("document_idx"), "url", digest.alias("text"),
    )
    documents = _numbered(_stored(documents.join(archives, "archive", "left_semi")), "document_idx")

    both = found.join(documents, PAIR, "full")
    alone = both.where("record_idx IS NULL OR document_idx IS NULL").select(
        *PAIR, F.when(F.col("record_idx").isNull(), "missing").otherwise("extra").alias("problem")
    )
    pairs = _document_before(both.where("record_idx IS NOT NULL AND document_idx IS NOT NULL"))
    problems = F.array(
        F.when(F.col("before") > F.col("document_idx"), "order"),
        F.when(~F.col("url").eqNullSafe(F.col("record_url")), "url"),
        F.when(~F.col("text").eqNullSafe(F.col("record_text")), "document"),
        F.when(~F.col("usable"), "embedding"),
    )
    faulty = pairs.select(*PAIR, F.explode(F.array_compact(problems)).alias("problem"))
    return alone.unionByName(faulty)
