"""Shard members: decoding documents, rejects, duplicates, batches and counts.

Input is a ``members`` table ``shard, member_idx, name, kind, content`` in
archive order, as :func:`shardline.sources.tar_io.read_tar_members` returns.
A document is a member of kind ``file`` whose payload is UTF-8 holding one
JSON object with a ``url`` key (string or null) and a string ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.functions import jsonline
from shardline.operators.ordinals import positions
from shardline.session import apply_json_conf, spread

#: Member-index range per numbering block; bounds the rows one task sorts.
BATCH_BLOCK = 1 << 16


def classify_members(members: DataFrame) -> DataFrame:
    """File members with ``payload`` (decoded text), parse fields and ``reason``.

    ``reason`` is null for a document, else the first failure of: bad_utf8,
    bad_json, not_object, no_url, bad_url, no_text, bad_text.
    """
    return _classify(members.filter(F.col("kind") == "file"))


def decoded_members(members: DataFrame) -> DataFrame:
    """Every member, parsed once: ``shard, member_idx, kind, name, reason, url, document``.

    Store the result where counts, reports and documents are all wanted.
    ``reason`` is null for documents and for members that are no files.
    """
    is_file = F.col("kind") == "file"
    return _classify(members).select(
        "shard", "member_idx", "kind", "name", F.when(is_file, F.col("reason")).alias("reason"),
        F.when(is_file, F.col("j_url")).alias("url"), F.when(is_file, F.col("j_text")).alias("document"),
    )


def first_bad_members(decoded: DataFrame) -> DataFrame:
    """The first member of each shard that could not be decoded: ``shard, member_idx, name, reason``."""
    first = decoded.where("reason IS NOT NULL").groupBy("shard").agg(F.min(F.struct("member_idx", "name", "reason")).alias("m"))
    return first.select("shard", "m.member_idx", "m.name", "m.reason")


def _classify(members: DataFrame) -> DataFrame:
    apply_json_conf(members.sparkSession)
    files = spread(members, "shard", "member_idx")
    decoded = files.withColumn("payload", F.coalesce(F.col("content"), F.lit(b"")).cast("string"))
    utf8 = F.is_valid_utf8(F.col("payload"))
    decoded = decoded.withColumn("utf8_ok", utf8).withColumn(
        "payload", F.when(F.col("utf8_ok"), F.col("payload"))
    )
    parsed = jsonline.with_json_fields(decoded, "payload")
    reason = (
        F.when(~F.col("utf8_ok"), F.lit("bad_utf8"))
        .when(~F.col("j_valid"), F.lit("bad_json"))
        .when(~F.col("j_object"), F.lit("not_object"))
        .otherwise(jsonline.document_problem())
    )
    return parsed.withColumn("reason", reason)


def member_rejects(members: DataFrame) -> DataFrame:
    """File members the embedding stage cannot decode: ``shard, member_idx, name, reason``."""
    return (
        classify_members(members)
        .filter(F.col("reason").isNotNull())
        .select("shard", "member_idx", "name", "reason")
    )


def _documents(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "shard", "member_idx", F.col("name").alias("key"), F.col("j_url").alias("url"),
        F.col("j_text").alias("document"),
    )


def failed_shards(members: DataFrame) -> DataFrame:
    """Shards with a bad file member: ``shard, member_idx, name, reason`` of the first."""
    bad = member_rejects(members)
    first = bad.groupBy("shard").agg(F.min(F.struct("member_idx", "name", "reason")).alias("m"))
    return first.select("shard", "m.member_idx", "m.name", "m.reason")


def decode_documents(
    members: DataFrame, on_error: str = "fail", report_path: str | None = None
) -> DataFrame:
    """Documents ``shard, member_idx, key, url, document`` of the shard members.

    ``on_error="fail"``: a shard with any bad file member yields no rows while
    other shards go on; the failed shards and their first bad member are
    written to ``report_path`` when given. ``on_error="drop"``: bad members are
    skipped and written (``shard, member_idx, reason``) to ``report_path``.
    Dirs and links are skipped; empty text is a document.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    spark = members.sparkSession
    classified = classify_members(members)
    docs = _documents(classified)
    if on_error == "drop":
        if report_path is not None:
            classified.filter(F.col("reason").isNotNull()).select(
                "shard", "member_idx", "reason"
            ).write.mode("overwrite").parquet(report_path)
        return docs
    failed = classified.filter(F.col("reason").isNotNull()).groupBy("shard").agg(
        F.min(F.struct("member_idx", "name", "reason")).alias("m")
    ).select("shard", "m.member_idx", "m.name", "m.reason")
    if report_path is not None:
        failed.write.mode("overwrite").parquet(report_path)
        failed = spark.read.parquet(report_path)
    return docs.join(failed.select("shard"), "shard", "left_anti")


def duplicate_member_names(members: DataFrame) -> DataFrame:
    """Member names used more than once inside one shard, with their indexes."""
    return (
        members.groupBy("shard", "name")
        .agg(F.count(F.lit(1)).alias("n_members"), F.sort_array(F.collect_list("member_idx")).alias("member_idxs"))
        .filter(F.col("n_members") > 1)
    )


def assign_batches(members: DataFrame, batch_size: int = 128) -> DataFrame:
    """Consecutive batches of each shard's file members in member order.

    ``batch_idx = position div batch_size`` where ``position`` counts the
    shard's file members from 0. Positions are computed per block of member
    indexes, so one huge shard is numbered by many tasks.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    files = members.filter(F.col("kind") == "file").select(
        "shard", "member_idx", F.col("name").alias("key"),
        F.floor(F.col("member_idx") / BATCH_BLOCK).alias("block"),
    )
    numbered = positions(
        files, ["shard"], ["block"], [F.col("block").asc()], [F.col("member_idx").asc()], "position"
    )
    return numbered.select(
        "shard", "member_idx", "key", F.floor(F.col("position") / batch_size).cast("bigint").alias("batch_idx")
    )


def shard_counts(shards: DataFrame, members: DataFrame, batch_size: int = 128) -> DataFrame:
    """Members, documents and batches per listed shard, as the embedding stage reports.

    ``n_batches = ceil(n_members / batch_size)`` counts all members (dirs and
    links too). A listed shard without members gets zeros.
    """
    counts = members.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_members"), F.count_if(F.col("kind") == "file").alias("n_documents")
    )
    out = shards.select("shard").join(counts, "shard", "left")
    n = F.coalesce(F.col("n_members"), F.lit(0)).cast("bigint")
    return out.select(
        "shard",
        n.alias("n_members"),
        F.coalesce(F.col("n_documents"), F.lit(0)).cast("bigint").alias("n_documents"),
        F.ceil(n / F.lit(batch_size)).cast("bigint").alias("n_batches"),
    )


#: DuckDB SQL stating :func:`duplicate_member_names`.
DUPLICATE_MEMBER_NAMES_SQL = """
SELECT shard, name, count(*) AS n_members, list_sort(list(member_idx)) AS member_idxs
FROM shard_members
GROUP BY shard, name
HAVING count(*) > 1
"""

#: DuckDB SQL stating :func:`assign_batches` with the default batch size of 128.
ASSIGN_BATCHES_SQL = """
SELECT shard, member_idx, name AS key,
       (row_number() OVER (PARTITION BY shard ORDER BY member_idx) - 1) // 128 AS batch_idx
FROM shard_members
WHERE kind = 'file'
"""

#: DuckDB SQL stating :func:`shard_counts` for the default shard folder and batch size.
SHARD_COUNTS_SQL = """
WITH listed AS (
  SELECT regexp_extract(path, '[^/]*$') AS shard
  FROM shard_files
  WHERE starts_with(path, 'file:/mnt/corpus/shards/')
    AND position('/' IN substr(path, 25)) = 0
    AND starts_with(regexp_extract(path, '[^/]*$'), 'data')
    AND ends_with(path, '.tar')
),
counts AS (
  SELECT shard, count(*) AS n_members, count(*) FILTER (WHERE kind = 'file') AS n_documents
  FROM shard_members GROUP BY shard
)
SELECT l.shard,
       coalesce(c.n_members, 0)::BIGINT AS n_members,
       coalesce(c.n_documents, 0)::BIGINT AS n_documents,
       ceil(coalesce(c.n_members, 0) / 128)::BIGINT AS n_batches
FROM listed l LEFT JOIN counts c USING (shard)
"""
