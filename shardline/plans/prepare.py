"""Stage 1: a JSON-lines article tree becomes one numbered document shard per folder.

Kept articles (one JSON object with truthy text) are numbered per folder in
natural file order, then line order, and written as members
``<folder>_<article_id>.txt`` holding the original line plus ``\\n``. Every
root folder gets ``data-<position>-<total>.tar``, empty folders an empty
archive. Unreadable lines are reported, never fatal; nested folders are
reported instead of read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.naming import member_key
from shardline.operators.folders import folder_shards, number_kept
from shardline.operators.lines import BAD_BYTES, LINE_KEY, classify_lines, rejected
from shardline.session import bounded_broadcast, materialize, work_dir
from shardline.sources.listing import list_files
from shardline.sources.tar_io import read_tar_members, write_tar_archives
from shardline.sources.tree import list_tree, nested_folders, read_jsonl_tree


def parse_once(
    lines: DataFrame, reject_path: str | None = None, fields: tuple[str, ...] = (), digests: bool = False
) -> DataFrame:
    """Lines with their status and the parse ``fields``, stored so that all later steps share one parse.

    With ``digests``, every line has its ``digest``, and kept ones are stored without their text.
    Lines that are not UTF-8, malformed or no objects are written to ``reject_path`` when given.
    """
    spark = lines.sparkSession
    path = work_dir(spark, "lines")
    place = [c for c in BAD_BYTES if c in lines.columns]
    line = [F.col("line")]
    if digests:
        line = [F.when(F.col("status") != "ok", F.col("line")).alias("line"), F.xxhash64("line").alias("digest")]
    parsed = classify_lines(lines).select(*LINE_KEY, "status", *line, *place, *fields)
    parsed.filter(F.col("status") != "empty_text").write.option("compression", "zstd").parquet(path)
    parsed = spark.read.schema(parsed.schema).parquet(path)
    if reject_path is not None:
        rejected(parsed).write.mode("overwrite").parquet(reject_path)
    return parsed


def prepare_articles(parsed: DataFrame, shards: DataFrame, together: bool = False) -> DataFrame:
    """Kept articles of :func:`parse_once` with their ``shard``, ``article_id`` and ``key``.

    ``shards``: ``folder, shard``. With ``together``, they come out dealt by shard.
    """
    # One row per root folder: broadcast when the listing is small, as it is
    # for any corpus with a sane number of top-level folders.
    return number_kept(parsed, together).join(bounded_broadcast(shards), "folder")


def write_document_shards(
    entries: DataFrame, lines: DataFrame, out: str, shards: DataFrame | None = None, reject_path: str | None = None
) -> DataFrame:
    """Write one tar per root folder into ``out``; return what was written.

    Returns, read back from the archives, ``shard, folder, n_members,
    payload_bytes``. Rewriting gives byte-identical archives. ``shards``
    (``folder, shard``) defaults to the folders of the listing and the lines.
    Malformed and non-object lines go to ``reject_path`` when given.
    """
    spark = lines.sparkSession
    if shards is None:
        shards = folder_shards(entries, lines)
    # One row per root folder, used four times below: compute it once.
    shards = materialize(shards)
    articles = prepare_articles(parse_once(lines, reject_path), shards)
    write_members(articles, shards, out)
    return shard_manifest(spark, out, shards)


def write_members(articles: DataFrame, shards: DataFrame, out: str) -> None:
    """Write the archive of every one of ``shards`` (``folder, shard``), empty ones included.

    ``articles``: ``folder, shard, article_id, line``.
    """
    members = articles.select(
        F.col("shard").alias("archive"), member_key(F.col("folder"), F.col("article_id")).alias("member"),
        F.encode(F.concat("line", F.lit("\n")), "UTF-8").alias("payload"), "article_id",
    )
    empty = shards.select(
        F.col("shard").alias("archive"), F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("binary").alias("payload"), F.lit(-1).cast("bigint").alias("article_id"),
    )
    write_tar_archives(members.unionByName(empty), out, ["article_id"], n_archives=shards.count())


def shard_manifest(spark: SparkSession, out: str, shards: DataFrame) -> DataFrame:
    """``shard, folder, n_members, payload_bytes`` of the archives in ``out``."""
    written = list_shards_in(spark, out)
    members = read_tar_members(written)
    stats = members.groupBy("shard").agg(
        F.count("name").alias("n_members"),
        F.coalesce(F.sum(F.length("content")), F.lit(0)).alias("payload_bytes"),
    )
    return (
        written.select("shard").join(stats, "shard", "left").join(shards, "shard", "inner")
        .select("shard", "folder",
                F.coalesce(F.col("n_members"), F.lit(0)).cast("bigint").alias("n_members"),
                F.coalesce(F.col("payload_bytes"), F.lit(0)).cast("bigint").alias("payload_bytes"))
    )


def list_shards_in(spark: SparkSession, folder: str) -> DataFrame:
    """``shard, path`` of the ``.tar`` files directly in ``folder``."""
    listing = list_files(spark, folder, "*.tar")
    return listing.select(F.substring_index("path", "/", -1).alias("shard"), "path", "length")


def prepared_articles(spark: SparkSession, out: str, shards: DataFrame) -> DataFrame:
    """Articles read back from written shards: ``shard, folder, article_id, key, payload``."""
    members = read_tar_members(list_shards_in(spark, out))
    files = members.filter(F.col("kind") == "file")
    return files.join(bounded_broadcast(shards), "shard").select(
        "shard", "folder", F.col("member_idx").alias("article_id"), F.col("name").alias("key"),
        F.col("content").cast("string").alias("payload"),
    )


def prepare_corpus(
    spark: SparkSession,
    root: str,
    out: str,
    reject_path: str | None = None,
    nested_path: str | None = None,
) -> DataFrame:
    """Prepare the tree at ``root`` into document shards in ``out``.

    Lists the tree, reads every file of every root folder (files at the root and
    nested folders are not read), writes lines that are not UTF-8, malformed or no
    objects to ``reject_path`` and nested folders to ``nested_path`` when given, writes one
    archive per root folder (a rerun overwrites them) and returns the articles
    read back from the archives.
    """
    entries = list_tree(spark, root)
    # Payloads hold each line as it is, a carriage return at its end included.
    lines = read_jsonl_tree(spark, root, keep_returns=True)
    if nested_path is not None:
        nested_folders(entries).write.mode("overwrite").parquet(nested_path)
    # The listing names every folder, empty ones included: no need to scan the
    # lines for folder names.
    shards = folder_shards(entries)
    write_document_shards(entries, lines, out, shards, reject_path)
    return prepared_articles(spark, out, shards)


def prepare_documents_table(
    entries: DataFrame, lines: DataFrame, out: str, reject_path: str | None = None
) -> DataFrame:
    """Prepare the corpus as a Parquet document table partitioned by shard.

    Rows ``shard, key, url, text, line`` (url and text are the JSON strings or
    null). A rerun replaces the table. Malformed and non-object lines go to
    ``reject_path`` when given.
    """
    spark = lines.sparkSession
    parsed = parse_once(lines, reject_path, ("j_url", "j_text"))
    articles = prepare_articles(parsed, folder_shards(entries, lines), together=True).select(
        "shard", "key", F.col("j_url").alias("url"), F.col("j_text").alias("text"), "line"
    )
    articles.write.mode("overwrite").option("compression", "zstd").partitionBy("shard").parquet(out)
    return spark.read.schema(articles.schema).parquet(out).select("shard", "key", "url", "text", "line")
