"""Bringing document shards up to date after files of the corpus changed.

A prepared corpus keeps an index beside its archives: the files it was made of,
the place of every kept article, and the shard of every folder. The next run
compares the index with the corpus as it is now, parses only new and changed files,
numbers the articles of their folders again and replaces those folders' archives.
The archives come out as a full preparation would write them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.operators.folders import folder_shards, number_kept
from shardline.operators.lines import LINE_KEY
from shardline.plans.prepare import list_shards_in, parse_once, write_members
from shardline.session import bounded_broadcast, materialize
from shardline.sources.tar_io import index_tar_members, read_indexed_members
from shardline.sources.tree import list_tree, read_jsonl_tree

FILES_SCHEMA = "folder string, file string, modified timestamp"
#: ``digest`` tells whether the line at a place is still the same.
ARTICLES_SCHEMA = "folder string, file string, line_no bigint, digest bigint, article_id bigint"
SHARDS_SCHEMA = "folder string, shard string"


def _part(spark: SparkSession, index: str | None, name: str, schema: str) -> DataFrame:
    if index is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{index}/{name}")


def refresh_shards(
    entries: DataFrame,
    files: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    out: str,
    index: str,
    previous: str | None = None,
    reject_path: str | None = None,
) -> DataFrame:
    """Prepare the corpus into ``out``, leaving archives alone whose articles are the same.

    ``entries`` lists the corpus root, ``files`` (``folder, file, modified``) its files
    with lines, and ``read_lines`` returns the lines (``folder, file, line_no, line``) of
    the files or folders it is given. ``previous`` is the index of the run that wrote the
    archives in ``out``; without it every folder is prepared. A file is parsed if it is
    new or its modification time is another one; unreadable lines of such files go to
    ``reject_path`` when given. ``index``, a new folder, takes the index for the next run.

    An archive is written if its folder has new or vanished articles, or if the folder's
    shard has another name than before because root folders came or went; archives
    under names no longer in use stay where they are. The previous index is not altered
    and the archives are never read, so a run that broke off can run again with another
    ``index``; the broken one lacks its last part and cannot be read as ``previous``.

    Returns ``folder, shard, article_id, previous_id`` (null if new) and ``rewritten``
    (whether the folder's articles changed) for every article.
    """
    spark = files.sparkSession
    old_articles = _part(spark, previous, "articles", ARTICLES_SCHEMA)
    old_shards = _part(spark, previous, "shards", SHARDS_SCHEMA).withColumn("in_place", F.lit(True))

    files.select("folder", "file", "modified").write.parquet(f"{index}/files")
    files = _part(spark, index, "files", FILES_SCHEMA)
    same = files.join(_part(spark, previous, "files", FILES_SCHEMA), ["folder", "file", "modified"], "left_semi")
    fresh = files.join(same, ["folder", "file"], "left_anti").select("folder", "file")
    parsed = parse_once(read_lines(fresh), reject_path, digests=True)

    place = [*LINE_KEY, "digest"]
    kept = parsed.filter(F.col("status") == "ok").select(*place)
    unchanged = old_articles.join(same, ["folder", "file"], "left_semi").select(*place)
    now = number_kept(kept.unionByName(unchanged).withColumn("status", F.lit("ok")))
    now.select(*place, "article_id").write.parquet(f"{index}/articles")
    now = _part(spark, index, "articles", ARTICLES_SCHEMA)

    compared = now.join(old_articles.withColumnRenamed("article_id", "previous_id"), place, "full")
    moved = compared.filter(F.col("article_id").isNull() | F.col("previous_id").isNull()).select("folder").distinct()
    shards = materialize(
        folder_shards(entries, files)
        .join(moved.withColumn("rewritten", F.lit(True)), "folder", "left")
        .join(old_shards, ["folder", "shard"], "left")
        .na.fill(False, ["rewritten", "in_place"])
    )
    to_write = shards.filter(F.col("rewritten") | ~F.col("in_place")).select("folder", "shard")
    if not to_write.isEmpty():
        texts = read_lines(to_write.select("folder")).select(*LINE_KEY, "line").join(now.drop("digest"), LINE_KEY)
        write_members(texts.join(bounded_broadcast(to_write), "folder"), to_write, out)
    shards.select("folder", "shard").write.parquet(f"{index}/shards")

    return compared.filter(F.col("article_id").isNotNull()).join(bounded_broadcast(shards), "folder").select(
        "folder", "shard", "article_id", "previous_id", "rewritten"
    )


def refresh_table(
    entries: DataFrame, lines: DataFrame, out: str, index: str, previous: str | None = None, reject_path: str | None = None
) -> DataFrame:
    """:func:`refresh_shards` for a table of all lines that names their ``file_modified``."""
    # Reads names and times only.
    files = lines.groupBy("folder", "file").agg(F.max("file_modified").alias("modified"))

    def read_lines(places: DataFrame) -> DataFrame:
        return lines.join(bounded_broadcast(places), places.columns, "left_semi")

    return refresh_shards(entries, files, read_lines, out, index, previous, reject_path)


def refresh_corpus(
    spark: SparkSession, root: str, out: str, index: str, previous: str | None = None, reject_path: str | None = None
) -> DataFrame:
    """:func:`refresh_shards` for the tree at ``root``; files of untouched folders are not opened."""
    entries = materialize(list_tree(spark, root))
    files = entries.filter("kind = 'file' AND instr(path, '/') > 0").select(
        F.substring_index("path", "/", 1).alias("folder"), F.substring_index("path", "/", -1).alias("file"), "modified"
    )

    def read_lines(places: DataFrame) -> DataFrame:
        return read_jsonl_tree(spark, root, keep_returns=True, only=places)

    return refresh_shards(entries, files, read_lines, out, index, previous, reject_path)


def refreshed_articles(spark: SparkSession, out: str, report: DataFrame) -> DataFrame:
    """The articles in ``out`` with what :func:`refresh_shards` reports of them.

    Columns ``folder, article_id, previous_id, payload, rewritten``.
    """
    # Joined with the headers, so that the payloads are read last and stay where they are read.
    index = index_tar_members(list_shards_in(spark, out)).filter(F.col("kind") == "file")
    wanted = index.join(report.withColumnRenamed("article_id", "member_idx").hint("merge"), ["shard", "member_idx"])
    articles = read_indexed_members(wanted, keep=("folder", "previous_id", "rewritten"))
    return articles.select(
        "folder", F.col("member_idx").alias("article_id"), "previous_id", F.col("content").cast("string").alias("payload"), "rewritten"
    )
