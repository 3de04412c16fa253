"""Splitting and merging document shards into shards of even size.

Preparation writes one shard per root folder, so a large folder makes a shard
that one archive writer and every per-shard job work on for very long. Repacking
keeps all file members in their order and cuts them anew by payload bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.functions.naming import shard_name
from shardline.plans.prepare import list_shards_in
from shardline.session import bounded_broadcast, materialize
from shardline.sources.tar_io import read_tar_members, write_tar_archives

TARGET_BYTES = 256 << 20
#: Members counted together before their bytes are added up over a shard.
BLOCK_MEMBERS = 10_000


def _bytes_before(sizes: DataFrame) -> DataFrame:
    """Adds ``before``: payload bytes of all members ahead, by shard and ``member_idx``.

    Sums run over shards, then over the blocks of a shard, then inside a block, so
    no task sees more than one block of members or one row per shard or block.
    """
    blocks = sizes.withColumn("block", F.floor(F.col("member_idx") / BLOCK_MEMBERS))
    ahead = (Window.unboundedPreceding, -1)
    per_block = blocks.groupBy("shard", "block").agg(F.sum("size").alias("bytes"))
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(*ahead)
    over_all = Window.orderBy("shard").rowsBetween(*ahead)
    shards = per_block.groupBy("shard").agg(F.sum("bytes").alias("bytes")).select(
        "shard", F.coalesce(F.sum("bytes").over(over_all), F.lit(0)).alias("shard_start")
    )
    starts = per_block.select(
        "shard", "block", F.coalesce(F.sum("bytes").over(in_shard), F.lit(0)).alias("block_start")
    ).join(shards, "shard")
    in_block = Window.partitionBy("shard", "block").orderBy("member_idx").rowsBetween(*ahead)
    inside = F.coalesce(F.sum("size").over(in_block), F.lit(0))
    return blocks.withColumn("inside", inside).join(starts, ["shard", "block"]).select(
        "shard", "member_idx", (F.col("shard_start") + F.col("block_start") + F.col("inside")).alias("before")
    )


def plan_shards(members: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """The new place of every file member.

    Columns ``source_shard, source_idx, shard, member_idx``. A member goes to the
    slot in which its first byte falls when all payloads are laid end to end and cut
    every ``target_bytes``; slots without members are left out and the others
    are numbered in order.
    """
    sizes = members.filter(F.col("kind") == "file").select(
        "shard", "member_idx", F.coalesce(F.length("content"), F.lit(0)).cast("bigint").alias("size")
    )
    placed = materialize(_bytes_before(sizes).withColumn("slot", F.floor(F.col("before") / target_bytes)))
    # One row per new shard.
    slots = placed.select("slot").distinct().select(
        "slot",
        shard_name(F.row_number().over(Window.orderBy("slot")), F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))).alias("name"),
    )
    order = Window.partitionBy("slot").orderBy("shard", "member_idx")
    return placed.withColumn("position", F.row_number().over(order) - 1).join(bounded_broadcast(slots), "slot").select(
        F.col("shard").alias("source_shard"), F.col("member_idx").alias("source_idx"),
        F.col("name").alias("shard"), F.col("position").cast("bigint").alias("member_idx"),
    )


def repack_shards(members: DataFrame, out: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Write the file members of all shards into even shards in the new folder ``out``.

    ``members`` has ``shard, member_idx, name, kind, content``, as
    :func:`shardline.sources.tar_io.read_tar_members` returns them. Names and
    payloads stay as they are, damaged and repeated ones too; folders and links are
    left out, and a null payload is an empty one. A shard's payloads without its
    last one stay below ``target_bytes``.

    Returns the members read back from ``out``: ``shard, member_idx, name,
    content, source_shard, source_idx``.
    """
    spark = members.sparkSession
    plan = materialize(plan_shards(members, target_bytes))
    payloads = members.filter(F.col("kind") == "file").select(
        F.col("shard").alias("source_shard"), F.col("member_idx").alias("source_idx"),
        F.col("name").alias("member"), F.col("content").alias("payload"),
    )
    rows = plan.withColumnRenamed("shard", "archive").join(payloads, ["source_shard", "source_idx"])
    write_tar_archives(rows, out, ["member_idx"], n_archives=plan.select("shard").distinct().count())
    # Spark cannot tell how large the payloads are: without the hint it may broadcast them.
    return read_tar_members(list_shards_in(spark, out)).join(plan.hint("merge"), ["shard", "member_idx"]).select(
        "shard", "member_idx", "name", "content", "source_shard", "source_idx"
    )


def repack_folder(spark: SparkSession, folder: str, out: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """:func:`repack_shards` for the archives in ``folder``."""
    if folder.rstrip("/") == out.rstrip("/"):
        raise ValueError("repacked shards need a folder of their own")
    return repack_shards(read_tar_members(list_shards_in(spark, folder)), out, target_bytes)
