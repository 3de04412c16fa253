"""Gap-free positions inside large groups without a single-task window.

A plain ``row_number()`` over ``partitionBy(group)`` sends a whole group to one
task; a folder or shard holding a third of the corpus would then run alone.
Instead the group is cut into bounded blocks (a file, or a range of member
indexes): rows are counted per block (partial aggregation keeps that cheap),
each block's offset is the running total of earlier blocks, a window over the
small block table, and a row's position is its block offset plus its rank inside
the block. Only block-sized partitions are ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.session import bounded_broadcast


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    block_order: Sequence[Column],
    row_order: Sequence[Column],
    name: str = "position",
    together: bool = False,
) -> DataFrame:
    """Add ``name``: 0-based position of each row within its group.

    Rows are ordered by block (``block_order`` over the block columns), then by
    ``row_order`` inside a block. ``block_cols`` must identify a block inside a
    group and each block must fit one task.

    With ``together``, rows come out dealt by group and block, in as many tasks as
    their bytes need, so that a table partitioned by group can be written without
    moving them again. ``df`` must then be stored, as it is read several times.
    """
    keys = [*group_cols, *block_cols]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_block_rows"))
    before = Window.partitionBy(*group_cols).orderBy(*block_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*keys, F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_offset"))
    if together:
        # One row per block: joined where the rows lie unless there are very many blocks.
        df, offsets = df.repartitionByRange(*keys), bounded_broadcast(offsets)
    inside = Window.partitionBy(*keys).orderBy(*row_order)
    ranked = df.withColumn("_rank", F.row_number().over(inside))
    return (
        ranked.join(offsets, on=keys, how="inner")
        .withColumn(name, (F.col("_offset") + F.col("_rank") - 1).cast("bigint"))
        .drop("_offset", "_rank")
    )
