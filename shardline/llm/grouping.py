"""Spark building blocks for operators that compare rows inside groups.

A group can hold any share of the table, so no function here gathers one in a
single task: :func:`paired_blocks` cuts a large group into bounded blocks and
sends every pair of blocks to a task of its own, and :func:`components` finds
connected rows with joins and partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.session import checkpoint_root, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor never sends Spark back past this table.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: list[Column | str], name: str) -> DataFrame:
    """Add ``at``, the position of each row in its group from 0, and ``of``, the group's rows.

    Rows are dealt by ranges of group and order, so a group of any size spreads over
    many tasks; only the row counts per group and range are added up in order.
    Groups must not be null. The rows are written once, so positions never change
    when a lost task runs again.
    """
    dealt = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The id counts the sorted rows of a task and holds the task's number in its upper bits.
    dealt = stored(dealt.withColumn("_row", F.monotonically_increasing_id()), name)
    task = F.shiftright("_row", 33)
    counts = dealt.groupBy(group, task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("of"))
    return (
        dealt.withColumn("_task", task).join(counts, [group, "_task"])
        .withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")
    )


#: Rows of one key that a join may send to a single task.
HOT_ROWS = 100_000
#: More keys than this never count as hot, so their list can always be broadcast.
HOT_KEYS = 100_000


def matching(rows: DataFrame, keys: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys (key, n)``, ``n`` being how many rows have it.

    Rows of a frequent key stay where they are: frequent keys are those with more
    than ``1 / HOT_KEYS`` of all rows, so there are fewer than ``HOT_KEYS`` and they
    are broadcast. Only the other rows are shuffled. Both tables should be stored.
    """
    limit = max(hot_rows, rows.count() // HOT_KEYS)
    hot = F.broadcast(keys.where(F.col("n") > limit).select(key))
    rest = rows.join(hot, key, "left_anti").join(keys.where(F.col("n") <= limit).select(key), key, "left_semi")
    return rows.join(hot, key, "left_semi").unionByName(rest)


def paired_blocks(df: DataFrame, key: str, row_id: str, weight: Column, limit: int) -> DataFrame:
    """Rows of every group of two or more, addressed to tasks of bounded size.

    Adds ``task`` (the group and a pair of its blocks). Groups whose ``weight``
    sums to at most ``limit`` have one task; larger ones are cut into blocks by
    a hash of ``row_id`` and any two blocks meet in exactly one task, so every
    pair of rows of a group is together somewhere.
    """
    totals = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), F.sum(weight).alias("_weight"))
    blocks = F.ceil(F.col("_weight") / F.lit(limit)).cast("int")
    totals = totals.where("_rows > 1").select(key, F.greatest(blocks, F.lit(1)).alias("_blocks"))
    own = F.pmod(F.xxhash64(row_id), F.col("_blocks")).cast("int")
    others = F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("_blocks") - 1), F.col("_own"))
    )
    return (
        df.join(totals, key)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(others))
        .withColumn("task", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_own", "_other", "_blocks")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by ``key``, with group bounds."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and keys[-1] == held[0].column(key)[0].as_py():
            held.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if held or cut:
            yield _bounded(pa.Table.from_batches([*held, batch.slice(0, cut)]), key)
        held = [batch.slice(cut)]
    if held:
        yield _bounded(pa.Table.from_batches(held), key)


def _bounded(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(key).to_numpy()
    changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return table.combine_chunks(), np.concatenate([[0], changes, [len(keys)]])


def reach(n: int, linked) -> Iterator[tuple[int, np.ndarray]]:
    """Links from the first row of each connected group to its other rows.

    ``linked(row, others)`` tells which of ``others`` the row is linked with. A
    row is only compared with rows not reached yet, so a tight group costs few
    comparisons although every link counts.
    """
    left = np.arange(n)
    while len(left):
        first, left = int(left[0]), left[1:]
        frontier = [first]
        while frontier and len(left):
            hit = linked(frontier.pop(), left)
            if hit.any():
                found = left[hit]
                yield first, found
                frontier.extend(found.tolist())
                left = left[~hit]


def _is_settled(pairs: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which itself has none."""
    ends = pairs.select(F.explode(F.array(F.struct("a", F.lit(1).alias("up")), F.struct(F.col("b").alias("a"), F.lit(0).alias("up")))).alias("e"))
    nodes = ends.groupBy("e.a").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("root"))
    return nodes.where("up > 1 OR (up = 1 AND root = 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``: the smallest node reachable.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which end
    after few rounds even on long chains and never gather a component.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs = pairs.checkpoint()
    while not _is_settled(pairs):
        both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        both = both.select("e.a", "e.b")
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        pairs = small.where("a <> b").distinct().checkpoint()
    roots = pairs.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
