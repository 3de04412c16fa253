"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share the computation of those turns
when a model reads them. Every distinct sequence of first turns is a node; the
root stands for no turn. :func:`prefix_trie` gives each node with its members and
the tokens that sharing saves below it.

A turn becomes a 63-bit id, a conversation a sequence of ids, and equal sequences
one row with a count. Spark deals the sequences into ranges of their leading turns.
Inside a range, blocks of sequences become padded id matrices: ``lexsort`` orders
the rows, and the columns in which a row differs from the one above, accumulated by
OR, mark where nodes start. All measures are sums over the rows of a node, so one
``reduceat`` gives them for every depth. Only nodes on the first and last row of a
block can go on in another block; these few are corrected and added up in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.llm.grouping import stored
from shardline.llm.texthash import mix

#: Cells of one padded matrix. A longer conversation has a matrix of its own.
CELLS = 500_000
#: Leading turns by which sequences are dealt. Sequences equal in all of them stay in one block.
LEAD = 64
#: Bits of an id inside a stretch: equal sequences are joined stretch by stretch.
STRETCH = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PARTS = (
    "part string, depth long, node long, parent long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, tokens long, first boolean, last boolean, final boolean"
)
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Distinct turn sequences: ``ids``, ``chars``, how many have it, the smallest id and a digest of all ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.shiftrightunsigned(F.xxhash64(role, text), 1).alias("id"), F.length(text).cast("long").alias("chars"))
    said = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("said"))
    silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(None).cast(said.schema["said"].dataType).alias("said"))
    rows = said.unionByName(silent).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    rows = rows.select("conv_id", F.col("said.id").alias("ids"), F.col("said.chars").alias("chars"))
    # A stretch of ids holds a bounded number of conversations, however common their sequence is.
    stretch = F.shiftright("conv_id", STRETCH).alias("stretch")
    ends = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    rows = rows.groupBy("ids", stretch).agg(
        F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), ends.alias("ends")
    )
    return rows.repartition("ids").sortWithinPartitions("ids", "stretch").drop("stretch").mapInArrow(
        _digest_ends, "ids array<long>, chars array<long>, n long, conv_id long, ends_sha256 string"
    )


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the stretches of each sequence; only the state of the digest is held."""
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("chars", pa.list_(pa.int64())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
    held, digest, done = None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held["ids"] == row["ids"]:
                held["n"] += row["n"]
                held["conv_id"] = min(held["conv_id"], row["conv_id"])
                digest.update(b"," + row["ends"].encode())
                continue
            if held:
                done.append(held | {"ends_sha256": digest.hexdigest()})
            held, digest = row, hashlib.sha256(row["ends"].encode())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if held:
        yield pa.RecordBatch.from_pylist([held | {"ends_sha256": digest.hexdigest()}], schema)


def _blocks(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.Table]:
    """Runs of rows whose padded matrix stays within ``cells``, never cut between equal leads."""
    held: list[pa.RecordBatch] = []
    rows, width, before = 0, 0, None
    for batch in batches:
        lead = batch.column("lead").to_numpy()
        lengths = np.diff(batch.column("ids").offsets.to_numpy()) + 1
        start = 0
        for i, (key, length) in enumerate(zip(lead.tolist(), lengths.tolist())):
            if key != before and rows and (rows + 1) * max(width, length) > cells:
                yield pa.Table.from_batches([*held, batch.slice(start, i - start)])
                held, start, rows, width = [], i, 0, 0
            rows, width, before = rows + 1, max(width, length), key
        held.append(batch.slice(start))
    if rows:
        yield pa.Table.from_batches(held)


def _padded(column: pa.ListArray, first: int, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """A row per list, led by ``first`` and filled up with ``pad``; and the filled length of each row."""
    lengths = np.diff(column.offsets.to_numpy()) + 1
    out = np.full((len(lengths), int(lengths.max())), pad, np.int64)
    out[:, 0] = first
    filled = np.arange(out.shape[1]) < lengths[:, None]
    filled[:, 0] = False
    out[filled] = column.flatten().to_numpy()
    return out, lengths


def _nodes(block: pa.Table, part: str) -> pa.RecordBatch:
    """The nodes of one block. Column ``d`` of a matrix belongs to depth ``d``, column 0 to the root."""
    ids, length = _padded(block.column("ids").combine_chunks(), 0, -1)
    order = np.lexsort(ids.T[::-1])
    ids, length = ids[order], length[order]
    chars = _padded(block.column("chars").combine_chunks(), 0, 0)[0][order]
    count = block.column("n").to_numpy()[order]
    n, width = ids.shape

    starts = np.ones((n + 1, width), bool)
    np.not_equal(ids[1:], ids[:-1], out=starts[1:n])
    np.logical_or.accumulate(starts[1:n], axis=1, out=starts[1:n])
    ended = starts[np.arange(1, n + 1), length - 1]  # no longer conversation follows
    starts = starts[:n]
    filled = np.arange(width) < length[:, None]

    path = np.cumsum(ids.view(np.uint64) * np.multiply.accumulate(np.full(width, _STEP)), axis=1, dtype=np.uint64)
    path = mix(path + np.arange(width, dtype=np.uint64)).view(np.int64)
    tail = np.cumsum(chars[:, ::-1], axis=1)[:, ::-1]  # characters from this depth on
    new = np.where(starts, tail, np.take_along_axis(tail, starts.argmax(axis=1)[:, None], axis=1))
    child = np.zeros((n, width), np.int64)
    child[:, :-1] = starts[:, 1:] & filled[:, 1:]

    # Cells by depth, then row: the rows of a node are neighbours, so one pass sums all depths.
    depth, row = np.nonzero(filled.T)
    first = np.flatnonzero(starts[row, depth])
    add = lambda values: np.add.reduceat(values, first)
    d, r = depth[first], row[first]
    on_last = np.append(row[first[1:] - 1], row[-1]) == n - 1
    smallest = np.minimum.reduceat(block.column("conv_id").to_numpy()[order][row], first)
    number = np.zeros((n, width), np.int64)
    number[row, depth] = np.cumsum(starts[row, depth]) - 1
    digests = block.column("ends_sha256").to_numpy()[order[r]]
    columns = {
        "part": pa.array([part] * len(first)), "depth": d, "node": path[r, d], "parent": pa.array(path[r, d - 1], mask=d == 0),
        "conv_id": smallest, "parent_conv_id": pa.array(smallest[number[r, d - 1]], mask=d == 0),
        "n_convs": add(count[row]), "n_children": add(child[row, depth]), "n_leaves": add(ended[row].astype(np.int64)),
        "saved_tokens": add(count[row] * tail[row, depth] - new[row, depth]),
        "ends_sha256": pa.array(np.where(length[r] == d + 1, digests, None), pa.string()),
        "tokens": chars[r, d], "first": r == 0, "last": on_last, "final": on_last & (length[n - 1] == d + 1),
    }
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _partial_nodes(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for i, block in enumerate(_blocks(batches, cells)):
        yield _nodes(block, f"{task:08d}-{i:08d}")


def _recombined(shared: DataFrame) -> DataFrame:
    """Nodes that may span blocks, each with what other blocks counted as well taken off.

    Blocks are in order, so a node that an earlier block has too lies on this
    block's first row, and a last row that goes on later is not a leaf.
    """
    same, block = Window.partitionBy("node"), Window.partitionBy("part")
    below = block.orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    again = F.col("first") & (F.col("part") > F.min("part").over(same))
    goes_on = F.col("final") & (F.col("part") < F.max("part").over(same))
    rows = shared.withColumns({"again": again, "goes_on": goes_on, "conv_id": F.min("conv_id").over(same)})
    counted_twice = F.sum(F.when(F.col("again"), F.col("tokens")).otherwise(0)).over(below)
    deepest = F.coalesce(F.max(F.when(F.col("again"), F.col("depth"))).over(block), F.lit(-1))
    return rows.withColumns({
        "saved_tokens": F.col("saved_tokens") + F.when(F.col("first"), counted_twice).otherwise(0),
        "n_children": F.col("n_children") - (F.col("first") & (deepest > F.col("depth"))).cast("int"),
        "n_leaves": F.col("n_leaves") - (F.col("last") & F.max("goes_on").over(block)).cast("int"),
    }).drop("again", "goes_on")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS, lead: int = LEAD) -> DataFrame:
    """One row per node of the tree of shared beginnings.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; turns
    are ordered by ``turn``, null first, equal ones by a hash of what they say. Null
    roles and texts are empty. ``conversations`` may add ids that have no turn.
    Rows without ``conv_id`` take no part; other columns are ignored. Without any
    conversation the result is empty.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (code
    points that need not be read again in the subtree), ``ends_sha256`` (digest of
    the ids, ascending and joined by commas, of the conversations that end here).
    """
    if conversations is None:
        conversations = turns.select("conv_id").limit(0)
    dealt = _sequences(turns, conversations).withColumn("leading", F.slice("ids", 1, lead))
    dealt = dealt.repartitionByRange("leading").sortWithinPartitions("leading").withColumn("lead", F.xxhash64("leading"))
    parts = stored(dealt.drop("leading").mapInArrow(lambda b: _partial_nodes(b, cells), _PARTS), "trie-nodes")
    shared = stored(_recombined(parts.where("first OR last")), "trie-shared")

    # Parents that span blocks are looked up by block, so that no key is common to all children of a node.
    parents = shared.select("part", F.col("node").alias("parent"), F.col("conv_id").alias("known"))
    nodes = parts.where("NOT first AND NOT last").unionByName(shared).join(parents, ["part", "parent"], "left")
    nodes = nodes.withColumn("parent_conv_id", F.coalesce("known", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    spanning = nodes.where("first OR last").groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in _SUMS), F.max("ends_sha256").alias("ends_sha256"),
    )
    whole = nodes.where("NOT first AND NOT last").select(columns).unionByName(spanning.select(columns))
    return whole.fillna({"ends_sha256": hashlib.sha256(b"").hexdigest()})
