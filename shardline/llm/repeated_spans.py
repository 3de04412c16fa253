"""Removal of long byte strings that occur more than once in a corpus.

A suffix array would order every suffix completely; here suffixes are told apart
only up to the repeat length, one digit after another from the most significant,
like an MSD radix sort that stops at that depth. Groups of suffixes still equal
at that depth are exactly the repeated windows.

* First digit: the smallest-hashed 100-byte string inside a window. Equal
  windows contain the same one at the same place, so only one anchor in about
  150 bytes is shuffled. Anchors that occur once drop out with all their windows.
* Next digits: the windows around a remaining anchor form a range of starts.
  If the bytes that *all* windows of a range share occur once, none of them
  repeats; if the bytes they cover *together* occur elsewhere, all of them do.
  Otherwise the range is split and its parts are compared in the next pass.

Ranges shrink to single windows, so the result is exact. Texts are laid out once
in buckets by document; the passes move only hashes and positions.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm import texthash as th
from shardline.llm.grouping import HOT_ROWS, matching, stored
from shardline.session import work_dir

#: Bytes of the string that serves as the first digit.
ANCHOR = 100
#: Parts a range of window starts is split into per pass.
FANOUT = 8
#: Bytes whose anchors are found at once; positions in a piece have 22 bits.
PIECE = 1 << 22

_POSITION_BITS = np.uint64(22)
_POSITION = np.uint64((1 << 22) - 1)


def _anchors(data: np.ndarray, ends: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """Ascending positions of the smallest-hashed anchor string of each window.

    ``ends[i]`` is the end of the text that byte ``i`` belongs to. Works on a
    piece of at most 2**22 bytes.
    """
    n, grams = len(data), length - anchor + 1
    if n < length:
        return np.empty(0, np.int64)
    at = np.arange(n - anchor + 1)
    key = th.range_hash(th.prefix_hash(data), at, at + anchor)
    key = (key & ~_POSITION) | at.astype(np.uint64)
    rows = -(-len(key) // grams)
    block = np.full(rows * grams, np.iinfo(np.uint64).max, np.uint64)
    block[: len(key)] = key
    block = block.reshape(rows, grams)
    before = np.minimum.accumulate(block, axis=1).ravel()
    after = np.minimum.accumulate(block[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - length + 1
    smallest = np.minimum(after[:starts], before[grams - 1 : grams - 1 + starts])
    smallest = smallest[np.arange(length, n + 1) <= ends[:starts]]
    found = (smallest & _POSITION).astype(np.int64)
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def _union(first, last, at, begin, end, length):
    """Bytes covered by the windows that start in a range, cut to their text."""
    lo, hi = np.maximum(first, begin), np.minimum(last, end - length)
    return lo, hi, th.mix((at - lo).astype(np.uint64) * np.uint64(65_537) + (hi - lo).astype(np.uint64))


def _first_digit(length: int, anchor: int, piece_bytes: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for row, data, offsets in th.text_chunks(batch.column("text")):
                text_end = np.repeat(offsets[1:], np.diff(offsets))
                step, found = piece_bytes - length, -1
                for base in range(0, max(len(data), 1), step):
                    piece = data[base : base + step + length - 1]
                    at = _anchors(piece, text_end[base : base + len(piece)] - base, length, anchor) + base
                    # Windows on both sides of a border between pieces can share an anchor.
                    at = at[at > found]
                    found = int(at[-1]) if len(at) else found
                    doc = np.searchsorted(offsets, at, side="right") - 1
                    lo, hi, place = _union(at + anchor - length, at, at, offsets[doc], offsets[doc + 1], length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row + doc]), pa.array(at - offsets[doc]),
                         pa.array(th.span_hashes(data, at, at + anchor).view(np.int64)),
                         pa.array((th.span_hashes(data, lo, hi + length) ^ place).view(np.int64))],
                        names=["id", "at", "core", "whole"],
                    )

    return run


def _next_digit(length: int, fanout: int):
    """Split the open ranges of each text and hash what their parts share and cover."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                _, data, offsets = next(th.text_chunks(batch.column("text").slice(i, 1)))
                open_ranges = batch.column("ranges")[i].values
                at, first, last = (open_ranges.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
                size = -(-(last - first + 1) // fanout)
                part = np.tile(np.arange(fanout), len(at))
                at, first, last, size = (np.repeat(x, fanout) for x in (at, first, last, size))
                first = first + part * size
                last = np.minimum(first + size - 1, last)
                lo, hi, place = _union(at + first, at + last, at, 0, len(data), length)
                some = (first <= last) & (lo <= hi)
                at, first, last, lo, hi, place = (x[some] for x in (at, first, last, lo, hi, place))
                order = np.argsort(at + last, kind="stable")
                core, whole = np.empty(len(at), np.uint64), np.empty(len(at), np.uint64)
                core[order] = th.span_hashes(data, (at + last)[order], (at + first)[order] + length)
                order = np.argsort(lo, kind="stable")
                whole[order] = th.span_hashes(data, lo[order], hi[order] + length)
                core ^= th.mix((last - first).astype(np.uint64) * np.uint64(65_537) - last.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), batch.column("id")[i].as_py(), np.int64)), pa.array(at),
                     pa.array(first), pa.array(last),
                     pa.array(core.view(np.int64)), pa.array((whole ^ place).view(np.int64))],
                    names=["id", "at", "first", "last", "core", "whole"],
                )

    return run


def _strip(length: int):
    def run(batches):
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                _, data, _ = next(th.text_chunks(batch.column("text").slice(i, 1)))
                spans = batch.column("spans")[i]
                merged: list[list[int]] = []
                for lo, hi in sorted((s["lo"], s["hi"]) for s in spans.as_py() or ()):
                    lo, hi = max(lo, 0), min(hi + length, len(data))
                    if merged and lo <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], hi)
                    else:
                        merged.append([lo, hi])
                digest, done = hashlib.sha256(), 0
                for lo, hi in merged:
                    digest.update(data[done:lo])
                    done = hi
                digest.update(data[done:])
                out.append((len(data), sum(hi - lo for lo, hi in merged), len(merged), digest.hexdigest(),
                            [{"start": lo, "end": hi} for lo, hi in merged]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds))],
                names=["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )

    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Find the bytes of each text that lie in a repeated string of ``length`` bytes.

    A string counts as repeated if it also starts anywhere else in any text, the
    same one included; occurrences may overlap, none crosses texts, and all are
    judged on the input. Returns one row per document: the id, ``n_bytes``,
    ``n_removed``, ``n_spans``, ``kept_sha256`` (of the bytes outside the spans)
    and ``spans`` (maximal runs, byte offsets, end exclusive). A null text is
    empty; texts shorter than ``length`` keep everything. Ids are 64-bit integers,
    null allowed. Every row is a text of its own: one that is repeated, under the
    same id or another, repeats whatever strings it has. Other columns are
    ignored. ``length`` must exceed 100. Strings with more than ``hot_rows``
    occurrences are compared without gathering them.
    """
    spark = docs.sparkSession
    source = docs.select(F.monotonically_increasing_id().alias("id"), F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"texts_{uuid.uuid4().hex[:12]}"
    (
        source.repartition(buckets, "id").write.bucketBy(buckets, "id").sortBy("id")
        .option("path", work_dir(spark, "texts")).saveAsTable(name)
    )
    try:
        return _spans_of(spark.table(name), length, hot_rows).withColumnRenamed("doc", id_col)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _spans_of(texts: DataFrame, length: int, hot_rows: int) -> DataFrame:
    """The result for a stored table ``id, doc, text`` in buckets by ``id``."""
    anchors = stored(texts.select("id", "text").mapInArrow(_first_digit(length, ANCHOR, PIECE), "id long, at long, core long, whole long"), "anchors")
    accepted = []
    rows = anchors.withColumns({"first": F.lit(ANCHOR - length).cast("long"), "last": F.lit(0).cast("long")})
    size = length - ANCHOR + 1
    while True:
        repeated = stored(rows.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated")
        shared = stored(matching(rows, repeated, "core", hot_rows), "shared")
        # Ranges that cover the same bytes stand for each other from here on.
        contents = stored(
            shared.groupBy("core", "whole", "first", "last").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "at")).alias("one")),
            "contents",
        )
        accepted.append(
            matching(shared, stored(contents.where("n > 1").groupBy("whole").agg(F.sum("n").alias("n")), "accepted"), "whole", hot_rows)
            .select("id", (F.col("at") + F.col("first")).alias("lo"), (F.col("at") + F.col("last")).alias("hi"))
        )
        if size == 1:
            break
        size = -(-size // FANOUT)
        undecided = stored(contents.groupBy("core").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("n")).where("least = 1"), "undecided")
        ranges = (
            matching(contents.drop("n"), undecided, "core", hot_rows).select("one.id", "one.at", "first", "last")
            .groupBy("id").agg(F.collect_list(F.struct("at", "first", "last")).alias("ranges"))
        )
        rows = stored(
            texts.drop("doc").join(ranges.hint("shuffle_hash"), "id").mapInArrow(
                _next_digit(length, FANOUT), "id long, at long, first long, last long, core long, whole long"
            ),
            "digits",
        )
    spans = accepted[0]
    for more in accepted[1:]:
        spans = spans.unionByName(more)
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("lo", "hi")).alias("spans"))
    return stored(
        texts.join(spans.hint("shuffle_hash"), "id", "left").select("doc", "text", "spans").mapInArrow(
            _strip(length),
            "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>",
        ),
        "spans",
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings of 400 bytes that repeat across or inside the ``documents`` texts."""
    return repeated_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
