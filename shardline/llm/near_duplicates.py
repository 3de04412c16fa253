"""Near-duplicate documents by HyperMinHash signatures and exact verification.

Every document becomes the set of its distinct word shingles. A signature keeps,
per bucket of the hash space, the smallest hash compressed to its count of
leading zeros and ten mantissa bits (HyperMinHash, Yu and Weber 2017), two bytes
a bucket. Bands of registers bring similar documents together, the Jaccard
estimate, corrected for chance collisions of compressed registers, discards most
of them, and the remaining ones are compared on their full sets.

Nothing is capped: documents with equal sets are merged first, larger groups are
compared block by block, and only the links that connect a group are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm import texthash as th
from shardline.llm.grouping import components, paired_blocks, reach, stored, whole_groups

BUCKETS = 128
BAND = 4
MANTISSA_BITS = 10
#: Signature rows, and shingles, that one comparing task holds per block.
BLOCK_ROWS = 8_192
BLOCK_SHINGLES = 1_500_000

_SHIFT = np.uint64(64 - BUCKETS.bit_length() + 1)
_EDGES = np.arange(BUCKETS, dtype=np.uint64) << _SHIFT
#: For every bucket, the order in which an empty one looks for a register to borrow.
_BORROW = np.argsort(np.random.Generator(np.random.PCG64(7)).random((BUCKETS, BUCKETS)), axis=1)
_BORROW = np.concatenate([np.arange(BUCKETS)[:, None], _BORROW], axis=1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty sorted array of distinct hashes."""
    at = np.searchsorted(shingles, _EDGES)
    bounds = np.append(at[1:], len(shingles))
    filled = at < bounds
    smallest = (shingles[np.minimum(at, len(shingles) - 1)] << np.uint64(BUCKETS.bit_length() - 1)) | np.uint64(1)
    bits = smallest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    exponent = (bits >> np.uint64(MANTISSA_BITS)).astype(np.int64) - 1023
    mantissa = bits.astype(np.int64) & ((1 << MANTISSA_BITS) - 1)
    packed = ((np.maximum(63 - exponent, 0) << MANTISSA_BITS) | mantissa).astype(np.uint16)
    if not filled.all():
        packed = packed[_BORROW[np.arange(BUCKETS), filled[_BORROW].argmax(axis=1)]]
    return packed


def estimate(matches: np.ndarray) -> np.ndarray:
    """Jaccard estimate from counts of equal registers, less chance collisions.

    Different minima agree in a compressed register when both the leading zeros
    (probability 1/3 for geometric counts) and the mantissa bits agree.
    """
    chance = 1 / 3 / 2**MANTISSA_BITS
    return np.maximum((matches / BUCKETS - chance) / (1 - chance), 0.0)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, data, offsets in th.text_chunks(texts):
        hashes, bounds = th.shingle_hashes(th.LOWER[data], offsets, width)
        for i in range(len(offsets) - 1):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])


def _sign(width: int):
    def run(batches):
        for batch in batches:
            sizes, keys, bands, packed = [], [], [], []
            for u in _shingle_sets(batch.column("text"), width):
                sizes.append(len(u))
                if not len(u):
                    keys.append(None), bands.append(None), packed.append(None)
                    continue
                keys.append(np.array([u.sum(), th.mix(u).sum()], np.uint64).tobytes())
                r = registers(u)
                packed.append(r.tobytes())
                rows = r.reshape(-1, BAND).astype(np.uint64)
                word = np.arange(1, len(rows) + 1, dtype=np.uint64)
                for j in range(BAND):
                    word = th.mix(word ^ (rows[:, j] << np.uint64(16 * j)))
                bands.append(word.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(packed, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_key", "registers", "bands"],
            )

    return run


def _similar_signatures(least: float):
    """Links between signatures of a bucket whose estimate reaches ``least``."""

    def run(batches):
        for table, bounds in whole_groups(batches, "task"):
            ids = table.column("id").to_numpy()
            matrix = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, BUCKETS)
            a, b = [], []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                rows = matrix[lo:hi]
                close = lambda i, left, rows=rows: estimate((rows[left] == rows[i]).sum(axis=1)) >= least
                for row, found in reach(hi - lo, close):
                    a.append(np.full(len(found), ids[lo + row]))
                    b.append(ids[lo + found])
            yield _links(a, b)

    return run


def _verified_links(width: int, numerator: int, denominator: int):
    """Links between documents whose full shingle sets are similar enough."""

    def run(batches):
        for table, bounds in whole_groups(batches, "task"):
            ids, a, b = table.column("id").to_numpy(), [], []
            shingles = table.column("shingles").combine_chunks()
            shingles = shingles.chunk(0) if isinstance(shingles, pa.ChunkedArray) else shingles
            offsets = shingles.offsets.to_numpy().astype(np.int64)
            values = shingles.values.to_numpy()
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                part, starts = values[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
                size = np.diff(starts)
                known, code = np.unique(part, return_inverse=True)
                mark = np.zeros(len(known), np.int32)

                def similar(i, left, code=code, starts=starts, size=size, mark=mark):
                    # A pair similar enough has sizes in the same proportion.
                    fit = (size[left] * denominator >= size[i] * numerator) & (size[i] * denominator >= size[left] * numerator)
                    hit = np.zeros(len(left), bool)
                    some = left[fit]
                    if len(some):
                        own = code[starts[i] : starts[i + 1]]
                        mark[own] = 1
                        at = np.repeat(starts[some] - np.concatenate([[0], np.cumsum(size[some])[:-1]]), size[some])
                        both = np.add.reduceat(mark[code[at + np.arange(len(at))]], np.concatenate([[0], np.cumsum(size[some])[:-1]]))
                        mark[own] = 0
                        hit[fit] = denominator * both >= numerator * (size[i] + size[some] - both)
                    return hit

                for row, found in reach(hi - lo, similar):
                    a.append(np.full(len(found), ids[lo + row]))
                    b.append(ids[lo + found])
            yield _links(a, b)

    return run


def _links(a: list, b: list) -> pa.RecordBatch:
    join = lambda x: pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64())
    return pa.RecordBatch.from_arrays([join(a), join(b)], names=["a", "b"])


def _sets(width: int):
    def run(batches):
        for batch in batches:
            for first, part in _slices(batch):
                sets = list(_shingle_sets(part.column("text"), width))
                lengths = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("cluster"), pa.ListArray.from_arrays(lengths, values)],
                    names=["id", "cluster", "shingles"],
                )

    return run


def _slices(batch: pa.RecordBatch, rows: int = 1_000) -> Iterator[tuple[int, pa.RecordBatch]]:
    for first in range(0, batch.num_rows, rows):
        yield first, batch.slice(first, rows)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, similarity: tuple[int, int] = (3, 4)
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 3/4 or more.

    Returns one row per document: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own if there is none) and ``kept``
    (true for that smallest document). Words are split at ASCII white space and
    compared without regard to the case of A-Z; a text of fewer than ``width``
    words has one shingle. Null, empty and blank texts have no shingles and are
    linked with nothing. Ids are 64-bit integers; a row without one is kept, has no
    component and links nothing, and rows that repeat an id are kept or not
    together. Other columns are ignored.

    A pair at the limit shares a band of registers with a probability of about
    0.999995, and more similar pairs with a higher one.
    """
    numerator, denominator = similarity
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(
        source.mapInArrow(
            _sign(width), "id long, n_shingles long, set_key binary, registers binary, bands array<long>"
        ),
        "signatures",
    )
    # Equal sets are one representative: copies by the thousand cost one row.
    equal = signed.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("id").alias("rep"))
    members = stored(
        signed.drop("registers", "bands").join(equal, ["set_key", "n_shingles"], "left")
        .select("id", "n_shingles", F.coalesce("rep", "id").alias("rep")),
        "representatives",
    )
    reps = members.where("id = rep AND n_shingles > 0").select("id")
    chosen = signed.where("n_shingles > 0").join(reps, "id", "left_semi")

    banded = chosen.select("id", F.explode("bands").alias("band"))
    met = paired_blocks(banded, "band", "id", F.lit(1), BLOCK_ROWS).select("id", "task")
    deviation = (numerator / denominator * (1 - numerator / denominator) / BUCKETS) ** 0.5
    close = (
        met.join(signed.select("id", "registers"), "id")
        .repartition("task").sortWithinPartitions("task", "id")
        .mapInArrow(_similar_signatures(numerator / denominator - 5 * deviation), "a long, b long")
    )
    clusters = stored(components(close).select(F.col("node").alias("id"), F.col("component").alias("cluster")), "clusters")

    sets = stored(
        source.join(clusters.hint("shuffle_hash"), "id").mapInArrow(_sets(width), "id long, cluster long, shingles array<long>"),
        "shingle-sets",
    )
    linked = (
        paired_blocks(sets, "cluster", "id", F.size("shingles"), BLOCK_SHINGLES)
        .select("id", "task", "shingles")
        .repartition("task").sortWithinPartitions("task", "id")
        .mapInArrow(_verified_links(width, numerator, denominator), "a long, b long")
    )
    groups = components(linked).select(F.col("node").alias("rep"), "component")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "rep"))
    return members.join(groups, "rep", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
