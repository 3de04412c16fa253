"""JSON-lines corpus trees: ``<root>/<folder>/<file>``, one JSON value per line.

Only files directly inside first-level folders are read; files at the root and
anything in nested folders are not (nested folders are reported by
:func:`nested_folders`). Lines are split on ``\\n`` only; one carriage return
before the newline is dropped, nothing else changes. Lines that are not valid UTF-8
come as bytes, so nobody mistakes them for text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.session import materialize
from shardline.sources.fs import filesystem

TREE_SCHEMA = "path string, kind string, size_bytes bigint, modified timestamp"


#: Bytes of a file that are read at a time.
RANGE_BYTES = 32 * 1024 * 1024
#: Ranges that one task reads, so tasks stay small however large the corpus is.
RANGES_PER_TASK = 4
_LINES = pa.schema([("path", pa.string()), ("range_no", pa.int64()), ("position", pa.int64()), ("line", pa.string()),
                    ("bad_at", pa.int64()), ("raw", pa.binary()), ("file_modified", pa.timestamp("us", "UTC"))])


def _range_lines(handle, start: int, end: int) -> list[bytes]:
    """The lines that start in ``[start, end)``, each read to its end."""
    if start:
        handle.seek(start - 1)
        data = handle.read(end - start + 1)
        skip = data.find(b"\n") + 1
        if not skip:
            return []
        data = data[skip:]
        if not data:
            return []
    else:
        data = handle.read(end)
    while not data.endswith(b"\n"):
        more = handle.read(1 << 20)
        if not more:
            break
        stop = more.find(b"\n") + 1
        data += more[:stop] if stop else more
        if stop:
            break
    return data.removesuffix(b"\n").split(b"\n") if data else []


def _decoded(lines: list[bytes]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Texts, and for lines that are not valid UTF-8 the first bad byte and all bytes instead."""
    raw = pa.array(lines, pa.binary())
    try:
        return raw.cast(pa.string()), pa.nulls(len(raw), pa.int64()), pa.nulls(len(raw), pa.binary())
    except pa.ArrowInvalid:
        pass
    text, bad_at = [], []
    for line in lines:
        try:
            text.append(line.decode())
            bad_at.append(None)
        except UnicodeDecodeError as err:
            text.append(None)
            bad_at.append(err.start)
    return pa.array(text, pa.string()), pa.array(bad_at, pa.int64()), pa.array([x if t is None else None for x, t in zip(lines, text)], pa.binary())


def _ranges_read(root: str, size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[bytes]]]:
    fs, base = filesystem(root)
    for batch in batches:
        for row in batch.to_pylist():
            with fs.open_input_file(f"{base.rstrip('/')}/{row['path']}") as handle:
                start = row["range_no"] * size
                yield row, _range_lines(handle, start, min(start + size, row["size_bytes"]))


def _read_ranges(root: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, lines in _ranges_read(root, size, batches):
            for first in range(0, len(lines), 10_000):
                part = lines[first : first + 10_000]
                n = len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]] * n, pa.string()), pa.array([row["range_no"]] * n, pa.int64()),
                     pa.array(range(first, first + n), pa.int64()), *_decoded(part),
                     pa.array([row["modified"]] * n, pa.timestamp("us", "UTC"))],
                    schema=_LINES,
                )

    return run


def _count_ranges(root: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, lines in _ranges_read(root, size, batches):
            yield pa.RecordBatch.from_pylist([{"path": row["path"], "range_no": row["range_no"], "n": len(lines)}])

    return run


def read_jsonl_tree(
    spark: SparkSession, root: str, keep_returns: bool = False, range_bytes: int = RANGE_BYTES, only: DataFrame | None = None
) -> DataFrame:
    """Every line of every file inside the root's first-level folders.

    Columns ``folder, file, line_no, line, bad_at, raw, file_modified``;
    ``line_no`` is 1-based within a file. A line that is not valid UTF-8 has a
    null ``line``; ``raw`` holds its bytes and ``bad_at`` the position of the
    first invalid character. Both are null for all other lines. A carriage
    return before the newline is dropped from ``line`` unless ``keep_returns``.

    With ``only`` (``folder`` or ``folder, file``) no other files are opened.
    Files are listed by name, hidden ones included, and read in byte ranges by
    separate tasks. Only files of several ranges are read once more, to count
    the lines before each range, so no file is ever gathered in one task.
    """
    files = list_tree(spark, root).where("kind = 'file' AND size_bytes > 0 AND instr(path, '/') > 0")
    if only is not None:
        names = {"folder": F.substring_index("path", "/", 1), "file": F.substring_index("path", "/", -1)}
        files = files.withColumns(names).join(only, only.columns, "left_semi")
    last = F.floor((F.col("size_bytes") - 1) / range_bytes)
    ranges = materialize(files.select("path", "size_bytes", "modified", last.alias("last"), F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("range_no")))
    tasks = max(1, spark.sparkContext.defaultParallelism, ranges.count() // RANGES_PER_TASK)
    ranges = ranges.repartition(tasks, "path", "range_no")
    lines = ranges.mapInArrow(
        _read_ranges(root, range_bytes), "path string, range_no bigint, position bigint, line string, bad_at bigint, raw binary, file_modified timestamp"
    )
    counts = ranges.where("last > 0").mapInArrow(_count_ranges(root, range_bytes), "path string, range_no bigint, n bigint")
    before = Window.partitionBy("path").orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("path", "range_no", F.sum("n").over(before).alias("offset"))
    line = F.col("line") if keep_returns else F.regexp_replace("line", r"\r\z", "")
    return lines.join(offsets, ["path", "range_no"], "left").select(
        F.substring_index("path", "/", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file"),
        (F.coalesce("offset", F.lit(0)) + F.col("position") + 1).alias("line_no"),
        line.alias("line"),
        "bad_at",
        "raw",
        "file_modified",
    )


def quarantine_bad_utf8(spark: SparkSession, root: str, reject_path: str) -> DataFrame:
    """All lines of the tree, those that are not valid UTF-8 written to ``reject_path`` as well.

    Columns ``folder, file, line_no, line, bad_at, raw`` as
    :func:`read_jsonl_tree` gives them. Nothing is replaced or trimmed: each
    line (or its raw bytes) followed by a newline gives the file back.
    """
    lines = read_jsonl_tree(spark, root, keep_returns=True).drop("file_modified")
    lines.where("raw IS NOT NULL").drop("line").write.mode("overwrite").parquet(reject_path)
    return lines


def _list_folder(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        fs, base = filesystem(root)
        out = {"path": [], "kind": [], "size_bytes": [], "modified": []}
        for batch in batches:
            for entry in batch.column("entry").to_pylist():
                infos = fs.get_file_info(pafs.FileSelector(f"{base.rstrip('/')}/{entry}", recursive=False))
                for info in infos:
                    out["path"].append(f"{entry}/{info.base_name}")
                    out["kind"].append(_kind_of(info))
                    out["size_bytes"].append(info.size if info.type == pafs.FileType.File else None)
                    out["modified"].append(info.mtime)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema([("path", pa.string()), ("kind", pa.string()),
                              ("size_bytes", pa.int64()), ("modified", pa.timestamp("us", "UTC"))]),
        )

    return run


def _kind_of(info) -> str:
    from pyarrow import fs as pafs

    if info.type == pafs.FileType.Directory:
        return "dir"
    if info.type == pafs.FileType.File:
        return "file"
    return "link"


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the root and each root folder: ``path, kind, size_bytes, modified``.

    The root is listed on the driver (one entry per top-level name); the
    folders are listed in parallel by executors. Links are reported as links
    where the file system exposes them.
    """
    from pyarrow import fs as pafs

    fs, base = filesystem(root)
    infos = fs.get_file_info(pafs.FileSelector(base, recursive=False))
    top = [(i.base_name, _kind_of(i), i.size if i.type == pafs.FileType.File else None, i.mtime) for i in infos]
    schema = TREE_SCHEMA
    roots = spark.createDataFrame(top, schema)
    folders = roots.filter(F.col("kind") == "dir").select(F.col("path").alias("entry"))
    n = max(1, spark.sparkContext.defaultParallelism)
    inner = folders.repartition(n).mapInArrow(_list_folder(root), schema)
    return roots.unionByName(inner)


def nested_folders(entries: DataFrame) -> DataFrame:
    """Folders nested inside root folders, which the preparation stage skips."""
    return entries.filter(
        (F.col("kind") == "dir") & (F.size(F.split("path", "/")) >= 2)
    ).select("path")
