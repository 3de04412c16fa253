"""Reading and writing tar archives as Spark jobs.

Reading is two-phase so that one huge archive does not become one huge task.
First every archive is indexed by one task that seeks from header to header
(about 512 bytes read per member): name, kind, and the offset and size of each
member's data. The index is then cut into contiguous byte ranges of at most
``RANGE_BYTES`` and many tasks read those ranges in parallel, one ranged read
per range. Compressed archives cannot be read at an offset; their index pass
carries the member bytes itself.

Writing groups rows by archive, sorts them within the task and streams each
archive to a task-attempt-specific temporary name that is renamed on success;
member headers carry fixed owners and times, so a retry or rerun writes
identical bytes. An archive is one sequential byte stream, so each is written
by one task.
"""

from __future__ import annotations

import io
import tarfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.sources.fs import filesystem

MEMBERS_SCHEMA = "shard string, member_idx bigint, name string, kind string, content binary"
_MEMBERS_ARROW = pa.schema(
    [("shard", pa.string()), ("member_idx", pa.int64()), ("name", pa.string()),
     ("kind", pa.string()), ("content", pa.binary())]
)
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


def _kind(member: tarfile.TarInfo) -> str:
    if member.isfile():
        return "file"
    if member.isdir():
        return "dir"
    if member.issym() or member.islnk():
        return "link"
    return "other"


#: Bytes read at once. A task holds one range and the batch it gives on.
RANGE_BYTES = 8 << 20
_INDEX_ARROW = pa.schema(
    [("shard", pa.string()), ("path", pa.string()), ("member_idx", pa.int64()), ("name", pa.string()),
     ("kind", pa.string()), ("data_offset", pa.int64()), ("size", pa.int64()), ("inline", pa.binary())]
)
INDEX_SCHEMA = (
    "shard string, path string, member_idx bigint, name string, kind string, "
    "data_offset bigint, size bigint, inline binary"
)


#: Leading bytes of gzip, bzip2 and xz streams (compressed archives).
_COMPRESSED_MAGIC = (b"\x1f\x8b", b"BZh", b"\xfd7zXZ\x00")


def _is_plain_tar(handle) -> bool:
    head = handle.read(6)
    handle.seek(0)
    return not head.startswith(_COMPRESSED_MAGIC)


def _index_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols = {k: [] for k in _INDEX_ARROW.names}

    def flush():
        nonlocal cols
        out = pa.RecordBatch.from_pydict(cols, schema=_INDEX_ARROW)
        cols = {k: [] for k in _INDEX_ARROW.names}
        return out

    for batch in batches:
        for shard, path in zip(batch.column("shard").to_pylist(), batch.column("path").to_pylist()):
            fs, p = filesystem(path)
            with fs.open_input_file(p) as handle:
                if handle.size() == 0:
                    continue
                plain = _is_plain_tar(handle)
                with tarfile.open(fileobj=handle, mode="r:" if plain else "r:*") as tar:
                    for idx, member in enumerate(tar):
                        kind = _kind(member)
                        inline = None
                        if kind == "file" and not plain:
                            inline = tar.extractfile(member).read()
                        cols["shard"].append(shard)
                        cols["path"].append(path)
                        cols["member_idx"].append(idx)
                        cols["name"].append(member.name)
                        cols["kind"].append(kind)
                        cols["data_offset"].append(member.offset_data if kind == "file" else None)
                        cols["size"].append(member.size if kind == "file" else None)
                        cols["inline"].append(inline)
                        tar.members.clear()  # an archive can have more members than fit in memory
                        if len(cols["shard"]) >= _BATCH_ROWS:
                            yield flush()
    if cols["shard"]:
        yield flush()


def _read_ranges(batches: Iterator[pa.RecordBatch], keep: tuple[str, ...] = ()) -> Iterator[pa.RecordBatch]:
    """Read member bytes; rows arrive grouped by (path, range) in offset order.

    Columns in ``keep`` are passed on.
    """
    schema = _MEMBERS_ARROW
    cols = {k: [] for k in (*schema.names, *keep)}
    size_acc = 0
    cache_key, cache_start, cache = None, 0, b""

    def flush():
        nonlocal cols, size_acc
        out = pa.RecordBatch.from_pydict(cols, schema=schema)
        cols = {k: [] for k in schema.names}
        size_acc = 0
        return out

    for batch in batches:
        d = batch.to_pydict()
        schema = pa.schema([*_MEMBERS_ARROW, *(batch.schema.field(k) for k in keep)])
        for i in range(batch.num_rows):
            content = None
            if d["kind"][i] == "file":
                if d["inline"][i] is not None:
                    content = d["inline"][i]
                else:
                    key = (d["path"][i], d["range_id"][i])
                    if key != cache_key:
                        fs, p = filesystem(d["path"][i])
                        with fs.open_input_file(p) as handle:
                            handle.seek(d["range_start"][i])
                            cache = handle.read(d["range_end"][i] - d["range_start"][i])
                        cache_key, cache_start = key, d["range_start"][i]
                    lo = d["data_offset"][i] - cache_start
                    content = cache[lo:lo + d["size"][i]]
            cols["shard"].append(d["shard"][i])
            cols["member_idx"].append(d["member_idx"][i])
            cols["name"].append(d["name"][i])
            cols["kind"].append(d["kind"][i])
            cols["content"].append(content)
            for k in keep:
                cols[k].append(d[k][i])
            size_acc += len(content or b"")
            if size_acc >= _BATCH_BYTES or len(cols["shard"]) >= _BATCH_ROWS:
                yield flush()
    if cols["shard"]:
        yield flush()


def index_tar_members(shards: DataFrame) -> DataFrame:
    """Member index of every archive in ``shards`` (``shard, path``).

    One row per member: ``shard, path, member_idx, name, kind, data_offset,
    size`` (offset and size of a file's bytes) and ``inline`` (the bytes, only
    for compressed archives). Each archive is indexed by one task that reads
    headers only.
    """
    archives = shards.select("shard", "path")
    n = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return archives.repartitionByRange(n, "path").mapInArrow(_index_archives, INDEX_SCHEMA)


def read_tar_files(shards: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """The file members of ``shards`` (``shard, path``), each batch converted by the task that reads it.

    ``convert`` gets the columns of :func:`read_tar_members` and returns those of ``schema``.
    """
    index = index_tar_members(shards).filter(F.col("kind") == "file")
    return _planned_ranges(index, RANGE_BYTES).mapInArrow(lambda batches: map(convert, _read_ranges(batches)), schema)


def read_tar_members(shards: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Members of every archive in ``shards`` (``shard, path``), in archive order.

    Columns ``shard, member_idx, name, kind, content``: ``member_idx`` is the
    0-based position in the archive, ``kind`` is ``file``, ``dir`` or ``link``,
    ``content`` holds a file's bytes (null otherwise) without any decoding.
    Member bytes are read in parallel by contiguous byte ranges of at most
    ``range_bytes`` (one range grows past that only for a single larger member).
    """
    return read_indexed_members(index_tar_members(shards), range_bytes)


def fetch_members(shards: DataFrame, names: DataFrame) -> DataFrame:
    """The file members of ``shards`` (``shard, path``) whose name is in ``names`` (``name``).

    Names compare exactly; one that occurs several times gives a row for each place,
    and repeated or null ``names`` add none. Columns as in :func:`read_tar_members`.
    Of an uncompressed archive only the headers and the wanted payloads are read.
    """
    index = index_tar_members(shards).filter(F.col("kind") == "file")
    wanted = index.join(names.select("name").distinct(), "name", "left_semi")
    return read_indexed_members(wanted, range_bytes=1)


def read_indexed_members(index: DataFrame, range_bytes: int = RANGE_BYTES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Members listed in ``index`` (rows of :func:`index_tar_members`), with their bytes.

    Members whose data starts in the same ``range_bytes`` are read at once, with what
    lies between them; at 1 every member is read by itself. Columns of ``index`` named
    in ``keep`` come after those of :func:`read_tar_members`.
    """
    kept = "".join(f", `{k}` {index.schema[k].dataType.simpleString()}" for k in keep)
    return _planned_ranges(index, range_bytes, keep).mapInArrow(lambda batches: _read_ranges(batches, keep), MEMBERS_SCHEMA + kept)


def _planned_ranges(index: DataFrame, range_bytes: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Members with the range of bytes in which each is read, dealt to the tasks by range."""
    rid = F.floor(F.coalesce(F.col("data_offset"), F.lit(0)) / F.lit(range_bytes)).cast("bigint")
    ranged = index.withColumn("range_id", rid)
    bounds = ranged.filter(F.col("data_offset").isNotNull() & F.col("inline").isNull()).groupBy(
        "path", "range_id"
    ).agg(F.min("data_offset").alias("range_start"), F.max(F.col("data_offset") + F.col("size")).alias("range_end"))
    planned = ranged.join(bounds, ["path", "range_id"], "left")
    n = max(1, index.sparkSession.sparkContext.defaultParallelism)
    spread = planned.repartition(n, "path", "range_id").sortWithinPartitions("path", "range_id", "member_idx")
    return spread.select(
        "shard", "path", "member_idx", "name", "kind", "data_offset", "size", "inline",
        "range_id", "range_start", "range_end", *keep,
    )


def _header(name: str, size: int) -> tarfile.TarInfo:
    info = tarfile.TarInfo(name=name)
    info.size = size
    info.mtime = 0
    info.mode = 0o644
    info.uid = info.gid = 0
    info.uname = info.gname = ""
    return info


class _ArchiveWriter:
    """Streams one archive to a temporary name and renames it when closed."""

    def __init__(self, folder: str, archive: str, attempt: str):
        self.fs, self.final = filesystem(f"{folder.rstrip('/')}/{archive}")
        base, name = self.final.rsplit("/", 1)
        self.tmp = f"{base}/.{name}.{attempt}.tmp"
        self.fs.create_dir(base, recursive=True)
        self.stream = self.fs.open_output_stream(self.tmp)
        self.tar = tarfile.open(fileobj=self.stream, mode="w|", format=tarfile.PAX_FORMAT)
        self.members = 0
        self.payload_bytes = 0

    def add(self, name: str, payload: bytes, kind: str = "file") -> None:
        if kind == "file":
            self.tar.addfile(_header(name, len(payload)), io.BytesIO(payload))
            self.payload_bytes += len(payload)
        else:
            info = _header(name, 0)
            info.type = tarfile.DIRTYPE if kind == "dir" else tarfile.SYMTYPE
            info.mode = 0o755 if kind == "dir" else 0o777
            if kind == "link":
                info.linkname = payload.decode("utf-8") if payload else "."
            self.tar.addfile(info)
        self.tar.members.clear()
        self.members += 1

    def close(self) -> None:
        self.tar.close()
        self.stream.close()
        self.fs.move(self.tmp, self.final)


def _writer_fn(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = f"{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}" if ctx else "local"
        current = None
        done = {"archive": [], "n_members": [], "payload_bytes": []}

        def finish(w, name):
            w.close()
            done["archive"].append(name)
            done["n_members"].append(w.members)
            done["payload_bytes"].append(w.payload_bytes)

        name = None
        for batch in batches:
            archives = batch.column("archive").to_pylist()
            members = batch.column("member").to_pylist()
            payloads = batch.column("payload").to_pylist()
            kinds = batch.column("kind").to_pylist()
            for archive, member, payload, kind in zip(archives, members, payloads, kinds):
                if archive != name:
                    if current is not None:
                        finish(current, name)
                    current, name = _ArchiveWriter(folder, archive, attempt), archive
                if member is not None:
                    current.add(member, payload or b"", kind or "file")
        if current is not None:
            finish(current, name)
        yield pa.RecordBatch.from_pydict(
            done,
            schema=pa.schema([("archive", pa.string()), ("n_members", pa.int64()), ("payload_bytes", pa.int64())]),
        )

    return write


#: Tasks that write archives; with more, small archives share a task.
WRITER_TASKS = 1_000


def write_tar_archives(rows: DataFrame, folder: str, order_cols: list[str], n_archives: int | None = None) -> None:
    """Write one uncompressed tar per ``archive``, a path below ``folder`` (eagerly).

    ``rows`` has ``archive, member, payload BINARY`` plus ``order_cols`` and
    optionally ``kind`` (``file``, ``dir`` or ``link``; a link's target is its
    payload); a row with a null member only makes sure its archive exists, so
    empty archives are written too. An existing archive of the same name is
    replaced. Rows are hash-partitioned by archive over ``n_archives``
    partitions (counted when not given, at most :data:`WRITER_TASKS`) and sorted
    inside each task, so the input is computed once. Callers read the archives back with
    :func:`read_tar_members` to report what was written.
    """
    if "kind" not in rows.columns:
        rows = rows.withColumn("kind", F.lit("file"))
    if n_archives is None:
        n_archives = rows.select("archive").distinct().count()
    spread = rows.repartition(min(max(1, n_archives), WRITER_TASKS), "archive").sortWithinPartitions("archive", *order_cols)
    manifest = spread.select("archive", "member", "payload", "kind").mapInArrow(
        _writer_fn(folder), "archive string, n_members bigint, payload_bytes bigint"
    )
    manifest.write.format("noop").mode("overwrite").save()
