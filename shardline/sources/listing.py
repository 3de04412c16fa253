"""File listings and the shard archives an embedding run takes.

A listing is a DataFrame ``path STRING, length BIGINT, modified TIMESTAMP``
with full URIs, such as :func:`list_files` reads from storage or a catalogued
listing table. The selection rules work on any listing, so they can be planned
before a single archive is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.naming import file_name, output_archive_name, output_path_for, parent_path
from shardline.sources.fs import spark_uri

#: Folder an embedding run reads by default.
DEFAULT_SHARD_FOLDER = "file:/mnt/corpus/shards/"
LISTING_SCHEMA = "path string, length bigint, modified timestamp"


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List the files directly inside ``folder`` whose names match ``glob``.

    Uses the cluster's Hadoop file system (the listing Spark's own file sources
    perform), so zero-length files are listed too; no content is read. A
    missing folder lists nothing.
    """
    import datetime as dt
    import fnmatch

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") or "/")
    fs = path.getFileSystem(conf)
    rows = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            if status.isDirectory():
                continue
            p = status.getPath()
            if not fnmatch.fnmatchcase(p.getName(), glob):
                continue
            modified = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, tz=dt.timezone.utc)
            rows.append((p.toString(), int(status.getLen()), modified))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _folder_prefix(folder: str) -> str:
    folder = spark_uri(folder)
    return folder if folder.endswith("/") else folder + "/"


def directly_in(path_col, folder: str):
    """True for paths directly inside ``folder`` (no further slash)."""
    prefix = _folder_prefix(folder)
    rest = F.substring(path_col, len(prefix) + 1, 1 << 30)
    return path_col.startswith(prefix) & (F.instr(rest, "/") == 0) & (rest != "")


def is_shard_name(name_col):
    """Case-sensitive ``data*.tar``."""
    return name_col.startswith("data") & name_col.endswith(".tar")


def list_shards(listing: DataFrame, location: str = DEFAULT_SHARD_FOLDER) -> DataFrame:
    """Shards an embedding run takes: ``shard, path, length``.

    ``location`` is a folder (every ``data*.tar`` directly in it; ``.tar.gz``,
    other names, hidden files and subfolders are left out) or one ``.tar`` path,
    which must be listed. Zero-length archives are listed.
    """
    path = F.col("path")
    location = spark_uri(location)
    if location.endswith(".tar"):
        chosen = listing.filter(path == F.lit(location))
        if chosen.limit(1).count() == 0:
            raise FileNotFoundError(f"shard archive not found: {location}")
    elif location.endswith("/") or "." not in location.rsplit("/", 1)[-1]:
        chosen = listing.filter(directly_in(path, location) & is_shard_name(file_name(path)))
    else:
        raise ValueError(f"not a folder or .tar archive: {location}")
    return chosen.select(file_name(path).alias("shard"), "path", F.col("length").cast("bigint"))


def pending_shards(
    listing: DataFrame, folder: str = DEFAULT_SHARD_FOLDER, output_folder: str | None = None
) -> DataFrame:
    """Input shards whose embedding output is missing or empty.

    ``state`` is ``missing`` (no ``<stem>_embeddings.tar`` listed in the output
    folder) or ``empty`` (listed with length 0). Outputs without an input are
    ignored.
    """
    folder = spark_uri(folder)
    if output_folder is None:
        output_folder = folder.rstrip("/") + "_embeddings/"
    output_folder = spark_uri(output_folder)
    shards = list_shards(listing, folder)
    outputs = listing.filter(directly_in(F.col("path"), output_folder)).select(
        file_name(F.col("path")).alias("output"), F.col("length").alias("out_length")
    )
    joined = shards.withColumn("output", output_archive_name(F.col("shard"))).join(
        outputs, "output", "left"
    )
    state = F.when(F.col("out_length").isNull(), F.lit("missing")).when(
        F.col("out_length") == 0, F.lit("empty")
    )
    return joined.select("shard", "path", "length", state.alias("state")).filter(
        F.col("state").isNotNull()
    )


def output_names(listing: DataFrame) -> DataFrame:
    """Output location of every listed ``.tar`` outside ``*_embeddings`` folders.

    ``<grandparent>/<parent>/<stem>.tar`` goes to
    ``<grandparent>/<parent>_embeddings/<stem>_embeddings.tar``; only the final
    ``.tar`` is replaced, so no output ever names an input.
    """
    path = F.col("path")
    parent = file_name(parent_path(path))
    inputs = listing.filter(path.endswith(".tar") & ~parent.endswith("_embeddings") & (parent_path(path) != ""))
    return inputs.select("path", output_path_for(path).alias("output_path"))


#: DuckDB SQL stating :func:`list_shards` over a ``shard_files`` listing (default folder).
LIST_SHARDS_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS shard, path, length
FROM shard_files
WHERE starts_with(path, 'file:/mnt/corpus/shards/')
  AND position('/' IN substr(path, 25)) = 0
  AND substr(path, 25) <> ''
  AND starts_with(regexp_extract(path, '[^/]*$'), 'data')
  AND ends_with(path, '.tar')
"""

#: DuckDB SQL stating :func:`pending_shards` (default folders).
PENDING_SHARDS_SQL = """
WITH inputs AS (""" + LIST_SHARDS_SQL + """),
outputs AS (
  SELECT regexp_extract(path, '[^/]*$') AS output, length AS out_length
  FROM shard_files
  WHERE starts_with(path, 'file:/mnt/corpus/shards_embeddings/')
    AND position('/' IN substr(path, 36)) = 0
)
SELECT i.shard, i.path, i.length,
       CASE WHEN o.out_length IS NULL THEN 'missing' ELSE 'empty' END AS state
FROM inputs i
LEFT JOIN outputs o ON o.output = regexp_replace(i.shard, '\\.tar$', '') || '_embeddings.tar'
WHERE o.out_length IS NULL OR o.out_length = 0
"""

#: DuckDB SQL stating :func:`output_names`.
OUTPUT_NAMES_SQL = """
SELECT path,
       regexp_replace(path, '^(.*)/([^/]*)/([^/]*)\\.tar$', '\\1/\\2_embeddings/\\3_embeddings.tar') AS output_path
FROM shard_files
WHERE ends_with(path, '.tar')
  AND NOT ends_with(regexp_extract(path, '^(.*)/[^/]*$', 1), '_embeddings')
  AND regexp_extract(path, '^(.*)/[^/]*$', 1) <> ''
"""
