"""Root folders of a corpus tree, their shard names and article numbering.

Root entries are the first path segments of the tree listing (``path, kind``
rows such as ``corpus_entries``) together with the folders that hold lines.
Every root entry, file or link included, takes a position in natural order;
only folders become shards, named ``data-<position>-<total>.tar``. Empty
folders still get a shard, which is why the listing and not the line scan
decides positions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.functions.naming import member_key, shard_name
from shardline.functions.natural import natural_key, natural_order
from shardline.operators.lines import classify_lines
from shardline.operators.ordinals import positions


def root_entries(entries: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Distinct root entries with ``entry, is_folder``.

    An entry is a folder when the listing marks it ``dir`` or shows deeper
    paths below it, or when lines were read from files inside it. The result has
    one row per root entry, a listing-sized table.
    """
    path = F.col("path")
    first = F.substring_index(path, "/", 1)
    deeper = F.instr(path, "/") > 0
    listed = entries.select(
        first.alias("entry"),
        (deeper | (F.col("kind") == "dir")).alias("is_folder"),
    )
    parts = [listed]
    if lines is not None:
        parts.append(lines.select(F.col("folder").alias("entry"), F.lit(True).alias("is_folder")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("entry").agg(F.max("is_folder").alias("is_folder"))


def rank_folders(entries: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Natural-order position of every root entry and the shard of each folder.

    Columns ``entry, is_folder, position, total, shard`` (shard null for files
    and links). The ranking window runs over the distinct root entries only,
    one row per top-level name of the tree, never over the lines.
    """
    roots = root_entries(entries, lines)
    ordered = Window.orderBy(*natural_order(F.col("entry")))
    everything = Window.partitionBy(F.lit(0))
    ranked = roots.select(
        "entry",
        "is_folder",
        F.row_number().over(ordered).cast("bigint").alias("position"),
        F.count(F.lit(1)).over(everything).cast("bigint").alias("total"),
    )
    return ranked.withColumn(
        "shard", F.when(F.col("is_folder"), shard_name(F.col("position"), F.col("total")))
    )


def folder_shards(entries: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """``folder, shard`` for every root folder (empty folders included)."""
    return (
        rank_folders(entries, lines)
        .filter("is_folder")
        .select(F.col("entry").alias("folder"), "shard")
    )


def number_articles(lines: DataFrame) -> DataFrame:
    """Per-folder article numbers of kept lines, continuing across files.

    Kept lines are numbered from 0 without gaps, ordered by file in natural
    order and then ``line_no``. Columns ``folder, file, line_no, article_id,
    key`` plus ``line``, ``j_url``, ``j_text`` and the parse kinds for later
    stages. Files are the blocks of :func:`shardline.operators.ordinals.positions`,
    so a folder with a third of all lines is numbered by many tasks.
    """
    return number_kept(classify_lines(lines))


def number_kept(classified: DataFrame, together: bool = False) -> DataFrame:
    """:func:`number_articles` for lines that have their ``status`` already.

    With ``together``, stored lines come out dealt by folder (see
    :func:`shardline.operators.ordinals.positions`).
    """
    kept = classified.filter(F.col("status") == "ok")
    numbered = positions(
        kept,
        group_cols=["folder"],
        block_cols=["file"],
        block_order=[natural_key(F.col("file")).asc(), F.col("file").asc()],
        row_order=[F.col("line_no").asc()],
        name="article_id",
        together=together,
    )
    return numbered.withColumn("key", member_key(F.col("folder"), F.col("article_id")))


def folder_manifest(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Per root folder: shard, files listed, lines, kept, empty and rejected lines.

    ``n_files`` counts file paths directly inside the folder in the listing,
    empty files included. Folders without lines get zeros.
    """
    shards = folder_shards(entries, lines)
    files = (
        entries.filter((F.col("kind") == "file") & (F.size(F.split("path", "/")) == 2))
        .groupBy(F.substring_index("path", "/", 1).alias("folder"))
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    status = classify_lines(lines.select("folder", "file", "line_no", "line"))
    counts = status.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "ok").alias("n_kept"),
        F.count_if(F.col("status") == "empty_text").alias("n_empty_text"),
        F.count_if(F.col("status").isin("malformed", "not_object")).alias("n_rejected"),
    )
    out = shards.join(files, "folder", "left").join(counts, "folder", "left")
    return out.select(
        "folder",
        "shard",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["n_files", "n_lines", "n_kept", "n_empty_text", "n_rejected"]],
    )


DEFAULT_CUTOFF = dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc)


def stale_shards(entries: DataFrame, lines: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Folders whose files changed after ``cutoff`` and the shard to rebuild.

    Times come from the listing (``modified`` of files directly inside a
    folder) and from the lines (``file_modified``). One row per stale folder:
    ``folder, shard, n_changed_files, last_modified``.
    """
    cut = F.lit(cutoff).cast("timestamp")
    listed = entries.filter((F.col("kind") == "file") & (F.size(F.split("path", "/")) == 2)).select(
        F.substring_index("path", "/", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file"),
        F.col("modified").alias("ts"),
    )
    read = lines.select("folder", "file", F.col("file_modified").alias("ts"))
    changed = listed.unionByName(read).filter(F.col("ts") > cut)
    per_folder = changed.groupBy("folder").agg(
        F.count_distinct("file").alias("n_changed_files"), F.max("ts").alias("last_modified")
    )
    return folder_shards(entries, lines).join(per_folder, "folder", "inner").select(
        "folder", "shard", "n_changed_files", "last_modified"
    )


def nested_folders(entries: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Folders nested inside root folders, which preparation reports and never reads.

    One row per nested folder path: ``folder`` (its root folder), ``path`` and
    ``shard`` (the root folder's shard, whose articles it will not contribute to).
    """
    nested = entries.filter((F.col("kind") == "dir") & (F.instr("path", "/") > 0)).select(
        F.substring_index("path", "/", 1).alias("folder"), "path"
    )
    return nested.join(folder_shards(entries, lines), "folder", "left").select("folder", "path", "shard")


# Natural sort key of a name in DuckDB: per run of text and digits, the text,
# whether digits follow, and the digit run's length and digits without leading
# zeros (numeric order for any width).
_NATURAL_KEY_SQL = r"""list_transform(list_filter(regexp_extract_all({name}, '\D*\d*'), lambda r: r <> ''),
      lambda r: {{'t': regexp_extract(r, '^\D*'),
                 'has': CASE WHEN regexp_extract(r, '\d+$') = '' THEN 0 ELSE 1 END,
                 'len': length(regexp_replace(regexp_extract(r, '\d*$'), '^0+(\d)', '\1')),
                 'd': regexp_replace(regexp_extract(r, '\d*$'), '^0+(\d)', '\1')}})"""

_RANKED_ROOTS_SQL = """
parts AS (
  SELECT split_part(path, '/', 1) AS entry, (contains(path, '/') OR kind = 'dir') AS is_folder FROM corpus_entries
  UNION ALL
  SELECT DISTINCT folder AS entry, true AS is_folder FROM article_lines
),
roots AS (SELECT entry, bool_or(is_folder) AS is_folder FROM parts GROUP BY entry),
ranked AS (
  SELECT entry, is_folder,
         row_number() OVER (ORDER BY """ + _NATURAL_KEY_SQL.format(name="entry") + """, entry) AS position,
         count(*) OVER () AS total
  FROM roots
),
shards AS (
  SELECT entry, is_folder, position, total,
         CASE WHEN is_folder THEN printf('data-%06d-%06d.tar', position, total) END AS shard
  FROM ranked
)"""

#: DuckDB SQL stating :func:`rank_folders` over ``corpus_entries`` and ``article_lines``.
RANK_FOLDERS_SQL = "WITH " + _RANKED_ROOTS_SQL + """
SELECT entry, is_folder, position::BIGINT AS position, total::BIGINT AS total, shard FROM shards
"""

#: DuckDB SQL stating :func:`stale_shards` with the default cutoff.
STALE_SHARDS_SQL = "WITH " + _RANKED_ROOTS_SQL + """,
changed AS (
  SELECT split_part(path, '/', 1) AS folder, split_part(path, '/', 2) AS file, modified AS ts
  FROM corpus_entries
  WHERE kind = 'file' AND len(string_split(path, '/')) = 2 AND modified > TIMESTAMPTZ '2025-03-31 00:00:00+00'
  UNION ALL
  SELECT folder, file, file_modified AS ts FROM article_lines WHERE file_modified > TIMESTAMPTZ '2025-03-31 00:00:00+00'
)
SELECT c.folder, s.shard, count(DISTINCT c.file)::BIGINT AS n_changed_files, max(c.ts) AS last_modified
FROM changed c JOIN shards s ON s.entry = c.folder AND s.is_folder
GROUP BY c.folder, s.shard
"""
