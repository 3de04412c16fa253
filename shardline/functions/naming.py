"""Names of shards, members and embedding outputs as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shard archive names: ``data-<position:06d>-<total:06d>.tar``; wider numbers
#: print in full.
SHARD_NAME_FORMAT = "data-%06d-%06d.tar"
#: Member names inside a document shard: ``<folder>_<article_id>.txt``.
MEMBER_KEY_FORMAT = "%s_%d.txt"
#: Suffix of an embedding output derived from an input archive name.
OUTPUT_SUFFIX = "_embeddings"


def shard_name(position: Column, total: Column) -> Column:
    """Archive name of root entry ``position`` of ``total`` (1-based)."""
    return F.format_string(SHARD_NAME_FORMAT, position, total)


def member_key(folder: Column, article_id: Column) -> Column:
    """Member name of an article inside its folder's shard."""
    return F.format_string(MEMBER_KEY_FORMAT, folder, article_id)


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.substring_index(path, "/", -1)


def parent_path(path: Column) -> Column:
    """Everything before the last slash."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def tar_stem(name: Column) -> Column:
    """Archive name without its final ``.tar``; other ``.tar`` runs stay."""
    return F.regexp_replace(name, r"\.tar$", "")


def output_archive_name(shard: Column) -> Column:
    """``x.tar`` becomes ``x_embeddings.tar``."""
    return F.concat(tar_stem(shard), F.lit(OUTPUT_SUFFIX + ".tar"))


def output_folder_name(folder: Column) -> Column:
    """``<dir>`` becomes ``<dir>_embeddings``."""
    return F.concat(F.regexp_replace(folder, "/+$", ""), F.lit(OUTPUT_SUFFIX))


def output_path_for(path: Column) -> Column:
    """Where the embedding output of an input archive goes.

    ``<grandparent>/<parent>/<stem>.tar`` becomes
    ``<grandparent>/<parent>_embeddings/<stem>_embeddings.tar``.
    """
    return F.concat(
        output_folder_name(parent_path(path)), F.lit("/"), output_archive_name(file_name(path))
    )


def output_name_for(shard: Column) -> Column:
    """The output of a shard that is named alone or, as in ``a/x.tar``, with its folders."""
    return F.when(shard.contains("/"), output_path_for(shard)).otherwise(output_archive_name(shard))


def local_output_folder(folder: str) -> str:
    """Python form of :func:`output_folder_name` for a folder path."""
    return folder.rstrip("/") + OUTPUT_SUFFIX
