"""File-system access from executors through Arrow's file systems.

Paths are URIs (``file:/...``, ``hdfs://...``, ``s3://...``) as Spark lists
them; every executor opens its own files, so nothing passes through the driver.
"""

from __future__ import annotations


def filesystem(uri: str):
    """``(FileSystem, path)`` for a path or URI as Hadoop writes it.

    Hadoop does not percent-encode, so spaces, accents and ``%20`` in a name
    stand for themselves.
    """
    from urllib.parse import quote

    from pyarrow import fs as pafs

    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return pafs.LocalFileSystem(), uri
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, slash, path = rest.removeprefix("//").partition("/")
    return pafs.FileSystem.from_uri(f"{scheme}://{authority}{slash}{quote(path)}")


def exists(uri: str) -> bool:
    from pyarrow import fs as pafs

    f, p = filesystem(uri)
    return f.get_file_info(p).type == pafs.FileType.File


def mark(uri: str) -> None:
    """Write an empty file."""
    f, p = filesystem(uri)
    with f.open_output_stream(p):
        pass


def make_folder(uri: str) -> None:
    f, p = filesystem(uri)
    f.create_dir(p, recursive=True)


def spark_uri(uri: str) -> str:
    """The form Spark reports for a path: ``file:/x`` for local files."""
    if uri.startswith("file:///"):
        return "file:/" + uri[len("file:///"):]
    if uri.startswith("/"):
        return "file:" + uri
    return uri
