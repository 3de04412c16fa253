"""Archive checks, passages, refreshed embeddings and additions to an index."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from shardline.functions.passages import passages
from shardline.operators import archive_check
from shardline.plans import embed_jobs
from tests.conftest import table

MEMBERS = "shard string, member_idx bigint, name string, kind string, content binary"
RECORDS = "archive string, member_idx bigint, name string, url string, document string, embedding array<float>"


def _members(spark, texts, shard="data-1-1.tar"):
    rows = [(shard, i, name, "file", json.dumps({"url": None, "text": text}).encode()) for i, (name, text) in enumerate(texts)]
    return spark.createDataFrame([*rows, (shard, len(rows), "folder", "dir", None)], MEMBERS)


def test_archive_faults(spark, monkeypatch):
    # Small blocks, so that neighbours are looked up across them.
    monkeypatch.setattr(archive_check, "BATCH_BLOCK", 2)
    members = _members(spark, [("a", "one"), ("b", "two"), ("b", "three"), ("c", "four"), ("d", "five")])
    good, short, broken = [1.0, 2.0], [1.0], [1.0, float("nan")]
    archive = "data-1-1_embeddings.tar"
    written = [
        (archive, 0, "a.pth", None, "one", good),
        (archive, 1, "c.pth", "u", "four", short),
        (archive, 2, "x.pth", None, "gone", good),
        (archive, 3, "b.pth", None, "two", None),
        (archive, 4, "b.pth", None, "other", broken),
        (archive, 5, "b.pth", None, "three", good),
    ]
    got = archive_check.archive_faults(spark.createDataFrame(written, RECORDS), members, width=2).collect()
    assert {tuple(r)[1:] for r in got} == {
        ("c.pth", 1, "url"), ("c.pth", 1, "embedding"), ("x.pth", 1, "extra"), ("b.pth", 1, "order"),
        ("b.pth", 1, "embedding"), ("b.pth", 2, "document"), ("b.pth", 2, "embedding"), ("b.pth", 3, "extra"),
        ("d.pth", 1, "missing"),
    }
    assert len(got) == 9


def test_written_archives_have_no_faults(spark, sf001, tmp_dir):
    members = table(spark, sf001, "shard_members")
    out = f"file://{tmp_dir}/archives"
    # As if half of the texts had changed since.
    before = table(spark, sf001, "embedding_members").where(F.xxhash64("document") % 2 == 0)
    first = embed_jobs.refresh_embeddings(members, before, out, "hash-64")
    rows = first.collect()
    assert {r.reused for r in rows} == {True, False}
    faults = embed_jobs.check_embedding_archives(spark, out, members).collect()
    stored = {r.document: list(r.embedding) for r in rows}
    assert not faults and all(stored[r.document] == list(r.embedding) for r in rows)
    # A second run on the first one's output encodes nothing and changes no vector.
    again = embed_jobs.refresh_embeddings(members, first, f"file://{tmp_dir}/again", "hash-64").collect()
    assert len(again) == len(rows) and all(r.reused and list(r.embedding) == stored[r.document] for r in again)


def test_passages(spark):
    texts = ["", " \n", "a", " a b\tc  d\r\ne ", "a b", "é x y z", "w " * 20_001]
    for words in (2, 200):
        got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", passages(F.col("t"), words).alias("p")).collect()
        for text, parts in got:
            starts = [m.start() for m in re.finditer(r"[^ \t\r\n]+", text)][words::words]
            assert parts == [text[a:b] for a, b in zip([0, *starts], [*starts, len(text)])]


def test_embed_passages(spark, sf001, tmp_dir):
    out = embed_jobs.embed_passages(
        table(spark, sf001, "shard_members"), f"file://{tmp_dir}/passages", "hash-64", words=50, report_path=f"file://{tmp_dir}/failed"
    ).collect()
    assert len({(r.shard, r.member_idx) for r in out}) < len(out)
    assert len({(r.shard, r.member_idx, r.passage_no) for r in out}) == len(out)
    vectors = {}
    assert all(vectors.setdefault(r.passage, r.embedding) == r.embedding for r in out)


def _cell_files(path: str) -> dict[str, dict[str, float]]:
    """Modification times of each cell's files."""
    cells = f"{path}/cells"
    return {c: {f: os.stat(f"{cells}/{c}/{f}").st_mtime_ns for f in os.listdir(f"{cells}/{c}")} for c in os.listdir(cells) if c.startswith("cell=")}
