"""The folder embedding job over real archives: results, outputs and its run log."""

from __future__ import annotations

import os
import tarfile
import threading
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shardline.operators import members as M
from shardline.operators.archive_check import archive_faults
from shardline.operators.encoders import HASH64
from shardline.plans import embed_jobs
from shardline.sources.tar_io import _ArchiveWriter, write_tar_archives
from tests.conftest import table


def _stage(spark, sf, folder):
    rows = table(spark, sf, "shard_members").select(
        F.col("shard").alias("archive"), F.col("name").alias("member"), F.col("content").alias("payload"),
        "kind", "member_idx")
    write_tar_archives(rows, f"file://{folder}", ["member_idx"])


def test_resume_leaves_done_outputs_and_restarts_cleanly(spark, sf001, tmp_dir):
    folder = os.path.join(tmp_dir, "shards")
    _stage(spark, sf001, folder)
    out = folder + "_embeddings"
    os.makedirs(out)
    shards = sorted(p for p in os.listdir(folder) if p.startswith("data") and p.endswith(".tar"))
    bad = {r.shard for r in M.failed_shards(table(spark, sf001, "shard_members")).collect()}
    # The shard with an empty output must decode, or it would rightly stay empty.
    empty = sorted(set(shards) - bad)[0]
    done = sorted(set(shards) - {empty})[0]
    done_out = os.path.join(out, done[:-4] + "_embeddings.tar")
    # Made-up finished output: any non-empty file counts as done and must stay as it is.
    with open(done_out, "wb") as fh:
        fh.write(b"finished")
    open(os.path.join(out, empty[:-4] + "_embeddings.tar"), "wb").close()
    first = embed_jobs.resume_embed_corpus(spark, f"file://{folder}", HASH64)
    assert {r.shard for r in first.select("shard").distinct().collect()} <= set(shards) - {done}
    with open(done_out, "rb") as fh:
        assert fh.read() == b"finished"
    assert os.path.getsize(os.path.join(out, empty[:-4] + "_embeddings.tar")) > 0
    again = embed_jobs.resume_embed_corpus(spark, f"file://{folder}", HASH64)
    assert again.count() == 0


def test_single_shard_failure_writes_nothing(spark, sf001, tmp_dir):
    import pytest

    folder = os.path.join(tmp_dir, "shards")
    _stage(spark, sf001, folder)
    bad = {r.shard for r in M.failed_shards(table(spark, sf001, "shard_members")).collect()}
    assert bad
    shard = sorted(bad)[0]
    with pytest.raises(ValueError):
        embed_jobs.embed_single_shard(spark, f"file://{folder}/{shard}", HASH64)
    assert not os.path.exists(os.path.join(folder + "_embeddings", shard[:-4] + "_embeddings.tar"))
    with pytest.raises(FileNotFoundError):
        embed_jobs.embed_single_shard(spark, f"file://{folder}/missing.tar", HASH64)
    with pytest.raises(ValueError):
        embed_jobs.embed_single_shard(spark, f"file://{folder}/{shard}.gz", HASH64)


def test_named_archives_of_several_folders_share_one_job(spark, tmp_dir):
    # Made-up documents; the archive in "late" holds one that is damaged on purpose.
    doc = lambda text: f'{{"url":null,"text":"{text}"}}'.encode()
    rows = [("a/x.tar", "1.txt", doc("one"), 0), ("a/x.tar", "2.txt", doc("two"), 1), ("a/b/x.tar", "1.txt", doc("three"), 0),
            ("late/y.tar", "1.txt", doc("four"), 0), ("late/y.tar", "2.txt", b"{", 1), ("late/empty.tar", None, None, 0)]
    write_tar_archives(spark.createDataFrame(rows, "archive string, member string, payload binary, member_idx long"), tmp_dir, ["member_idx"])
    paths = [f"file://{tmp_dir}/{name}" for name in ("a/x.tar", "a/b/x.tar", "late/y.tar", "late/empty.tar")]
    got = embed_jobs.embed_single_shard(spark, paths, HASH64, report_path=f"file://{tmp_dir}/failed")
    alone = [embed_jobs.embed_single_shard(spark, p, HASH64) for p in paths[:2]]
    assert sorted(map(str, got.collect())) == sorted(str(r) for part in alone for r in part.collect())
    assert sorted((r.shard, r.key, r.document) for r in got.collect()) == [("x.tar", "1.txt", "one"), ("x.tar", "1.txt", "three"), ("x.tar", "2.txt", "two")]
    assert [r.name for r in spark.read.parquet(f"file://{tmp_dir}/failed").collect()] == ["2.txt"]
    count = lambda folder: {r.output: r["count"] for r in embed_jobs.read_embedding_archives(spark, f"file://{tmp_dir}/{folder}").groupBy("output").count().collect()}
    assert (count("a_embeddings"), count("a/b_embeddings")) == ({"x_embeddings.tar": 2}, {"x_embeddings.tar": 1})
    assert os.listdir(f"{tmp_dir}/late_embeddings") == ["empty_embeddings.tar"]


def test_archive_check_reads_every_record_once(spark):
    # Made-up records: the second one belongs to no document.
    decoded = spark.sparkContext.accumulator(0)

    def decode(frames):
        for frame in frames:
            decoded.add(len(frame))
            yield frame

    schema = "archive string, member_idx long, name string, url string, document string, embedding array<float>"
    rows = [("x_embeddings.tar", i, f"{i}.txt.pth", None, "text", [0.5] * 64) for i in range(2)]
    members = [("x.tar", 0, "0.txt", "file", b'{"url":null,"text":"text"}')]
    faults = archive_faults(
        spark.createDataFrame(rows, schema).mapInPandas(decode, schema),
        spark.createDataFrame(members, "shard string, member_idx long, name string, kind string, content binary"),
        spark.createDataFrame([("x_embeddings.tar",)], "archive string"),
    )
    assert [(r.name, r.problem) for r in faults.collect()] == [("1.txt.pth", "extra")]
    assert decoded.value == 2


def test_archive_writer_keeps_no_list_of_members(tmp_dir):
    writer = _ArchiveWriter(tmp_dir, "x.tar", "0")
    for i in range(3):
        writer.add(f"{i}.txt", b"text")
    assert writer.tar.members == []
    writer.close()
    with tarfile.open(f"{tmp_dir}/x.tar") as tar:
        assert tar.getnames() == ["0.txt", "1.txt", "2.txt"]
