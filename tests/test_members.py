"""Member decoding, rejects, TF-IDF and vocabulary against brute-force Python."""

from __future__ import annotations

import math

import pytest

from shardline.operators import members as M
from tests.conftest import table
from tests.brute_force import terms
from tests.python_json import member_reason


def _member_rows(spark, sf):
    return table(spark, sf, "shard_members").collect()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_member_rejects(spark, which, request):
    sf = request.getfixturevalue(which)
    rows = _member_rows(spark, sf)
    want = {(r.shard, r.member_idx): member_reason(r.content) for r in rows if r.kind == "file"}
    want = {k: v for k, v in want.items() if v is not None}
    got = {(r.shard, r.member_idx): r.reason for r in M.member_rejects(table(spark, sf, "shard_members")).collect()}
    assert got == want


def test_decode_fail_and_drop(spark, sf001, tmp_dir):
    members = table(spark, sf001, "shard_members")
    rows = _member_rows(spark, sf001)
    bad = {r.shard for r in rows if r.kind == "file" and member_reason(r.content)}
    docs = M.decode_documents(members, "fail", f"{tmp_dir}/failed").collect()
    assert {d.shard for d in docs}.isdisjoint(bad)
    good_files = [r for r in rows if r.kind == "file" and r.shard not in bad]
    assert len(docs) == len(good_files)
    failed = spark.read.parquet(f"{tmp_dir}/failed").collect()
    assert {f.shard for f in failed} == bad
    dropped = M.decode_documents(members, "drop", f"{tmp_dir}/rejects")
    assert dropped.count() == sum(1 for r in rows if r.kind == "file" and not member_reason(r.content))
    assert spark.read.parquet(f"{tmp_dir}/rejects").count() == sum(
        1 for r in rows if r.kind == "file" and member_reason(r.content))


def test_assign_batches_block_boundaries(spark, monkeypatch):
    # Made-up shard whose member indexes cross several numbering blocks.
    monkeypatch.setattr(M, "BATCH_BLOCK", 4)
    rows = [("s", i, f"m{i}", "dir" if i % 5 == 0 else "file", b"") for i in range(23)]
    members = spark.createDataFrame(rows, "shard string, member_idx bigint, name string, kind string, content binary")
    got = sorted((r.member_idx, r.batch_idx) for r in M.assign_batches(members, 3).collect())
    files = [i for i in range(23) if i % 5 != 0]
    assert got == [(idx, pos // 3) for pos, idx in enumerate(files)]


def _docs(spark, sf):
    out = []
    for r in _member_rows(spark, sf):
        if r.kind != "file":
            continue
        try:
            import json

            v = json.loads(r.content.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if isinstance(v, dict) and isinstance(v.get("text"), str):
            out.append((r.shard, r.member_idx, v["text"]))
    return out


def test_failed_shards_first_bad_member(spark, odd):
    rows = _member_rows(spark, odd)
    first = {}
    for r in sorted(rows, key=lambda r: (r.shard, r.member_idx)):
        if r.kind == "file" and member_reason(r.content) and r.shard not in first:
            first[r.shard] = (r.member_idx, r.name, member_reason(r.content))
    got = {r.shard: (r.member_idx, r.name, r.reason) for r in M.failed_shards(table(spark, odd, "shard_members")).collect()}
    assert got == first
