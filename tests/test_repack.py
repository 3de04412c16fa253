"""Shards of even size, and members fetched by name, against plain Python over the same rows."""

from __future__ import annotations

import os
import re
import tarfile

import pytest

from shardline.plans import repack
from shardline.plans.prepare import list_shards_in
from shardline.sources.tar_io import fetch_members, read_tar_members, write_tar_archives
from tests.conftest import table


def _plain_slots(members, target):
    files = sorted((m for m in members if m.kind == "file"), key=lambda m: (m.shard, m.member_idx))
    slots, before = {}, 0
    for m in files:
        slots.setdefault(before // target, []).append(m)
        before += len(m.content or b"")
    out = []
    for n, slot in enumerate(sorted(slots), 1):
        name = f"data-{n:06d}-{len(slots):06d}.tar"
        out += [(name, i, m.name, bytes(m.content or b""), m.shard, m.member_idx) for i, m in enumerate(slots[slot])]
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_even_shards(spark, which, tmp_dir, request, monkeypatch):
    monkeypatch.setattr(repack, "BLOCK_MEMBERS", 7)
    members = table(spark, request.getfixturevalue(which), "shard_members")
    got = repack.repack_shards(members, f"file://{tmp_dir}/even", 65_536)
    assert got.columns == ["shard", "member_idx", "name", "content", "source_shard", "source_idx"]
    assert sorted((r[0], r[1], r[2], bytes(r[3]), r[4], r[5]) for r in got.collect()) == _plain_slots(members.collect(), 65_536)


def test_members_larger_than_a_shard(spark, tmp_dir):
    rows = [("b", 0, "big", "file", b"x" * 35), ("a", 4, "link", "link", None), ("a", 2, "none", "file", None),
            ("a", 3, "one", "file", b"1"), ("c", 0, "last", "file", b"z"), ("c", 1, "last", "file", b"z")]
    members = spark.createDataFrame(rows, "shard string, member_idx bigint, name string, kind string, content binary")
    got = repack.repack_shards(members, f"file://{tmp_dir}/even", 10).orderBy("shard", "member_idx").collect()
    assert [(r.shard[5:11], r.member_idx, r.name) for r in got] == [
        ("000001", 0, "none"), ("000001", 1, "one"), ("000001", 2, "big"), ("000002", 0, "last"), ("000002", 1, "last")]
    assert repack.repack_shards(members.limit(0), f"file://{tmp_dir}/none", 10).count() == 0


def test_payloads_are_not_broadcast(spark, sf0001, tmp_dir):
    got = repack.repack_shards(table(spark, sf0001, "shard_members"), f"file://{tmp_dir}/even", 65_536)
    got.collect()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin\S* \[shard#\d+, member_idx#\d+", plan)


def test_folder_is_repacked_into_another(spark, sf0001, tmp_dir):
    old, new = f"file://{tmp_dir}/old", f"file://{tmp_dir}/new"
    rows = table(spark, sf0001, "shard_members").selectExpr("shard AS archive", "name AS member", "content AS payload", "kind", "member_idx")
    write_tar_archives(rows, old, ["member_idx"])
    even = repack.repack_folder(spark, old, new, 65_536)
    assert even.count() == rows.filter("kind = 'file'").count()
    with pytest.raises(ValueError):
        repack.repack_folder(spark, old, old + "/")


def test_fetching_equals_reading_all_and_choosing(spark, sf0001, tmp_dir):
    rows = table(spark, sf0001, "shard_members").selectExpr("shard AS archive", "name AS member", "content AS payload", "kind", "member_idx")
    write_tar_archives(rows, f"file://{tmp_dir}/shards", ["member_idx"])
    shards = list_shards_in(spark, f"file://{tmp_dir}/shards")
    names = table(spark, sf0001, "doc_labels").selectExpr("key AS name")
    keys = {r.name for r in names.collect()}

    def plain(found):
        return sorted((r.shard, r.member_idx, r.name, bytes(r.content)) for r in found)

    everything = read_tar_members(shards).collect()
    want = plain(r for r in everything if r.kind == "file" and r.name in keys)
    assert want and plain(fetch_members(shards, names).collect()) == want


def test_only_wanted_payloads_are_read(spark, tmp_dir):
    rows = spark.createDataFrame(
        [("x.tar", i, f"m{i}", b"%d" % i * 2000) for i in range(4)], "archive string, member_idx bigint, member string, payload binary")
    folder = f"{tmp_dir}/shards"
    write_tar_archives(rows, f"file://{folder}", ["member_idx"])
    with tarfile.open(f"{folder}/x.tar") as tar:
        end = tar.getmember("m2").offset_data + 100
    shards = list_shards_in(spark, f"file://{folder}")
    names = spark.createDataFrame([("m1",), ("m1",), ("M0",), (None,)], "name string")
    fetched = fetch_members(shards, names)
    assert "LeftSemi" in fetched._jdf.queryExecution().toString()
    # Made-up damage: payloads of other members are overwritten and must not matter.
    with open(f"{folder}/x.tar", "r+b") as fh:
        fh.seek(end)
        fh.write(os.urandom(500))
    assert [(r.member_idx, bytes(r.content)) for r in fetched.collect()] == [(1, b"1" * 2000)]
