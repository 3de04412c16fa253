"""Properties: one status per line, tar round trips, independence of partitioning."""

from __future__ import annotations

import json
import os
import tarfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shardline.operators import lines as L
from shardline.operators import members as M
from shardline.operators.embed import embed_text
from shardline.operators.encoders import HASH64
from shardline.sources import tar_io
from tests.python_json import line_status

# Made-up JSON-ish fragments: valid objects, broken text and non-objects.
_values = st.one_of(st.none(), st.booleans(), st.integers(-3, 3), st.text(max_size=8),
                    st.lists(st.integers(0, 2), max_size=2))
_objects = st.dictionaries(st.sampled_from(["text", "url", "title"]), _values, max_size=3).map(json.dumps)
_noise = st.text(alphabet='{}[]":, 0aNtx\\\'', max_size=12)
_lines = st.lists(st.one_of(_objects, _noise, _objects.map(lambda s: s + " x")), min_size=1, max_size=25)

_settings = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@_settings
@given(_lines)
def test_every_line_gets_one_status(spark, lines):
    rows = [("F", "wiki_0", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "folder string, file string, line_no bigint, line string")
    got = {r.line_no: r.status for r in L.parse_json_lines(df).collect()}
    assert sorted(got) == list(range(1, len(lines) + 1))
    assert got == {i + 1: line_status(line) for i, line in enumerate(lines)}


_payloads = st.lists(st.tuples(st.text(alphabet="abc_.", min_size=1, max_size=6), st.binary(max_size=300)),
                     max_size=12)


@_settings
@given(_payloads, st.integers(1, 400))
def test_tar_round_trip_keeps_payloads(spark, tmp_path_factory, members, range_bytes):
    folder = str(tmp_path_factory.mktemp("tars"))
    rows = [("data-1.tar", name, payload, i) for i, (name, payload) in enumerate(members)]
    rows.append(("data-1.tar", None, None, -1))
    df = spark.createDataFrame(rows, "archive string, member string, payload binary, idx bigint")
    tar_io.write_tar_archives(df, f"file://{folder}", ["idx"])
    shards = spark.createDataFrame([("data-1.tar", f"file://{folder}/data-1.tar")], "shard string, path string")
    got = sorted((r.member_idx, r.name, r.content) for r in tar_io.read_tar_members(shards, range_bytes).collect())
    assert got == [(i, n, p) for i, (n, p) in enumerate(members)]
    with tarfile.open(os.path.join(folder, "data-1.tar")) as tar:
        assert [m.name for m in tar.getmembers()] == [n for n, _ in members]


@_settings
@given(st.integers(1, 9), st.integers(1, 50))
def test_results_independent_of_partitions_and_batches(spark, parts, batch):
    texts = [("alpha beta",), ("",), (None,), ("Été 3 x_y",), ("alpha",)] * 3
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)], "id bigint, text string")
    base = {r.id: r.embedding for r in embed_text(df, "text", HASH64, batch_size=7).collect()}
    other = {r.id: r.embedding for r in embed_text(df.repartition(parts), "text", HASH64, batch_size=batch).collect()}
    assert base == other
    members = spark.createDataFrame(
        [("s", i, f"m{i}", "file" if i % 3 else "dir", b"{}") for i in range(40)],
        "shard string, member_idx bigint, name string, kind string, content binary")
    a = sorted(tuple(r) for r in M.assign_batches(members, batch).collect())
    b = sorted(tuple(r) for r in M.assign_batches(members.repartition(parts), batch).collect())
    assert a == b
