"""Embedding exports and the current-record table against brute-force Python."""

from __future__ import annotations

import os

from shardline.operators import records
from shardline.plans import embed_jobs
from tests.conftest import table

MODEL = "multi-qa-mpnet-base-dot-v1"


def _latest(rows):
    best = {}
    for r in rows:
        k = (r.shard, r.key)
        if k not in best or r.written_at > best[k].written_at:
            best[k] = r
    return best


def test_write_embeddings_parquet(spark, odd, tmp_dir):
    recs = table(spark, odd, "doc_embeddings")
    want = _latest([r for r in recs.collect() if r.model == MODEL])
    out = embed_jobs.write_embeddings(recs, f"file://{tmp_dir}/emb")
    got = out.collect()
    assert len(got) == len(want)
    names = {r.shard: r.shard[: -len(".tar")] + "_embeddings" for r in want.values()}
    assert {(r.output, r.key) for r in got} == {(names[s], k) for s, k in want}
    written = sorted(p for p in os.listdir(f"{tmp_dir}/emb") if p.startswith("output="))
    assert written == sorted(f"output={n}" for n in set(names.values()))


def test_write_embeddings_tar(spark, odd, tmp_dir):
    recs = table(spark, odd, "doc_embeddings")
    want = _latest([r for r in recs.collect() if r.model == MODEL])
    got = {r.output: (r.n_members, r.n_null_embeddings)
           for r in embed_jobs.write_embeddings_tar(recs, f"file://{tmp_dir}/tars").collect()}
    expected = {}
    for (shard, _), r in want.items():
        name = shard[: -len(".tar")] + "_embeddings.tar"
        n, z = expected.get(name, (0, 0))
        expected[name] = (n + 1, z + (r.embedding is None))
    assert got == expected
    back = embed_jobs.read_embedding_archives(spark, f"file://{tmp_dir}/tars").collect()
    for r in back:
        src = want[(r.output.replace("_embeddings.tar", ".tar"), r.name.rsplit(".", 1)[0])]
        assert r.document == src.document and r.url == src.url
        assert (r.embedding is None) == (src.embedding is None)


def test_upsert_is_idempotent(spark, odd, tmp_dir):
    recs = table(spark, odd, "doc_embeddings")
    path = f"file://{tmp_dir}/current"
    first = records.upsert_latest(recs.filter("model <> 'mini-encoder-32'"), path)
    assert first.count() > 0
    n_merged = records.upsert_latest(recs, path).count()
    again = records.upsert_latest(recs, path)
    want = _latest(recs.collect())
    assert n_merged == again.count() == len(want)
    assert {(r.shard, r.key): r.written_at for r in again.collect()} == {k: v.written_at for k, v in want.items()}
