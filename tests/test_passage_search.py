"""Passage search against a full comparison of every request with every passage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shardline.operators.encoders import HASH64, get_encoder
from shardline.operators.members import decode_documents
from shardline.plans import embed_jobs
from tests.conftest import table


def full_comparison(documents: list, requests: list, words: int) -> list[tuple]:
    """Every request against every passage, one at a time."""
    enc, out = get_encoder(HASH64), []
    passages = []
    for shard, idx, text in documents:
        cuts, count, inside = [0], 0, False
        for at, ch in enumerate(text):
            starts = ch not in " \t\n\r" and not inside
            inside = ch not in " \t\n\r"
            count += starts
            if starts and count > 1 and count % words == 1 % words:
                cuts.append(at)
        parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        passages.append((shard, idx, parts, enc.encode(parts).astype(float)))
    for query_id, text, k in requests:
        if text is None or (k is not None and k <= 0):
            continue
        asked = enc.encode([text])[0].astype(float)
        ranked = []
        for shard, idx, parts, vectors in passages:
            scores = [sum(float(a) * float(b) for a, b in zip(asked, v)) for v in vectors]
            best = scores.index(max(scores))
            ranked.append((-max(scores), shard, idx, best, parts[best]))
        out += [(query_id, rank, s, i, n, p, -score) for rank, (score, s, i, n, p) in enumerate(sorted(ranked)[: 10 if k is None else k], 1)]
    return sorted(out)


def test_passage_search_equals_full_comparison(spark, sf0001, tmp_dir):
    members = table(spark, sf0001, "shard_members")
    requests = table(spark, sf0001, "search_requests").select("query_id", "text", "k")
    # Made-up questions: an empty one ties with every document, one asks for more than there are.
    requests = requests.unionByName(spark.createDataFrame([(-1, "", 3), (-2, "the", 10_000), (-3, "the", -1)], requests.schema))
    path = os.path.join(tmp_dir, "passages")
    got = sorted(tuple(r) for r in embed_jobs.passage_search(members, requests, path, HASH64, words=50).collect())
    documents = [tuple(r) for r in decode_documents(members).select("shard", "member_idx", "document").collect()]
    want = full_comparison(documents, [tuple(r) for r in requests.collect()], 50)
    assert [g[:6] for g in got] == [w[:6] for w in want]
    assert [g[6] for g in got] == pytest.approx([w[6] for w in want], abs=1e-12)
    assert any(g[4] > 0 for g in got)

    # A second question finds the stored vectors: the members are not even readable any more.
    gone = members.withColumn("content", F.raise_error(F.lit("read again")).cast("binary"))
    again = embed_jobs.passage_search(gone, requests.where("query_id = -1"), path, HASH64, words=50)
    assert sorted(tuple(r) for r in again.collect()) == [g for g in got if g[0] == -1]
