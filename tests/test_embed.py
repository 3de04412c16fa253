"""The encoder path: fixed test vectors, batch and partition independence, half precision."""

from __future__ import annotations

import numpy as np
import pytest

from shardline.operators.embed import embed_text
from shardline.operators.encoders import HASH64, HashEncoder
from tests.conftest import table


def test_hash_encoder_fixed_values():
    enc = HashEncoder()
    v = enc.encode(["alpha beta alpha", "Été", "!!!"])
    nz = {int(i): float(v[0][i]) for i in np.flatnonzero(v[0])}
    assert nz == pytest.approx({35: 0.6666667, 48: 0.33333334})
    assert {int(i): float(v[1][i]) for i in np.flatnonzero(v[1])} == {30: 1.0}
    assert not v[2].any()


def test_embed_text_independent_of_batches(spark, sf001):
    reqs = table(spark, sf001, "search_requests").select("query_id", "text")
    a = {r.query_id: r.embedding for r in embed_text(reqs, "text", HASH64, batch_size=3).collect()}
    b = {r.query_id: r.embedding for r in embed_text(reqs.repartition(7), "text", HASH64, batch_size=1000).collect()}
    assert a == b
    texts = {r.query_id: r.text for r in reqs.collect()}
    for q, vec in a.items():
        if texts[q] is None:
            assert vec is None
        else:
            assert len(vec) == 64
            assert vec == pytest.approx(HashEncoder().encode([texts[q]])[0].tolist())


def test_half_precision_values(spark, sf001):
    reqs = table(spark, sf001, "search_requests").select("query_id", "text")
    full = {r.query_id: r.embedding for r in embed_text(reqs, "text", HASH64).collect()}
    half = {r.query_id: r.embedding for r in embed_text(reqs, "text", HASH64, half=True).collect()}
    for q, vec in half.items():
        if vec is None:
            assert full[q] is None
            continue
        arr = np.asarray(vec, dtype=np.float32)
        assert np.array_equal(arr.astype(np.float16).astype(np.float32), arr)
        assert np.allclose(arr, full[q], atol=1e-3)


def test_unknown_encoder_fails_before_work(spark):
    df = spark.createDataFrame([("x",)], "text string")
    with pytest.raises(ValueError):
        embed_text(df, "text", "no-such-model")
