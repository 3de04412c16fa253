"""Questions and documents are encoded by one encoder, whatever vectors are stored."""

from __future__ import annotations

from datetime import datetime

import numpy as np

from shardline.operators.encoders import HASH64, get_encoder
from shardline.plans.embed_jobs import semantic_search

RECORDS = "shard string, key string, document string, embedding array<float>, model string, written_at timestamp"


def test_current_texts_are_encoded_and_ranked(spark):
    # Made-up records: their stored vectors say nothing about the texts.
    old, new = datetime(2025, 1, 1), datetime(2025, 1, 2)
    stored = [1.0, 2.0]
    rows = [
        ("s1", "a", "red fox", stored, "m", old), ("s1", "a", "blue whale", None, "other", new),
        ("s1", "b", "red fox", stored, "m", new), ("s0", "c", "red fox", None, "m", new),
        ("s1", "tied", "zebra", stored, "m", new), ("s1", "tied", "red fox jumps", stored, "m", new),
        ("s1", "gone", "red fox", stored, "m", old), ("s1", "gone", None, stored, "m", new),
        ("s1", "empty", "", stored, "m", new),
    ]
    asked = [(1, "red fox", None), (2, "Blue whale", 1), (3, None, 5), (4, "red fox", 0), (5, "red fox", 2)]
    got = semantic_search(
        spark.createDataFrame(rows, RECORDS), spark.createDataFrame(asked, "query_id long, text string, k int"), HASH64
    ).collect()
    texts = {("s1", "a"): "blue whale", ("s1", "b"): "red fox", ("s0", "c"): "red fox", ("s1", "tied"): "red fox jumps", ("s1", "empty"): ""}
    encode = lambda text: get_encoder(HASH64).encode([text])[0].astype(np.float64)
    want = []
    for query_id, text, k in ((1, "red fox", 10), (2, "Blue whale", 1), (5, "red fox", 2)):
        scored = sorted((-round(float(encode(text) @ encode(t)), 10), *place) for place, t in texts.items())
        want += [(query_id, rank, shard, key, -score) for rank, (score, shard, key) in enumerate(scored[:k], 1)]
    assert sorted((r.query_id, r.rank, r.shard, r.key, round(r.score, 10)) for r in got) == want
