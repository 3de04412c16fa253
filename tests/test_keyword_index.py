"""The stored keyword index against counts made one document at a time, and its searches against full ones."""

from __future__ import annotations

import os

import pytest
from shardline.operators.keyword_index import build_keyword_index
from tests.brute_force import terms
from tests.conftest import table


def test_index_of_nothing(spark, tmp_dir):
    docs = spark.createDataFrame([("s", 0, ""), ("s", 1, None)], "shard string, member_idx long, text string")
    requests = spark.createDataFrame([(1, "a", None)], "query_id long, text string, k int")
    for some in (docs, docs.limit(0)):
        index = build_keyword_index(some, os.path.join(tmp_dir, "index"))
        assert index.blocks.count() == 0 and index.search(requests).count() == 0
