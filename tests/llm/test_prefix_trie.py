"""The conversation trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from shardline.llm import prefix_trie as pt


def plain_trie(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        has_child = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(path))
        out.add((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(p[:-1] == path and len(p) == len(path) + 1 for p in below), sum(p not in has_child for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("cells, lead", [(500_000, 64), (1, 64), (12, 1), (40, 2)])
def test_trie_equals_dictionary(spark, cells, lead):
    # Small blocks make nodes span many of them. All turns are invented.
    rng = random.Random(cells + lead)
    said = {c: [("user", "ab"[: rng.randint(0, 2)]) for _ in range(rng.choice([0, 1, 2, 3, 3, 7]))] for c in range(-3, 90)}
    said |= {c: [("user", "x"), ("assistant", "long")] for c in range(200_000, 200_040)}
    said[70_000] = [("user", "ab")] * 300
    rows = [(c, i if i else None, r or None, t or None, 1) for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int")
    every = spark.createDataFrame([(c, "x") for c in said] + [(None, "x")], "conv_id long, parent string")
    got = [tuple(r) for r in pt.prefix_trie(turns.repartition(5), every, cells, lead).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(said)


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert pt.prefix_trie(turns).count() == 0
    silent = pt.prefix_trie(turns, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
