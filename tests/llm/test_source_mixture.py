"""Source mixing: targets by hand, totals near them, rates that satisfy the dual."""

from __future__ import annotations

import math
import random
import re

import pytest

from shardline.llm.source_mixture import mixture

SCHEMA = "doc_id long, source string, text string, at long, size string, key string"


def plain_targets(sizes: dict, growth=1.5, weights=(3, 1, 2), most=2) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), growth * sum(sizes.values())
    free = set(names)
    while free and left > 1e-9:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if target[s] + unit * weight[s] >= most * sizes[s]}
        for s in free - full:
            target[s] += unit * weight[s]
        for s in full:
            target[s] = most * sizes[s]
        free -= full
        left = growth * sum(sizes.values()) - sum(target.values())
    return target


def test_mixture(spark):
    # Invented texts of very different lengths; source "big" has a third of all rows of one size.
    rng = random.Random(9)
    names = ["big", "big", "é", "Z", "a", None, ""]
    rows = [(i, rng.choice(names), "w \t" * int(rng.lognormvariate(4, 1.5))) for i in range(900)]
    rows += [(1000 + i, "big", "one two three") for i in range(400)] + [(2000, "none", None), (2001, "none", " \n"), (None, "a", "x"), (5, "a", "x"), (5, "a", "x")]
    df = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(6)
    got = mixture(df).collect()
    assert len(got) == len(rows)

    size = {}
    for _, source, text in rows:
        size[source] = size.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want, found = plain_targets(size), {}
    by_size = {(size[s], round(want[s], 3)): s for s in size}
    for r in got:
        source = by_size[r.source_size, round(r.target, 3)]
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
        found[source] = found.get(source, 0) + r.taken
    assert all(abs(found[s] - want[s]) <= 2 for s in size)
    assert sorted(map(repr, mixture(df.repartition(3)).collect())) == sorted(map(repr, got))


def test_rates_are_exponentially_tilted(spark):
    # 4,000 documents of each size: the share kept of a size shows its rate.
    df = spark.createDataFrame([(i, s, "w " * n) for i in range(4000) for s, n in [("a", 1), ("a", 2), ("a", 4), ("b", 7)]], "doc_id long, source string, text string")
    kept = {}
    for r in mixture(df, growth=0.5, weights=(1, 2)).where("size < 7").collect():
        kept[r.size] = kept.get(r.size, 0) + r.copies / 4000
    tilt = math.log(kept[1])
    assert tilt < 0 and kept[2] == pytest.approx(math.exp(2 * tilt), rel=0.01) and kept[4] == pytest.approx(math.exp(4 * tilt), rel=0.01)


def test_mixture_of_nothing(spark):
    assert mixture(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.taken for r in mixture(spark.createDataFrame([(1, None, "a b c d", 0, "", "")], SCHEMA)).collect()] in ([4], [8])
