"""The dataset manifest against a plain recursive version, and its proofs against changed rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from shardline.llm.merkle_manifest import fold, leaf_digest, manifest, proof_text

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf string, at long, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_tree(digests: list[str]) -> tuple[str, list[str]]:
    """The root of a list of digests and the sibling text of each."""
    proofs, places = [""] * len(digests), list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 16] for i in range(0, len(digests), 16)]
        for j, p in enumerate(places):
            run = runs[p // 16]
            proofs[j] += "".join(run[: p % 16] + run[p % 16 + 1 :])
        places, digests = [p // 16 for p in places], [sha("".join(run)) for run in runs]
    return digests[0], proofs


def plain_manifest(rows) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], plain_leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(name, sorted(groups[name]), plain_tree([leaf for _, _, leaf in sorted(groups[name])])) for name in names]
    root, above = plain_tree([tree[0] for _, _, tree in trees])
    return sorted(
        (leaf, i or 0, subroot, root, sha(proof + above[k]))
        for k, (_, leaves, (subroot, proofs)) in enumerate(trees) for (_, i, leaf), proof in zip(leaves, proofs)
    )


def check(spark, rows) -> None:
    df = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(4)
    out = manifest(df, FIELDS, "doc_id", "source", ["text"]).withColumn("folded", fold("leaf", "proof"))
    got = out.select("leaf", F.coalesce("doc_id", F.lit(0)), "subroot", "root", F.sha2(proof_text("proof"), 256), "folded", "text").collect()
    assert sorted(tuple(r)[:5] for r in got) == plain_manifest(rows)
    assert all(r.folded == r.root for r in got)
    assert sorted(r.text or "" for r in got) == sorted(r[2] or "" for r in rows)


def test_manifest_equals_plain_version(spark):
    rng = random.Random(4)
    rows = [(i * 7, rng.choice(["big", "big", "big", "é", "-", None, ":"]), f"text {i} é") for i in range(700)]
    rows += [(i, f"site {i}", None) for i in range(20)] + [(None, "big", "no id"), (7, "big", ""), (7, "big", "")]
    check(spark, rows)


def test_small_manifests(spark):
    check(spark, [(1, None, "only")])
    check(spark, [(i, "a", "t") for i in range(17)])
    assert manifest(spark.createDataFrame([], SCHEMA), FIELDS, "doc_id", "source").count() == 0


def test_changed_row_fails(spark):
    df = spark.createDataFrame([(i, "a" if i % 3 else "b", f"text {i}") for i in range(60)], "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text"))
    out = manifest(df.withColumn("seen", leaf_digest(["doc_id", "source", changed])), FIELDS, "doc_id", "source", ["seen"])
    assert [r.doc_id for r in out.where(fold("seen", "proof") != F.col("root")).collect()] == [5]
