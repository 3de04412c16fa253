"""A Merkle manifest of a dataset: a digest for every row and a proof that it belongs.

Whoever holds the root digest can check a single row with its proof, without the
rest of the dataset. Rows are the leaves. Each group (a source) has a tree of its
own, in which up to 16 neighbouring digests become one; the groups' roots are the
leaves of a last tree.

Proofs come from pointer jumping. Every inner node starts with its parent and the
digests of its siblings, the first step towards the root. Joining the table with
itself replaces the parent by the parent's ancestor and appends that one's steps,
so the distance doubles and a few joins bring every node to the root. Leaves stay
in the row of their run and take its steps in the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.llm.grouping import numbered, stored

#: Neighbouring digests that become one.
FANOUT = 16

_STEPS = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Digest of one row: every field as its byte count, a colon and its value, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda below, step: digest(F.concat(step["left"], below, step["right"])))


def proof_text(proof: Column | str) -> Column:
    """All sibling digests of a proof, from the leaf to the root and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _siblings(digests: Column, at: Column) -> Column:
    left, right = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.lit(FANOUT))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _climb(nodes: DataFrame, level: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Build the trees above ``nodes``: their edges, their roots and the last level."""
    edges, roots = [], []
    while True:
        roots.append(nodes.where("width = 1"))
        nodes = nodes.where("width > 1")
        if nodes.isEmpty():
            return edges, roots, level
        level += 1
        run = F.sort_array(F.collect_list(F.struct("at", "node", "digest", "subroot"))).alias("run")
        runs = nodes.groupBy("tree", F.expr(f"at div {FANOUT}").alias("at")).agg(run, F.first("width").alias("width"), F.first("grp").alias("grp"))
        runs = stored(runs.withColumn("node", F.concat_ws("/", F.lit(level), "at", "tree")), "manifest-level")
        child = runs.select(F.col("node").alias("above"), F.posexplode("run").alias("i", "child"), F.col("run.digest").alias("digests"))
        edges.append(child.select("child.node", "above", F.array(_siblings(F.col("digests"), F.col("i"))).cast(_STEPS).alias("steps"), "child.subroot", F.lit(None).cast("string").alias("root")))
        nodes = runs.select("tree", "grp", "node", "at", F.ceil(F.col("width") / FANOUT).alias("width"), digest(F.array_join("run.digest", "")).alias("digest"), F.lit(None).cast("string").alias("subroot"))


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def manifest(rows: DataFrame, fields: Sequence[str], id_col: str, group_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """``id_col``, ``leaf``, ``subroot``, ``root``, ``proof`` and the ``carry`` columns of every row.

    A leaf is the digest of ``fields``. The leaves of a group ascend by id (null
    first; equal ids by digest, so repeated rows each have a leaf), the groups by
    name (null first, by UTF-8 bytes). ``proof`` lists the sibling digests ``left``
    and ``right`` of the path, level by level. Without rows the result is empty.
    """
    name = F.col(group_col).cast("string")
    tree = F.coalesce(F.concat(F.lit(":"), name), F.lit("-"))
    leaves = rows.select(
        tree.alias("tree"), name.alias("grp"), F.col(id_col).alias("id"), leaf_digest(fields).alias("leaf"),
        F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
    )
    # Stored first: dealing rows by ranges reads them twice, and the texts should be read once.
    leaves = numbered(stored(leaves, "manifest-digests"), "tree", [F.asc_nulls_first("id"), "leaf"], "manifest-leaves")
    run = F.sort_array(F.collect_list(F.struct("at", "leaf", "id", "carried"))).alias("run")
    runs = leaves.groupBy("tree", F.expr(f"at div {FANOUT}").alias("at")).agg(run, F.first("of").alias("of"), F.first("grp").alias("grp"))
    runs = stored(runs.withColumn("node", F.concat_ws("/", F.lit(1), "at", "tree")), "manifest-runs")

    joined = F.when(F.col("of") == 1, F.col("run")[0]["leaf"]).otherwise(digest(F.array_join("run.leaf", "")))
    nothing = F.lit(None).cast("string")
    nodes = runs.select("tree", "grp", "node", "at", F.ceil(F.col("of") / FANOUT).alias("width"), joined.alias("digest"), nothing.alias("subroot"))
    edges, subroots, level = _climb(nodes, 1)
    tops = _union(subroots).select(F.lit("").alias("tree"), "grp", "node", "digest", F.col("digest").alias("subroot"))
    tops = numbered(tops, "tree", [F.asc_nulls_first("grp")], "manifest-subroots").withColumnRenamed("of", "width")
    above, root, level = _climb(tops, level)
    root = _union(root).select("node", nothing.alias("above"), F.array().cast(_STEPS).alias("steps"), "subroot", F.col("digest").alias("root"))

    paths = stored(_union([*edges, *above, root]), "manifest-paths")
    distance = 1
    while distance < level + 1:
        further = paths.select(F.col("node").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"), F.col("subroot").alias("s"), F.col("root").alias("r"))
        paths = stored(paths.join(further, "above", "left").select(
            "node", F.col("next").alias("above"), F.concat("steps", F.coalesce("more", F.array().cast(_STEPS))).alias("steps"),
            F.coalesce("subroot", "s").alias("subroot"), F.coalesce("root", "r").alias("root"),
        ), "manifest-paths")
        distance *= 2

    each = runs.select("node", "of", F.col("run.leaf").alias("digests"), F.posexplode("run").alias("i", "row")).join(paths, "node")
    own = F.when(F.col("of") > 1, F.array(_siblings(F.col("digests"), F.col("i")))).otherwise(F.array()).cast(_STEPS)
    return each.select(
        F.col("row.id").alias(id_col), F.col("row.leaf"), "subroot", "root", F.concat(own, "steps").alias("proof"),
        *(F.col(f"row.carried.{c}") for c in carry),
    )
