"""Secret scanning over content-addressed text versions.

Every version of a file is identified by the SHA-256 of its text. The ledger
holds one row per blob and rule version with what the scan found, so a blob is
scanned once however many paths and revisions carry it, and again only when the
rules change. Findings are joined back to all versions.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.grouping import stored

#: Change this with the rules: blobs scanned under another version are scanned again.
RULES_VERSION = 1
#: Kind, pattern, and the group whose length must reach the given minimum.
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
ENTRY = "blob string, rules int, findings array<struct<kind: string, start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then in rule order.

    Matches of one kind do not overlap; one that is too short is dropped but
    still uses up its characters.
    """
    found = []
    for rank, (kind, pattern, group, least) in enumerate(RULES):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches):
    for batch in batches:
        found = [
            [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text.as_py() or "")] for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("blob"), pa.array([RULES_VERSION] * len(found), pa.int32()), pa.array(found, _SPANS)],
            names=["blob", "rules", "findings"],
        )


def _blob(text_col: str) -> Column:
    """The content address of a version; null texts count as empty."""
    return F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"), 256).alias("blob")


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, text_col: str = "text") -> DataFrame:
    """New ledger rows ``(blob, rules, findings)`` for blobs not yet scanned under these rules.

    Append the result to the ledger. Every unseen blob is scanned once, whatever
    the ids of its versions are. Other columns are ignored.
    """
    texts = versions.select(_blob(text_col), F.col(text_col).cast("string").alias("text")).dropDuplicates(["blob"])
    if ledger is not None:
        texts = texts.join(ledger.where(F.col("rules") == RULES_VERSION), "blob", "left_anti")
    return texts.mapInArrow(_scan, ENTRY)


def findings(versions: DataFrame, ledger: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, blob, findings)`` for every version, an empty list where nothing was found."""
    known = ledger.where(F.col("rules") == RULES_VERSION).where(F.size("findings") > 0).select("blob", "findings")
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return (
        versions.select(F.col(id_col), _blob(text_col)).join(known, "blob", "left")
        .select(id_col, "blob", F.coalesce("findings", none).alias("findings"))
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``, scanned into a new ledger."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = findings(docs, stored(scan_unseen(docs), "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in RULES), F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans")
    )
