"""Stage 2: document shards become embedding shards.

The folder job lists ``data*.tar`` archives, streams their members, decodes
documents (a bad file member fails only its shard, which is reported with its
first bad member), spreads the documents evenly over the cluster, embeds them,
stores the embedded rows once as Parquet (so a lost executor never re-runs the
encoder for finished partitions) and writes one ``<stem>_embeddings.tar`` per
shard into ``<shard folder>_embeddings``. A rerun replaces a shard's output.

Each output member holds one record with ``url``, ``document`` and
``embedding``: ``<key>.pth`` written by PyTorch's ``torch.save`` when PyTorch is
installed, otherwise ``<key>.npz`` written by NumPy.
"""

from __future__ import annotations

import io
import logging
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.naming import (
    OUTPUT_SUFFIX,
    file_name,
    local_output_folder,
    output_archive_name,
    output_name_for,
    tar_stem,
)
from shardline.functions.passages import PASSAGE_WORDS, passages
from shardline.functions.vectors import all_finite
from shardline.operators.archive_check import archive_faults
from shardline.operators.embed import DEFAULT_BATCH_SIZE, embed_in_batches, embed_text
from shardline.operators.encoders import MPNET, check_encoder
from shardline.operators.members import decode_documents, decoded_members, first_bad_members, shard_counts
from shardline.operators.passage_search import search_passages
from shardline.operators.records import latest_records, latest_texts
from shardline.operators.search import exact_knn_search, requests_with_k
from shardline.operators.timings import embedding_progress, read_run_log
from shardline.session import gathered, materialize, work_dir
from shardline.sources.fs import exists, make_folder, mark
from shardline.sources.listing import list_files, list_shards, pending_shards
from shardline.sources.tar_io import read_tar_files, read_tar_members, write_tar_archives

log = logging.getLogger(__name__)

EMBEDDED_SCHEMA = (
    "shard string, member_idx bigint, key string, url string, document string, embedding array<float>"
)


PASSAGE_SCHEMA = "shard string, member_idx bigint, key string, passage_no int, passage string, embedding array<float>"


class BadMemberError(ValueError):
    """A shard that must be embedded whole holds a member that is no document."""


def _has_torch() -> bool:
    import importlib.util

    return importlib.util.find_spec("torch") is not None


def record_suffix() -> str:
    """Member suffix of embedding records: ``.pth`` with PyTorch, else ``.npz``."""
    return ".pth" if _has_torch() else ".npz"


def _encode_records(url: pd.Series, doc: pd.Series, emb: pd.Series) -> pd.Series:
    out = []
    use_torch = _has_torch()
    for u, d, e in zip(url, doc, emb):
        buf = io.BytesIO()
        vec = None if e is None else np.asarray(e, dtype=np.float32)
        if use_torch:
            import torch

            torch.save({"url": u, "document": d, "embedding": vec}, buf)
        else:
            np.savez(buf, url=_text_bytes(u),
                     url_is_null=np.array(u is None),
                     document=_text_bytes(d),
                     document_is_null=np.array(d is None),
                     embedding=vec if vec is not None else np.zeros(0, np.float32),
                     embedding_is_null=np.array(vec is None))
        out.append(buf.getvalue())
    return pd.Series(out)


def _text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text, so reading a record never unpickles anything."""
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def encode_records(url, document, embedding):
    """Column of serialised embedding records (one member payload per row)."""
    return F.pandas_udf(_encode_records, "binary")(url, document, embedding)


def decode_record(payload: bytes) -> dict:
    """Read one embedding record written by :func:`write_embedding_archives`."""
    buf = io.BytesIO(payload)
    if payload[:2] == b"PK" and _npz_names(payload):
        z = np.load(buf, allow_pickle=False)
        return {
            "url": None if bool(z["url_is_null"]) else z["url"].tobytes().decode("utf-8"),
            "document": None if bool(z["document_is_null"]) else z["document"].tobytes().decode("utf-8"),
            "embedding": None if bool(z["embedding_is_null"]) else z["embedding"].astype(np.float32),
        }
    import torch

    # Vectors are NumPy arrays; no other type may be built while reading.
    with torch.serialization.safe_globals([np._core.multiarray._reconstruct, np.ndarray, np.dtype, np.dtypes.Float32DType]):
        rec = torch.load(buf, weights_only=True)
    return {"url": rec["url"], "document": rec["document"], "embedding": rec["embedding"]}


def _npz_names(payload: bytes) -> bool:
    return b"embedding_is_null.npy" in payload


def _decode_members(batch: pa.RecordBatch) -> pa.RecordBatch:
    records = [decode_record(payload.as_py()) for payload in batch.column("content")]
    return pa.RecordBatch.from_arrays([
        batch.column("shard"), batch.column("member_idx"), batch.column("name"),
        pa.array([r["url"] for r in records], pa.string()), pa.array([r["document"] for r in records], pa.string()),
        pa.array([r["embedding"] for r in records], pa.list_(pa.float32())),
    ], names=["output", "member_idx", "name", "url", "document", "embedding"])


def read_embedding_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the embedding archives in ``folder``.

    ``output, member_idx, name, url, document, embedding`` (output is the
    archive name).
    """
    listing = list_files(spark, folder, "*.tar").filter(F.col("length") > 0)
    archives = listing.select(F.substring_index("path", "/", -1).alias("shard"), "path")
    return read_tar_files(
        archives, _decode_members,
        "output string, member_idx bigint, name string, url string, document string, embedding array<float>",
    )


def write_embedding_archives(embedded: DataFrame, out_folder: str, shards: DataFrame | None = None) -> None:
    """One ``<stem>_embeddings.tar`` per shard in ``out_folder``, members in order.

    The output of a shard ``<dir>/<stem>.tar`` goes to ``<dir>_embeddings`` there.

    ``embedded``: ``shard, member_idx, key, url, document, embedding``;
    ``shards`` (``shard``) lists shards that get an archive even without rows.
    """
    suffix = record_suffix()
    rows = embedded.select(
        output_name_for(F.col("shard")).alias("archive"),
        F.concat(F.col("key"), F.lit(suffix)).alias("member"),
        encode_records(F.col("url"), F.col("document"), F.col("embedding")).alias("payload"),
        "member_idx",
    )
    n_archives = None
    if shards is not None:
        n_archives = shards.count()
        rows = rows.unionByName(shards.select(
            output_name_for(F.col("shard")).alias("archive"), F.lit(None).cast("string").alias("member"),
            F.lit(None).cast("binary").alias("payload"), F.lit(-1).cast("bigint").alias("member_idx"),
        ))
    write_tar_archives(rows, out_folder, ["member_idx"], n_archives)


def _embed_members(
    spark: SparkSession,
    shards: DataFrame,
    out_folder: str,
    model_name: str,
    batch_size: int,
    half: bool,
    report_path: str | None,
    fail_fast: bool = False,
    metrics_path: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Read, decode, embed and write the given shards; returns the embedded rows.

    Every finished batch is logged to ``metrics_path`` (else the work folder)
    while the run goes on; :func:`run_progress` reports from there.
    """
    work = work_dir(spark, "embed")
    # Parsed and stored once: counts, reports and the encoder all read this table.
    decoded = decoded_members(read_tar_members(shards))
    decoded.write.parquet(f"{work}/members")
    decoded = spark.read.schema(decoded.schema).parquet(f"{work}/members")
    counts = materialize(shard_counts(shards, decoded, batch_size))
    for row in counts.toLocalIterator():
        log.info("shard %s: %d members, %d documents, %d batches",
                 row["shard"], row["n_members"], row["n_documents"], row["n_batches"])
    report = report_path or f"{work}/failed"
    first_bad_members(decoded).write.mode("overwrite").parquet(report)
    failed = spark.read.parquet(report)
    if fail_fast and failed.limit(1).count() > 0:
        first = failed.orderBy("shard").first()
        raise BadMemberError(
            f"shard {first['shard']} has a bad member {first['name']} ({first['reason']}); nothing written"
        )
    for row in failed.toLocalIterator():
        log.warning("shard %s failed at member %s (%s)", row["shard"], row["name"], row["reason"])
    ok_shards = counts.join(failed.select("shard"), "shard", "left_anti")
    docs = decoded.where("kind = 'file'").join(failed.select("shard"), "shard", "left_anti").select(
        "shard", "member_idx", F.col("name").alias("key"), "url", "document"
    )
    log_path = metrics_path or f"{work}/batch_timings"
    make_folder(log_path)
    embedded = embed_in_batches(docs, ok_shards, log_path, run_id or os.path.basename(work), "document", model_name, batch_size, half)
    embedded = embedded.drop("batch_idx")
    embedded.write.parquet(f"{work}/embedded")
    stored = spark.read.schema(embedded.schema).parquet(f"{work}/embedded")
    write_embedding_archives(stored, out_folder, ok_shards.select("shard"))
    for row in ok_shards.toLocalIterator():
        log.info("shard %s done: %d members, %d batches", row["shard"], row["n_members"], row["n_batches"])
    return stored


def run_progress(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Rate, time left and percent done at every 20th batch of the runs logged in ``metrics_path``.

    Works at any time, from a second session too, while the run is going on. See
    :func:`shardline.operators.timings.embedding_progress`.
    """
    return embedding_progress(read_run_log(spark, metrics_path))


def embed_shards(
    spark: SparkSession,
    shards: DataFrame,
    out_folder: str,
    model_name: str = MPNET,
    batch_size: int = DEFAULT_BATCH_SIZE,
    half: bool = False,
    report_path: str | None = None,
) -> DataFrame:
    """Embed the listed archives (``shard, path``) into ``out_folder``."""
    check_encoder(model_name)
    return _embed_members(spark, shards, out_folder, model_name, batch_size, half, report_path)


def embed_corpus(
    spark: SparkSession,
    folder: str,
    model_name: str = MPNET,
    batch_size: int = DEFAULT_BATCH_SIZE,
    half: bool = False,
    report_path: str | None = None,
    out_folder: str | None = None,
    metrics_path: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Embed every ``data*.tar`` shard directly in ``folder``.

    Returns ``shard, member_idx, key, url, document, embedding`` for every
    document of every successful shard. The encoder name is checked before
    anything is read. Finished batches are logged to ``metrics_path`` as the run
    goes on, each shard under ``<run_id>/<shard>``.
    """
    check_encoder(model_name)
    out_folder = out_folder or local_output_folder(folder)
    shards = list_shards(list_files(spark, folder, "data*.tar"), folder.rstrip("/") + "/")
    return _embed_members(spark, shards, out_folder, model_name, batch_size, half, report_path,
                          metrics_path=metrics_path, run_id=run_id)


def embed_single_shard(
    spark: SparkSession,
    path: str | list[str],
    model_name: str = MPNET,
    batch_size: int = DEFAULT_BATCH_SIZE,
    half: bool = False,
    report_path: str | None = None,
) -> DataFrame:
    """Embed one named archive; its output goes to ``<parent>_embeddings``.

    The path must end in ``.tar`` and name an existing file, and every file
    member must be a document; otherwise the job stops before writing.

    With a list of paths every archive is treated as if it were embedded alone,
    but all share one job. One with a bad member then writes nothing and is
    reported in ``report_path``, while the others go on.
    """
    check_encoder(model_name)
    paths = [path] if isinstance(path, str) else list(dict.fromkeys(path))
    for p in paths:
        if not p.endswith(".tar"):
            raise ValueError(f"not a .tar archive: {p}")
        if not exists(p):
            raise FileNotFoundError(f"archive not found: {p}")
    if not paths:
        return spark.createDataFrame([], EMBEDDED_SCHEMA)
    # Archives of different folders can have one name: each is known by its path below the shared root.
    shared = os.path.commonprefix([p.split("/")[:-1] for p in paths])
    root = "/".join(shared[:-1])
    shards = spark.createDataFrame([(p[len(root) + 1:], p) for p in paths], "shard string, path string")
    embedded = _embed_members(spark, shards, root, model_name, batch_size, half, report_path,
                              fail_fast=isinstance(path, str))
    return embedded.withColumn("shard", file_name(F.col("shard")))


def resume_embed_corpus(
    spark: SparkSession,
    folder: str,
    model_name: str = MPNET,
    batch_size: int = DEFAULT_BATCH_SIZE,
    half: bool = False,
    report_path: str | None = None,
) -> DataFrame:
    """Embed only shards whose output archive is missing or empty.

    Finished outputs (listed with length above 0) are left untouched; a second
    restart after success embeds nothing.
    """
    check_encoder(model_name)
    out_folder = local_output_folder(folder)
    listing = list_files(spark, folder, "data*.tar").unionByName(list_files(spark, out_folder, "*.tar"))
    todo = pending_shards(listing, folder.rstrip("/") + "/", out_folder + "/").select("shard", "path")
    if todo.limit(1).count() == 0:
        return spark.createDataFrame([], EMBEDDED_SCHEMA)
    return _embed_members(spark, todo, out_folder, model_name, batch_size, half, report_path)


def prepare_and_embed(
    spark: SparkSession,
    entries: DataFrame,
    lines: DataFrame,
    shard_folder: str,
    model_name: str = MPNET,
    batch_size: int = DEFAULT_BATCH_SIZE,
    reject_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Both stages in one job: tree tables to document shards to embeddings.

    Returns ``shard, key, url, document, embedding`` for the kept articles of
    every shard that decodes; failed shards are written to ``report_path``.
    """
    from shardline.plans.prepare import write_document_shards

    check_encoder(model_name)
    write_document_shards(entries, lines, shard_folder, reject_path=reject_path)
    embedded = embed_corpus(spark, shard_folder, model_name, batch_size, report_path=report_path)
    return embedded.select("shard", "key", "url", "document", "embedding")


def check_embedding_archives(spark: SparkSession, folder: str, members: DataFrame, suffix: str | None = None) -> DataFrame:
    """Faults of the embedding archives in ``folder`` against the shards' ``members``.

    See :func:`shardline.operators.archive_check.archive_faults`. Empty archives
    are checked too. ``suffix`` is that of the records' names.
    """
    archives = list_files(spark, folder, "*.tar").select(F.substring_index("path", "/", -1).alias("archive"))
    records = read_embedding_archives(spark, folder).withColumnRenamed("output", "archive")
    return archive_faults(records, members, archives, suffix or record_suffix())


def embed_passages(
    members: DataFrame, out: str, model_name: str = MPNET, words: int = PASSAGE_WORDS, report_path: str | None = None
) -> DataFrame:
    """Embed documents whole: every passage of ``words`` words gets its own vector.

    Writes Parquet to ``out``, one partition per shard, and returns ``shard,
    member_idx, key, passage_no, passage, embedding`` read back. A shard with a
    bad member is left out and reported in ``report_path``.
    """
    check_encoder(model_name)
    docs = decode_documents(members, "fail", report_path)
    cut = docs.select("shard", "member_idx", "key", F.posexplode(passages(F.col("document"), words)).alias("passage_no", "passage"))
    rows = embed_text(cut, "passage", model_name)
    # Encoded where they lie; only the output is gathered, into a few files per shard.
    gathered(rows, "shard").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard").parquet(out)
    return members.sparkSession.read.schema(rows.schema).parquet(out).select(*rows.columns)


def passage_search(
    members: DataFrame, requests: DataFrame, passages_path: str, model_name: str = MPNET, words: int = PASSAGE_WORDS, report_path: str | None = None
) -> DataFrame:
    """Answer questions (``query_id, text, k``) from the best passages of long documents.

    The passage vectors stay below ``passages_path``, apart for every encoder and
    passage length. Where they are complete, ``members`` is not read and only the
    questions are encoded; give a new folder after the shards changed. See
    :func:`shardline.operators.passage_search.search_passages`.
    """
    check_encoder(model_name)
    spark = members.sparkSession
    path = f"{passages_path}/{model_name}-{words}"
    if exists(f"{path}/_COMPLETE"):
        stored = spark.read.schema(PASSAGE_SCHEMA).parquet(path)
    else:
        stored = embed_passages(members, path, model_name, words, report_path)
        mark(f"{path}/_COMPLETE")
    return search_passages(stored, embed_text(requests.where("text IS NOT NULL"), "text", model_name))


def _encoded_once(rows: DataFrame, text_col: str, model_name: str, path: str) -> DataFrame:
    """``rows`` with the ``embedding`` of their text in its place, stored at ``path``.

    Every different text is encoded once, so equal texts have equal vectors.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("_text", F.sha2(F.col(text_col), 256))
    # A stated number of partitions keeps small inputs spread: encoding costs far more than moving text.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = rows.select("_text", text_col).repartition(tasks, "_text").groupBy("_text").agg(F.first(text_col).alias(text_col))
    vectors = embed_text(texts, text_col, model_name).select("_text", "embedding")
    # Spark cannot tell how large the vectors are: without the hint it may broadcast them.
    rows.drop(text_col).join(vectors.hint("merge"), "_text").drop("_text").write.parquet(path)
    return spark.read.parquet(path)


def semantic_search(records: DataFrame, requests: DataFrame, model_name: str = MPNET) -> DataFrame:
    """Answer questions (``query_id, text, k``) with the documents whose texts match best.

    One encoder encodes the questions and the current texts of ``records``; vectors
    stored there may come from another one and are not read. A null ``k`` means 10.
    Returns ``query_id, rank, shard, key, score``. Scores are compared rounded to 10
    decimals, ties go by shard, then key.
    """
    check_encoder(model_name)
    spark = records.sparkSession
    work = work_dir(spark, "semantic-search")
    corpus = _encoded_once(latest_texts(records), "document", model_name, f"{work}/corpus")
    asked = requests.where("text IS NOT NULL").select("query_id", "text", "k")
    asked = _encoded_once(asked, "text", model_name, f"{work}/requests")
    first = asked.select(F.size("embedding")).first()
    return exact_knn_search(corpus, requests_with_k(asked, width=first[0] if first else 0), decimals=10)


def refresh_embeddings(
    members: DataFrame, records: DataFrame, out_folder: str, model_name: str = MPNET, width: int = 64, report_path: str | None = None
) -> DataFrame:
    """Bring embedding archives up to date, encoding only texts without a vector.

    ``records`` (``document, embedding``) are those written before, under
    whatever name. A text found there with ``width`` finite values keeps that
    vector; every other text is encoded once. Writes one archive per successful
    shard to ``out_folder`` and leaves the others alone. Returns ``shard,
    member_idx, key, url, document, reused, embedding``.
    """
    check_encoder(model_name)
    spark = members.sparkSession
    work = work_dir(spark, "refresh")
    report = report_path or f"{work}/failed"
    text = F.sha2(F.col("document"), 256).alias("text")
    docs = decode_documents(members, "fail", report).withColumn("text", text)
    vector = F.col("embedding")
    usable = records.where(vector.isNotNull() & (F.size(vector) == width) & all_finite(vector))
    known = usable.groupBy(text).agg(F.min("embedding").alias("embedding")).withColumn("reused", F.lit(True))
    new = docs.join(known, "text", "left_anti").groupBy("text").agg(F.first("document").alias("document"))
    new = embed_text(new, "document", model_name).select("text", "embedding", F.lit(False).alias("reused"))
    # Stored, so that no text is encoded again when the archives are written.
    known.unionByName(new).write.parquet(f"{work}/vectors")
    out = docs.join(spark.read.parquet(f"{work}/vectors"), "text").select(
        "shard", "member_idx", "key", "url", "document", "reused", "embedding"
    )
    out.write.parquet(f"{work}/embedded")
    out = spark.read.parquet(f"{work}/embedded")
    successful = members.select("shard").distinct().join(spark.read.parquet(report), "shard", "left_anti")
    write_embedding_archives(out, out_folder, successful)
    return out


def write_embeddings(records: DataFrame, out: str, model: str = MPNET) -> DataFrame:
    """Write the current records of ``model`` as Parquet, one output per input shard.

    For one shard and key the latest ``written_at`` wins. Output ``<stem>_embeddings``
    is a partition of the table at ``out``; a rerun replaces only the shards it
    writes. Returns ``output, key, url, document, embedding`` read back.
    """
    spark = records.sparkSession
    current = latest_records(records.filter(F.col("model") == model))
    rows = current.select(
        F.concat(tar_stem(F.col("shard")), F.lit(OUTPUT_SUFFIX)).alias("output"),
        "key", "url", "document", "embedding",
    )
    (gathered(rows, "output").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("output").parquet(out))
    return spark.read.schema(rows.schema).parquet(out).select("output", "key", "url", "document", "embedding")


def write_embeddings_tar(records: DataFrame, out: str, model: str = MPNET) -> DataFrame:
    """Export the current records of ``model`` as ``<stem>_embeddings.tar`` archives.

    Returns, read back, ``output, n_members, n_null_embeddings`` per archive.
    """
    spark = records.sparkSession
    current = latest_records(records.filter(F.col("model") == model))
    ordered = current.withColumn("member_idx", F.lit(0).cast("bigint"))
    suffix = record_suffix()
    rows = ordered.select(
        output_archive_name(F.col("shard")).alias("archive"),
        F.concat(F.col("key"), F.lit(suffix)).alias("member"),
        encode_records(F.col("url"), F.col("document"), F.col("embedding")).alias("payload"),
        F.col("key").alias("order_key"),
    )
    write_tar_archives(rows, out, ["order_key"])
    back = read_embedding_archives(spark, out)
    return back.groupBy("output").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count_if(F.col("embedding").isNull()).alias("n_null_embeddings"),
    )
