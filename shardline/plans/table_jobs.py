"""Jobs over a folder of corpus tables, one Parquet file per table.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The tables
describe a corpus as its jobs receive it: ``article_lines`` (every line of the
JSON-lines tree), ``corpus_entries`` (the tree listing), ``shard_members`` (the
members of prepared shards), ``shard_files`` (listing of the shard and output
folders), ``batch_timings`` (embedding-run logs), ``doc_embeddings``
(embedding records), ``doc_labels`` and ``search_requests``.

Jobs that write (rejects, shards, indexes, models, tables) put their output in a
fresh folder below the session's ``spark.checkpoint.dir``. The encoder is the
session setting ``shardline.encoder`` (default ``multi-qa-mpnet-base-dot-v1``).
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.operators import classify, folders, hybrid, ivf, lines, members, records, search, tfidf, timings
from shardline.operators.compressed import compress_index
from shardline.operators.embed import embed_text as _embed_text
from shardline.operators.embed import token_counts, token_limit
from shardline.operators.encoders import MPNET
from shardline.operators.keyword_index import build_keyword_index
from shardline.plans import embed_jobs, prepare, refresh, repack
from shardline.session import materialize, work_dir
from shardline.sources import listing

ENCODER_SETTING = "shardline.encoder"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def encoder(spark: SparkSession) -> str:
    """The encoder named by the session (``shardline.encoder``)."""
    return spark.conf.get(ENCODER_SETTING, MPNET) or MPNET


# -- corpus lines ---------------------------------------------------------------------------

def parse_json_lines(spark, tables_dir):
    return lines.parse_json_lines(load(spark, tables_dir, "article_lines"))


def malformed_lines(spark, tables_dir):
    return lines.malformed_lines(load(spark, tables_dir, "article_lines"), work_dir(spark, "rejects"))


def drop_empty_text(spark, tables_dir):
    return lines.drop_empty_text(load(spark, tables_dir, "article_lines"))


def line_status_counts(spark, tables_dir):
    return lines.line_status_counts(load(spark, tables_dir, "article_lines"))


def kept_without_url(spark, tables_dir):
    return lines.kept_without_url(load(spark, tables_dir, "article_lines"))


def text_length_quantiles(spark, tables_dir):
    return lines.text_length_quantiles(load(spark, tables_dir, "article_lines"))


# -- folders and shards of the tree ------------------------------------------------------------

def rank_folders(spark, tables_dir):
    return folders.rank_folders(load(spark, tables_dir, "corpus_entries"), load(spark, tables_dir, "article_lines"))


def number_articles(spark, tables_dir):
    out = folders.number_articles(load(spark, tables_dir, "article_lines"))
    return out.select("folder", "file", "line_no", "article_id", "key")


def folder_manifest(spark, tables_dir):
    return folders.folder_manifest(load(spark, tables_dir, "corpus_entries"), load(spark, tables_dir, "article_lines"))


def stale_shards(spark, tables_dir):
    return folders.stale_shards(load(spark, tables_dir, "corpus_entries"), load(spark, tables_dir, "article_lines"))


def nested_folders(spark, tables_dir):
    return folders.nested_folders(load(spark, tables_dir, "corpus_entries"), load(spark, tables_dir, "article_lines"))


def write_document_shards(spark, tables_dir):
    return prepare.write_document_shards(
        load(spark, tables_dir, "corpus_entries"), load(spark, tables_dir, "article_lines"),
        work_dir(spark, "shards"),
    )


def prepare_documents_table(spark, tables_dir):
    return prepare.prepare_documents_table(
        load(spark, tables_dir, "corpus_entries"), load(spark, tables_dir, "article_lines"),
        work_dir(spark, "documents"), work_dir(spark, "rejects"),
    )


def refresh_corpus(spark, tables_dir, cutoff=datetime(2025, 3, 1, tzinfo=timezone.utc)):
    """Shards of the files modified up to ``cutoff``, brought up to date with all others."""
    entries, lines_ = load(spark, tables_dir, "corpus_entries"), load(spark, tables_dir, "article_lines")
    out, first, second = work_dir(spark, "shards"), work_dir(spark, "index"), work_dir(spark, "index")
    refresh.refresh_table(entries, lines_.filter(F.col("file_modified") <= F.lit(cutoff)), out, first)
    report = refresh.refresh_table(entries, lines_, out, second, previous=first, reject_path=work_dir(spark, "rejects"))
    return refresh.refreshed_articles(spark, out, report)


def prepare_and_embed(spark, tables_dir):
    return embed_jobs.prepare_and_embed(
        spark, load(spark, tables_dir, "corpus_entries"), load(spark, tables_dir, "article_lines"),
        work_dir(spark, "shards"), encoder(spark), reject_path=work_dir(spark, "rejects"),
        report_path=work_dir(spark, "failed"),
    )


# -- shard listings -------------------------------------------------------------------------

def list_shards(spark, tables_dir):
    return listing.list_shards(load(spark, tables_dir, "shard_files"))


def pending_shards(spark, tables_dir):
    return listing.pending_shards(load(spark, tables_dir, "shard_files"))


def output_names(spark, tables_dir):
    return listing.output_names(load(spark, tables_dir, "shard_files"))


# -- shard members --------------------------------------------------------------------------

def decode_documents(spark, tables_dir):
    return members.decode_documents(load(spark, tables_dir, "shard_members"), "fail", work_dir(spark, "failed"))


def decode_documents_drop(spark, tables_dir):
    return members.decode_documents(load(spark, tables_dir, "shard_members"), "drop", work_dir(spark, "rejects"))


def member_rejects(spark, tables_dir):
    return members.member_rejects(load(spark, tables_dir, "shard_members"))


def failed_shards(spark, tables_dir):
    return members.failed_shards(load(spark, tables_dir, "shard_members"))


def duplicate_member_names(spark, tables_dir):
    return members.duplicate_member_names(load(spark, tables_dir, "shard_members"))


def assign_batches(spark, tables_dir):
    return members.assign_batches(load(spark, tables_dir, "shard_members"))


def shard_counts(spark, tables_dir):
    shards = listing.list_shards(load(spark, tables_dir, "shard_files"))
    return members.shard_counts(shards, load(spark, tables_dir, "shard_members"))


def repack_shards(spark, tables_dir, target_bytes=65_536):
    """All file members in shards of about ``target_bytes``."""
    return repack.repack_shards(load(spark, tables_dir, "shard_members"), work_dir(spark, "even-shards"), target_bytes)


def truncated_documents(spark, tables_dir):
    """Documents per shard longer than the encoder's input limit."""
    name = encoder(spark)
    docs = tfidf.text_documents(load(spark, tables_dir, "shard_members"))
    limit = token_limit(name)
    counted = token_counts(docs, "text", name)
    return counted.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(F.col("n_tokens") > limit).alias("n_truncated"),
        F.max("n_tokens").cast("bigint").alias("max_tokens"),
    )


# -- TF-IDF ---------------------------------------------------------------------------------

def _docs(spark, tables_dir):
    return tfidf.text_documents(load(spark, tables_dir, "shard_members"))


def compute_tfidf(spark, tables_dir):
    return tfidf.compute_tfidf(_docs(spark, tables_dir))


def document_frequency(spark, tables_dir):
    return tfidf.document_frequency(_docs(spark, tables_dir))


def tfidf_top_terms(spark, tables_dir):
    return tfidf.tfidf_top_terms(_docs(spark, tables_dir))


def tfidf_search(spark, tables_dir):
    return tfidf.tfidf_search(_docs(spark, tables_dir), load(spark, tables_dir, "search_requests"))


def keyword_index(spark, tables_dir):
    """The saved keyword index of all shard documents."""
    docs = tfidf.text_documents(load(spark, tables_dir, "shard_members"))
    return build_keyword_index(materialize(docs), work_dir(spark, "keyword-index")).blocks


def frequent_terms_approx(spark, tables_dir):
    return tfidf.frequent_terms(_docs(spark, tables_dir))


# -- run logs -------------------------------------------------------------------------------

def throughput_report(spark, tables_dir):
    return timings.throughput_report(load(spark, tables_dir, "batch_timings"), load(spark, tables_dir, "shard_members"))


def run_summary(spark, tables_dir):
    return timings.run_summary(load(spark, tables_dir, "batch_timings"), load(spark, tables_dir, "shard_members"))


def throughput_by_batch_size(spark, tables_dir):
    return timings.throughput_by_batch_size(load(spark, tables_dir, "batch_timings"))


# -- embedding records ----------------------------------------------------------------------

def embedding_audit(spark, tables_dir):
    return records.embedding_audit(load(spark, tables_dir, "doc_embeddings"))


def latest_embeddings(spark, tables_dir):
    return records.upsert_latest(load(spark, tables_dir, "doc_embeddings"), work_dir(spark, "current"))


def rerun_vector_drift(spark, tables_dir):
    return records.rerun_vector_drift(load(spark, tables_dir, "doc_embeddings"))


def embed_passages(spark, tables_dir):
    """A vector for every passage of every document, long ones included."""
    return embed_jobs.embed_passages(
        load(spark, tables_dir, "shard_members"), work_dir(spark, "passages"), encoder(spark),
        report_path=work_dir(spark, "failed"),
    )


def passage_search(spark, tables_dir):
    """Questions answered with the documents whose best passage matches."""
    return embed_jobs.passage_search(
        load(spark, tables_dir, "shard_members"), load(spark, tables_dir, "search_requests").select("query_id", "text", "k"),
        work_dir(spark, "passages"), encoder(spark), report_path=work_dir(spark, "failed"),
    )


def refresh_embeddings(spark, tables_dir):
    """Embeddings of shards prepared again, encoding only the texts that are new."""
    return embed_jobs.refresh_embeddings(
        load(spark, tables_dir, "shard_members"), load(spark, tables_dir, "embedding_members"),
        work_dir(spark, "embeddings"), encoder(spark), report_path=work_dir(spark, "failed"),
    )


def write_embeddings(spark, tables_dir):
    return embed_jobs.write_embeddings(load(spark, tables_dir, "doc_embeddings"), work_dir(spark, "embeddings"))


def write_embeddings_tar(spark, tables_dir):
    return embed_jobs.write_embeddings_tar(load(spark, tables_dir, "doc_embeddings"), work_dir(spark, "embeddings"))


def embed_text(spark, tables_dir):
    reqs = load(spark, tables_dir, "search_requests").select("query_id", "text")
    return _embed_text(reqs, "text", encoder(spark))


def embed_text_half(spark, tables_dir):
    reqs = load(spark, tables_dir, "search_requests").select("query_id", "text")
    return _embed_text(reqs, "text", encoder(spark), half=True)


# -- search and index -----------------------------------------------------------------------

def _corpus(spark, tables_dir):
    return records.corpus_vectors(load(spark, tables_dir, "doc_embeddings"))


def _requests(spark, tables_dir):
    return search.requests_with_k(load(spark, tables_dir, "search_requests"))


def exact_knn_search(spark, tables_dir):
    return search.exact_knn_search(_corpus(spark, tables_dir), _requests(spark, tables_dir))


def hybrid_search(spark, tables_dir):
    """Requests answered by vectors and keywords at once."""
    corpus = records.corpus_vectors(load(spark, tables_dir, "doc_embeddings"), keep=("document",))
    return hybrid.hybrid_search(materialize(corpus), load(spark, tables_dir, "search_requests"))


def semantic_search(spark, tables_dir):
    """Questions answered by the documents' texts, both encoded by the session's encoder."""
    return embed_jobs.semantic_search(
        load(spark, tables_dir, "doc_embeddings"), load(spark, tables_dir, "search_requests"), encoder(spark)
    )


def train_index(spark, tables_dir):
    index = ivf.train_index(_corpus(spark, tables_dir), path=work_dir(spark, "index"))
    return index.cells()


def update_index(spark, tables_dir, cutoff=datetime(2025, 3, 1, tzinfo=timezone.utc)):
    """An index trained on the vectors written before ``cutoff``, with the later ones added."""
    written = load(spark, tables_dir, "doc_embeddings")
    before, later = (
        records.corpus_vectors(written.where(part), keep=("written_at",))
        for part in (F.col("written_at") < F.lit(cutoff), F.col("written_at") >= F.lit(cutoff))
    )
    if before.isEmpty():
        return spark.createDataFrame([], "shard string, key string, written_at timestamp, added boolean, cell int, centroid array<float>")
    index = ivf.train_index(before, path=work_dir(spark, "index")).add(later)
    versions = index.assignments.select("shard", "key", "written_at", (F.col("written_at") >= F.lit(cutoff)).alias("added"))
    return versions.join(index.cells(), ["shard", "key"])


def search_index(spark, tables_dir):
    index = ivf.train_index(_corpus(spark, tables_dir), path=work_dir(spark, "index"))
    return index.search(_requests(spark, tables_dir))


def compressed_search(spark, tables_dir):
    """Requests answered from short codes, ranked by the original vectors."""
    index = compress_index(ivf.train_index(_corpus(spark, tables_dir), path=work_dir(spark, "index")))
    return index.search(_requests(spark, tables_dir))


def index_recall(spark, tables_dir):
    corpus = _corpus(spark, tables_dir)
    reqs = _requests(spark, tables_dir)
    index = ivf.train_index(corpus, path=work_dir(spark, "index"))
    return ivf.recall(index.search(reqs), search.exact_knn_search(corpus, reqs), reqs)


def index_cell_balance(spark, tables_dir):
    index = ivf.train_index(_corpus(spark, tables_dir), path=work_dir(spark, "index"))
    return ivf.cell_balance(index)


# -- labels and classifier ------------------------------------------------------------------

def resolve_labels(spark, tables_dir):
    return classify.resolve_labels(load(spark, tables_dir, "doc_labels"))


def train_model(spark, tables_dir):
    _, preds = classify.train_model(
        _corpus(spark, tables_dir), load(spark, tables_dir, "doc_labels"), work_dir(spark, "model")
    )
    return preds


def predict_topics(spark, tables_dir):
    return classify.predict_topics(
        _corpus(spark, tables_dir), load(spark, tables_dir, "doc_labels"), work_dir(spark, "model")
    )


def suspect_labels(spark, tables_dir):
    return classify.suspect_labels(_corpus(spark, tables_dir), load(spark, tables_dir, "doc_labels"))


def evaluate_model(spark, tables_dir):
    return classify.evaluate_model(_corpus(spark, tables_dir), load(spark, tables_dir, "doc_labels"))
