"""Streaming jobs over arriving corpus files, run logs, requests and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardline.operators.embed import DEFAULT_BATCH_SIZE
from shardline.operators.encoders import MPNET, check_encoder
from shardline.operators.lines import classify_lines
from shardline.operators.search import exact_knn_search, requests_with_k
from shardline.sources.listing import is_shard_name

LINES_SCHEMA = "folder string, file string, line_no bigint, line string, file_modified timestamp"
TIMINGS_SCHEMA = (
    "run_id string, shard string, batch_size int, batch_idx bigint, n_rows bigint, "
    "seconds double, logged_at timestamp"
)
REQUESTS_SCHEMA = "query_id bigint, text string, embedding array<float>, k int, asked_at timestamp"


#: Spark ignores files much older than the newest one it has seen unless told otherwise.
ANY_AGE = "36500d"
FILES_PER_TRIGGER = 1_000


def utc_day(ts: F.Column) -> F.Column:
    """Start of the UTC day of ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(ts) / 86400) * 86400)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Everything a streaming job has written to ``table`` so far."""
    return spark.read.parquet(table).drop("batch_id")


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _file_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .parquet(source)
    )


def ingest_new_files_stream(
    spark: SparkSession,
    source: str,
    articles: str,
    rejects: str,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate corpus lines as files arrive in ``source`` (Parquet line batches).

    ``ok`` lines are appended to ``articles`` (``folder, file, line_no, url,
    text, file_modified``); malformed and non-object lines to ``rejects`` with
    their place. Late files are processed whenever they come.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        classified = classify_lines(df).persist()
        _write_batch(
            classified.filter(F.col("status") == "ok").select(
                "folder", "file", "line_no", F.col("j_url").alias("url"), F.col("j_text").alias("text"),
                "file_modified",
            ),
            articles, batch_id,
        )
        _write_batch(
            classified.filter(F.col("status").isin("malformed", "not_object")).select(
                "folder", "file", "line_no", "status", "line"
            ),
            rejects, batch_id,
        )
        classified.unpersist()

    return _start(_file_stream(spark, source, LINES_SCHEMA, files_per_trigger), batch, checkpoint, available_now)


def line_status_stream(
    spark: SparkSession,
    source: str,
    counts: str,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-day, per-status line counts of arriving corpus files.

    Each micro-batch stores partial counts per ``day, status, folder, file``;
    :func:`line_status_view` adds them up. No watermark is used, so late files
    are always counted.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        partial = (
            classify_lines(df)
            .groupBy(utc_day(F.col("file_modified")).alias("day"), "status", "folder", "file")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        _write_batch(partial, counts, batch_id)

    return _start(_file_stream(spark, source, LINES_SCHEMA, files_per_trigger), batch, checkpoint, available_now)


def line_status_view(spark: SparkSession, counts: str) -> DataFrame:
    """Current ``day, status, n_lines, n_files`` from the stored partial counts."""
    partial = read_table(spark, counts)
    return partial.groupBy("day", "status").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count_distinct("folder", "file").alias("n_files"),
    )


def throughput_windows_stream(
    spark: SparkSession,
    source: str,
    batches: str,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Collect arriving batch logs for :func:`throughput_windows_view`.

    Each micro-batch stores its log rows once, so nothing is held in streaming
    state and a row counts however late it arrives.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.dropDuplicates().withColumn("version", F.lit(batch_id))
        _write_batch(rows, batches, batch_id)

    return _start(_file_stream(spark, source, TIMINGS_SCHEMA, files_per_trigger), batch, checkpoint, available_now)


def throughput_windows_view(spark: SparkSession, batches: str) -> DataFrame:
    """Current ``shard, window_start, n_batches, n_rows, seconds, docs_per_second``.

    Windows span ten minutes of ``logged_at``. Of a batch logged several times
    the first row to arrive counts.
    """
    logged = read_table(spark, batches)
    first = F.min(F.struct("version", "logged_at", "shard", "n_rows", "seconds")).alias("r")
    once = logged.groupBy("run_id", "batch_idx").agg(first).select("r.*")
    timed = F.col("seconds") > 0
    return (
        once.groupBy("shard", F.window("logged_at", "10 minutes").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
            F.try_divide(F.sum(F.when(timed, F.col("n_rows"))).cast("double"), F.sum(F.when(timed, F.col("seconds")))).alias("docs_per_second"),
        )
        .select("shard", F.col("w.start").alias("window_start"), "n_batches", "n_rows", "seconds", "docs_per_second")
    )


def search_stream(
    spark: SparkSession,
    source: str,
    corpus: DataFrame,
    answers: str,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer arriving search requests with the exact top-k by dot product.

    ``corpus`` (``shard, key, embedding``) is read as a table for every
    micro-batch; each request is answered once, and restarts answer only new
    requests.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(exact_knn_search(corpus, requests_with_k(df)), answers, batch_id)

    return _start(_file_stream(spark, source, REQUESTS_SCHEMA, files_per_trigger), batch, checkpoint, available_now)


def embed_new_shards_stream(
    spark: SparkSession,
    folder: str,
    results: str,
    failures: str,
    checkpoint: str,
    model_name: str = MPNET,
    batch_size: int = DEFAULT_BATCH_SIZE,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Embed ``data*.tar`` shards as they land directly in ``folder``.

    The folder itself is the stream source (file names only; contents are read
    by the embedding job). Each shard is embedded once: the checkpoint records
    which files were taken, outputs go to ``<folder>_embeddings``, embedded rows
    to ``results`` and failed shards with their first bad member to
    ``failures``.
    """
    from shardline.plans.embed_jobs import embed_shards
    from shardline.functions.naming import local_output_folder

    check_encoder(model_name)
    out_folder = local_output_folder(folder)
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "data*.tar")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .load(folder.rstrip("/"))
        .select("path")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        shards = df.select(F.substring_index("path", "/", -1).alias("shard"), "path").filter(
            is_shard_name(F.col("shard"))
        )
        if shards.limit(1).count() == 0:
            return
        report = f"{failures}/batch_id={batch_id}"
        embedded = embed_shards(spark, shards, out_folder, model_name, batch_size, report_path=report)
        _write_batch(embedded, results, batch_id)

    return _start(stream, batch, checkpoint, available_now)
