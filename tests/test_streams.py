"""Streaming jobs give the batch answer, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shardline.operators import lines as L
from shardline.streaming import jobs as S
from tests.conftest import table


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _arrivals(spark, df, order_col, tmp_dir, n=3):
    """Made-up landing: the table cut into ``n`` files by ``order_col`` rank."""
    rows = df.orderBy(order_col).collect()
    step = max(1, -(-len(rows) // n))
    chunks = [rows[i:i + step] for i in range(0, len(rows), step)]
    return [spark.createDataFrame(c, df.schema) for c in chunks]


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_and_status_counts_with_restart(spark, sf001, tmp_dir):
    lines = table(spark, sf001, "article_lines")
    parts = _arrivals(spark, lines, "file_modified", tmp_dir)
    landing = f"{tmp_dir}/landing"
    ck1, ck2 = f"file://{tmp_dir}/ck1", f"file://{tmp_dir}/ck2"
    arts, rej, counts = f"file://{tmp_dir}/arts", f"file://{tmp_dir}/rej", f"file://{tmp_dir}/counts"
    for i, part in enumerate(parts):
        # Each landing is a new file; every restart must take only what is new.
        part.coalesce(1).write.mode("append").parquet(landing)
        _run(S.ingest_new_files_stream(spark, f"file://{landing}", arts, rej, ck1))
        _run(S.line_status_stream(spark, f"file://{landing}", counts, ck2))
    _run(S.ingest_new_files_stream(spark, f"file://{landing}", arts, rej, ck1))
    got = S.read_table(spark, arts)
    ok = L.classify_lines(lines).filter(F.col("status") == "ok")
    assert got.count() == ok.count()
    assert got.select("folder", "file", "line_no").distinct().count() == got.count()
    view = {(r.day, r.status): (r.n_lines, r.n_files) for r in S.line_status_view(spark, counts).collect()}
    batch = (L.classify_lines(lines).groupBy(S.utc_day(F.col("file_modified")).alias("day"), "status")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("folder", "file").alias("f")).collect())
    assert view == {(r.day, r.status): (r.n, r.f) for r in batch}


def test_throughput_windows(spark, sf001, tmp_dir):
    timings = table(spark, sf001, "batch_timings")
    landing = f"{tmp_dir}/landing"
    out, ck = f"file://{tmp_dir}/windows", f"file://{tmp_dir}/ck"
    timings.coalesce(1).write.mode("append").parquet(landing)
    _run(S.throughput_windows_stream(spark, f"file://{landing}", out, ck))
    got = {(r.shard, r.window_start): r for r in S.throughput_windows_view(spark, out).collect()}
    dedup = timings.dropDuplicates(["run_id", "batch_idx"]).collect()
    assert sum(r.n_batches for r in got.values()) == len(dedup)
