"""Watching the logs of embedding runs for runs that have gone silent.

Every micro-batch adds its log rows to a table and compares the stalls that the
whole log shows with those reported before, so rows may arrive late, twice or in
any order. Only changes are written: a stall that is new, one whose run went on,
and one that late rows filled. The log has one row per batch of documents, which
keeps it small beside the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardline.session import materialize
from shardline.streaming.jobs import FILES_PER_TRIGGER, TIMINGS_SCHEMA, _file_stream, _start, _write_batch

DEFAULT_LIMIT_SECONDS = 1800
STALL_KEY = ["run_id", "shard", "silent_since"]
LOG_SCHEMA = "run_id string, shard string, logged_at timestamp, last_batch bigint, n_done bigint"
REPORT_SCHEMA = (
    "run_id string, shard string, silent_since timestamp, last_batch bigint, resumed_at timestamp, withdrawn boolean"
)


def _log_points(timings: DataFrame) -> DataFrame:
    """One row per run, shard and time logged: the highest batch and the documents it reaches to."""
    return timings.groupBy("run_id", "shard", "logged_at").agg(
        F.max("batch_idx").alias("last_batch"),
        F.max((F.col("batch_idx") + 1) * F.col("batch_size")).alias("n_done"),
    )


def _stalls(points: DataFrame, sizes: DataFrame, limit_seconds: float) -> DataFrame:
    once = points.groupBy("run_id", "shard", "logged_at").agg(
        F.max("last_batch").alias("last_batch"), F.max("n_done").alias("n_done")
    )
    run = Window.partitionBy("run_id", "shard").orderBy("logged_at")
    latest = points.agg(F.max("logged_at").alias("latest"))
    gaps = once.select(
        "run_id", "shard", F.col("logged_at").alias("silent_since"),
        F.max("last_batch").over(run).alias("last_batch"), F.max("n_done").over(run).alias("n_done"),
        F.lead("logged_at").over(run).alias("resumed_at"),
    )
    until = F.coalesce("resumed_at", "latest")
    silent = until > F.col("silent_since") + F.make_dt_interval(secs=F.lit(limit_seconds))
    # ``latest`` is a single row; shards without file members have nothing left to do.
    return (
        gaps.crossJoin(F.broadcast(latest)).filter(silent).join(sizes, "shard")
        .filter(F.col("n_done") < F.col("n_files"))
        .select(*STALL_KEY, "last_batch", "resumed_at")
    )


def shard_sizes(members: DataFrame) -> DataFrame:
    """``shard, n_files``: the file members of every shard."""
    return members.filter(F.col("kind") == "file").groupBy("shard").agg(F.count(F.lit(1)).alias("n_files"))


def stalled_runs(timings: DataFrame, members: DataFrame, limit_seconds: float = DEFAULT_LIMIT_SECONDS) -> DataFrame:
    """Times at which a run fell silent for longer than the limit before its shard was finished.

    A run is a ``run_id`` on a shard and is finished once it has logged a batch
    that reaches the shard's last file member. One row per stall: ``run_id, shard,
    silent_since`` (the last log before it), ``last_batch`` (the highest batch logged
    by then) and ``resumed_at`` (null while the run is silent). Silence is measured
    against the latest row of the whole log, never against the clock.
    """
    return _stalls(_log_points(timings), shard_sizes(members), limit_seconds)


def stalled_runs_stream(
    spark: SparkSession,
    source: str,
    members: DataFrame,
    logs: str,
    reports: str,
    checkpoint: str,
    limit_seconds: float = DEFAULT_LIMIT_SECONDS,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Report stalled runs while batch logs arrive in ``source``.

    ``logs`` keeps what has arrived and ``reports`` the changes of every
    micro-batch: a stall once when it is first seen, again with ``resumed_at`` when
    the run goes on, and with ``withdrawn`` when late rows show that there was none.
    A micro-batch that runs again after a failure replaces its own rows, so a restart
    reports nothing twice. :func:`stalled_runs_view` gives the current state.
    """
    sizes = materialize(shard_sizes(members))

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(_log_points(df), logs, batch_id)
        upto = F.col("batch_id") <= batch_id
        points = spark.read.schema(f"{LOG_SCHEMA}, batch_id bigint").parquet(logs).filter(upto)
        now = _stalls(points, sizes, limit_seconds).withColumn("withdrawn", F.lit(False))
        if batch_id > 0:
            now = _changes(_current(_reports(spark, reports).filter(F.col("batch_id") < batch_id)), now)
        _write_batch(now, reports, batch_id)

    return _start(_file_stream(spark, source, TIMINGS_SCHEMA, files_per_trigger), batch, checkpoint, available_now)


def _reports(spark: SparkSession, reports: str) -> DataFrame:
    return spark.read.schema(f"{REPORT_SCHEMA}, batch_id bigint").parquet(reports)


def _current(reports: DataFrame) -> DataFrame:
    """The last report of every stall that was not withdrawn."""
    state = F.struct("last_batch", "resumed_at", "withdrawn")
    last = reports.groupBy(*STALL_KEY).agg(F.max_by(state, "batch_id").alias("s"))
    return last.filter(~F.col("s.withdrawn")).select(*STALL_KEY, "s.last_batch", "s.resumed_at")


def _changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Rows of ``now`` that ``before`` lacks or has otherwise, and those only in ``before`` as withdrawn."""
    both = before.withColumn("old", F.struct("last_batch", "resumed_at")).drop("last_batch", "resumed_at").join(
        now.withColumn("new", F.struct("last_batch", "resumed_at")).drop("last_batch", "resumed_at", "withdrawn"),
        STALL_KEY, "full",
    )
    state = F.coalesce("new", "old")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *STALL_KEY, state["last_batch"].alias("last_batch"), state["resumed_at"].alias("resumed_at"),
        F.col("new").isNull().alias("withdrawn"),
    )


def stalled_runs_view(spark: SparkSession, reports: str) -> DataFrame:
    """Stalls reported so far, each once with its latest state (columns of :func:`stalled_runs`)."""
    return _current(_reports(spark, reports))


#: DuckDB SQL stating :func:`stalled_runs` over ``batch_timings`` and ``shard_members`` with a limit of 5 seconds.
STALLED_RUNS_SQL = """
WITH total AS (SELECT shard, count(*) AS n_files FROM shard_members WHERE kind = 'file' GROUP BY shard),
finish AS (
  SELECT b.run_id, b.shard, min(b.logged_at) AS finished_at
  FROM batch_timings b LEFT JOIN total t USING (shard)
  WHERE (b.batch_idx + 1) * b.batch_size >= coalesce(t.n_files, 0)
  GROUP BY b.run_id, b.shard
),
times AS (SELECT DISTINCT run_id, shard, logged_at FROM batch_timings),
steps AS (
  SELECT *, lead(logged_at) OVER (PARTITION BY run_id, shard ORDER BY logged_at) AS resumed_at FROM times
)
SELECT s.run_id, s.shard, s.logged_at AS silent_since,
       (SELECT max(b.batch_idx) FROM batch_timings b
        WHERE b.run_id = s.run_id AND b.shard = s.shard AND b.logged_at <= s.logged_at)::BIGINT AS last_batch,
       s.resumed_at
FROM steps s LEFT JOIN finish f USING (run_id, shard)
WHERE (f.finished_at IS NULL OR s.logged_at < f.finished_at)
  AND coalesce(s.resumed_at, (SELECT max(logged_at) FROM batch_timings)) > s.logged_at + INTERVAL 5 SECOND
"""
