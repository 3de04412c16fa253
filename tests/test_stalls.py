"""Stalled runs: the stream ends with the batch answer and reports every stall once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shardline.streaming import stalls
from shardline.streaming.jobs import TIMINGS_SCHEMA
from tests.compare import assert_same
from tests.conftest import table

START = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)


def _log(spark, *rows):
    """Made-up log rows ``(run_id, batch_idx, minute)`` with batches of one document on shard ``s``."""
    return spark.createDataFrame(
        [(run, "s", 1, batch, 1, 1.0, START + dt.timedelta(minutes=minute)) for run, batch, minute in rows], TIMINGS_SCHEMA
    )


def _members(spark, n):
    return spark.createDataFrame([("s", i, "file") for i in range(n)], "shard string, member_idx bigint, kind string")


def _minutes(rows):
    def minute(t):
        return None if t is None else round((t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 60)

    return sorted((r.run_id, minute(r.silent_since), r.last_batch, minute(r.resumed_at)) for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, which, request):
    sf = request.getfixturevalue(which)
    got = stalls.stalled_runs(table(spark, sf, "batch_timings"), table(spark, sf, "shard_members"), 5)
    assert_same(got, sf, stalls.STALLED_RUNS_SQL, ["batch_timings", "shard_members"])


def test_every_change_is_reported_once(spark, tmp_dir):
    landing, logs, reports, ck = (f"file://{tmp_dir}/{n}" for n in ("landing", "logs", "reports", "ck"))

    def arrive(*rows):
        if rows:
            _log(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        q = stalls.stalled_runs_stream(spark, landing, _members(spark, 4), logs, reports, ck)
        q.awaitTermination()
        assert q.exception() is None
        return _minutes(stalls.stalled_runs_view(spark, reports).collect())

    def written():
        return spark.read.parquet(reports).count()

    # "a" is silent from minute 0 while "b" shows that time goes on.
    assert arrive(("a", 0, 0), ("b", 0, 0), ("b", 1, 20), ("b", 3, 45)) == [("a", 0, 0, None)]
    assert arrive() == [("a", 0, 0, None)] and written() == 1
    assert arrive(("a", 1, 50), ("a", 1, 50)) == [("a", 0, 0, 50)] and written() == 2
    # A late row that leaves gaps of 25 minutes: there was no stall.
    assert arrive(("a", 0, 25)) == [] and written() == 3
    # "b" is finished and may be silent; "a" falls silent once more and never returns.
    assert arrive(("c", 3, 500)) == [("a", 50, 1, None)] and written() == 4
    last = spark.read.parquet(reports).filter(F.col("withdrawn")).collect()
    assert _minutes(last) == [("a", 0, 0, 50)]


def test_limit_and_unknown_shards(spark):
    log = _log(spark, ("a", 0, 0), ("a", 1, 30), ("a", 2, 61))
    # Exactly the limit is no stall.
    assert _minutes(stalls.stalled_runs(log, _members(spark, 9)).collect()) == [("a", 30, 1, 61)]
    assert stalls.stalled_runs(log, _members(spark, 0)).count() == 0
    assert stalls.stalled_runs(log.limit(0), _members(spark, 9)).count() == 0
