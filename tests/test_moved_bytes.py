"""Preparation stores and moves the texts of a corpus no more often than it must."""

from __future__ import annotations

from pyspark.sql import functions as F

from shardline.operators.ordinals import positions
from shardline.plans.prepare import parse_once


def test_rows_numbered_together_are_moved_once(spark, tmp_dir):
    spark.range(2000).selectExpr("id % 3 AS g", "id % 7 AS b", "2000 - id AS r").write.parquet(f"file://{tmp_dir}/rows")
    rows = spark.read.parquet(f"file://{tmp_dir}/rows")
    order = ["g"], ["b"], [F.col("b").asc()], [F.col("r").asc()]
    got = positions(rows, *order, together=True)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and "SortMergeJoin" not in plan
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, positions(rows, *order).collect()))


def test_kept_lines_are_stored_as_digests(spark):
    """Made-up lines: one article and one that is no JSON."""
    article = '{"url": null, "text": "one"}'
    lines = spark.createDataFrame([("A", "f", 1, article), ("A", "f", 2, "broken")], "folder string, file string, line_no bigint, line string")
    want = {r.line: r.d for r in lines.select("line", F.xxhash64("line").alias("d")).collect()}
    got = parse_once(lines, digests=True).orderBy("line_no").select("status", "line", "digest").collect()
    assert [tuple(r) for r in got] == [("ok", None, want[article]), ("malformed", "broken", want["broken"])]
