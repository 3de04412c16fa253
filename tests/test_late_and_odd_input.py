"""Input that is easily lost: late files, hidden files, long texts and unusual names."""

import os
import time

import pytest
from pyspark.sql import functions as F

from shardline.functions import jsonline
from shardline.operators import records
from shardline.session import apply_json_conf
from shardline.sources import fs, tar_io, tree
from shardline.streaming import jobs


def test_stream_takes_files_older_than_the_newest(spark, tmp_dir):
    def land(name, run, age_days):
        rows = [(run, "s", 8, 0, 8, 2.0)]
        df = spark.createDataFrame(rows, "run_id string, shard string, batch_size int, batch_idx bigint, n_rows bigint, seconds double")
        df.withColumn("logged_at", F.lit("2025-01-06 00:03:00").cast("timestamp")).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/{name}")
        os.makedirs(f"{tmp_dir}/in", exist_ok=True)
        for part in os.listdir(f"{tmp_dir}/{name}"):
            if part.endswith(".parquet"):
                os.link(f"{tmp_dir}/{name}/{part}", f"{tmp_dir}/in/{name}.parquet")
                os.utime(f"{tmp_dir}/in/{name}.parquet", (time.time() - age_days * 86_400,) * 2)

    def run():
        q = jobs.throughput_windows_stream(spark, f"{tmp_dir}/in", f"{tmp_dir}/batches", f"{tmp_dir}/ckpt")
        q.awaitTermination()

    land("new", "a", 0)
    run()
    land("old", "b", 30)
    run()
    (row,) = jobs.throughput_windows_view(spark, f"{tmp_dir}/batches").collect()
    assert (row.n_batches, row.n_rows, row.seconds, row.docs_per_second) == (2, 16, 4.0, 4.0)


def test_tree_reads_hidden_files_in_ranges(spark, tmp_dir, monkeypatch):
    os.makedirs(f"{tmp_dir}/a b%20é")
    texts = {"_x": b"one\r\r\ntwo\n\nfour", ".x": b"\n", "y": b"".join(b"%d\n" % i for i in range(100)), "empty": b""}
    for name, data in texts.items():
        with open(f"{tmp_dir}/a b%20é/{name}", "wb") as f:
            f.write(data)
    for size in (7, 1 << 20):
        monkeypatch.setattr(tree, "RANGE_BYTES", size)
        got = {}
        for r in tree.read_jsonl_tree(spark, tmp_dir).collect():
            got.setdefault(r.file, {})[r.line_no] = r.line
        assert got == {
            "_x": {1: "one\r", 2: "two", 3: "", 4: "four"}, ".x": {1: ""}, "y": {i + 1: str(i) for i in range(100)},
        }


def test_long_texts_and_foreign_infinity(spark):
    apply_json_conf(spark)
    lines = [(0, '{"text": "INF +Infinity"}'), (1, "[-INF]"), (2, "[+INF]"), (3, "[+Infinity]"), (4, "[-Infinity, NaN]")]
    df = spark.createDataFrame(lines, "i int, line string").unionByName(
        spark.range(1).select(F.lit(5).alias("i"), F.concat(F.lit('{"text": "'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}')).alias("line"))
    )
    got = jsonline.with_json_fields(df, "line").select("i", jsonline.line_status().alias("s")).collect()
    assert dict(map(tuple, got)) == {0: "ok", 1: "malformed", 2: "malformed", 3: "malformed", 4: "not_object", 5: "ok"}


def test_archives_with_long_names_and_odd_paths(spark, tmp_dir):
    folder = f"file:{tmp_dir}/a b%20é"
    rows = spark.createDataFrame([("x.tar", "n" * 200, b"1"), ("x.tar", "é", b"")], "archive string, member string, payload binary")
    tar_io.write_tar_archives(rows, folder, ["member"])
    shards = spark.createDataFrame([("x.tar", f"{folder}/x.tar")], "shard string, path string")
    assert sorted((r.name, bytes(r.content)) for r in tar_io.read_tar_members(shards).collect()) == [("n" * 200, b"1"), ("é", b"")]
    assert fs.exists(f"{folder}/x.tar")


@pytest.mark.parametrize("shard", ["007"])
def test_partition_values_stay_strings(spark, tmp_dir, shard):
    schema = "key string, shard string, url string, document string, embedding array<float>, model string, written_at timestamp"
    rows = spark.createDataFrame([("k", shard, None, "d", [1.0], "m", None)], schema).withColumn("written_at", F.current_timestamp())
    merge = records.upsert_latest
    assert [r.shard for r in merge(rows, f"{tmp_dir}/t").collect()] == [shard]
