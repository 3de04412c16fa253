"""Root entries, shard names, numbering and manifests against the stated rules."""

from __future__ import annotations

import datetime as dt

import pytest

from shardline.operators import folders
from tests.conftest import table
from tests.brute_force import natural_key, numbered_articles, ranked_roots
from tests.python_json import line_status


def test_natural_order_examples(spark):
    from pyspark.sql import functions as F

    from shardline.functions.natural import natural_order

    names = ["A100", "A12", "a1", "A2", "B", "A", "A02", "1A", "A1B", "C 5+extra", "C2", "wiki_10", "wiki_2"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.name for r in df.orderBy(*natural_order(F.col("name"))).collect()]
    assert got == sorted(names, key=natural_key)
    assert got.index("A12") < got.index("A100")
    assert got.index("wiki_2") < got.index("wiki_10")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rank_folders(spark, which, request):
    sf = request.getfixturevalue(which)
    entries, lines = table(spark, sf, "corpus_entries"), table(spark, sf, "article_lines")
    want = ranked_roots(
        [(r.path, r.kind) for r in entries.collect()],
        [r.folder for r in lines.select("folder").distinct().collect()],
    )
    got = {r.entry: (r.is_folder, r.position, r.total, r.shard) for r in folders.rank_folders(entries, lines).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_number_articles(spark, which, request):
    sf = request.getfixturevalue(which)
    lines = table(spark, sf, "article_lines")
    want = numbered_articles([(r.folder, r.file, r.line_no, r.line) for r in lines.collect()])
    got = folders.number_articles(lines).collect()
    assert {(r.folder, r.file, r.line_no): r.article_id for r in got} == want
    assert all(r.key == f"{r.folder}_{r.article_id}.txt" for r in got)


def test_numbering_spans_blocks(spark):
    # Made-up folder with many small files: ids continue across files in natural order.
    rows = [("F", f"wiki_{f}", n, '{"text":"t"}') for f in (10, 2, 1) for n in (2, 1)]
    rows.append(("F", "wiki_2", 3, "not json"))
    lines = spark.createDataFrame(rows, "folder string, file string, line_no bigint, line string")
    got = sorted((r.file, r.line_no, r.article_id) for r in folders.number_articles(lines).collect())
    assert got == [("wiki_1", 1, 0), ("wiki_1", 2, 1), ("wiki_10", 1, 4), ("wiki_10", 2, 5),
                   ("wiki_2", 1, 2), ("wiki_2", 2, 3)]


def test_folder_manifest(spark, sf001):
    entries, lines = table(spark, sf001, "corpus_entries"), table(spark, sf001, "article_lines")
    roots = ranked_roots([(r.path, r.kind) for r in entries.collect()],
                         [r.folder for r in lines.select("folder").distinct().collect()])
    got = {r.folder: r for r in folders.folder_manifest(entries, lines).collect()}
    assert set(got) == {e for e, v in roots.items() if v[0]}
    for folder, r in got.items():
        mine = [x.line for x in lines.collect() if x.folder == folder]
        statuses = [line_status(x) for x in mine]
        n_files = sum(1 for e in entries.collect()
                      if e.kind == "file" and e.path.count("/") == 1 and e.path.split("/")[0] == folder)
        assert r.shard == roots[folder][3]
        assert (r.n_files, r.n_lines, r.n_kept, r.n_empty_text, r.n_rejected) == (
            n_files, len(mine), statuses.count("ok"), statuses.count("empty_text"),
            statuses.count("malformed") + statuses.count("not_object"))


def test_stale_shards(spark, odd):
    entries, lines = table(spark, odd, "corpus_entries"), table(spark, odd, "article_lines")
    cutoff = dt.datetime(2025, 3, 31)  # collected timestamps are naive UTC
    changed = {}
    for e in entries.collect():
        if e.kind == "file" and e.path.count("/") == 1 and e.modified > cutoff:
            changed.setdefault(e.path.split("/")[0], {})[e.path.split("/")[1]] = e.modified
    for r in lines.collect():
        if r.file_modified > cutoff:
            d = changed.setdefault(r.folder, {})
            d[r.file] = max(d.get(r.file, r.file_modified), r.file_modified)
    got = {r.folder: (r.n_changed_files, r.last_modified) for r in folders.stale_shards(entries, lines).collect()}
    assert got == {f: (len(v), max(v.values())) for f, v in changed.items()}


def test_nested_folders(spark, sf001):
    entries, lines = table(spark, sf001, "corpus_entries"), table(spark, sf001, "article_lines")
    want = sorted(r.path for r in entries.collect() if r.kind == "dir" and "/" in r.path)
    got = folders.nested_folders(entries, lines).collect()
    assert sorted(r.path for r in got) == want
    assert all(r.shard is not None for r in got)


def test_natural_sort_frame(spark):
    from shardline.functions.natural import natural_sort

    df = spark.createDataFrame([("wiki_10",), ("wiki_2",), ("wiki_1",)], "file string")
    assert [r.file for r in natural_sort(df, "file").collect()] == ["wiki_1", "wiki_2", "wiki_10"]
