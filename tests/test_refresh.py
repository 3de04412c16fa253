"""Refreshed shards equal those of a full preparation, and untouched archives stay untouched."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shardline.operators.folders import number_articles
from shardline.plans import prepare, refresh
from shardline.plans import table_jobs as tj
from tests.conftest import table


def _archives(folder):
    return {n: open(f"{folder}/{n}", "rb").read() for n in os.listdir(folder) if n.endswith(".tar")}


def _times(folder):
    return {n: os.stat(f"{folder}/{n}").st_mtime_ns for n in os.listdir(folder) if n.endswith(".tar")}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_late_files(spark, which, request):
    """Every article has its number from both runs."""
    sf = request.getfixturevalue(which)
    lines = table(spark, sf, "article_lines")
    cut = F.lit(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))
    after = number_articles(lines).collect()
    before = {(r.folder, r.file, r.line_no): r.article_id for r in number_articles(lines.filter(F.col("file_modified") <= cut)).collect()}
    old = [before.get((r.folder, r.file, r.line_no)) for r in after]
    touched = {r.folder for r, b in zip(after, old) if b is None}
    want = [(r.folder, r.article_id, b, r.line + "\n", r.folder in touched) for r, b in zip(after, old)]
    assert touched and any(b is not None for b in old)
    got = tj.refresh_corpus(spark, sf)
    assert got.columns == ["folder", "article_id", "previous_id", "payload", "rewritten"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def _write(root, name, *lines):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", newline="") as fh:
        fh.writelines(line + "\n" for line in lines)


def _article(text):
    return json.dumps({"url": "u", "text": text})


def test_tree_changes(spark, tmp_dir):
    """A made-up tree in which files appear, change, vanish and are only touched."""
    root, out = f"{tmp_dir}/tree", f"{tmp_dir}/shards"
    runs = []

    def run():
        report = refresh.refresh_corpus(spark, f"file://{root}", f"file://{out}", f"file://{tmp_dir}/index{len(runs)}",
                                        runs[-1] if runs else None, f"file://{tmp_dir}/rejects{len(runs)}")
        runs.append(f"file://{tmp_dir}/index{len(runs)}")
        full = f"{tmp_dir}/full{len(runs)}"
        prepare.prepare_corpus(spark, f"file://{root}", f"file://{full}")
        made = _archives(out)
        assert _archives(full).items() <= made.items()
        return sorted((r.folder, r.article_id, r.previous_id, r.rewritten) for r in report.collect())

    _write(root, "A2/wiki_1", _article("one"), "broken", _article("two"))
    _write(root, "A10/wiki_1", _article("other"))
    os.makedirs(f"{root}/empty")
    assert run() == [("A10", 0, None, True), ("A2", 0, None, True), ("A2", 1, None, True)]
    times = _times(out)

    # Nothing new, and a file that was only touched: no archive is written.
    os.utime(f"{root}/A10/wiki_1", (1, 1))
    assert run() == [("A10", 0, 0, False), ("A2", 0, 0, False), ("A2", 1, 1, False)]
    assert _times(out) == times

    # A file ahead of the old one moves its articles; only its folder is written and only it is parsed.
    _write(root, "A2/wiki_0", _article("zero"), "[1]")
    assert run() == [("A10", 0, 0, False), ("A2", 0, None, True), ("A2", 1, 0, True), ("A2", 2, 1, True)]
    assert {n for n, t in _times(out).items() if t != times[n]} == {"data-000001-000003.tar"}
    assert [r.line for r in spark.read.parquet(f"file://{tmp_dir}/rejects2").collect()] == ["[1]"]

    # A changed line is a new article, and one that is gone changes its folder too.
    _write(root, "A2/wiki_0", _article("ZERO"))
    _write(root, "A10/wiki_1")
    os.utime(f"{root}/A2/wiki_0", (5, 5))
    os.utime(f"{root}/A10/wiki_1", (5, 5))
    assert run() == [("A2", 0, None, True), ("A2", 1, 1, True), ("A2", 2, 2, True)]

    # A new root folder gives every archive another name.
    _write(root, "A1/wiki_0", _article("first"))
    assert run() == [("A1", 0, None, True), ("A2", 0, 0, False), ("A2", 1, 1, False), ("A2", 2, 2, False)]


def test_a_broken_run_cannot_be_continued_from(spark, tmp_dir, monkeypatch):
    root = f"{tmp_dir}/tree"
    _write(root, "A/wiki_0", _article("one"))

    def fail(*_):
        raise OSError("disk gone")

    with monkeypatch.context() as m:
        m.setattr(refresh, "write_members", fail)
        with pytest.raises(OSError):
            refresh.refresh_corpus(spark, f"file://{root}", f"file://{tmp_dir}/out", f"file://{tmp_dir}/index")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.refresh_corpus(spark, f"file://{root}", f"file://{tmp_dir}/out", f"file://{tmp_dir}/next", f"file://{tmp_dir}/index")
