"""Reading trees and archives from real files, and writing shards, as round trips."""

from __future__ import annotations

import hashlib
import io
import os
import tarfile

from pyspark.sql import functions as F

from shardline.operators.folders import number_articles
from shardline.plans import prepare
from shardline.sources import tar_io, tree
from shardline.sources.listing import list_files, list_shards
from tests.conftest import table
from tests.brute_force import numbered_articles, ranked_roots


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_read_tree_rules(spark, tmp_dir):
    # Made-up tree: CRLF endings, no final newline, a name with a space and '+',
    # a nested folder, a root file and a lone carriage return inside a line.
    root = os.path.join(tmp_dir, "tree")
    _write(f"{root}/A 1+b/wiki_0", b'{"text":"a"}\r\n\r\n{"text":"x\rb"}\nlast')
    _write(f"{root}/A 1+b/nested/wiki_9", b'{"text":"skip"}\n')
    _write(f"{root}/B/wiki_10", "é\n".encode())
    _write(f"{root}/B/empty", b"")
    _write(f"{root}/stray.txt", b"root file\n")
    got = sorted(tuple(r) for r in tree.read_jsonl_tree(spark, f"file://{root}").select(
        "folder", "file", "line_no", "line").collect())
    assert got == [
        ("A 1+b", "wiki_0", 1, '{"text":"a"}'),
        ("A 1+b", "wiki_0", 2, ""),
        ("A 1+b", "wiki_0", 3, '{"text":"x\rb"}'),
        ("A 1+b", "wiki_0", 4, "last"),
        ("B", "wiki_10", 1, "é"),
    ]
    listing = {(r.path, r.kind) for r in tree.list_tree(spark, f"file://{root}").collect()}
    assert ("A 1+b/nested", "dir") in listing and ("stray.txt", "file") in listing
    assert ("B/empty", "file") in listing


def test_line_numbers_exact_across_splits(spark, tmp_dir):
    root = os.path.join(tmp_dir, "tree")
    lines = [f'{{"text":"line {i} {"x" * (i % 50)}"}}' for i in range(20000)]
    _write(f"{root}/F/wiki_0", ("\n".join(lines) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 64 * 1024)
    try:
        rows = tree.read_jsonl_tree(spark, f"file://{root}").select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in rows) == [(i + 1, s) for i, s in enumerate(lines)]


def test_invalid_bytes_are_quarantined(spark, tmp_dir):
    # Made-up lines in an old encoding, a cut-off character and a lone surrogate among good ones.
    root, rejects = os.path.join(tmp_dir, "tree"), os.path.join(tmp_dir, "rejects")
    good = '{"url":"u","text":"café \u2028 e\u0301"}'.encode()
    data = [good, b'{"text":"caf\xe9"}', b"\xef\xbb\xbf{}", b'{"text":"\xe2\x82"}\r', good + b"\r", b"\xed\xa0\x80", b""]
    _write(f"{root}/A/wiki_0", b"\n".join(data) + b"\n")
    bad = {2: 12, 4: 9, 6: 0}
    for size in (7, 40, tree.RANGE_BYTES):
        rows = tree.read_jsonl_tree(spark, root, keep_returns=True, range_bytes=size).orderBy("line_no").collect()
        assert [bytes(r.raw) if r.line is None else r.line.encode() for r in rows] == data
        assert {r.line_no: r.bad_at for r in rows if r.raw is not None} == bad
    assert tree.quarantine_bad_utf8(spark, root, rejects).where("raw IS NULL").count() == 4
    assert {(r.line_no, r.bad_at, bytes(r.raw)) for r in spark.read.parquet(rejects).collect()} == {(n, at, data[n - 1]) for n, at in bad.items()}

    kept = prepare.prepare_corpus(spark, root, os.path.join(tmp_dir, "out"), reject_path=f"{rejects}-all")
    assert sorted((r.article_id, r.payload.encode()) for r in kept.collect()) == [(0, good + b"\n"), (1, good + b"\r\n")]
    found = {(r.line_no, r.status) for r in spark.read.parquet(f"{rejects}-all").collect()}
    assert found == {(2, "bad_utf8"), (3, "malformed"), (4, "bad_utf8"), (6, "bad_utf8"), (7, "malformed")}


def _make_tar(path, members):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with tarfile.open(path, "w") as tar:
        for name, kind, data in members:
            info = tarfile.TarInfo(name)
            if kind == "dir":
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            elif kind == "link":
                info.type = tarfile.SYMTYPE
                info.linkname = "target"
                tar.addfile(info)
            else:
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))


def test_read_tar_members_and_listing(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "shards")
    members = [("d", "dir", None), ("a.txt", "file", b'{"url":"u","text":"a"}'),
               ("a.txt", "file", b"\xff"), ("l", "link", None), ("b.txt", "file", b"")]
    _make_tar(f"{folder}/data-1.tar", members)
    _make_tar(f"{folder}/data-2.tar", [])
    _write(f"{folder}/data-0.tar", b"")
    with tarfile.open(f"{folder}/data-5.tar", "w:gz") as tar:
        info = tarfile.TarInfo("z.txt")
        info.size = 3
        tar.addfile(info, io.BytesIO(b"zzz"))
    _make_tar(f"{folder}/other.tar", members)
    _write(f"{folder}/data-3.tar.gz", b"gz")
    _make_tar(f"{folder}/sub/data-4.tar", members)
    shards = list_shards(list_files(spark, f"file://{folder}"), f"file://{folder}/")
    assert sorted(r.shard for r in shards.collect()) == ["data-0.tar", "data-1.tar", "data-2.tar", "data-5.tar"]
    want = [("data-1.tar", i, n, k, d) for i, (n, k, d) in enumerate(members)] + [("data-5.tar", 0, "z.txt", "file", b"zzz")]
    for range_bytes in (40, tar_io.RANGE_BYTES):
        got = sorted(tuple(r) for r in tar_io.read_tar_members(shards, range_bytes).collect())
        assert got == sorted(want)


def test_write_document_shards_round_trip(spark, sf001, tmp_dir):
    entries, lines = table(spark, sf001, "corpus_entries"), table(spark, sf001, "article_lines")
    out = f"file://{tmp_dir}/out"
    manifest = {r.shard: r for r in prepare.write_document_shards(entries, lines, out).collect()}
    roots = ranked_roots([(r.path, r.kind) for r in entries.collect()],
                         [r.folder for r in lines.select("folder").distinct().collect()])
    folders = {v[3]: e for e, v in roots.items() if v[0]}
    assert set(manifest) == set(folders)
    rows = lines.collect()
    ids = numbered_articles([(r.folder, r.file, r.line_no, r.line) for r in rows])
    by_key = {(r.folder, r.file, r.line_no): r.line for r in rows}
    for shard, folder in folders.items():
        expected = sorted((aid, by_key[k]) for k, aid in ids.items() if k[0] == folder)
        with tarfile.open(f"{tmp_dir}/out/{shard}") as tar:
            names = tar.getnames()
            payloads = [tar.extractfile(m).read().decode() for m in tar.getmembers()]
        assert names == [f"{folder}_{aid}.txt" for aid, _ in expected]
        assert payloads == [line + "\n" for _, line in expected]
        assert manifest[shard].n_members == len(expected)
        assert manifest[shard].payload_bytes == sum(len(p.encode()) for p in payloads)
    digests = {f: hashlib.md5(open(f"{tmp_dir}/out/{f}", "rb").read()).hexdigest() for f in folders}
    prepare.write_document_shards(entries, lines, out)
    assert digests == {f: hashlib.md5(open(f"{tmp_dir}/out/{f}", "rb").read()).hexdigest() for f in folders}


def test_prepare_documents_table(spark, sf001, tmp_dir):
    entries, lines = table(spark, sf001, "corpus_entries"), table(spark, sf001, "article_lines")
    out = prepare.prepare_documents_table(entries, lines, f"file://{tmp_dir}/docs", f"file://{tmp_dir}/rej")
    assert out.count() == number_articles(lines).count()
    parts = [p for p in os.listdir(f"{tmp_dir}/docs") if p.startswith("shard=")]
    assert len(parts) == out.select("shard").distinct().count()
    assert out.filter(F.col("key").isNull()).count() == 0
