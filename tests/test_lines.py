"""Line statuses, rejects and counts against Python's JSON parser."""

from __future__ import annotations

import pytest

from shardline.operators import lines as L
from tests.conftest import table
from tests.python_json import line_status, string_field

# Made-up lines covering every status, for the unit cases below.
CASES = [
    ('{"url":"u","text":"a","title":"t"}', "ok"),
    ('{"url":"u","text":" "}', "ok"),
    ('{"url":"u","text":"0"}', "ok"),
    ('{"url":"u","text":"été\\nnext"}', "ok"),
    ('{"text":"a"}', "ok"),
    ('{"text":"","text":"b"}', "ok"),
    ('{"text":"b","text":""}', "empty_text"),
    ('{"text":""}', "empty_text"),
    ('{"text":null}', "empty_text"),
    ('{"url":"u"}', "empty_text"),
    ('{"text":0}', "empty_text"),
    ('{"text":0.0}', "empty_text"),
    ('{"text":false}', "empty_text"),
    ('{"text":[]}', "empty_text"),
    ('{"text":{}}', "empty_text"),
    ('{"text":7}', "ok"),
    ('{"text":true}', "ok"),
    ('{"text":[0]}', "ok"),
    ("", "malformed"),
    ("   ", "malformed"),
    ('{"text":"a"', "malformed"),
    ("{'text':'a'}", "malformed"),
    ('{"text":"a"} x', "malformed"),
    ('{"text":"a"}] x', "malformed"),
    ('{"text":"a"},{"text":"b"}', "malformed"),
    ('{"text":"a"} {"text":"b"}', "malformed"),
    ('{"text":"a","n":NaN}', "ok"),
    ('{"text":"a","n":-Infinity}', "ok"),
    ('﻿{"text":"a"}', "malformed"),
    ('{"text":"a"}\r', "ok"),
    ('  {"text":"a"}\t', "ok"),
    ("[1]", "not_object"),
    ("null", "not_object"),
    ("7", "not_object"),
    ('"x"', "not_object"),
]


def _frame(spark, lines):
    rows = [("F", "wiki_0", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "folder string, file string, line_no bigint, line string")


def test_cases_match_python_json(spark):
    for line, expected in CASES:
        assert line_status(line) == expected, line
    got = {r.line_no: r.status for r in L.parse_json_lines(_frame(spark, [c[0] for c in CASES])).collect()}
    for i, (line, expected) in enumerate(CASES):
        assert got[i + 1] == expected, (line, got[i + 1])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_statuses_match_brute_force(spark, which, request):
    sf = request.getfixturevalue(which)
    lines = table(spark, sf, "article_lines")
    got = {(r.folder, r.file, r.line_no): r for r in L.parse_json_lines(lines).collect()}
    src = lines.select("folder", "file", "line_no", "line").collect()
    assert len(got) == len(src)
    for r in src:
        g = got[(r.folder, r.file, r.line_no)]
        assert g.status == line_status(r.line), r.line[:200]
        if g.status in ("ok", "empty_text"):
            assert g.text == string_field(r.line, "text")
            assert g.url == string_field(r.line, "url")
        else:
            assert g.text is None and g.url is None


def test_rejects_written_and_counts(spark, sf001, tmp_dir):
    lines = table(spark, sf001, "article_lines")
    rejects = L.malformed_lines(lines, reject_path=f"{tmp_dir}/rejects")
    expected = [r for r in lines.collect() if line_status(r.line) in ("malformed", "not_object")]
    assert rejects.count() == len(expected)
    counts = {(r.folder, r.status): r.n_lines for r in L.line_status_counts(lines).collect()}
    assert sum(counts.values()) == lines.count()
    kept = L.drop_empty_text(lines)
    assert kept.count() == sum(1 for r in lines.collect() if line_status(r.line) == "ok")


def test_kept_without_url(spark, odd):
    import json

    lines = table(spark, odd, "article_lines")
    want = {}
    for r in lines.collect():
        if line_status(r.line) != "ok":
            continue
        v = json.loads(r.line)
        if "url" not in v:
            want[(r.folder, r.file, r.line_no)] = "no_url"
        elif v["url"] is not None and not isinstance(v["url"], str):
            want[(r.folder, r.file, r.line_no)] = "bad_url"
        elif not isinstance(v["text"], str):
            want[(r.folder, r.file, r.line_no)] = "bad_text"
    got = {(r.folder, r.file, r.line_no): r.problem for r in L.kept_without_url(lines).collect()}
    assert got == want


def test_text_length_quantiles_within_rank_error(spark, sf001):
    import math

    lines = table(spark, sf001, "article_lines")
    lengths = {}
    for r in lines.collect():
        text = string_field(r.line, "text")
        if line_status(r.line) == "ok" and text is not None:
            lengths.setdefault(r.folder, []).append(len(text))
    got = {r.folder: r for r in L.text_length_quantiles(lines).collect()}
    assert set(got) == set(lengths)
    for folder, values in lengths.items():
        values.sort()
        n = len(values)
        r = got[folder]
        assert (r.n_texts, r.max_chars) == (n, values[-1])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_line_status_counts_brute_force(spark, odd):
    lines = table(spark, odd, "article_lines")
    want = {}
    for r in lines.collect():
        key = (r.folder, line_status(r.line))
        n, files = want.get(key, (0, set()))
        want[key] = (n + 1, files | {r.file})
    got = {(r.folder, r.status): (r.n_lines, r.n_files) for r in L.line_status_counts(lines).collect()}
    assert got == {k: (n, len(f)) for k, (n, f) in want.items()}
