"""The text operators against brute-force versions on small invented documents."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shardline.llm import decontaminate, near_duplicates, quality, repeated_spans, secret_ledger, site_lines, toxicity
from shardline.llm.grouping import components

DOCS = "doc_id long, text string, source string, id string"


def frame(spark, texts, source="s"):
    """Documents with an extra column whose name the operators use inside."""
    return spark.createDataFrame([(i, t, source, "extra") for i, t in enumerate(texts)], DOCS).repartition(3)


def words(rng, n, pool=400):
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


def copies(seed=1):
    """Texts with exact and edited copies, plus null, empty, blank and short ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "one", "One", "two words", "a b c d e", "A b c d e"]
    for _ in range(6):
        base = words(rng, rng.choice([8, 40, 200]))
        for edits in (0, 0, 1, 2, 5, 12):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(len(text))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(text))
    return texts


def test_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 90), (95, 100), (7, 7), (200, 201)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90, 200: 200, 201: 200}
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [None, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    if block:  # cut every group into small blocks, as a very large one would be
        monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 200)
    texts = copies()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 4 * both >= 3 * len(sets[i] | sets[j]) and group[i] != group[j]:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))
    ]
    assert near_duplicates.near_duplicates(frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("piece", [None, 400])
def test_repeated_spans_match_all_windows(spark, monkeypatch, piece):
    if piece:  # cut every text into small pieces, as a very long one would be
        monkeypatch.setattr(repeated_spans, "PIECE", piece)
    rng, length = random.Random(2), 150
    shared = " ".join(words(rng, 120))
    texts = [None, "", "short", "é" * 400, shared, shared[:149], shared[:150], "x" + shared[37:410] + "y" + shared[200:420]]
    texts += [" ".join(words(rng, 30)) + shared[a : a + n] + " ".join(words(rng, 30)) for a, n in ((0, 149), (5, 151), (90, 300))]
    texts.append(" ".join(words(rng, 600, 9000)))
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    # With small pieces, strings that occur three times already count as frequent.
    hot_rows = 2 if piece else repeated_spans.HOT_ROWS
    got = {r.doc_id: r for r in repeated_spans.repeated_spans(frame(spark, texts), length=length, hot_rows=hot_rows).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 2, bool)
        for s in range(len(d) - length + 1):
            if seen[d[s : s + length]] > 1:
                gone[s + 1 : s + length + 1] = True
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(d), int(gone.sum()), runs)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_toxicity_finds_gapped_insults(spark):
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(300):
        text = words(rng, 40, 3000)
        if i % 4 == 0:
            text.insert(rng.randrange(40), rng.choice(["idiot", "moron", "scumbag"]))
        texts.append(" ".join(text))
        labels.append((i, int(i % 4 == 0)))
    labels += [(1000, None), (1001, 1)]
    docs = frame(spark, texts)
    model = toxicity.train(docs.where("doc_id < 200"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = {r.doc_id: r.predicted for r in toxicity.score(docs, model).where("doc_id >= 200").collect()}
    assert sum(scored[i] == int(i % 4 == 0) for i in scored) >= 0.95 * len(scored)
    # Invented insults in disguise, and harmless or empty texts.
    assert (model.scores(pa.array(["you i.d.i.o.t", "an i d i o t", "idiiot"])) >= 0.3).all()
    assert (model.scores(pa.array([None, "", "w12 w15", "?!"])) < 0.3).all()
    # However long a harmless word is, it stays harmless, and it does not hide an insult.
    long = ["".join(f"w{chr(97 + rng.randrange(26))}{rng.randrange(3000)}" for _ in range(n)) for n in (12, 15, 100, 1000, 10_000)]
    assert (model.scores(pa.array(long)) < 0.3).all()
    assert (model.scores(pa.array([long[0] + " scumbag", "idiot " + long[3]])) >= 0.3).all()
    assert toxicity.score(docs.limit(0), model).count() == 0
    empty = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert (empty.scores(pa.array(["idiot"])) < 0.3).all()


def test_secrets_are_scanned_once(spark):
    # Invented credentials.
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [None, "", f"é token = '{digits}' {key}", f"PASSWORD:abcdef {key[:19]}", "secret=abc", f"é token = '{digits}' {key}"]
    docs = frame(spark, texts)
    ledger = secret_ledger.scan_unseen(docs).cache()
    assert ledger.count() == 4  # null and empty are one blob, and so are the copies
    found = {r.doc_id: [tuple(f) for f in r.findings] for r in secret_ledger.findings(docs, ledger).collect()}
    both = [("assign", 2, 43), ("hex", 11, 43), ("access", 45, 65)]
    assert found == {0: [], 1: [], 2: both, 3: [("assign", 0, 15)], 4: [], 5: both}
    assert secret_ledger.scan_unseen(docs, ledger).count() == 0
    assert secret_ledger.scan_unseen(docs, ledger.withColumn("rules", F.lit(0))).count() == 4


def test_secrets_of_rows_without_id_or_in_two_copies(spark):
    # Invented credentials.
    rows = [(None, "token=abcdef1"), (1, "token=abcdef2"), (1, "token=abcdef2"), (1, "token=abcdef3"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    ledger = secret_ledger.scan_unseen(docs).cache()
    assert ledger.count() == ledger.select("blob").distinct().count() == 4
    found = [(r.doc_id, len(r.findings)) for r in secret_ledger.findings(docs, ledger).collect()]
    assert sorted(found, key=str) == [(1, 1), (1, 1), (1, 1), (None, 0), (None, 1)]


def test_leaks_need_question_and_answer(spark):
    rng = random.Random(4)
    items = [(i, " ".join(words(rng, 20, 5000)) + ". " + " ".join(words(rng, 8, 5000)) + ".") for i in range(30)]
    filler = lambda n: " ".join(words(rng, n, 5000))
    texts = [None, "", filler(500), f"{filler(200)} {items[3][1].upper()} {filler(90)}", items[5][1], items[7][1].split(".")[0], f"{items[1][1]} {items[2][1]}"]
    table = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    rows = frame(spark, texts).select("doc_id", decontaminate.leaks(table, F.col("text")).alias("x")).collect()
    assert {r.doc_id: [x.item_id for x in r.x] for r in rows} == {0: [], 1: [], 2: [], 3: [3], 4: [5], 5: [], 6: [1, 2]}
    none = frame(spark, texts).where(F.size(decontaminate.leaks(table.limit(0), F.col("text"))) > 0)
    assert none.count() == 0


@pytest.mark.parametrize("end", ["\n    )", ". !!", ". :)\n  }\n  }"])
def test_items_may_end_without_a_word(end):
    rng = random.Random(9)
    question, answer, single = (" ".join(words(rng, n, 5000)) for n in (20, 8, 20))
    index = decontaminate.ItemIndex([(1, f"{question}. {answer}{end}"), (2, f"{single}{end}")], 0.5, 5)
    found = index.leaks(pa.array([f"{question}. {answer}{end}", f"{single}{end}", question]))
    assert [[x["item_id"] for x in row] for row in found] == [[1], [2], []]


def test_block_bounds_lose_no_item():
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, 25, 300))) for i in range(40)]
    index = decontaminate.ItemIndex(items, 0.5, 5)
    text = " ".join(x for _, x in items[::3])
    assert {r["item_id"] for r in index.leaks(pa.array([text]))[0]} == set(range(0, 40, 3))


def test_site_lines(spark):
    rows = [(i, f"menu\nbody {i}\n menu ", "a") for i in range(12)] + [(20 + i, "menu", "b") for i in range(3)]
    rows += [(30, "menu", "a"), (31, None, "a"), (32, "", None), (33, "menu\n\nother", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in site_lines.drop_site_lines(docs, max_share=0.5).collect()}
    assert got == {i: f"body {i}" for i in range(12)} | {20: "menu", 21: "menu", 22: "menu", 30: "", 31: None, 32: "", 33: "\nother"}


def test_site_lines_of_odd_rows(spark):
    # Columns with any names, rows without id and one id on two sites.
    rows = [(i, f"menu\nbody {i}", "a", 1, 2, "x") for i in range(9)] + [(None, "menu\nno id", "a", 1, 2, "x")] * 2 + [(3, "menu\nother", "b", 1, 2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _drop int, _id int, `a.b` string")
    out = site_lines.drop_site_lines(docs)
    assert out.columns == docs.columns
    got = sorted((r.doc_id or -1, r.text, r.source, r._drop) for r in out.collect())
    assert got == sorted([(i or -1, f"body {i}", "a", 1) for i in range(9)] + [(-1, "no id", "a", 1)] * 2 + [(3, "menu\nother", "b", 1)])
    assert site_lines.drop_site_lines(docs.limit(0)).count() == 0


def test_spans_and_groups_of_odd_rows(spark):
    rng = random.Random(12)
    text, other = (" ".join(words(rng, 200, 9000)) for _ in range(2))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (None, other), (5, None)], "doc_id long, text string")
    spans = repeated_spans.repeated_spans(docs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in spans) == sorted(
        [(0, len(text), len(text)), (4, len(text), len(text)), (4, len(text), len(text)), (0, len(other), 0), (5, 0, 0)]
    )
    assert "texts_" not in " ".join(r.tableName for r in spark.sql("SHOW TABLES").collect())
    groups = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in groups) == [(0, 0, True), (0, 0, True), (4, 4, True), (4, 4, True), (5, 5, True)]
    for operator in (repeated_spans.repeated_spans, near_duplicates.near_duplicates):
        assert operator(docs.limit(0)).count() == 0


def test_menus_of_small_sites_go(spark):
    rows = [(10 * site + i, f"menu {site}\nbody {site} {i}", f"site {site}") for site in range(2, 10) for i in range(site)]
    got = {r.doc_id: r.text for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: text if i < 30 else text.split("\n")[1] for i, text, _ in rows}


def test_copies_of_a_page_are_no_boilerplate(spark):
    """A document in 1,000 copies, half of them edited, leaves one whole text and no menu."""
    rng = random.Random(8)
    article = [words(rng, 40, 5000) for _ in range(6)]
    texts = []
    for i in range(1000):
        lines = [list(line) for line in article]
        if i % 2:
            lines[rng.randrange(6)][rng.randrange(40)] = f"x{i}"
        texts.append("\n".join(["home | news | contact", *map(" ".join, lines)]))
    bodies = [" ".join(words(rng, 30, 5000)) for _ in range(200)]
    texts += [f"home | news | contact\n{body}" for body in bodies]
    cleaned = site_lines.drop_site_lines(frame(spark, texts)).cache()
    groups = near_duplicates.near_duplicates(cleaned).where("kept").select("doc_id")
    kept = {r.doc_id: r.text for r in cleaned.join(groups, "doc_id").collect()}
    assert kept == {0: "\n".join(map(" ".join, article))} | {1000 + i: body for i, body in enumerate(bodies)}


def test_resampling_prefers_target_text(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, 60) if i % 5 else [f"j{rng.randrange(50)}" for _ in range(60)]) for i in range(400)] + [None, "", " "]
    drawn = {r.doc_id for r in quality.resample(frame(spark, texts), F.expr("doc_id % 5 = 1"), share=0.8).collect()}
    assert len(drawn) == 320 and sum(i % 5 > 0 for i in drawn) >= 315
    keys = spark.range(5000).select("id", (F.col("id") % 700).cast("double").alias("key"))
    top = quality.largest(keys, "key", 1234)
    assert top.count() == 1234 and top.agg(F.sum("key")).first()[0] == sum(sorted((i % 700 for i in range(5000)), reverse=True)[:1234])
