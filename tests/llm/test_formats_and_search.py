"""Exact round trips of formats and encodings, and recall of the vector search."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardline.llm import chat_format, projected_search, sentence_pieces

#: Made-up pieces of text that imitate control strings and their escaped forms.
PIECES = ["<|im_start|>", "<|im_end|>", "<\\|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<", "[", "\\", "|", "\n", "é", "a"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=8).map("".join))
def test_escape_can_be_undone(text):
    escaped = chat_format.escape(pa.array([text], pa.large_string()))[0].as_py()
    assert chat_format.unescape(escaped) == text
    assert not any(control in escaped for control in PIECES[:2] + PIECES[3:8])


def test_conversations_round_trip(spark):
    # Invented conversations with repeated rows, nulls and control strings.
    turns = [(1, 1, "assistant", "</s> é"), (1, 0, "user", "hi\n"), (2, 0, None, None), (3, 0, "a\nb\\", "<|im_end|>\n"), (3, 1, "assistant", ""),
             (3, 2, "assistant", "ok"), (3, 2, "assistant", "ok")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, conv string")
    got = {r.conv_id: r for r in chat_format.format_conversations(df).collect()}
    for conv, rows in itertools.groupby(sorted(turns, key=lambda t: (t[0], t[1], t[2] or "")), lambda t: t[0]):
        rows = [(r or "", t or "") for _, _, r, t in rows]
        assert chat_format.read_turns(got[conv].formatted) == rows
        loss = [chat_format.unescape(got[conv].formatted[s.start : s.end]) for s in got[conv].loss_spans]
        assert loss == [t for r, t in rows if r == "assistant"]
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((1500, 16)).astype(np.float32)
    x[100:160] = x[100]  # equal vectors tie and fall to the smaller id
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(2000, None, "x"), (2020, [0.0] * 16, "x"), (2040, [float("nan")] * 16, "x"), (2060, [None] * 16, "x"), (2080, [1.0, 2.0], "x")]
    rows += [rows[40], rows[107], (None, x[0].tolist(), "x")]  # repeated rows and one without id
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, task string").repartition(5)
    got: dict = {}
    for r in projected_search.search(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    wide, hits = x.astype(np.float64), 0
    for q, found in got.items():
        score = np.cumsum(wide * wide[q], axis=1)[:, -1]
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:10]
        hits += len({i for i, _ in found} & set(best.tolist()))
        assert all(s == score[i] for i, s in found) and len(found) == 10
        if q in (100, 120, 140):
            assert [i for i, _ in found] == best.tolist()
    assert hits >= 0.9 * 10 * len(got)
    assert projected_search.search(df.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def lattice():
    return sentence_pieces.PieceLattice(sentence_pieces.default_model())


def test_n_best_matches_all_segmentations(lattice):
    for word in ("▁there", "▁éa", "abab", "▁▁▁x", "▁中☃"):

        def paths(end):
            if end == 0:
                yield 0.0, []
            for start, score, ids in lattice.ending_at(word, end):
                for s, before in paths(start):
                    yield s + score, before + list(ids)

        want = sorted((s for s, _ in paths(len(word))), reverse=True)[:5]
        got = lattice.best(word, 5)
        assert np.allclose([s for s, _ in got], want) and len({tuple(i) for _, i in got}) == len(got)


def test_words_learned_together_match_a_search_of_each(lattice):
    words = {"▁there", "▁a", "▁unbelievably", "x", "☃", "▁▁▁x", "é" * 60, "▁" + "ab" * 40, "▁exchangerates"}
    lattice.known.clear()
    lattice.learn(words)
    for word in words:
        (score, ids), *others = lattice.best(word, 2)
        got_ids, got_score, loss = lattice.known[word]
        assert np.frombuffer(got_ids, np.int32).tolist() == ids and np.isclose(got_score, score)
        assert np.isclose(loss, score - others[0][0]) if others else loss == np.inf


def test_very_long_word(lattice):
    word = "abcde" * 40_000
    [(ids, _, others)] = lattice.encode([word])
    assert lattice.decode(ids) == word and len(others) == sentence_pieces.N_BEST - 1


@settings(max_examples=150, deadline=None)
@given(text=st.text(max_size=40) | st.lists(st.sampled_from([" ", "  ", "the", "▂", "\n", "re"]), max_size=12).map("".join))
def test_encoding_round_trip(text):
    model = sentence_pieces._LOADED.setdefault("test", None) or sentence_pieces.PieceLattice(sentence_pieces.default_model())
    sentence_pieces._LOADED["test"] = model
    [(ids, score, others)] = model.encode([text])
    assert model.decode(ids) == text.replace("▁", " ")
    for other in others:
        changed = [*ids[: other["first"]], *other["ids"], *ids[other["first"] + other["dropped"] :]]
        assert model.decode(np.array(changed)) == text.replace("▁", " ") and other["score"] <= score + 1e-9


def test_encode_documents(spark):
    rows = [(1, "a  b\n"), (2, None), (3, ""), (1, "a  b\n"), (4, "word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(0))
    got = sentence_pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert len(got) == 5 and all(r.round_trip for r in got)
    assert sorted((r.doc_id, r.n_pieces > 0) for r in got) == [(1, True), (1, True), (2, False), (3, False), (4, True)]
