"""Benchmark decontamination: a BM25 index of test items queried by every training passage.

The test items form a small inverted index. Every passage of every document is
a query, and all items whose BM25 score reaches a share of their own full score
are retrieved. Block-max WAND makes that cheap: a passage's rare terms must add
up to enough at best, then its best possible score per block of items must, and
only then are the block's items scored. All three bounds are exact.

A retrieved item counts as leaked when word runs of both its question and its
answer, the last sentence, stand in the passage.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm import texthash as th

K1, B = 1.2, 0.75
#: Items per block of the index.
BLOCK = 8
#: Largest test set, in characters, that is sent to every executor.
INDEX_CHARS = 100_000_000
LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"

#: Bytes as they are compared: A-Z in lower case, ASCII punctuation as spaces.
_FOLD = np.array([ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)] + list(range(128, 256)), np.uint8)


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts and the first word of each."""
    data, offsets = th.text_buffers(texts)
    data = _FOLD[data]
    starts, ends, first = th.word_spans(data, offsets)
    return th.span_hashes(data, starts, ends), first


def _runs(words: np.ndarray, width: int) -> set[bytes]:
    width = min(width, len(words))
    return {words[i : i + width].tobytes() for i in range(len(words) - width + 1)} if width else set()


class ItemIndex:
    """Inverted index with normalised BM25 impacts and block maxima."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, width: int) -> None:
        self.threshold, self.width = threshold, width
        terms, first = _term_hashes(pa.array([text for _, text in items], pa.large_string()))
        lengths = np.diff(first)
        self.ids = np.array([i for i, _ in items], np.int64)
        self.parts = []
        for (_, text), lo, hi in zip(items, first[:-1], first[1:]):
            # The answer is the last sentence with a word, or the last quarter of a text of one sentence.
            cut = [m.end() for m in re.finditer(r"[.!?\n]+\s+(?=\S)", text)]
            sizes = (len(_term_hashes(pa.array([text[at:]]))[0]) for at in reversed(cut))
            answer = next((n for n in sizes if n), max(1, (hi - lo) // 4))
            words = terms[lo:hi]
            self.parts.append((_runs(words[: max(len(words) - answer, 1)], width), _runs(words[len(words) - answer :], width)))
        item = np.repeat(np.arange(len(items)), lengths)
        pairs, tf = np.unique(np.stack([terms, item.astype(np.uint64)]), axis=1, return_counts=True)
        self.terms, start, df = np.unique(pairs[0], return_index=True, return_counts=True)
        self.posting_items = pairs[1].astype(np.int64)
        idf = np.log(1 + (len(items) - df + 0.5) / (df + 0.5))
        scale = K1 * (1 - B + B * lengths / max(lengths.mean(), 1)) if len(items) else np.empty(0)
        impact = np.repeat(idf, df) * tf * (K1 + 1) / (tf + scale[self.posting_items])
        self.impact = impact / np.bincount(self.posting_items, impact, len(items))[self.posting_items]
        self.start = np.append(start, len(self.impact))
        block = self.posting_items // BLOCK
        owner = np.repeat(np.arange(len(df)), df)
        key, at = np.unique(owner * (len(items) // BLOCK + 1) + block, return_index=True)
        self.blocks, self.block_max = block[at], np.maximum.reduceat(self.impact, at) if len(at) else self.impact
        self.block_start = np.searchsorted(key, np.arange(len(df) + 1) * (len(items) // BLOCK + 1))
        best = np.maximum.reduceat(self.impact, start) if len(start) else self.impact
        # The commonest terms that cannot reach half the threshold by themselves need not be present.
        common = np.argsort(-df, kind="stable")
        optional = common[np.cumsum(best[common]) < threshold / 2]
        self.required = best.copy()
        self.required[optional] = 0
        self.least = threshold - best[optional].sum()
        self.passage = max(64, 2 * int(lengths.max(initial=0)))

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, data, offsets in th.text_chunks(texts):
            for text, item, score, question, answer in self._chunk(data, offsets):
                out[row + text].append({"item_id": item, "score": score, "question_overlap": question, "answer_overlap": answer})
        return out

    def _chunk(self, data: np.ndarray, offsets: np.ndarray):
        data = _FOLD[data]
        starts, ends, first = th.word_spans(data, offsets)
        if not len(starts) or not len(self.terms):
            return
        words = th.span_hashes(data, starts, ends)
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words)
        # Passages overlap by half, so an item lies in one of them whole.
        step = self.passage // 2
        count = np.maximum(-(-np.diff(first) // step) - 1, 1)
        base = np.concatenate([[0], np.cumsum(count)])
        text = np.searchsorted(first, known, side="right") - 1
        place = (known - first[text]) // step
        later, earlier = place < count[text], place > 0
        window = np.concatenate([(base[text] + place)[later], (base[text] + place - 1)[earlier]])
        key = np.unique(window * len(self.terms) + np.concatenate([term[known][later], term[known][earlier]]))
        window, term = key // len(self.terms), key % len(self.terms)

        keep = np.bincount(window, self.required[term], base[-1])[window] >= self.least - 1e-9
        window, term = window[keep], term[keep]
        owner, at = self._postings(term, self.block_start)
        blocks = len(self.ids) // BLOCK + 1
        cells, cell = np.unique(window[owner] * blocks + self.blocks[at], return_inverse=True)
        cells = cells[np.bincount(cell, self.block_max[at], len(cells)) >= self.threshold - 1e-9] if len(cells) else cells
        keep = np.isin(window, cells // blocks)
        window, term = window[keep], term[keep]
        owner, at = self._postings(term, self.start)
        items = self.posting_items[at]
        keep = np.isin(window[owner] * blocks + items // BLOCK, cells)
        hits, hit = np.unique(window[owner][keep] * len(self.ids) + items[keep], return_inverse=True)
        if not len(hits):
            return
        scores = np.bincount(hit, self.impact[at][keep], len(hits))
        best: dict[tuple[int, int], tuple] = {}
        runs: dict[tuple[int, int], set[bytes]] = {}
        for found, score in zip(hits[scores >= self.threshold], scores[scores >= self.threshold]):
            window, item = divmod(int(found), len(self.ids))
            text = int(np.searchsorted(base, window, side="right")) - 1
            lo = first[text] + (window - base[text]) * step
            passage = words[lo : min(lo + self.passage, first[text + 1])]
            shares = []
            for part in self.parts[item]:
                width = len(next(iter(part), b"")) // 8
                if (window, width) not in runs:
                    runs[window, width] = _runs(passage, width)
                shares.append(len(part & runs[window, width]) / max(len(part), 1))
            if min(shares) >= 0.5:
                best[text, item] = max(best.get((text, item), ()), (float(score), *shares))
        for (text, item), values in sorted(best.items()):
            yield text, int(self.ids[item]), *values

    @staticmethod
    def _postings(term: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every posting of the given terms: the term's place in ``term``, and its own."""
        n = start[term + 1] - start[term]
        owner = np.repeat(np.arange(len(term)), n)
        return owner, np.arange(n.sum()) + np.repeat(start[term] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)


def leaks(items: DataFrame, text: Column, threshold: float = 0.5, width: int = 5, id_col: str = "item_id", text_col: str = "text") -> Column:
    """Column of the test items that leaked into ``text``, an empty list for clean texts.

    ``threshold`` is the share of its own BM25 score that an item must reach in
    a passage; half of the ``width``-word runs of its question and of its answer
    must be there too. Items without words and null texts match nothing.
    The items are collected: a test set of more than ``INDEX_CHARS`` is refused.
    """
    usable = items.where(F.col(id_col).isNotNull() & F.col(text_col).rlike(r"[^\x00-\x2F\s]"))
    size = usable.agg(F.sum(F.length(text_col))).first()[0] or 0
    if size > INDEX_CHARS:
        raise ValueError(f"the test items hold {size} characters, more than {INDEX_CHARS}; split them and join the results")
    rows = [(int(r[0]), r[1]) for r in usable.select(F.col(id_col), F.col(text_col)).orderBy(id_col, text_col).collect()]
    index = items.sparkSession.sparkContext.broadcast(ItemIndex(rows, threshold, width))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

    @F.arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(index.value.leaks(texts), kind)

    return find(text.cast("string"))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with the item."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return docs.select("doc_id", F.explode(leaks(items, F.col("text"))).alias("leak")).select("doc_id", "leak.*")
