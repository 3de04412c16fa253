"""SentencePiece encoding and decoding with N-best segmentations.

A text's possible segmentations form a lattice of vocabulary pieces. A forward
Viterbi pass gives the best score of reaching every position. Those scores are
the exact remaining cost for an A* search from the end of the text backwards, so
its n-th completed path is the n-th best segmentation.

Pieces never continue past a space, nor past a character that no longer piece
holds, so the lattice falls apart there into words. The forward pass runs over
all new words of a batch at once and also gives what each word's second best
segmentation loses. A text's alternatives are those that lose the least in one
word, so only the words with the smallest losses are searched backwards.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Segmentations kept: the best one and two alternatives.
N_BEST = 3
#: Longer words are searched on their own, not together with the others.
WIDEST = 48
#: Characters encoded together.
CHUNK = 1_000_000
#: Words remembered by a Python worker before it starts afresh.
REMEMBERED = 100_000
ENCODED = "struct<ids: array<int>, score: double, alternatives: array<struct<score: double, first: int, dropped: int, ids: array<int>>>, round_trip: boolean>"
_ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("first", pa.int32()), ("dropped", pa.int32()), ("ids", pa.list_(pa.int32()))]))


class PieceLattice:
    """Encoder and decoder over the pieces of a SentencePiece model file.

    A unigram model's scores are log-probabilities and used as they are. A BPE
    model stores merge ranks instead; they are read as log-probabilities under
    Zipf's law. Characters without a piece become their UTF-8 byte pieces.
    """

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.text_of: list[bytes] = []
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes: list[tuple[int, float]] = [(model.unk_id(), -100.0)] * 256
        size = model.vocab_size()
        ranks = min(model.get_score(i) for i in range(size)) < -1_000
        for i in range(size):
            piece, score = model.id_to_piece(i), model.get_score(i)
            score = -math.log(2 - score) if ranks else score
            if model.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = (i, -math.log(size))
                self.text_of.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.text_of.append(b"")
            else:
                self.pieces[piece] = (i, score)
                self.text_of.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("pieces that continue past a space are not supported")
        inner = {c for piece in self.pieces if len(piece) > 1 for c in piece} - {SPACE}
        inner_class = f"[{''.join(map(re.escape, sorted(inner)))}]" if inner else "(?!)"
        self.word = re.compile(f"{SPACE}+{inner_class}*|{inner_class}+|.", re.S)
        # Longest piece by its last two characters, so few strings are looked up in vain.
        self.longest: dict[str, int] = {}
        for piece in self.pieces:
            self.longest[piece[-2:]] = max(len(piece), self.longest.get(piece[-2:], 1))
        self._build_trie(inner | {SPACE})
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.searched: dict[str, list[tuple[float, list[int]]]] = {}

    def _build_trie(self, letters: set[str]) -> None:
        """Trie of the pieces as one sorted array of ``parent node * letters + letter``; a node is its rank."""
        letters = sorted(c for c in letters if c in self.pieces)
        self.n_letters = len(letters) + 1
        self.letter = np.zeros(0x110000, np.int16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, self.n_letters)
        number = {c: i for i, c in enumerate(letters, 1)}
        inside = [p for p in self.pieces if all(c in number for c in p)]
        nodes, keys = {"": 0}, [-1]
        for size in range(1, max(map(len, inside), default=0) + 1):
            prefixes = {p[:size] for p in inside if len(p) >= size}
            for key, prefix in sorted((nodes[p[:-1]] * self.n_letters + number[p[-1]], p) for p in prefixes):
                nodes[prefix] = len(keys)
                keys.append(key)
        self.keys = np.array([*keys, np.iinfo(np.int64).max])
        found = [self.pieces.get(prefix, (-1, -math.inf)) for prefix in nodes]
        self.node_id = np.array([i for i, _ in found], np.int32)
        self.node_score = np.array([score for _, score in found])
        self.node_size = np.array([len(prefix) for prefix in nodes])

    def ending_at(self, text: str, end: int) -> list[tuple[int, float, tuple[int, ...]]]:
        """``(start, score, ids)`` of the pieces that end at a position, longest first."""
        found = []
        for start in range(max(end - self.longest.get(text[max(end - 2, 0) : end], 1), 0), end):
            piece = self.pieces.get(text[start:end])
            if piece:
                found.append((start, piece[1], (piece[0],)))
        if text[end - 1] not in self.pieces:
            spelled = [self.bytes[b] for b in text[end - 1].encode()]
            found.append((end - 1, sum(s for _, s in spelled), tuple(i for i, _ in spelled)))
        return found

    def best(self, text: str, n: int = N_BEST) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations ``(score, ids)`` of a text, best first.

        Of equal ones, that with the longer last differing piece comes first.
        """
        ahead = [0.0]
        for end in range(1, len(text) + 1):
            ahead.append(max(ahead[start] + score for start, score, _ in self.ending_at(text, end)))
        # Entries: what the path loses, their order, where it goes on, and the ids after that place.
        agenda: list[tuple] = [(0.0, 0, len(text), None)]
        found, order = [], 0
        while agenda and len(found) < n:
            loss, _, end, path = heapq.heappop(agenda)
            while end:
                edges = [(ahead[end] - (ahead[start] + score), start, ids) for start, score, ids in self.ending_at(text, end)]
                best = min(edges, key=lambda e: e[0])
                for edge in edges:
                    if edge is not best:
                        order += 1
                        heapq.heappush(agenda, (loss + edge[0], order, edge[1], (edge[2], path)))
                if len(agenda) > 16 * n:  # No more than n of them can be among the best n.
                    agenda = heapq.nsmallest(n, agenda)
                end, path = best[1], (best[2], path)
            ids: list[int] = []
            while path:
                ids.extend(path[0])
                path = path[1]
            found.append((ahead[-1] - loss, ids))
        return found

    def learn(self, words: set[str]) -> None:
        """Remember ``(ids, score, loss of the second best)`` of new words, all in one forward pass."""
        words = sorted(words, key=len, reverse=True)
        codes = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        alone = (sizes > WIDEST) | (np.minimum.reduceat(codes, bounds[:-1]) == 0)
        for i in np.flatnonzero(alone):
            found = self.best(words[i], 2)
            loss = found[0][0] - found[1][0] if len(found) > 1 else math.inf
            self.known[words[i]] = np.array(found[0][1], np.int32).tobytes(), found[0][0], loss
        rest = np.flatnonzero(~alone)
        for at in range(0, len(rest), 20_000):
            part = rest[at : at + 20_000]
            self._learn_together([words[i] for i in part], sizes[part], codes, bounds[part])

    def _learn_together(self, words: list[str], sizes: np.ndarray, codes: np.ndarray, begins: np.ndarray) -> None:
        """Forward pass over words, longest first, that consist of single-piece letters."""
        n, width = len(words), int(sizes[0])
        place = np.arange(width + 1)[:, None]
        letters = np.where(place < sizes, codes[np.minimum(begins + place, len(codes) - 1)], 0)
        ahead, second = np.full((width + 1, n), -np.inf), np.full((width + 1, n), -np.inf)
        last = np.zeros((width + 1, n), np.int32)
        ahead[0] = 0
        for start in range(width):
            row = np.arange(np.searchsorted(-sizes, -start))
            node, end = np.zeros(len(row), np.int64), start
            while True:
                key = node * self.n_letters + letters[end, row]
                node = np.searchsorted(self.keys, key)
                alive = self.keys[node] == key
                row, node, end = row[alive], node[alive], end + 1
                if not len(row):
                    break
                total, before = ahead[start, row] + self.node_score[node], ahead[end, row]
                better = total > before
                second[end, row] = np.maximum(second[end, row], np.minimum(total, before))
                ahead[end, row] = np.maximum(total, before)
                last[end, row[better]] = node[better]
        row, end, loss, steps = np.arange(n), sizes.copy(), np.full(n, np.inf), []
        while len(row):
            node = last[end, row]
            loss[row] = np.minimum(loss[row], ahead[end, row] - second[end, row])
            steps.append((row, self.node_id[node]))
            end = end - self.node_size[node]
            row, end = row[end > 0], end[end > 0]
        owner = np.concatenate([r for r, _ in reversed(steps)])
        ids = np.concatenate([i for _, i in reversed(steps)])[np.argsort(owner, kind="stable")].tobytes()
        cuts = (4 * np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])).tolist()
        scores = ahead[sizes, np.arange(n)].tolist()
        self.known.update(zip(words, zip((ids[a:b] for a, b in zip(cuts, islice(cuts, 1, None))), scores, loss.tolist())))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, float, list[dict]]]:
        """``(ids, score, alternatives)`` of every text.

        An alternative replaces ``dropped`` ids from ``first`` on by its ``ids``.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.searched.clear()
        split = [self.word.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        if new:
            self.learn(new)
        return [self._join(words) for words in split]

    def _join(self, words: list[str]) -> tuple[np.ndarray, float, list[dict]]:
        known = self.known
        chosen = [known[w] for w in words]
        parts = [c[0] for c in chosen]
        score, places = math.fsum([c[1] for c in chosen]), []
        for _, word in heapq.nsmallest(N_BEST - 1, [(known[w][2], w) for w in set(words)]):
            if word not in self.searched:
                self.searched[word] = self.best(word)
            (top, _), *others = self.searched[word]
            at = -1
            for _ in range(min(N_BEST - 1, words.count(word))):
                at = words.index(word, at + 1)
                places.extend((top - s, at, ids) for s, ids in others)
        alternatives = [
            {"score": score - loss, "first": len(b"".join(parts[:at])) // 4, "dropped": len(parts[at]) // 4, "ids": ids}
            for loss, at, ids in sorted(places)[: N_BEST - 1]
        ]
        return np.frombuffer(b"".join(parts), np.int32), score, alternatives

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, without the space put before it."""
        return b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_LOADED: dict[str, PieceLattice] = {}


def _lattice(name: str) -> PieceLattice:
    if name not in _LOADED:
        _LOADED[name] = PieceLattice(SparkFiles.get(name))
    return _LOADED[name]


def _ship(spark: SparkSession, model_file: str) -> str:
    """Send the model file to every executor."""
    spark.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts) if parts else np.empty(0, np.int32))


def _encoded(lattice: PieceLattice, texts: list[str]) -> pa.StructArray:
    rows = lattice.encode(texts)
    same = [lattice.decode(ids) == text for (ids, _, _), text in zip(rows, texts)]
    columns = [_lists([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.float64()), pa.array([r[2] for r in rows], _ALTERNATIVES), pa.array(same, pa.bool_())]
    return pa.StructArray.from_arrays(columns, names=["ids", "score", "alternatives", "round_trip"])


def encode(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Struct column of piece ids, their score and the next best segmentations.

    Null and empty texts have no ids. Nothing is normalised, so decoding gives
    every text back exactly, except that the character U+2581, which stands for
    a space in the vocabulary, comes back as a space. The ids are decoded at
    once, and ``round_trip`` tells whether they gave the text back.
    """
    name = _ship(spark, model_file)

    @F.arrow_udf(ENCODED)
    def run(texts: pa.Array) -> pa.Array:
        lattice, done, held, size = _lattice(name), [], [], 0
        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= CHUNK:
                done.append(_encoded(lattice, held))
                held, size = [], 0
        return pa.concat_arrays([*done, _encoded(lattice, held)])

    return run(text.cast("string"))


def decode(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """Text of a column of piece ids; null and empty lists give an empty text."""
    name = _ship(spark, model_file)

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        lattice = _lattice(name)
        return pa.array([lattice.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists], pa.string())

    return run(ids)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every document and whether decoding them gives its text back.

    Returns the id, ``n_pieces``, ``ids``, ``score``, ``alternatives`` and
    ``round_trip``. Other columns are ignored; repeated rows give repeated rows.
    """
    pieces = encode(docs.sparkSession, F.col(text_col), model_file)
    encoded = docs.select(F.col(id_col), pieces.alias("_pieces"))
    return encoded.select(id_col, F.size("_pieces.ids").alias("n_pieces"), "_pieces.*")


def default_model() -> str:
    """The BPE model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_model())
