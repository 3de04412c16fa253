"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the subsequence kernel over three characters: characters
may stand apart, each skipped one lowers the weight, so ``idixot`` still
resembles ``idiot``. Nyström landmarks turn the kernel into a short feature
vector and a linear SVM separates words of toxic documents from ordinary ones.

Because the decision is linear in the landmarks and each kernel value is a sum
over character triples, the trained machine folds into one weight per triple.
Scoring is then exact and costs a few table look-ups per character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm import texthash as th

DECAY = 0.5
#: Distances between neighbouring characters of a triple.
STEPS = [(a, b) for a in (1, 2, 3) for b in (1, 2, 3)]
LANDMARKS = 512
#: Labelled documents per class, and words per class, that training uses at most.
SAMPLE_DOCS = 6_000
SAMPLE_WORDS = 8_000
#: Trainings, each after the first with the hardest ordinary words added.
ROUNDS = 5

_SKIP = 255
_EDGE = 63
#: A longer word is scored by its parts, each twice ``_STRIDE`` characters long.
_LONGEST = 64
_STRIDE = 12


def _character_classes() -> np.ndarray:
    """1-26 for Latin letters, 27-62 for other ones, 0 between words, 255 for characters to ignore."""
    table = np.full(65_536, _SKIP, np.uint8)
    for i in range(65_536):
        c = chr(i)
        if c.isspace():
            table[i] = 0
        elif c.isalpha():
            low = c.lower()[0]
            table[i] = ord(low) - 96 if "a" <= low <= "z" else 27 + ord(low) * 7 % 36
    for digits, letters in (("0134578", "oieastb"), ("@$!", "asi")):
        for d, letter in zip(digits, letters):
            table[ord(d)] = ord(letter) - 96
    return table


_CLASSES = _character_classes()


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(classes, word starts, word lengths, text of each word)`` of many texts.

    Words are laid out one after another, each between two boundary marks, which
    count as characters of their own. Punctuation inside a word is dropped and letters set apart by single spaces
    are joined, so ``i.d.i.o.t`` and ``i d i o t`` are read as one word.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    classes = np.where(codes < 65_536, _CLASSES[np.minimum(codes, 65_535)], np.uint8(27))
    # Where each text begins, counted in characters instead of bytes.
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    begin = lead[offsets]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(begin))
    keep = classes != _SKIP
    classes, text = classes[keep], text[keep]
    if len(classes) > 4:
        blank = classes == 0
        lone = blank[:-2] & ~blank[1:-1] & blank[2:]
        joined = np.zeros(len(classes), bool)
        joined[2:-2] = lone[:-2] & lone[2:]
        classes, text = classes[~joined], text[~joined]
    letter = classes > 0
    before, after = np.ones(len(classes), bool), np.ones(len(classes), bool)
    change = text[1:] != text[:-1]
    before[1:], after[:-1] = ~letter[:-1] | change, ~letter[1:] | change
    starts = np.flatnonzero(letter & before)
    lengths = np.flatnonzero(letter & after) + 3 - starts
    begin = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    laid = np.full(int(lengths.sum()), _EDGE, np.uint8)
    inner = np.ones(len(laid), bool)
    inner[begin] = inner[begin + lengths - 1] = False
    laid[inner] = classes[letter]
    return laid, begin, lengths, text[starts]


def _self_similarity() -> np.ndarray:
    """Kernel value with itself of a word of distinct letters, by length."""
    n = np.arange(_LONGEST + 1)
    total = sum(np.maximum(n - a - b, 0) * DECAY ** (2 * (a + b - 2)) for a, b in STEPS)
    return np.sqrt(np.maximum(total, 1.0)).astype(np.float32)


_NORM = _self_similarity()


def _triples(classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """``(position, triple code, weight)`` arrays, one set per pair of steps."""
    room = np.repeat((starts + lengths).astype(np.int32), lengths) - np.arange(len(classes), dtype=np.int32)
    padded = np.concatenate([classes, np.zeros(6, np.uint8)]).astype(np.int32)
    n = len(classes)
    for a, b in STEPS:
        code = padded[:n] << 12 | padded[a : n + a] << 6 | padded[a + b : n + a + b]
        yield code, (room > a + b) * np.float32(DECAY ** (a + b - 2))


@dataclass
class ToxicityModel:
    """Weight per character triple, bias, and the curve that turns margins into scores."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def word_margins(self, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Margin of each word. Text without spaces is a very long word: its most toxic part counts.

        Were such a word taken whole, many faint resemblances would add up to a verdict.
        """
        total = np.zeros(len(classes), np.float32)
        for code, weight in _triples(classes, starts, lengths):
            total += self.weights[code] * weight
        steps = np.where(lengths > _LONGEST, lengths // _STRIDE, 1)
        first = np.cumsum(steps) - steps
        word = np.repeat(np.arange(len(starts)), steps)
        step = np.arange(len(word)) - first[word]
        at = starts[word] + step * _STRIDE
        sums, sizes = np.add.reduceat(total, at), np.diff(at, append=len(total))
        # Neighbouring steps overlap by half; the last one is covered by the one before.
        paired = step < steps[word] - 1
        sums[paired] += sums[np.flatnonzero(paired) + 1]
        return np.maximum.reduceat(sums / _NORM[np.minimum(sizes + _STRIDE * paired, _LONGEST)], first) + self.bias

    def margins(self, texts: pa.Array) -> np.ndarray:
        """SVM margin of the most toxic word of each text; the bias if it has none."""
        out = np.full(len(texts), self.bias, np.float64)
        for first, data, offsets in th.text_chunks(texts):
            if not len(data):
                continue
            classes, starts, lengths, text = _words(data, offsets)
            if not len(starts):
                continue
            np.maximum.at(out, first + text, self.word_margins(classes, starts, lengths))
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -60, 60)))


def _pack(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(w) for w in words], np.int64)
    return np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths


def _kernel(words: list[bytes], landmarks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised kernel matrix, and the landmarks' triples that it was built from."""
    def triples(part):
        classes, starts, lengths = _pack(part)
        owner = np.searchsorted(starts, np.arange(len(classes)), side="right") - 1
        found = [(owner[w > 0], c[w > 0], w[w > 0]) for c, w in _triples(classes, starts, lengths)]
        who, code, weight = (np.concatenate(x) for x in zip(*found))
        return who, code, weight / _NORM[np.minimum(lengths, _LONGEST)][who]

    who, code, weight = triples(landmarks)
    codes, column = np.unique(code, return_inverse=True)
    table = np.zeros((len(codes) + 1, len(landmarks)), np.float32)
    np.add.at(table, (column, who), weight)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for first in range(0, len(words), 500):
        who, code, weight = triples(words[first : first + 500])
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        hit = codes[at] == code
        features = np.zeros((min(500, len(words) - first), len(codes)), np.float32)
        np.add.at(features, (who[hit], at[hit]), weight[hit])
        out[first : first + 500] = features @ table[:-1]
    return out, codes, table[:-1]


def _fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Linear SVM with squared hinge loss by Newton steps; the last coefficient is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * weight[active, None]
        new = np.linalg.solve(ridge * np.eye(len(w)) + a.T @ x[active], a.T @ y[active])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


def _fit(toxic: list[bytes], frequency: np.ndarray, ordinary: list[bytes]) -> ToxicityModel:
    """Train on words and fold the machine into triple weights.

    Toxic words count by the number of documents they occur in, ordinary ones
    alike, and both classes together the same.
    """
    words, n_toxic = toxic + ordinary, len(toxic)
    y = np.where(np.arange(len(words)) < n_toxic, 1.0, -1.0)
    weight = np.concatenate([len(ordinary) * frequency / frequency.sum(), np.ones(len(ordinary))])
    landmarks = words[: min(n_toxic, LANDMARKS // 2)] + words[n_toxic : n_toxic + LANDMARKS // 2]
    kernel, codes, table = _kernel(words, landmarks)
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks)[0].astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    w = _fit_svm(kernel @ root, y, weight)
    weights = np.zeros(64**3, np.float32)
    weights[codes] = table @ (root @ w[:-1])
    return ToxicityModel(weights, float(w[-1]))


def _word_margins(model: ToxicityModel):
    def run(batches):
        for batch in batches:
            words = batch.column("word").to_pylist()
            if words:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word"), pa.array(model.word_margins(*_pack(words)).astype(np.float64))], names=["word", "margin"]
                )

    return run


def _vocabulary(batches):
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, data, offsets in th.text_chunks(batch.column("text")):
            if not len(data):
                continue
            classes, starts, lengths, text = _words(data, offsets)
            seen = {(t, classes[s : s + n].tobytes()) for s, n, t in zip(starts, np.minimum(lengths, _LONGEST), text) if n > 4}
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for _, w in seen], pa.binary()), pa.array([int(toxic[first + t]) for t, _ in seen], pa.int64()),
                 batch.column("key").take(pa.array([first + t for t, _ in seen], pa.int64()))],
                names=["word", "toxic", "key"],
            )


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit the machine on labelled documents (``labels``: id and ``toxic``, 0 or 1).

    Uses at most ``SAMPLE_DOCS`` documents of each class, drawn by a hash of the
    id, and ``SAMPLE_WORDS`` words of each class. Rows with a null label or text
    are left out; a repeated text counts once, as toxic if any of its labels says so. Without toxic words that occur in several
    documents the model scores every text 0.
    """
    known = labels.where("toxic IN (0, 1)").select(F.col(id_col), F.col("toxic").cast("long").alias("toxic"))
    order = F.xxhash64(id_col)
    sample = known.where("toxic = 1").orderBy(order, id_col).limit(SAMPLE_DOCS).unionByName(
        known.where("toxic = 0").orderBy(order, id_col).limit(SAMPLE_DOCS)
    )
    chosen = (
        docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col)
        .where("text IS NOT NULL").groupBy("text").agg(F.max("toxic").alias("toxic"))
        .withColumn("key", F.xxhash64("text")).checkpoint()
    )
    n_toxic, n_clean = (chosen.where(f"toxic = {k}").count() for k in (1, 0))
    seen = chosen.mapInArrow(_vocabulary, "word binary, toxic long, key long").checkpoint()
    words = seen.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).checkpoint()
    least = max(3, round(0.01 * n_toxic))
    marked = f"t >= {least} AND t * {n_clean + 1} >= 10 * (c + 1) * {n_toxic}"
    # Copies of a toxic document also share its ordinary words. The most widespread
    # marked word of each document stands for it; words that never do so are dropped.
    suspects = F.broadcast(words.where(marked).orderBy(F.desc("t"), "word").limit(SAMPLE_WORDS).select("word", "t"))
    witness = seen.where("toxic = 1").join(suspects, "word").groupBy("key").agg(F.max(F.struct("t", "word")).alias("w"))
    toxic = witness.groupBy("w.word").agg(F.count(F.lit(1)).alias("t")).where("t > 1").orderBy(F.desc("t"), "word").collect()
    clean = words.where(f"c > 0 AND NOT ({marked})").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).collect()
    common = words.where(f"c > 0 AND NOT ({marked})").orderBy(F.desc("c"), "word").limit(SAMPLE_WORDS // 4).collect()
    if not toxic or not clean:
        return ToxicityModel(np.zeros(64**3, np.float32), -1.0, 0.0, -60.0)

    bad = [bytes(r.word) for r in toxic]
    ordinary = list(dict.fromkeys(bytes(r.word) for r in [*clean, *common]))
    model = None
    for _ in range(ROUNDS):
        if model is not None:
            # The ordinary words that the machine finds most toxic so far teach it the most.
            hard = words.where(f"c > 0 AND NOT ({marked})").mapInArrow(_word_margins(model), "word binary, margin double")
            hard = [bytes(r.word) for r in hard.orderBy(F.desc("margin"), "word").limit(SAMPLE_WORDS // 2).collect()]
            ordinary = list(dict.fromkeys([*hard, *ordinary]))
        model = _fit(bad, np.array([r.t for r in toxic], float), ordinary)

    def margins(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(model.margins(batch.column("text")))], names=["toxic", "margin"]
            )

    measured = chosen.mapInArrow(margins, "toxic long, margin double").collect()
    m, t = np.array([r.margin for r in measured]), np.array([r.toxic for r in measured], float)
    a, b = 1.0, 0.0
    for _ in range(50):  # logistic curve with a small penalty, as classes may separate fully
        p = 1 / (1 + np.exp(-np.clip(a * m + b, -60, 60)))
        x, s = np.stack([m, np.ones_like(m)]), p * (1 - p) + 1e-9
        step = np.linalg.solve((x * s) @ x.T + 0.01 * np.eye(2), x @ (t - p) - 0.01 * np.array([a, b]))
        a, b = a + step[0], b + step[1]
    model.slope, model.offset = float(a), float(b)
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    The whole text counts; null and empty texts get the score of a text without
    words. Existing columns named ``score`` or ``predicted`` are replaced.
    """
    docs = docs.drop("score", "predicted")
    kind = docs.select(F.col(text_col).alias("text"), F.lit(0.0).alias("score")).schema["score"].dataType
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(kind)
    def toxicity(texts):
        import pandas as pd

        return pd.Series(shared.value.scores(pa.array(texts, pa.string(), from_pandas=True)))

    scored = docs.withColumn("score", toxicity(F.col(text_col).cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the ids, never used for training."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score ``documents`` with a model trained on the labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scored = score(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
