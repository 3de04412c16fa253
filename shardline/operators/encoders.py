"""Text encoders behind one registry, loaded lazily and cached per Python worker.

* ``multi-qa-mpnet-base-dot-v1``: the sentence-transformers model, loaded from
  local files only (no downloads). It needs ``sentence_transformers`` on the
  executors; without it the job raises instead of substituting anything.
* ``hash-64``: a deterministic test encoder without semantic meaning. It
  lower-cases the text, takes the first 512 runs of letters and digits, and
  for each adds ``1 - 2 * ((h >> 6) & 1)`` at position ``h % 64``, ``h`` being
  the first 8 hex digits of the token's UTF-8 MD5; the sum is divided by the
  token count in double precision and stored as float32. It exercises the same
  batch path as a real model.

Half precision runs the real model in float16; for ``hash-64`` it rounds the
output to float16. Either way vectors are widened back to float32.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np

MPNET = "multi-qa-mpnet-base-dot-v1"
HASH64 = "hash-64"
ENCODERS = (MPNET, HASH64)

_TOKEN = re.compile(r"[^\W_]+")
_CACHE: dict[tuple, object] = {}


def check_encoder(name: str) -> None:
    """Raise before any work when ``name`` is not a known encoder."""
    if name not in ENCODERS:
        raise ValueError(f"Model {name} not found; known encoders: {', '.join(ENCODERS)}")


class HashEncoder:
    """The ``hash-64`` test encoder."""

    width = 64
    max_tokens = 512

    def __init__(self, half: bool = False):
        self.half = half
        self._slots: dict[str, tuple[int, float]] = {}

    def _slot(self, token: str) -> tuple[int, float]:
        slot = self._slots.get(token)
        if slot is None:
            h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
            slot = (h % self.width, 1.0 - 2.0 * ((h >> 6) & 1))
            if len(self._slots) < 1_000_000:
                self._slots[token] = slot
        return slot

    def tokens(self, text: str) -> list[str]:
        return _TOKEN.findall(text.lower())

    def count_tokens(self, texts: list[str]) -> list[int]:
        return [len(self.tokens(t)) for t in texts]

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.width), dtype=np.float64)
        for i, text in enumerate(texts):
            toks = self.tokens(text)[: self.max_tokens]
            for tok in toks:
                pos, sign = self._slot(tok)
                out[i, pos] += sign
            out[i] /= max(len(toks), 1)
        vecs = out.astype(np.float32)
        if self.half:
            vecs = vecs.astype(np.float16).astype(np.float32)
        return vecs


class SentenceEncoder:
    """A sentence-transformers model read from local files."""

    def __init__(self, name: str, half: bool = False):
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as err:  # the library is an optional executor dependency
            raise RuntimeError(
                f"encoder {name} needs the sentence_transformers package on every executor"
            ) from err
        model = SentenceTransformer(
            name, local_files_only=True, tokenizer_kwargs={"clean_up_tokenization_spaces": False}
        )
        device = _task_gpu()
        if device is not None:
            model = model.to(device)
        model.eval()
        if half:
            model = model.half()
        self.model = model
        self.width = model.get_sentence_embedding_dimension()
        self.max_tokens = model.max_seq_length

    def count_tokens(self, texts: list[str]) -> list[int]:
        enc = self.model.tokenizer(list(texts), add_special_tokens=True, truncation=False)
        return [len(ids) for ids in enc["input_ids"]]

    def encode(self, texts: list[str]) -> np.ndarray:
        vecs = self.model.encode(list(texts), batch_size=len(texts), show_progress_bar=False)
        return np.asarray(vecs, dtype=np.float32)


def _task_gpu() -> str | None:
    """The CUDA device Spark assigned to this task, if any (``spark.task.resource.gpu.amount``)."""
    try:
        import torch
    except ImportError:
        return None
    if not torch.cuda.is_available():
        return None
    from pyspark import TaskContext

    ctx = TaskContext.get()
    gpus = ctx.resources().get("gpu") if ctx is not None else None
    if gpus is not None and gpus.addresses:
        return f"cuda:{gpus.addresses[0]}"
    return "cuda"


def get_encoder(name: str, half: bool = False):
    """The cached encoder of this Python worker."""
    check_encoder(name)
    # A reused Python worker can serve tasks on different GPUs: one model per device.
    key = (name, half, None if name == HASH64 else _task_gpu())
    enc = _CACHE.get(key)
    if enc is None:
        enc = HashEncoder(half) if name == HASH64 else SentenceEncoder(name, half)
        _CACHE[key] = enc
    return enc
