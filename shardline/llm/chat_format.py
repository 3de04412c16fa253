"""Chat conversations as training text with a loss mask.

Turns are laid out column by column: the lengths of all headers, contents and
footers give the offset of each segment, and NumPy scatters their bytes into one
preallocated buffer that becomes an Arrow string column. No string is built per
turn.

A turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``. Where a text itself holds a
control string of a common chat template, a backslash after its first character
disarms it; existing backslashes there are doubled up by one, so the escape can
always be undone.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm import texthash as th
from shardline.llm.grouping import whole_groups

START, END = "<|im_start|>", "<|im_end|>"
_REST = r"(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
_ARMED = r"([<\[])(\\*)" + _REST
_DISARMED = re.compile(r"([<\[])\\(\\*)" + _REST)
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def escape(texts: pa.Array) -> pa.Array:
    """Disarm control strings; texts without any stay as they are."""
    return pc.replace_substring_regex(texts, _ARMED, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _DISARMED.sub(r"\1\2\3", text)


def interleave(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all columns row by row, and the offset of every segment."""
    parts = [th.text_buffers(c) for c in columns]
    lengths = np.stack([np.diff(offsets) for _, offsets in parts], axis=1)
    offsets = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(offsets[-1], np.uint8)
    for j, (data, source) in enumerate(parts):
        target = offsets[j : -1 : len(parts)]
        out[np.repeat(target - source[:-1], lengths[:, j]) + np.arange(len(data))] = data
    return out, offsets


def _format(batches):
    for table, bounds in whole_groups(batches, "conv"):
        column = lambda name: table.column(name).combine_chunks().cast(pa.large_string()).fill_null("")
        role = pc.replace_substring(pc.replace_substring(column("role"), "\\", "\\\\"), "\n", "\\n")
        same = lambda text: pa.array([text] * len(table), pa.large_string())
        data, offsets = interleave([same(START), escape(role), same("\n"), escape(column("text")), same(END + "\n")])
        begin = offsets[::5][bounds]
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        learned = np.flatnonzero(column("role").to_numpy(zero_copy_only=False) == "assistant")
        base = lead[begin[np.searchsorted(bounds, learned, side="right") - 1]]
        spans = pa.StructArray.from_arrays(
            [pa.array(lead[offsets[5 * learned + 3]] - base), pa.array(lead[offsets[5 * learned + 4]] - base)], names=["start", "end"]
        )
        yield pa.RecordBatch.from_arrays(
            [table.column("conv").combine_chunks().take(pa.array(bounds[:-1])),
             pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(begin.astype(np.int64)), pa.py_buffer(data)).cast(pa.string()),
             pa.ListArray.from_arrays(np.searchsorted(learned, bounds).astype(np.int32), spans)],
            names=["conv", "formatted", "loss_spans"],
        )


def format_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: the id, ``formatted`` text and ``loss_spans``.

    ``turns`` has the id (a 64-bit integer, not null), ``turn``, ``role`` and
    ``text``. Turns are ordered by ``turn``, equal ones by role and text; null
    roles and texts are empty. ``loss_spans`` are the code-point ranges of the
    assistant texts. Other columns are ignored.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    return (
        rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text")
        .mapInArrow(_format, "conv long, formatted string, loss_spans array<struct<start: long, end: long>>")
        .withColumnRenamed("conv", id_col)
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn of a formatted conversation."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r))
    return [(role(r), unescape(t)) for r, t in _TURN.findall(formatted)]


def _digest(batches):
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
            turns, loss = read_turns(text), "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            said = "".join(f"{role}\n{content}\n" for role, content in turns)
            sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
            out.append((len(turns), sha(said), len(loss), sha(loss), len(text)))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds))], names=names
        )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read the result back: counts and digests per conversation."""
    return format_conversations(turns).mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
