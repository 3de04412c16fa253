"""Cutting long texts into passages that fit an encoder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSAGE_WORDS = 200


def passages(text: Column, words: int = PASSAGE_WORDS) -> Column:
    """``array<string>`` of a text's passages; joined, they are the text.

    A passage starts right before every ``words``-th next word, a word being a
    run without space, tab, line feed or carriage return. A shorter text, even
    an empty one, is one passage.
    """
    if words <= 0:
        raise ValueError("words must be positive")
    found = F.regexp_extract_all(text, F.lit(rf"[ \t\n\r]*+(?:[^ \t\n\r]++[ \t\n\r]*+){{1,{int(words)}}}"), 0)
    return F.when(F.size(found) > 0, found).otherwise(F.array(text))
