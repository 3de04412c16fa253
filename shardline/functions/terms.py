"""Tokenisation shared by TF-IDF, keyword search and vocabulary sketches.

Terms are maximal runs of letters and digits of the lower-cased text (full
Unicode case mapping, no normalisation). Underscores, punctuation and combining
marks end a run, so composed and decomposed accents give different terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A term: one or more Unicode letters or digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """``array<string>`` of the terms of ``text`` in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
