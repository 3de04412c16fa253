"""Straightforward Python versions of the corpus rules, for brute-force checks.

They run row by row over small collected inputs and follow the rules as
stated: natural order, root entries, article numbering and TF-IDF.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from tests.python_json import line_status

_RUN = re.compile(r"(\D*)(\d*)")
_TERM = re.compile(r"[^\W_]+")


def natural_key(name: str):
    parts = []
    for text, digits in _RUN.findall(name):
        if text == "" and digits == "":
            continue
        parts.append((text, 1 if digits else 0, int(digits) if digits else 0))
    return (parts, name)


def root_entries(entries, lines):
    """``{entry: is_folder}`` from listing rows (path, kind) and line folders."""
    roots: dict[str, bool] = {}
    for path, kind in entries:
        first = path.split("/", 1)[0]
        folder = "/" in path or kind == "dir"
        roots[first] = roots.get(first, False) or folder
    for folder in lines:
        roots[folder] = True
    return roots


def ranked_roots(entries, lines):
    roots = root_entries(entries, lines)
    order = sorted(roots, key=natural_key)
    total = len(order)
    out = {}
    for pos, entry in enumerate(order, start=1):
        shard = f"data-{pos:06d}-{total:06d}.tar" if roots[entry] else None
        out[entry] = (roots[entry], pos, total, shard)
    return out


def numbered_articles(line_rows):
    """``{(folder, file, line_no): article_id}`` for kept lines."""
    kept = [r for r in line_rows if line_status(r[3]) == "ok"]
    kept.sort(key=lambda r: (r[0], natural_key(r[1]), r[2]))
    counters: dict[str, int] = defaultdict(int)
    out = {}
    for folder, file, line_no, _ in kept:
        out[(folder, file, line_no)] = counters[folder]
        counters[folder] += 1
    return out


def terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


def tfidf(docs):
    """``{(shard, member_idx, term): (tf, df, weight)}`` over ``(shard, idx, text)``."""
    n = len(docs)
    counts = {(s, i): Counter(terms(t)) for s, i, t in docs}
    df = Counter()
    for c in counts.values():
        df.update(c.keys())
    out = {}
    for (s, i), c in counts.items():
        for term, tf in c.items():
            out[(s, i, term)] = (tf, df[term], tf * math.log((n + 1) / (df[term] + 1)))
    return out
