"""Brute-force statuses with Python's own JSON parser, for comparison.

The preparation stage parses each line with ``json.loads`` and tests ``text``
for truthiness; these helpers apply that rule row by row on small inputs.
"""

from __future__ import annotations

import json
import math


def _load(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def line_status(line: str) -> str:
    ok, value = _load(line)
    if not ok:
        return "malformed"
    if not isinstance(value, dict):
        return "not_object"
    text = value.get("text")
    if isinstance(text, float) and math.isnan(text):
        return "ok"
    if not text:
        return "empty_text"
    return "ok"


def string_field(line: str, field: str):
    ok, value = _load(line)
    if not ok or not isinstance(value, dict):
        return None
    v = value.get(field)
    return v if isinstance(v, str) else None


def member_reason(content: bytes | None):
    try:
        text = (content or b"").decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    ok, value = _load(text)
    if not ok:
        return "bad_json"
    if not isinstance(value, dict):
        return "not_object"
    if "url" not in value:
        return "no_url"
    if value["url"] is not None and not isinstance(value["url"], str):
        return "bad_url"
    if "text" not in value:
        return "no_text"
    if not isinstance(value["text"], str):
        return "bad_text"
    return None
