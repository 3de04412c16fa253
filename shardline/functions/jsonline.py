"""Classify JSON text the way the preparation and embedding stages read it.

A value is accepted only if the text is exactly one JSON value: JSON white
space around it is allowed, ``NaN`` and ``Infinity`` are accepted, while single
quotes, a byte-order mark, blank text, trailing text and two values are not.
When an object repeats a key the last value counts (the session must set
``spark.sql.variant.allowDuplicateKeys``; see :mod:`shardline.session`).

Parsing stays in the JVM: the text is wrapped as ``[<text>,<sentinel>]`` and
read with ``from_json`` into ``array<variant>``. Exactly one value parses to two
elements ending in the sentinel; trailing text, a second value or an unclosed
value all break that shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON-escaped sentinel appended after the text; it decodes to SENTINEL.
_SENTINEL_JSON = ',"\\u0000~end-of-value"]'
_SENTINEL = "\u0000~end-of-value"
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"
_ANY_LENGTH = str(2**31 - 1)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "true", "maxStringLen": _ANY_LENGTH, "maxNumLen": _ANY_LENGTH,
}
# Spellings of infinity that Spark's parser takes but JSON readers elsewhere do not.
_FOREIGN_INFINITY = r"INF|\+Infinity"
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

# Kinds of a field value inside an object.
MISSING, NULL, STRING, FALSE, TRUE, ZERO, NUMBER, EMPTY, CONTAINER = (
    "missing", "null", "string", "false", "true", "zero", "number", "empty", "container",
)
#: Kinds that Python truthiness treats as false: missing, null, false, zero,
#: "" and empty arrays or objects.
FALSY_KINDS = [MISSING, NULL, FALSE, ZERO, EMPTY]


def single_value(text: Column) -> Column:
    """The JSON value as a VARIANT, or null unless ``text`` is exactly one value."""
    wrapped = F.concat(F.lit("["), text, F.lit(_SENTINEL_JSON))
    arr = F.from_json(wrapped, "array<variant>", _JSON_OPTIONS)
    whole = (F.size(arr) == 2) & (
        F.try_variant_get(F.get(arr, 1), "$", "string") == F.lit(_SENTINEL)
    )
    # Strings may hold these words; only lines that hold them at all are looked at closely.
    foreign = F.regexp_like(text, F.lit(_FOREIGN_INFINITY)) & F.regexp_like(
        F.regexp_replace(text, _STRING_LITERAL, '""'), F.lit(_FOREIGN_INFINITY)
    )
    return F.when(whole & ~foreign, F.get(arr, 0))


def starts_object(text: Column) -> Column:
    """True when the first non-white-space character is ``{``."""
    return F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{"))


def _kind_of(v: Column, t: Column) -> Column:
    """Kind of a field variant ``v`` whose ``schema_of_variant`` is ``t``."""
    return (
        F.when(v.isNull(), F.lit(MISSING))
        .when(t == "VOID", F.lit(NULL))
        .when(t == "STRING",
              F.when(F.try_variant_get(v, "$", "string") == "", F.lit(EMPTY)).otherwise(F.lit(STRING)))
        .when(t == "BOOLEAN",
              F.when(F.try_variant_get(v, "$", "boolean"), F.lit(TRUE)).otherwise(F.lit(FALSE)))
        .when(F.regexp_like(t, F.lit(_NUMBER_TYPES)),
              F.when(F.try_variant_get(v, "$", "double") == 0, F.lit(ZERO)).otherwise(F.lit(NUMBER)))
        .when(F.to_json(v).isin("[]", "{}"), F.lit(EMPTY))
        .otherwise(F.lit(CONTAINER))
    )


def with_json_fields(df, text_col: str, prefix: str = "j_"):
    """Add parse results for ``text_col``.

    Added columns: ``<prefix>valid`` (exactly one JSON value),
    ``<prefix>object`` (that value is an object), ``<prefix>text_kind``,
    ``<prefix>url_kind``, ``<prefix>text`` and ``<prefix>url`` (string values
    only). Kinds are null unless the value is an object.

    The parse is computed once per row: the parsed value sits behind a
    non-deterministic guard (always true), so the optimizer neither inlines the
    parser into every later expression nor pushes filters on the results below
    it, which would parse the same text many times.
    """
    text = F.col(text_col)
    v, tv, uv, tt, ut = (f"{prefix}{n}" for n in ("value", "text_v", "url_v", "text_t", "url_t"))
    parsed = df.withColumn(v, F.when(F.spark_partition_id() >= 0, single_value(text)))
    is_obj = F.col(v).isNotNull() & starts_object(text)
    staged = parsed.select(
        "*",
        is_obj.alias(f"{prefix}object"),
        F.when(is_obj, F.try_variant_get(F.col(v), "$.text", "variant")).alias(tv),
        F.when(is_obj, F.try_variant_get(F.col(v), "$.url", "variant")).alias(uv),
    ).select("*", F.schema_of_variant(tv).alias(tt), F.schema_of_variant(uv).alias(ut))
    obj = F.col(f"{prefix}object")
    return staged.select(
        *[c for c in df.columns],
        F.col(v).isNotNull().alias(f"{prefix}valid"),
        obj,
        F.when(obj, _kind_of(F.col(tv), F.col(tt))).alias(f"{prefix}text_kind"),
        F.when(obj, _kind_of(F.col(uv), F.col(ut))).alias(f"{prefix}url_kind"),
        F.when(F.col(tt) == "STRING", F.try_variant_get(F.col(tv), "$", "string")).alias(f"{prefix}text"),
        F.when(F.col(ut) == "STRING", F.try_variant_get(F.col(uv), "$", "string")).alias(f"{prefix}url"),
    )


def line_status(prefix: str = "j_") -> Column:
    """Status of a corpus line: malformed, not_object, empty_text or ok."""
    return (
        F.when(~F.col(f"{prefix}valid"), F.lit("malformed"))
        .when(~F.col(f"{prefix}object"), F.lit("not_object"))
        .when(F.col(f"{prefix}text_kind").isin(*FALSY_KINDS), F.lit("empty_text"))
        .otherwise(F.lit("ok"))
    )


def document_problem(prefix: str = "j_") -> Column:
    """Why an object cannot be an embedding-stage document, or null if it can.

    Checked in order: no_url (no url key), bad_url (url neither string nor
    null), no_text (no text key), bad_text (text not a string).
    """
    url_kind, text_kind = F.col(f"{prefix}url_kind"), F.col(f"{prefix}text_kind")
    text_is_string = text_kind.isin(STRING) | (
        (text_kind == EMPTY) & F.col(f"{prefix}text").isNotNull()
    )
    url_ok = url_kind.isin(NULL, STRING) | ((url_kind == EMPTY) & F.col(f"{prefix}url").isNotNull())
    return (
        F.when(url_kind == MISSING, F.lit("no_url"))
        .when(~url_ok, F.lit("bad_url"))
        .when(text_kind == MISSING, F.lit("no_text"))
        .when(~text_is_string, F.lit("bad_text"))
    )
