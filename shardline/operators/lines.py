"""Validation of JSON-lines corpus lines (the preparation stage's filters).

Input is a ``lines`` table ``folder, file, line_no, line`` such as
:func:`shardline.sources.tree.read_jsonl_tree` returns. Every line gets exactly
one status:

* ``bad_utf8``: the bytes are not valid UTF-8 (only for input with their ``raw`` column);
* ``malformed``: not exactly one JSON value (blank, truncated, single-quoted,
  trailing text, two values, a byte-order mark);
* ``not_object``: one JSON value that is not an object;
* ``empty_text``: an object whose last ``text`` is missing, null, false, zero,
  ``""``, ``[]`` or ``{}``;
* ``ok``: everything else, white-space-only text, ``"0"``, ``7`` and ``true``
  included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.functions import jsonline
from shardline.session import apply_json_conf, spread

LINE_KEY = ["folder", "file", "line_no"]
#: Columns that hold a line whose bytes are not text.
BAD_BYTES = ["bad_at", "raw"]


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """One row per line: ``folder, file, line_no, status, url, text``.

    ``url`` and ``text`` are the JSON string values, unescaped and otherwise
    unchanged; null when not strings or when the line is not an object.
    """
    parsed = classify_lines(lines)
    return parsed.select(
        *LINE_KEY,
        "status",
        F.col("j_url").alias("url"),
        F.col("j_text").alias("text"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """All input columns plus ``status`` and the parse fields (``j_*``)."""
    apply_json_conf(lines.sparkSession)
    # Spread by file: the per-file numbering window reuses this partitioning.
    parsed = jsonline.with_json_fields(spread(lines, "folder", "file"), "line")
    status = jsonline.line_status()
    if "raw" in lines.columns:
        status = F.when(F.col("raw").isNotNull(), F.lit("bad_utf8")).otherwise(status)
    return parsed.withColumn("status", status)


def malformed_lines(lines: DataFrame, reject_path: str | None = None) -> DataFrame:
    """Lines that cannot be read as a JSON object, with place and reason.

    Columns ``folder, file, line_no, status, line``. With ``reject_path`` the
    rows are written there as a Parquet reject table (replacing an earlier one)
    and the table read back is returned.
    """
    rejects = rejected(classify_lines(lines))
    if reject_path is None:
        return rejects
    rejects.write.mode("overwrite").parquet(reject_path)
    return lines.sparkSession.read.parquet(reject_path)


def rejected(classified: DataFrame) -> DataFrame:
    """The unreadable ones of lines that have their ``status`` already.

    Bytes that are not valid UTF-8 stay in ``raw``, with the place of the first bad one.
    """
    place = [c for c in BAD_BYTES if c in classified.columns]
    return classified.filter(F.col("status").isin("malformed", "not_object", "bad_utf8")).select(*LINE_KEY, "status", "line", *place)


def drop_empty_text(lines: DataFrame) -> DataFrame:
    """Lines the preparation stage keeps: ``folder, file, line_no, line``."""
    return classify_lines(lines).filter(F.col("status") == "ok").select(*LINE_KEY, "line")


def line_status_counts(lines: DataFrame) -> DataFrame:
    """Lines and distinct files per folder and status."""
    return (
        classify_lines(lines.select(*LINE_KEY, "line"))
        .groupBy("folder", "status")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file").alias("n_files"))
    )


def kept_without_url(lines: DataFrame) -> DataFrame:
    """Kept lines the embedding stage would reject: ``problem`` per line.

    ``no_url`` (no url key), ``bad_url`` (url neither string nor null) or
    ``bad_text`` (text not a string), the first that applies.
    """
    problem = (
        F.when(F.col("j_url_kind") == jsonline.MISSING, F.lit("no_url"))
        .when(~(F.col("j_url_kind").isin(jsonline.NULL) | F.col("j_url").isNotNull()), F.lit("bad_url"))
        .when(F.col("j_text").isNull(), F.lit("bad_text"))
    )
    return (
        classify_lines(lines.select(*LINE_KEY, "line"))
        .filter(F.col("status") == "ok")
        .select(*LINE_KEY, problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def text_length_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of text length (code points) per folder.

    Uses Spark's mergeable quantile sketch, so a huge folder is summarised
    partially on every task before the shuffle; ``n_texts`` and ``max_chars``
    are exact. With the default accuracy the rank error is at most 0.01% of a
    folder's texts.
    """
    lengths = (
        classify_lines(lines.select(*LINE_KEY, "line"))
        .filter((F.col("status") == "ok") & F.col("j_text").isNotNull())
        .select("folder", F.char_length("j_text").cast("bigint").alias("n_chars"))
    )
    q = F.percentile_approx("n_chars", [0.5, 0.9, 0.99], accuracy)
    return (
        lengths.groupBy("folder")
        .agg(F.count(F.lit(1)).alias("n_texts"), q.alias("q"), F.max("n_chars").alias("max_chars"))
        .select(
            "folder",
            "n_texts",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
            "max_chars",
        )
    )
