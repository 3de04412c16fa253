"""Removal of boilerplate lines by their frequency within a site.

A line is boilerplate for a site when a large share of the site's pages carry
it: navigation, licences, footers. The same line elsewhere is kept. Only line
hashes are counted and joined; the text moves once.

The lines of a document that a site holds in many copies are as frequent as its
menu. Pages with the same lines therefore count once, and pages that consist of
frequent text almost wholly, as edited copies do, do not make a line boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.grouping import stored

#: A line is dropped where more than this share of a site's pages carry it ...
MAX_SHARE = 0.02
#: ... and at least this many pages do: two pages with one line are no pattern yet.
MIN_PAGES = 3
#: A page with a smaller share of text of its own is a copy of others.
OWN_SHARE = 0.1
#: Share of the pages with a line, at least, that must have text of their own.
OWN_PAGES = 0.1
#: Characters at each end of a line by which an edited copy of it is recognised.
END_CHARS = 24


def _hashes(text: Column) -> Column:
    """A hash per line that ignores surrounding white space; null for blank lines."""
    line = lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x)))
    return F.transform(F.split(text, "\n"), line)


def _distinct_pages(pages: DataFrame, site: Column, text: Column) -> DataFrame:
    """``(_site, _page, _size, _lines)``: every different set of lines of a site once.

    A line has its hash, its length and, if it is long enough, hashes of its ends.
    """
    long = lambda x: F.length(x) >= 2 * END_CHARS
    lines = F.array_distinct(F.filter(F.transform(F.split(text, "\n"), F.trim), lambda x: x != ""))
    marks = F.transform("_text", lambda x: F.struct(
        F.xxhash64(x).alias("line"), F.length(x).alias("size"),
        F.when(long(x), F.xxhash64(F.lit("head"), F.left(x, F.lit(END_CHARS)))).alias("head"),
        F.when(long(x), F.xxhash64(F.lit("tail"), F.right(x, F.lit(END_CHARS)))).alias("tail"),
    ))
    rows = pages.select(site.alias("_site"), F.coalesce(lines, F.array().cast("array<string>")).alias("_text"))
    rows = rows.select("_site", marks.alias("_lines")).select(
        "_site", F.xxhash64(F.array_sort("_lines.line")).alias("_page"),
        F.aggregate("_lines.size", F.lit(0).cast("long"), lambda a, x: a + x).alias("_size"), "_lines",
    )
    return stored(rows.dropDuplicates(["_site", "_page"]), "site-pages")


def _boilerplate(distinct: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """``(_site, _line)`` of the lines that are boilerplate on their site."""
    totals = distinct.groupBy("_site").agg(F.count(F.lit(1)).alias("_pages"))
    marks = distinct.select("_site", "_page", "_size", F.explode("_lines").alias("_l")).select(
        "_site", "_page", "_size", "_l.line", "_l.size", F.explode(F.array_compact(F.array("_l.line", "_l.head", "_l.tail"))).alias("_mark")
    )
    # Long lines with one beginning count per line here, which can only let more marks through.
    counted = marks.groupBy("_site", "_mark").agg(F.count(F.lit(1)).alias("_carry")).where(F.col("_carry") >= min_pages)
    frequent = stored(
        counted.join(totals, "_site").where(F.col("_carry") > max_share * F.col("_pages")).select("_site", "_mark"), "frequent-lines"
    )
    known = marks.join(frequent, ["_site", "_mark"]).groupBy("_site", "_page", "_size", "line", "size").agg(
        F.max(F.col("_mark") == F.col("line")).alias("whole")
    )
    judged = stored(
        known.groupBy("_site", "_page", "_size").agg(
            F.sum("size").alias("_known"), F.collect_list(F.when(F.col("whole"), F.col("line"))).alias("_carried")
        ).select("_site", (F.col("_size") - F.col("_known") >= OWN_SHARE * F.col("_size")).cast("int").alias("_own"), "_carried"),
        "judged-pages",
    )
    copies = judged.groupBy("_site").agg(F.sum(1 - F.col("_own")).alias("_copies"))
    carried = judged.select("_site", "_own", F.explode("_carried").alias("_line")).groupBy("_site", "_line").agg(
        F.count(F.lit(1)).alias("_carry"), F.sum("_own").alias("_own")
    )
    return carried.join(totals.join(copies, "_site"), "_site").where(
        (F.col("_own") >= min_pages) & (F.col("_own") > max_share * (F.col("_pages") - F.col("_copies")))
        & (F.col("_own") >= OWN_PAGES * F.col("_carry"))
    ).select("_site", "_line")


def drop_site_lines(
    pages: DataFrame, site: str = "source", id_col: str = "doc_id", text_col: str = "text",
    max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``pages`` without the lines that are boilerplate on their site.

    Columns and rows stay; only ``text_col`` changes, and becomes empty where
    every line went. A repeated line counts once per page, and copies of a page
    count once. Null texts stay null, blank lines are kept unless all lines of a
    page went, and pages without a site form a site of their own. Rows may lack an
    id or repeat: each is cleaned by its own site and text.
    """
    site_name = F.coalesce(F.col(site).cast("string"), F.lit(""))
    # The id spreads copies of a page over the tasks, site and text make the key right without it.
    key = F.xxhash64(F.col(id_col), site_name, F.col(text_col))
    lines = pages.select(
        key.alias("_id"), site_name.alias("_site"),
        F.explode(F.array_distinct(F.array_compact(_hashes(F.col(text_col))))).alias("_line"),
    )
    distinct = _distinct_pages(pages, site_name, F.col(text_col).cast("string"))
    boilerplate = stored(_boilerplate(distinct, max_share, min_pages), "site-lines")
    dropped = lines.join(boilerplate, ["_site", "_line"]).groupBy("_id").agg(F.collect_set("_line").alias("_drop"))
    # A page travels as one value, so that its columns may have any names.
    joined = pages.select(key.alias("_id"), F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("_row")).join(dropped.hint("shuffle_hash"), "_id", "left")
    text = F.col("_row")[text_col]
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.array_contains("_drop", F.xxhash64(F.trim(x))), F.lit(False)))
    cleaned = F.when(F.exists(kept, lambda x: F.trim(x) != ""), F.array_join(kept, "\n")).otherwise("")
    cleaned = F.when(F.col("_drop").isNull(), text).otherwise(cleaned)
    return joined.select(*((cleaned if c == text_col else F.col("_row")[c]).alias(c) for c in pages.columns))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` without the boilerplate lines of their sources."""
    cleaned = drop_site_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))
