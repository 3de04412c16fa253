"""Mix sources to target shares of the words, by whole copies of documents.

Every source gets a share of the mix by weight. How often a document should occur
follows from entropy balancing: among all rates that give the source its target
number of words, take those closest to one copy each in relative entropy. These
rates are exponentially tilted, ``exp(tilt * words)``, with the tilt found by
Newton's method on the convex dual; no rate exceeds the limit of copies.

Documents of one source and size have the same rate, so Spark first counts them.
A source is then one row with its distinct sizes (at most the square root of twice
its words), and the Newton steps of all sources run side by side as expressions.
Rounding goes from the longest to the shortest documents and carries the error on,
so a source misses its target by little more than a short document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.llm.grouping import numbered, stored
from shardline.session import bounded_broadcast

#: Words of the mix for each word of the input.
GROWTH = 1.5
#: Weights of the sources in order of their names, repeated.
WEIGHTS = (3, 1, 2)
#: Copies of a document at most.
MOST_COPIES = 2
#: Newton steps; a bracket halves where a step would leave it, so the tilt always settles.
STEPS = 60
#: Sizes rounded in one go, which keeps the growing list of results short.
CHUNK = 256


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _targets(sources: DataFrame, growth: float, weights: Sequence[int], most: int) -> DataFrame:
    """Add ``target``: shares by weight, what exceeds a source's limit shared again among the others."""
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("at") % len(weights)).cast("int") + 1)
    sources = stored(sources.withColumns({"weight": weight, "most": F.col("source_size") * most}), "mixture-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    unit, full = 0.0, -1
    while True:
        above = F.col("most") <= F.col("weight") * unit
        row = sources.agg(F.count_if(above), F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            return sources.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(unit)))
        full, unit = row[0], (growth * total - (row[1] or 0)) / row[2]


def _tilt(sizes: Column, target: Column, total: Column, most: int) -> Column:
    """The tilt at which a source's rates add up to ``target`` words."""
    rate = lambda tilt, size: F.least(F.exp(tilt * size), F.lit(float(most)))

    def sums(tilt: Column) -> Column:
        def add(acc: Column, c: Column) -> Column:
            words = c["n"] * c["size"] * rate(tilt, c["size"])
            slope = F.when(rate(tilt, c["size"]) < most, words * c["size"]).otherwise(0.0)
            return F.struct((acc["words"] + words).alias("words"), (acc["slope"] + slope).alias("slope"))

        return F.aggregate(sizes, F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")), add)

    def state(tilt: Column, low: Column, high: Column) -> Column:
        return F.struct(tilt.alias("tilt"), low.alias("low"), high.alias("high"))

    def step(s: Column, _: Column) -> Column:
        def move(now: Column) -> Column:
            low = F.when(now["words"] <= target, s["tilt"]).otherwise(s["low"])
            high = F.when(now["words"] >= target, s["tilt"]).otherwise(s["high"])
            # The sum grows like an exponential, so the step is taken on its logarithm.
            newton = s["tilt"] - F.try_divide(now["words"] * F.log(now["words"] / target), now["slope"])
            return state(F.when((newton >= low) & (newton <= high), newton).otherwise((low + high) / 2), low, high)

        return _bound(sums(s["tilt"]), move)

    smallest = F.array_min(F.filter(sizes, lambda c: c["size"] > 0))["size"]
    low = F.least(F.log(target / total), F.lit(0.0)) / smallest
    high = F.when(target > total, F.log(F.lit(float(most))) / smallest).otherwise(0.0)
    start = F.when(target >= total * most, high).otherwise(0.0)
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), state(start, low, high), step)["tilt"]


def _copies(sizes: Column, tilt: Column, most: int) -> Column:
    """How many copies the documents of each size get together, in the order of ``sizes``."""
    kind = "struct<ahead: double, copies: array<{}>>"

    def one(acc: Column, c: Column) -> Column:
        words = acc["ahead"] + c["n"] * c["size"] * F.least(F.exp(tilt * c["size"]), F.lit(float(most)))
        copies = F.when(c["size"] == 0, c["n"]).otherwise(F.greatest(F.lit(0), F.least(c["n"] * most, F.round(words / c["size"]).cast("long"))))
        return _bound(copies, lambda k: F.struct((words - k * c["size"]).alias("ahead"), F.concat(acc["copies"], F.array(k)).alias("copies")).cast(kind.format("bigint")))

    def chunk(acc: Column, first: Column) -> Column:
        part = F.aggregate(F.slice(sizes, first, F.lit(CHUNK)), F.struct(acc["ahead"].alias("ahead"), F.array().alias("copies")).cast(kind.format("bigint")), one)
        return _bound(part, lambda p: F.struct(p["ahead"].alias("ahead"), F.concat(acc["copies"], F.array(p["copies"])).alias("copies")).cast(kind.format("array<bigint>")))

    nothing = F.struct(F.lit(0.0).alias("ahead"), F.array().alias("copies")).cast(kind.format("array<bigint>"))
    return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(sizes), F.lit(CHUNK)), nothing, chunk)["copies"])


def mixture(docs: DataFrame, growth: float = GROWTH, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. The
    sources, ordered by code points with null last, share ``growth`` times all words
    by ``weights``, none more than ``most`` times its own. ``copies`` (0 to ``most``)
    says how often the mix holds the document, ``taken`` the words that gives.
    Repeated rows count as documents of their own; documents without words are
    taken once. The same input always gives the same mix.
    """
    source = F.col("source").cast("string")
    key = F.coalesce(F.concat(F.lit(":"), source), F.lit("-"))
    docs = stored(docs.select("doc_id", source.alias("source"), key.alias("key"), word_count("text").alias("size")), "mixture-sizes")

    sizes = docs.groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.groupBy("key", "source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes")
    )
    names = numbered(sizes.withColumn("all", F.lit(0)), "all", [F.asc_nulls_last("source")], "mixture-order")
    sources = _targets(names, growth, weights, most)
    tilt = F.when(F.col("source_size") > 0, _tilt(F.col("sizes"), F.col("target"), F.col("source_size"), most)).otherwise(0.0)
    plan = sources.withColumn("tilt", tilt).withColumn("copies", _copies(F.col("sizes"), F.col("tilt"), most))
    plan = plan.select("key", "source_size", "target", F.explode(F.arrays_zip("sizes", "copies")).alias("c"))
    plan = plan.select(F.concat_ws("/", "c.sizes.size", "key").alias("class"), "source_size", "target", F.col("c.copies").alias("all_copies"))
    plan = stored(plan, "mixture-plan")

    # Which documents of a class get the extra copy depends on a hash of the id alone.
    members = docs.select("doc_id", "size", F.concat_ws("/", "size", "key").alias("class"))
    members = numbered(members, "class", [F.xxhash64("doc_id"), "doc_id"], "mixture-members")
    copies = F.expr("all_copies div of") + (F.col("at") < F.col("all_copies") % F.col("of")).cast("long")
    return (
        members.join(bounded_broadcast(plan), "class").withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def document_mixture(spark, tables_dir: str) -> DataFrame:
    """Mix all ``documents``: the words taken of each, and its source's size and target."""
    out = mixture(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", "size", "source_size", "target", "taken", "copies")
