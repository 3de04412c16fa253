"""A stored keyword index, so that searches neither read nor count the corpus again.

Every term has its documents in blocks of bounded size, in shard and member order,
each block with the highest term count in it. That maximum bounds what any document
of the block can score, so a search reads only the blocks that can matter.

The index is sorted by term: a search for a few terms skips all other files by
their statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.functions.terms import terms
from shardline.operators.tfidf import best_documents, idf, search_weight, searchable_requests, term_counts
from shardline.session import bounded_broadcast, materialize, work_dir

#: Documents per block.
BLOCK_DOCS = 128
#: Members of a shard whose postings are gathered at once, which bounds a row however common its term is.
CHUNK_MEMBERS = 65_536
#: Up to so many terms are looked for by value, which lets the files' statistics rule others out.
LISTED_TERMS = 10_000

_COLUMNS = ["term", "block_no", "df", "shards", "member_idxs", "tfs", "max_tf"]


def _postings(docs: DataFrame, block_docs: int) -> DataFrame:
    """``term, block_no, df`` and the documents of every block."""
    posting = F.struct("member_idx", F.col("tf").cast("bigint").alias("tf"))
    part = F.floor(F.col("member_idx") / CHUNK_MEMBERS).alias("part")
    chunks = term_counts(docs).groupBy("term", "shard", part).agg(F.sort_array(F.collect_list(posting)).alias("postings"))
    path = work_dir(docs.sparkSession, "postings")
    chunks.write.parquet(path)
    chunks = docs.sparkSession.read.schema(chunks.schema).parquet(path)

    # Only chunk sizes are added up per term; the postings of a common term stay spread.
    key, whole = ["term", "shard", "part"], Window.partitionBy("term")
    before = whole.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)
    places = chunks.select(*key, F.size("postings").cast("bigint").alias("n")).select(
        *key, "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(whole).alias("df")
    )
    blocks = F.sequence(F.expr(f"start div {block_docs}"), F.expr(f"(start + n - 1) div {block_docs}"))
    pieces = chunks.join(places, key).withColumn("block_no", F.explode(blocks))
    first = F.greatest(F.col("block_no") * block_docs - F.col("start"), F.lit(0))
    end = F.least((F.col("block_no") + 1) * block_docs - F.col("start"), F.col("n"))
    piece = F.slice("postings", (first + 1).cast("int"), (end - first).cast("int"))
    piece = F.transform(piece, lambda p: F.struct(F.col("shard").alias("shard"), p["member_idx"].alias("member_idx"), p["tf"].alias("tf")))
    return pieces.select("term", "block_no", "df", piece.alias("piece")).groupBy("term", "block_no").agg(
        F.first("df").alias("df"), F.sort_array(F.flatten(F.collect_list("piece"))).alias("found")
    )


@dataclass
class KeywordIndex:
    """A saved index: its blocks and the number of documents it was built from."""

    blocks: DataFrame  # term, block_no, df, shards, member_idxs, tfs, max_tf
    n_docs: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeywordIndex:
        return cls(spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/size").first()["n_docs"])

    def search(self, requests: DataFrame, default_k: int = 10) -> DataFrame:
        """Rank documents for ``requests`` exactly as :func:`shardline.operators.tfidf.tfidf_search` does."""
        requests = materialize(searchable_requests(requests, default_k))
        found = self.useful_blocks(requests).select("query_id", "qtf", "df", F.explode(F.arrays_zip("shards", "member_idxs", "tfs")).alias("p"))
        # The same weights as without an index, so that ties fall alike.
        part = F.col("qtf") * search_weight(F.col("p.tfs"), idf(self.n_docs, F.col("df")))
        scored = found.groupBy("query_id", F.col("p.shards").alias("shard"), F.col("p.member_idxs").alias("member_idx")).agg(
            F.sum(part).alias("score")
        )
        return best_documents(scored.where("score > 0"), requests)

    def useful_blocks(self, requests: DataFrame) -> DataFrame:
        """Per request, its terms' blocks that can hold one of its best ``k`` documents.

        Where ``k`` blocks of a term reach a score, ``k`` documents do. A block is
        left out if its maximum, with the highest values of all other terms added,
        stays below that score.
        """
        asked = requests.select("query_id", "k", F.explode(terms(F.col("text"))).alias("term"))
        asked = materialize(asked.groupBy("query_id", "k", "term").agg(F.count(F.lit(1)).alias("qtf")))
        wanted = asked.select("term").distinct()
        listed = [r["term"] for r in wanted.limit(LISTED_TERMS + 1).collect()]
        blocks = self.blocks.where(F.col("term").isin(listed)) if len(listed) <= LISTED_TERMS else self.blocks

        most = F.col("qtf") * F.col("max_tf") * idf(self.n_docs, F.col("df"))
        bounds = blocks.select("term", "block_no", "df", "max_tf").join(bounded_broadcast(asked), "term").select("query_id", "k", "term", "block_no", most.alias("most"))
        largest_k = int(asked.agg(F.max("k")).first()[0] or 0)
        order = Window.partitionBy("query_id", "term").orderBy(F.desc("most"), "block_no")
        top = bounds.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(largest_k))
        per_term = top.groupBy("query_id", "term").agg(F.max("most").alias("top"), F.max(F.when(F.col("rank") == F.col("k"), F.col("most"))).alias("reached"))
        per_query = per_term.groupBy("query_id").agg(F.sum("top").alias("all"), F.coalesce(F.max("reached"), F.lit(0.0)).alias("floor"))
        limits = per_term.join(per_query, "query_id").select("query_id", "term", (F.col("all") - F.col("top")).alias("others"), "floor")
        # A little room for rounding: a block at the limit is read.
        useful = bounds.join(limits, ["query_id", "term"]).where(F.col("most") + F.col("others") >= F.col("floor") * (1 - 1e-9))
        useful = useful.select("query_id", "term", "block_no").join(asked.select("query_id", "term", "qtf"), ["query_id", "term"])
        return blocks.join(useful, ["term", "block_no"])


def build_keyword_index(docs: DataFrame, path: str, block_docs: int = BLOCK_DOCS) -> KeywordIndex:
    """Index ``docs`` (``shard, member_idx, text``) at ``path``, replacing what is there.

    One row per term and block: ``term, block_no`` (from 0), ``df`` (documents with
    the term, all blocks), ``shards, member_idxs, tfs`` (the block's documents and
    how often each holds the term, in shard and member order) and ``max_tf``.
    """
    spark = docs.sparkSession
    found = _postings(docs, block_docs).select(
        "term", "block_no", "df", F.col("found.shard").alias("shards"), F.col("found.member_idx").alias("member_idxs"),
        F.col("found.tf").alias("tfs"), F.array_max("found.tf").alias("max_tf"),
    )
    found.select(_COLUMNS).repartitionByRange("term", "block_no").sortWithinPartitions("term", "block_no").write.mode("overwrite").parquet(f"{path}/blocks")
    docs.agg(F.count(F.lit(1)).alias("n_docs")).write.mode("overwrite").parquet(f"{path}/size")
    return KeywordIndex.load(spark, path)
