"""Search by meaning and by keywords at once, merged by reciprocal ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.operators.search import DEFAULT_K, exact_knn_search, requests_with_k
from shardline.operators.tfidf import keyword_ranks

#: Documents taken from each ranking, unless a request wants more.
LIST_LENGTH = 100
#: Added to every rank, so that the first places of one list do not decide alone.
RANK_OFFSET = 60
#: Scores are compared to so many decimals.
DECIMALS = 10


def _ranks(rows: DataFrame, name: str) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.round("score", DECIMALS).desc(), "shard", "key")
    return rows.withColumn(name, F.row_number().over(order).cast("int"))


def hybrid_search(corpus: DataFrame, requests: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """The k best documents of every request over both rankings.

    ``corpus``: ``shard, key, document, embedding``; ``requests``: ``query_id,
    text, embedding, k``. A document scores ``1 / (60 + rank)`` in each list
    that holds it. A request without a usable vector or without text has one
    list. Returns ``query_id, rank, shard, key, score, vector_rank,
    keyword_rank``, ties by shard, then key.
    """
    k = F.coalesce(F.col("k").cast("int"), F.lit(default_k))
    asked = requests.select("query_id", "text", "embedding", k.alias("k")).where("k > 0")
    listed = asked.withColumn("k", F.greatest("k", F.lit(LIST_LENGTH)))

    near = exact_knn_search(corpus, requests_with_k(listed), decimals=DECIMALS)
    near = near.select("query_id", "shard", "key", F.col("rank").alias("vector_rank"))
    texts = corpus.select("shard", "key", F.col("document").alias("text"))
    worded = keyword_ranks(texts, listed, ["shard", "key"], DECIMALS)
    worded = worded.select("query_id", "shard", "key", F.col("rank").alias("keyword_rank"))

    share = lambda rank: F.coalesce(1 / (RANK_OFFSET + F.col(rank)), F.lit(0.0))
    merged = near.join(worded, ["query_id", "shard", "key"], "full")
    merged = _ranks(merged.withColumn("score", share("vector_rank") + share("keyword_rank")), "rank")
    return merged.join(asked.select("query_id", "k"), "query_id").where("rank <= k").select(
        "query_id", "rank", "shard", "key", "score", "vector_rank", "keyword_rank"
    )


#: DuckDB SQL stating :func:`hybrid_search` over ``doc_embeddings`` and ``search_requests``.
HYBRID_SEARCH_SQL = """
WITH c AS (
  SELECT shard, key, max({'w': written_at, 'e': embedding, 'd': document}) AS r
  FROM doc_embeddings
  WHERE model = 'multi-qa-mpnet-base-dot-v1' AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: isfinite(x)))
  GROUP BY shard, key
),
q AS (SELECT query_id, text, embedding, coalesce(k, 10) AS k FROM search_requests WHERE coalesce(k, 10) > 0),
v AS (
  SELECT query_id, k, shard, key, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, shard, key) AS vector_rank
  FROM (
    SELECT query_id, k, shard, key,
           list_sum(list_transform(range(1, 65), lambda i: q.embedding[i]::DOUBLE * c.r.e[i]::DOUBLE)) AS score
    FROM q CROSS JOIN c
    WHERE len(q.embedding) = 64 AND list_bool_and(list_transform(q.embedding, lambda x: isfinite(x)))
  )
),
t AS (
  SELECT shard, key, term, count(*) AS tf
  FROM (SELECT shard, key, unnest(regexp_extract_all(lower(r.d), '[\\p{L}\\p{N}]+')) AS term FROM c) GROUP BY ALL
),
w AS (
  SELECT *, tf * ln(((SELECT count(*) FROM c) + 1.0) / (count(*) OVER (PARTITION BY term) + 1.0)) AS weight FROM t
),
s AS (
  SELECT query_id, k, shard, key, sum(weight) AS score
  FROM (SELECT query_id, k, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+')) AS term FROM q) JOIN w USING (term)
  GROUP BY ALL HAVING sum(weight) > 0
),
n AS (
  SELECT query_id, k, shard, key,
         row_number() OVER (PARTITION BY query_id ORDER BY round(score, 10) DESC, shard, key) AS keyword_rank
  FROM s
),
m AS (
  SELECT query_id, k, shard, key, vector_rank, keyword_rank,
         coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0) AS score
  FROM (SELECT * FROM v WHERE vector_rank <= greatest(k, 100))
  FULL JOIN (SELECT * FROM n WHERE keyword_rank <= greatest(k, 100)) USING (query_id, k, shard, key)
)
SELECT query_id, rank::INT AS rank, shard, key, score, vector_rank::INT AS vector_rank, keyword_rank::INT AS keyword_rank
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 10) DESC, shard, key) AS rank FROM m)
WHERE rank <= k
"""
