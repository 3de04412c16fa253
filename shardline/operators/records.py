"""Embedding records from one or many runs: merge, audit, drift, corpus vectors.

Input is a ``doc_embeddings`` table ``key, shard, url, document, embedding,
model, written_at``. A key names a member of its shard, so ``(shard, key)``
identifies a document; records of the same document are versions of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.vectors import all_finite, dot, has_nan, max_abs_diff, norm
from shardline.session import gathered

DEFAULT_MODEL = "multi-qa-mpnet-base-dot-v1"
RECORD_COLS = ["shard", "key", "url", "document", "embedding", "model", "written_at"]


def latest_records(records: DataFrame) -> DataFrame:
    """One row per ``shard, key``: the version with the latest ``written_at``.

    ``max_by`` is a partial aggregate, so versions collapse on every task before
    the shuffle and a hot shard spreads over many keys. Exact copies are
    harmless; versions tied on ``written_at`` resolve to either.
    """
    fields = [c for c in RECORD_COLS if c not in ("shard", "key")]
    best = records.groupBy("shard", "key").agg(F.max_by(F.struct(*fields), F.col("written_at")).alias("r"))
    return best.select("shard", "key", *[F.col(f"r.{c}").alias(c) for c in fields])


def latest_texts(records: DataFrame) -> DataFrame:
    """The current text of every document: ``shard, key, document``, whatever the model.

    The latest ``written_at`` counts; of different texts tied there, the first in code
    point order. Documents whose latest text is null are left out.
    """
    # One shuffle serves both groupings.
    placed = records.select("shard", "key", "written_at", "document").repartition("shard", "key")
    versions = placed.groupBy("shard", "key", "written_at").agg(F.min("document").alias("document"))
    latest = versions.groupBy("shard", "key").agg(F.max_by("document", "written_at").alias("document"))
    return latest.where("document IS NOT NULL")


def upsert_latest(records: DataFrame, table_path: str) -> DataFrame:
    """Merge ``records`` into the current-embedding table at ``table_path``.

    The table is Parquet partitioned by shard. Only shards present in
    ``records`` are rewritten (dynamic partition overwrite); their current rows
    are merged with the new versions and the latest per key wins, so merging
    again, or merging a subset of runs later, changes nothing. Returns the table
    read back.
    """
    spark = records.sparkSession
    merged = records.select(*RECORD_COLS)
    existing = _read_existing(spark, table_path, merged.schema)
    if existing is not None:
        touched = merged.select("shard").distinct()
        merged = merged.unionByName(existing.join(touched, "shard", "left_semi").select(*RECORD_COLS))
    # Cut lineage so the partitions being read can be replaced.
    current = latest_records(merged).checkpoint(eager=True)
    (gathered(current, "shard").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard").parquet(table_path))
    return spark.read.schema(current.schema).parquet(table_path).select(*RECORD_COLS)


def _read_existing(spark: SparkSession, path: str, schema):
    try:
        spark.read.parquet(path)
        # A stated schema keeps partition values such as 007 strings.
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def embedding_audit(records: DataFrame) -> DataFrame:
    """Per shard and model: records, keys, nulls, NaNs, widths and mean length."""
    emb = F.col("embedding")
    width = F.when(emb.isNotNull(), F.size(emb))
    clean = emb.isNotNull() & ~F.coalesce(has_nan(emb), F.lit(False))
    return records.groupBy("shard", "model").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("key").alias("n_keys"),
        F.count_if(emb.isNull()).alias("n_null"),
        F.count_if(emb.isNotNull() & has_nan(emb)).alias("n_nan"),
        F.min(width).cast("int").alias("min_width"),
        F.max(width).cast("int").alias("max_width"),
        F.avg(F.when(clean, norm(emb))).alias("mean_norm"),
    )


def rerun_vector_drift(records: DataFrame) -> DataFrame:
    """How far re-embedded documents moved between their earliest and latest run.

    One row per ``shard, key, model`` with at least two distinct ``written_at``
    values; ``max_abs_diff`` and ``cosine`` compare the earliest and latest
    vectors and are null when either is null, has NaN or the widths differ.
    """
    distinct = records.dropDuplicates()
    fields = F.struct("written_at", "embedding")
    per = distinct.groupBy("shard", "key", "model").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("written_at").alias("_times"),
        F.min_by(fields, F.col("written_at")).alias("first"),
        F.max_by(fields, F.col("written_at")).alias("last"),
    ).filter(F.col("_times") >= 2)
    a, b = F.col("first.embedding"), F.col("last.embedding")
    comparable = (
        a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b))
        & ~F.coalesce(has_nan(a), F.lit(False)) & ~F.coalesce(has_nan(b), F.lit(False))
    )
    na, nb = norm(a), norm(b)
    cosine = F.when(comparable & (na > 0) & (nb > 0), dot(a, b) / (na * nb))
    return per.select(
        "shard", "key", "model",
        F.col("n_versions").cast("bigint").alias("n_versions"),
        F.when(comparable, max_abs_diff(a, b)).alias("max_abs_diff"),
        cosine.alias("cosine"),
    )


def corpus_vectors(
    records: DataFrame, model: str = DEFAULT_MODEL, width: int = 64, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Searchable vectors ``shard, key, embedding`` and the record fields in ``keep``.

    Records of ``model`` with a non-null, all-finite vector of ``width``
    values; per ``shard, key`` the latest ``written_at`` counts (ties resolve
    to the larger vector, so the choice is deterministic).
    """
    emb = F.col("embedding")
    usable = records.filter(
        (F.col("model") == model) & emb.isNotNull() & (F.size(emb) == width) & all_finite(emb)
    )
    fields = ["written_at", "embedding", *(c for c in keep if c != "written_at")]
    best = usable.groupBy("shard", "key").agg(F.max(F.struct(*fields)).alias("r"))
    return best.select("shard", "key", *[F.col(f"r.{c}").alias(c) for c in ("embedding", *keep)])


#: DuckDB SQL stating :func:`embedding_audit`.
EMBEDDING_AUDIT_SQL = """
SELECT shard, model, count(*)::BIGINT AS n_records, count(DISTINCT key)::BIGINT AS n_keys,
       count(*) FILTER (WHERE embedding IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE embedding IS NOT NULL AND list_bool_or(list_transform(embedding, lambda x: isnan(x))))::BIGINT AS n_nan,
       min(len(embedding))::INT AS min_width, max(len(embedding))::INT AS max_width,
       avg(CASE WHEN embedding IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(embedding, lambda x: isnan(x))), false)
                THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END) AS mean_norm
FROM doc_embeddings
GROUP BY shard, model
"""

#: DuckDB SQL stating :func:`rerun_vector_drift`.
RERUN_VECTOR_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM doc_embeddings),
o AS (
  SELECT *, row_number() OVER (PARTITION BY shard, key, model ORDER BY written_at) AS up,
            row_number() OVER (PARTITION BY shard, key, model ORDER BY written_at DESC) AS down,
            count(*) OVER (PARTITION BY shard, key, model) AS n_versions,
            count(DISTINCT written_at) OVER (PARTITION BY shard, key, model) AS n_times
  FROM d
),
p AS (
  SELECT a.shard, a.key, a.model, a.n_versions, a.embedding AS e1, b.embedding AS e2
  FROM o a JOIN o b ON a.shard = b.shard AND a.key = b.key AND a.model = b.model
  WHERE a.up = 1 AND b.down = 1 AND a.n_times >= 2
),
c AS (
  SELECT *, e1 IS NOT NULL AND e2 IS NOT NULL AND len(e1) = len(e2)
            AND NOT list_bool_or(list_transform(e1, lambda x: isnan(x)))
            AND NOT list_bool_or(list_transform(e2, lambda x: isnan(x))) AS ok
  FROM p
)
SELECT shard, key, model, n_versions::BIGINT AS n_versions,
       CASE WHEN ok THEN list_max(list_transform(range(1, len(e1) + 1), lambda i: abs(e1[i]::DOUBLE - e2[i]::DOUBLE))) END AS max_abs_diff,
       CASE WHEN ok AND list_sum(list_transform(e1, lambda x: x::DOUBLE * x::DOUBLE)) > 0
                    AND list_sum(list_transform(e2, lambda x: x::DOUBLE * x::DOUBLE)) > 0
            THEN list_sum(list_transform(range(1, len(e1) + 1), lambda i: e1[i]::DOUBLE * e2[i]::DOUBLE))
                 / (sqrt(list_sum(list_transform(e1, lambda x: x::DOUBLE * x::DOUBLE)))
                    * sqrt(list_sum(list_transform(e2, lambda x: x::DOUBLE * x::DOUBLE)))) END AS cosine
FROM c
"""

_LATEST_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shard, key ORDER BY written_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM doc_embeddings {where})
  ) WHERE rn = 1
)"""

#: DuckDB SQL stating :func:`latest_records` (and the table :func:`upsert_latest` keeps).
LATEST_EMBEDDINGS_SQL = "WITH " + _LATEST_SQL.format(where="") + """
SELECT shard, key, url, document, embedding, model, written_at FROM latest
"""

#: DuckDB SQL stating the rows the Parquet embedding export writes for the default model.
WRITE_EMBEDDINGS_SQL = "WITH " + _LATEST_SQL.format(where="WHERE model = 'multi-qa-mpnet-base-dot-v1'") + """
SELECT regexp_replace(shard, '\\.tar$', '') || '_embeddings' AS output, key, url, document, embedding FROM latest
"""

#: DuckDB SQL stating the archives the tar embedding export writes for the default model.
WRITE_EMBEDDINGS_TAR_SQL = "WITH " + _LATEST_SQL.format(where="WHERE model = 'multi-qa-mpnet-base-dot-v1'") + """
SELECT regexp_replace(shard, '\\.tar$', '') || '_embeddings.tar' AS output,
       count(*)::BIGINT AS n_members, count(*) FILTER (WHERE embedding IS NULL)::BIGINT AS n_null_embeddings
FROM latest GROUP BY 1
"""
