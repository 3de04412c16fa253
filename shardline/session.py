"""Session settings and shared working folders.

Jobs that must cut lineage or stage intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``. The library never picks a
machine-local folder on its own: callers set that setting (tests point it to a
scratch folder).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the JSON operators rely on. Duplicate object keys resolve to the
#: last value, as in the JSON parser of the preparation stage.
JSON_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def apply_json_conf(spark: SparkSession) -> None:
    """Set the session options the JSON line operators depend on."""
    for key, value in JSON_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the cluster has not named one; intermediate tables must live on
    storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df, *keys: str):
    """Hash-partition ``df`` by ``keys`` if it is too small to occupy the cluster.

    Parsing and encoding cost far more than moving a row, so an input of fewer
    read splits than cores (one large Parquet row group, a few archives) is
    spread before the per-row work; a larger one is left where it is. Only the
    planner's size estimate is read: no job runs.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    split = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes", "128m")
    )
    return df.repartition(cores, *keys) if size < cores * split else df


def gathered(df, column: str):
    """``df`` dealt for a table partitioned by ``column``: few files per value, many tasks for a large one.

    Tasks follow the bytes that arrive, so a value holding a third of all rows is
    written by as many tasks as its size needs.
    """
    return df.hint("rebalance", column)


#: Largest row count :func:`bounded_broadcast` ships to every executor.
BROADCAST_ROWS = 200_000


def bounded_broadcast(df, max_rows: int = BROADCAST_ROWS):
    """``broadcast(df)`` when it is proven small, else ``df`` for a shuffle join.

    Counts the rows first (the tables passed here are listings and index
    metadata, so the count is cheap) and broadcasts only below ``max_rows``.
    """
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    For small tables used several times in one job (listings, shard names):
    they are computed once, and a lost executor does not send Spark back to
    recompute them from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
