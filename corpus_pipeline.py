"""The training-corpus pipeline: from raw documents to token ids.

Each stage takes the documents its predecessor kept. Between stages they are
written as Parquet under the shared checkpoint folder and read again, so a lost
executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm import decontaminate, near_duplicates, sentence_pieces, site_lines, toxicity
from shardline.llm.grouping import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labels calls toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("predicted = 0").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that many documents of the same source carry."""
    return site_lines.drop_site_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.where(F.size(decontaminate.leaks(items, F.col("text"))) == 0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn the remaining texts into piece ids."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaked),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
