"""shardline: a PySpark engine that turns web-document corpora into vectors.

The library prepares JSON-lines article trees into numbered document shards,
decodes shard archives into documents, embeds their text with a pluggable
encoder, writes embedding shards, and builds TF-IDF weights, an inverted-file
vector index and a topic classifier on top. Every operator is a function over
DataFrames that Spark plans and distributes.
"""

__version__ = "0.1.0"
