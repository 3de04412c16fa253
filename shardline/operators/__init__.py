"""Relational operators over corpus, shard, timing and embedding tables."""
