"""Structured Streaming jobs: ingesting files, live counts, search and shard embedding.

Every job keeps its progress in a checkpoint folder, so a restart resumes where
the last run stopped. Sinks are written per micro-batch into
``<table>/batch_id=<n>`` with overwrite, so a micro-batch replayed after a
failure replaces its own output instead of adding to it; reading ``<table>``
gives the whole result.
"""
