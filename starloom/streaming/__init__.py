"""Structured Streaming jobs over a landing folder of feed files.

Landed feed files (Parquet with the landed schema: ``SourceFile``, ``LineNo``,
``IngestedAt`` and the 30 source fields) are read as a stream with the declared
schema, never an inferred one. Every job keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off; sinks are either Spark's
exactly-once file sink or warehouse segments keyed by micro-batch id, which a
replayed batch finds already committed.
"""
