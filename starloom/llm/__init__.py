"""Operators that prepare text corpora for training language models.

Every operator works on whole texts and takes and returns DataFrames. Modules
ending in a ``*_job(spark, tables_dir)`` function run their operator over the
``documents`` table stored as ``<tables_dir>/documents.parquet``.
"""
