"""The jobs: warehouse loads, reports, feed audits, checks and analyses.

Most modules offer two layers: pure functions from DataFrames to a DataFrame,
which tests call with small hand-built tables, and ``*_job(spark, tables_dir)``
functions that read the tables from a folder and run the whole job.
"""
