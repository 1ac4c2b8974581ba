"""starloom: load and analyse a retail star-schema warehouse with Spark DataFrames.

A daily sales feed (one denormalised line per sale, mostly text) is staged,
cleaned and resolved into six dimensions and one fact table, insert-only, with
stable surrogate keys. The same package holds the reports, feed audits,
integrity checks and streaming jobs that run over that warehouse.

Layout:

- ``schema``     declared feed schema and table specs
- ``sources``    table folders, the layered warehouse, CSV, staging, JDBC
- ``functions``  column expressions: text cleaning, calendar, measures
- ``operators``  table-level building blocks: dedup, keys, lookups, loads, checks
- ``plans``      the jobs: dimension and fact loads, refresh, reports, audits
- ``streaming``  Structured Streaming jobs over landing folders
"""

__version__ = "0.1.0"
