"""Keeping one row per key, deterministically.

``dropDuplicates(keys)`` keeps whichever row a task happens to see first. Here
the kept row is the smallest by its values, in column order with NULLs last,
so every run and every partitioning gives the same answer. It is one
aggregation with a map-side partial step, so a key that holds a large share of
the rows is reduced in every task before the shuffle and never gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_one_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                     order: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the one whose ``order`` columns (default ``values``) are smallest.

    NULL sorts after every value. Returns ``keys + values``.
    """
    order = list(order or values)
    parts = []
    for i, c in enumerate(order):
        parts += [F.col(c).isNull().alias(f"o{i}n"), F.col(c).alias(f"o{i}v")]
    parts += [F.col(c).alias(f"v_{c}") for c in values]
    best = F.min(F.struct(*parts)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.v_{c}").alias(c) for c in values])


def pick_latest_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                        order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the last by ``order`` (NULL lowest), ties broken by ``values``."""
    parts = []
    for i, c in enumerate(order):
        parts += [F.col(c).isNotNull().alias(f"o{i}n"), F.col(c).alias(f"o{i}v")]
    for i, c in enumerate(values):
        parts += [F.col(c).isNotNull().alias(f"t{i}n"), F.col(c).alias(f"t{i}v")]
    parts += [F.col(c).alias(f"v_{c}") for c in values]
    best = F.max(F.struct(*parts)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.v_{c}").alias(c) for c in values])
