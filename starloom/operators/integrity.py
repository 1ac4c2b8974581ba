"""The rules a relational warehouse would enforce, as Spark checks that return offending rows.

Plain Parquet enforces no length, not-null, uniqueness or foreign-key rule, so
each rule is a query: an empty result means the table is clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.schema import FACT_KEYS, TableSpec
from starloom.session import ensure_checkpoint_dir

#: Most missing ids sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def limit_reasons(spec: TableSpec, source_columns: dict[str, str] | None = None,
                  suffix: str = "_too_long", present: list[str] | None = None) -> Column:
    """Array of ``<column>_too_long`` reasons for the declared text limits a row breaks.

    ``source_columns`` maps a table column to the row column holding its value,
    for rows not yet in the table's shape. Lengths count characters, not bytes.
    """
    source_columns = source_columns or {}
    checks = []
    for col_name, limit in spec.max_length.items():
        src = source_columns.get(col_name, col_name)
        if present is not None and src not in present:
            continue
        checks.append(F.when(F.length(F.col(src)) > limit, F.lit(col_name + suffix)))
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def declared_limit_violations(table: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, row_id, column_name, problem, length)`` for over-long text and missing required values."""
    checks = []
    for col_name, limit in spec.max_length.items():
        checks.append(F.when(F.length(col_name) > limit, F.struct(
            F.lit(col_name).alias("column_name"), F.lit("too_long").alias("problem"),
            F.length(col_name).alias("length"))))
    for col_name in spec.required:
        if col_name not in table.columns:
            continue
        checks.append(F.when(F.col(col_name).isNull(), F.struct(
            F.lit(col_name).alias("column_name"), F.lit("missing").alias("problem"),
            F.lit(None).cast("int").alias("length"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (table.select(F.col(spec.surrogate_key).alias("row_id"), F.explode(found).alias("v"))
            .select(F.lit(spec.name).alias("table_name"), "row_id", "v.column_name", "v.problem", "v.length")
            .distinct())


def key_violations(table: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, key_column, key_value, problem, rows)`` for NULL and repeated keys.

    Each key column is checked alone, with a map-side partial count, so a
    repeated value held by many rows is never gathered in one task.
    """
    out = None
    for key in [spec.surrogate_key, *spec.natural_key]:
        value = F.col(key).cast("string")
        counted = (table.groupBy(value.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
                   .where(F.col("key_value").isNull() | (F.col("rows") > 1))
                   .select(F.lit(spec.name).alias("table_name"), F.lit(key).alias("key_column"),
                           "key_value",
                           F.when(F.col("key_value").isNull(), "null").otherwise("duplicate").alias("problem"),
                           "rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``(SalesID, column_name, missing_id)`` for non-NULL fact keys absent from their dimension.

    The distinct keys of all columns come from one scan of the fact and are
    compared with the dimensions; a second scan finds the sales of missing ones.
    """
    ids = ["column_name", "missing_id"]
    keys = fact.select("SalesID", F.inline(F.array(*[
        F.struct(F.lit(key).alias("column_name"), F.col(key).alias("missing_id")) for key, _, _ in FACT_KEYS])))
    keys = keys.where(F.col("missing_id").isNotNull())
    known = reduce(DataFrame.unionByName, [
        dims[spec.name].select(F.lit(key).alias("column_name"), F.col(spec.surrogate_key).alias("missing_id"))
        for key, spec, _ in FACT_KEYS])
    ensure_checkpoint_dir(fact.sparkSession)
    missing = keys.select(*ids).distinct().join(known, ids, "left_anti").checkpoint()
    if missing.count() <= BROADCAST_IDS:
        missing = F.broadcast(missing)
    return keys.join(missing, ids).select("SalesID", *ids)


def provider_conflicts(lines: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Payment types seen with several providers, or with a provider other than the stored one.

    ``(PaymentType, feed_providers, stored_provider, lines)``: providers sorted
    by code point, NULL providers left out, empty text counted as a provider.
    """
    per_type = lines.where(F.col("PaymentType").isNotNull()).groupBy("PaymentType").agg(
        F.array_sort(F.collect_set("Provider")).alias("feed_providers"), F.count(F.lit(1)).alias("lines"))
    joined = per_type.join(
        F.broadcast(payment_dim.select("PaymentType", F.col("Provider").alias("stored_provider"))),
        "PaymentType", "left")
    differs = F.exists("feed_providers", lambda p: p != F.col("stored_provider"))
    return (joined.where((F.size("feed_providers") > 1) | (F.col("stored_provider").isNotNull() & differs))
            .select("PaymentType", "feed_providers", "stored_provider", "lines"))
