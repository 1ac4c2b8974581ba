"""Integrity of the stored warehouse, and its partitioned fact export.

Plain Parquet enforces no key, length or foreign-key rule, so these checks
state them as queries; clean tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.integrity import declared_limit_violations as table_limit_violations
from starloom.operators.integrity import key_violations, orphan_keys
from starloom.schema import DIMENSIONS, SALES_FACT
from starloom.session import run_folder
from starloom.sources import fs
from starloom.sources.tables import TableSet


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dimension_key_violations(dims: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated surrogate and natural keys in the six dimensions."""
    return _union([key_violations(dims[spec.name], spec) for spec in DIMENSIONS])


def fact_orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL dimension key matches no row of that dimension."""
    return orphan_keys(fact, dims)


def declared_limit_violations(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension rows with text over its declared length or a missing required value."""
    return _union([table_limit_violations(dims[spec.name], spec) for spec in DIMENSIONS])


def export_fact_partitioned(fact: DataFrame, date_dim: DataFrame, target: str) -> None:
    """Write the fact under ``target`` partitioned by the year and month of its sale date.

    Facts with a NULL or unmatched TimeID go to the partition with NULL year and
    month. Rows are range-partitioned by (year, month, SalesID) first, so a busy
    month is split over several writers instead of landing in one task, and
    each partition folder gets few, large files. Every export is a new version
    beside the last; readers switch to it once Spark has committed all of it.
    """
    dated = fact.join(F.broadcast(date_dim.select("TimeID", "Date")), "TimeID", "left")
    rows = dated.select(*SALES_FACT.column_names, F.year("Date").alias("year"), F.month("Date").alias("month"))
    versions = fs.list_dirs(fact.sparkSession, target)
    number = max((int(v.split("-")[1]) for v in versions), default=0) + 1
    (rows.repartitionByRange("year", "month", "SalesID")
     .write.partitionBy("year", "month").parquet(f"{target}/version-{number:06d}"))


def read_fact_export(spark, target: str) -> DataFrame:
    """The newest complete export under ``target``."""
    newest = max(fs.glob(spark, f"{target}/version-*/_SUCCESS"))
    return spark.read.parquet(newest.removesuffix("/_SUCCESS"))


def partition_summary(spark, target: str) -> DataFrame:
    """Rows and net sales per (year, month) partition of an exported fact."""
    exported = read_fact_export(spark, target)
    return exported.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("NetSales").cast("decimal(20,2)").alias("net_sales"))


def _dims(t: TableSet) -> dict[str, DataFrame]:
    return {spec.name: t[spec.name] for spec in DIMENSIONS}


def dimension_key_violations_job(spark, tables_dir):
    return dimension_key_violations(_dims(TableSet(spark, tables_dir)))


def fact_orphan_keys_job(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    return fact_orphan_keys(t["sales_fact"], _dims(t))


def declared_limit_violations_job(spark, tables_dir):
    return declared_limit_violations(_dims(TableSet(spark, tables_dir)))


def fact_partitioned_export_job(spark, tables_dir):
    """Export the fact partitioned by year and month; rows and net sales per written partition."""
    t = TableSet(spark, tables_dir)
    target = f"{run_folder(spark, 'fact-export')}/sales_fact"
    export_fact_partitioned(t["sales_fact"], t["date_dim"], target)
    return partition_summary(spark, target)
