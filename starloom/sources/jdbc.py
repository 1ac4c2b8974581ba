"""Relational databases over JDBC: reading warehouse tables and an append-only export of the star.

Reads can be split over ``num_partitions`` parallel queries on a numeric
column. The export appends to each target table only the rows whose surrogate
key it lacks, dimensions before the fact, and never updates or deletes, so a
second export in a row writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schema import DIMENSIONS, SALES_FACT, TABLES, relational_column_types


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A table or ``(subquery) alias`` read over JDBC, in parallel ranges of ``column`` when given."""
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def _target_ids(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> DataFrame | None:
    try:
        return spark.read.jdbc(url, f"(SELECT {key} FROM {table}) ids", properties=properties)
    except Exception as err:  # the target table does not exist yet
        if "exist" in str(err).lower() or "not found" in str(err).lower():
            return None
        raise


def export_star_to_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                        batch_size: int = 10000) -> DataFrame:
    """Append to each target table the rows whose surrogate key it lacks; rows written and rows present."""
    spark = next(iter(tables.values())).sparkSession
    props = dict(properties or {})
    report = []
    for spec in DIMENSIONS + [SALES_FACT]:
        df = tables[spec.name].select(*TABLES[spec.name].column_names)
        key = spec.surrogate_key
        present = _target_ids(spark, url, spec.name, key, props)
        new = df if present is None else df.join(present, key, "left_anti")
        new = new.checkpoint(eager=True)
        written = new.count()
        if written or present is None:
            writer = new.write.option("batchsize", str(batch_size))
            if present is None and spec.max_length:
                writer = writer.option("createTableColumnTypes", relational_column_types(spec))
            writer.jdbc(url, spec.name, mode="append", properties=props)
        in_target = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {spec.name}) c", properties=props).first()[0]
        report.append((spec.name, written, int(in_target)))
    return spark.createDataFrame(report, "table_name string, rows_written bigint, rows_in_target bigint").select(
        "table_name", F.col("rows_written"), F.col("rows_in_target"))
