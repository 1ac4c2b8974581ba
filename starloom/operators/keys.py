"""Surrogate keys: dense, and assigned without a single-task sort.

Ids can follow the rows' places or their values. :func:`number_rows` keeps the
rows where they are: it writes them to the shared checkpoint folder and numbers
them by partition and position there, so large loads are neither sorted nor
moved. :func:`assign_surrogate_keys` gives ids that any run repeats: new rows get ids ``start + 1, start + 2, ...`` in the order of ``order_by``.
A global ``row_number()`` would run in one task; instead the rows are
range-partitioned and sorted within partitions, each row's position in its
partition is taken from ``monotonically_increasing_id`` (partition index in the
high bits, position in the low 33), and per-partition offsets are added. The
offsets table has one row per partition, so broadcasting it is bounded.

The numbered rows are checkpointed to the shared checkpoint folder before use:
range bounds come from sampling, and the ids must not change between the write
and anything computed from it afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def assign_surrogate_keys(rows: DataFrame, id_col: str, order_by: Sequence[str | Column],
                          start_after: int | Column, checkpoint: bool = True) -> DataFrame:
    """Add ``id_col`` numbering ``rows`` densely from ``start_after + 1`` in ``order_by`` order.

    ``start_after`` may be a number or a scalar column such as :func:`max_key_of`.
    """
    order = _order_columns(order_by)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return _numbered_by_place(placed, id_col, start_after, checkpoint)


def number_rows(rows: DataFrame, id_col: str, start_after: int | Column) -> DataFrame:
    """Add ``id_col`` numbering ``rows`` densely from ``start_after + 1``, in whatever order they lie.

    The numbered rows are checkpointed, so everything computed from them sees the same ids.
    """
    return _numbered_by_place(rows, id_col, start_after, checkpoint=True)


def _numbered_by_place(placed: DataFrame, id_col: str, start_after: int | Column, checkpoint: bool) -> DataFrame:
    numbered = placed.withColumn("_row", F.monotonically_increasing_id())
    if checkpoint:
        numbered = numbered.checkpoint(eager=True)
    numbered = (numbered
                .withColumn("_part", F.shiftright("_row", _POSITION_BITS))
                .withColumn("_pos", F.col("_row").bitwiseAND((1 << _POSITION_BITS) - 1)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, _as_column(start_after).cast("long") + F.col("_offset") + F.col("_pos") + 1)
            .drop("_row", "_part", "_pos", "_offset"))


def _as_column(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def max_key_of(df: DataFrame, id_col: str) -> Column:
    """The largest existing id (0 for an empty table) as a lazy scalar subquery."""
    return F.coalesce(df.agg(F.max(id_col)).scalar(), F.lit(0)).cast("long")


def max_key(df: DataFrame, id_col: str) -> int:
    """The largest existing id, 0 for an empty table."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
