"""A fact table that remembers each sale's feed file and line, so that a file sent again corrects its sales.

The insert-only fact table tells sales apart by their six keys: a corrected line
becomes a second sale, and two equal sales of one day become one. Here a sale is
a line of a file. Merging a line again changes nothing, a later landing of it
updates the sale under its old id, and the order of merges does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import pick_latest_per_key
from starloom.operators.keys import max_key_of, number_rows
from starloom.plans.loads import DAY, REJECTS_TABLE, fact_candidates
from starloom.schema import DIMENSIONS, FACT_KEYS, SALES_BY_LINE
from starloom.session import ensure_checkpoint_dir
from starloom.sources.warehouse import Warehouse

LINE = ["SourceFile", "LineNo"]


def merge_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """``sales`` after merging in resolved feed ``lines`` of the same columns but ``SalesID``.

    The last landing of each line counts, and replaces a known sale only if it landed later.
    """
    sid = SALES_BY_LINE.surrogate_key
    ensure_checkpoint_dir(sales.sparkSession)
    values = [c for c in SALES_BY_LINE.column_names if c not in (sid, *LINE)]
    latest = pick_latest_per_key(lines, LINE, values, ["IngestedAt"])
    known = sales.select(*LINE, sid, F.col("IngestedAt").alias("_landed"))
    latest = latest.join(known, LINE, "left").checkpoint()  # read three times below; the feed is aggregated once
    changed = latest.where(F.col("IngestedAt") > F.col("_landed"))
    added = number_rows(latest.where(F.col(sid).isNull()).drop(sid), sid, max_key_of(sales, sid))
    parts = [sales.join(changed.select(*LINE), LINE, "left_anti"), changed, added]
    first, *others = (part.select(*SALES_BY_LINE.column_names) for part in parts)
    for part in others:
        first = first.unionByName(part)
    return first


def upsert_sales(warehouse: Warehouse, batch: DataFrame, segment: str) -> None:
    """Merge a batch of feed lines, whose dimension rows are loaded already, into the table of sales by line.

    Lines with a measure out of range are set aside under ``segment`` and change nothing. The table is replaced as a
    whole, so a stop before that leaves it as it was, and running again finishes the merge.
    """
    dims = {spec.name: warehouse.read(spec.name) for spec in DIMENSIONS}
    ensure_checkpoint_dir(warehouse.spark)
    lines = fact_candidates(batch, dims, carried=("IngestedAt",)).checkpoint()
    warehouse.append(REJECTS_TABLE, lines.select(
        F.lit(SALES_BY_LINE.name).alias("table_name"), F.explode("out_of_range").alias("reason"), *LINE,
        F.lit(None).cast("string").alias("key_value"), DAY), f"{segment}.{SALES_BY_LINE.name}")
    fitting = lines.where(F.size("out_of_range") == 0)
    warehouse.replace(SALES_BY_LINE.name, merge_lines(warehouse.read(SALES_BY_LINE.name), fitting))


def named_sales(warehouse: Warehouse) -> DataFrame:
    """The sales by line with the natural keys of their dimension rows in place of ids."""
    sales = warehouse.read(SALES_BY_LINE.name)
    for key, spec, feed_column in FACT_KEYS:
        names = warehouse.read(spec.name).select(F.col(key).alias("_id"), F.col(spec.natural_key[0]).alias(feed_column))
        # Sales without a key match nothing; a stand-in id spreads them over all tasks of the join.
        at = F.coalesce(key, -F.abs(F.xxhash64(*LINE)) - 1)
        sales = sales.join(names, at == F.col("_id"), "left").drop("_id")
    return sales.select(*LINE, "IngestedAt", *[c for _, _, c in FACT_KEYS], "QuantitySold", "TotalSales",
                        "DiscountAmount", "NetSales")
