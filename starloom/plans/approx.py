"""Cheap estimates over the raw feed, for monitoring on every landing.

Distinct customers use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna sketch (``percentile_approx``); both are mergeable
partial aggregates, so they cost one scan and a shuffle of small sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import quantity
from starloom.sources.tables import TableSet

FEED = "sales_feed"


def approx_distinct_customers_by_month(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase month: exact line count and an estimate of distinct Emails (relative s.d. ``rsd``)."""
    rows = feed.where(F.col("Email").isNotNull() & F.col("PurchaseDate").isNotNull())
    return rows.groupBy(F.trunc("PurchaseDate", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("Email", rsd).cast("double").alias("approx_customers"))


def approx_quantity_quantiles_by_category(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: median, 90th and 99th percentile of quantity, each an observed value.

    The rank error is at most ``1 / accuracy`` of the category's lines.
    """
    rows = feed.select("Category", quantity("QuantitySold").alias("q")).where(F.col("q").isNotNull())
    qs = F.percentile_approx("q", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("Category").agg(F.count(F.lit(1)).alias("lines"), qs.alias("_q")).select(
        "Category", "lines", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"))


def approx_top_products(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the feed lines that name a product, with their line counts.

    Counts are exact (well inside the estimate's tolerance) and come from one
    partially aggregated scan; the total is a scalar subquery over the same
    aggregate, which Spark computes from the reused exchange.
    """
    counts = (feed.where(F.col("ProductName").isNotNull())
              .groupBy("ProductName").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "ProductName", F.col("n").cast("double").alias("approx_lines"))


def approx_distinct_customers_by_month_job(spark, tables_dir):
    return approx_distinct_customers_by_month(TableSet(spark, tables_dir).read(FEED))


def approx_quantity_quantiles_by_category_job(spark, tables_dir):
    return approx_quantity_quantiles_by_category(TableSet(spark, tables_dir).read(FEED))


def approx_top_products_job(spark, tables_dir):
    return approx_top_products(TableSet(spark, tables_dir).read(FEED))
