"""Runnable warehouse jobs over a folder of tables.

Each job reads the feed and the warehouse from ``tables_dir`` (one
``<name>.parquet`` per table) and writes into a new scratch warehouse layered
over it under the shared checkpoint folder, so the given tables are never
modified. Point :func:`starloom.plans.refresh.open_warehouse` at a permanent
root instead to keep the results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.line_facts import named_sales, upsert_sales
from starloom.plans.loads import load_dimension, with_batch_day
from starloom.plans.merge import merge_duplicate_customers, upsert_customers, upsert_products
from starloom.plans.refresh import (
    _write_result, backfill, daily_refresh, latest_day, load_batch, open_warehouse, stage_batch,
)
from starloom.schema import (
    CUSTOMER_DIM, DATE_DIM, DIMENSIONS, PAYMENT_METHOD_DIM, PRODUCT_DIM, PROMOTION_DIM, SALES_FACT, STAGING_COLUMNS,
    STAGING_TABLE, STORE_DIM, TableSpec,
)
from starloom.session import run_folder
from starloom.sources.tables import TableSet
from starloom.sources.warehouse import Warehouse

FEED = "sales_feed"


def scratch_warehouse(spark: SparkSession, tables_dir: str, job: str) -> Warehouse:
    return open_warehouse(spark, run_folder(spark, job), seed=tables_dir)


def _whole_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_batch_day(TableSet(spark, tables_dir).read(FEED).select(*STAGING_COLUMNS))


def _load_one_dimension(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    wh = scratch_warehouse(spark, tables_dir, f"load-{spec.name}")
    batch = _whole_feed_batch(spark, tables_dir)
    result = load_dimension(batch, wh.read(spec.name), spec)
    _write_result(wh, result, "whole-feed", [])
    return wh.read(spec.name)


def load_customer_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension after adding every Email of the feed it lacks."""
    return _load_one_dimension(spark, tables_dir, CUSTOMER_DIM)


def load_product_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension after adding every ProductName of the feed it lacks."""
    return _load_one_dimension(spark, tables_dir, PRODUCT_DIM)


def load_date_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension after adding every purchase date of the feed it lacks."""
    return _load_one_dimension(spark, tables_dir, DATE_DIM)


def load_store_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store dimension after adding every StoreName of the feed it lacks."""
    return _load_one_dimension(spark, tables_dir, STORE_DIM)


def load_payment_method_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment dimension after adding every PaymentType of the feed it lacks."""
    return _load_one_dimension(spark, tables_dir, PAYMENT_METHOD_DIM)


def load_promotion_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion dimension after adding every PromotionName of the feed it lacks."""
    return _load_one_dimension(spark, tables_dir, PROMOTION_DIM)


def load_sales_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six dimensions from the whole feed, then append its facts; returns the appended facts."""
    wh = scratch_warehouse(spark, tables_dir, "load-sales-fact")
    load_batch(wh, _whole_feed_batch(spark, tables_dir), "whole-feed", [])
    return wh.find_segment(SALES_FACT.name, "whole-feed")


def merge_duplicate_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole feed, then merge customers whose Emails differ only in case or surrounding spaces."""
    wh = scratch_warehouse(spark, tables_dir, "merge-duplicate-customers")
    load_batch(wh, _whole_feed_batch(spark, tables_dir), "whole-feed", [])
    return merge_duplicate_customers(wh)


def stage_feed_batch_job(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Stage one business day (default: the latest) into an emptied staging table."""
    wh = scratch_warehouse(spark, tables_dir, "stage-feed-batch")
    feed = TableSet(spark, tables_dir).read(FEED)
    stage_batch(wh, feed, [day or latest_day(feed)])
    return wh.read(STAGING_TABLE)


def daily_warehouse_refresh_job(spark: SparkSession, tables_dir: str,
                                day: dt.date | None = None) -> DataFrame:
    """Run one business day (default: the latest) end to end; rows inserted per table."""
    wh = scratch_warehouse(spark, tables_dir, "daily-refresh")
    return daily_refresh(wh, TableSet(spark, tables_dir).read(FEED), day)


def backfill_feed_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every business day of the feed in order; rows inserted per day and table."""
    wh = scratch_warehouse(spark, tables_dir, "backfill")
    return backfill(wh, TableSet(spark, tables_dir).read(FEED))


def upsert_customer_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension after merging in every customer's latest details from the feed."""
    wh = scratch_warehouse(spark, tables_dir, "upsert-customer-dim")
    feed = TableSet(spark, tables_dir).read(FEED)
    wh.replace(CUSTOMER_DIM.name, upsert_customers(feed, wh.read(CUSTOMER_DIM.name)))
    return wh.read(CUSTOMER_DIM.name)


def upsert_product_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension after merging in every product's latest category and prices from the feed."""
    wh = scratch_warehouse(spark, tables_dir, "upsert-product-dim")
    feed = TableSet(spark, tables_dir).read(FEED)
    wh.replace(PRODUCT_DIM.name, upsert_products(feed, wh.read(PRODUCT_DIM.name)))
    return wh.read(PRODUCT_DIM.name)


def upsert_sales_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale by its feed file and line, as last landed, after loading the six dimensions from the whole feed."""
    wh = scratch_warehouse(spark, tables_dir, "upsert-sales-fact")
    batch = with_batch_day(TableSet(spark, tables_dir).read(FEED).select(*STAGING_COLUMNS, "IngestedAt"))
    for spec in DIMENSIONS:
        _write_result(wh, load_dimension(batch, wh.read(spec.name), spec), "whole-feed", [])
    upsert_sales(wh, batch, "whole-feed")
    return named_sales(wh)
