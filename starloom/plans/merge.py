"""Merging the feed into a dimension so each member carries its latest details.

Insert-only loading keeps the first version of a customer or product forever.
These merges update matched members in place (keeping their ids), insert new
ones above the current largest id, and leave members absent from the feed as
they are. The result is a whole new version of the table, which the caller
writes as one atomic replacement.

A feed row's recency is ``PurchaseDate`` (NULL lowest), then ``IngestedAt``,
``SourceFile`` and ``LineNo``; the latest row of a key is picked with one
aggregation, so a hot key is reduced map-side and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import full_name, money, normalize_email, percent
from starloom.operators.dedup import pick_latest_per_key, pick_one_per_key
from starloom.operators.integrity import limit_reasons
from starloom.operators.keys import assign_surrogate_keys, max_key_of
from starloom.plans.loads import REJECTS_TABLE
from starloom.schema import CUSTOMER_DIM, PRODUCT_DIM, PROMOTION_DIM, SALES_FACT, TableSpec
from starloom.session import ensure_checkpoint_dir
from starloom.sources.warehouse import Warehouse

RECENCY = ["PurchaseDate", "IngestedAt", "SourceFile", "LineNo"]


def _merge(latest: DataFrame, existing: DataFrame, spec: TableSpec) -> DataFrame:
    key, sid = spec.natural_key[0], spec.surrogate_key
    ensure_checkpoint_dir(existing.sparkSession)
    latest = latest.checkpoint()  # read three times below; the feed is aggregated once
    matched = (existing.select(sid, key)
               .join(latest, key, "inner")
               .select(*spec.column_names))
    untouched = existing.join(latest.select(key), key, "left_anti").select(*spec.column_names)
    fresh = latest.join(existing.select(key), key, "left_anti")
    numbered = assign_surrogate_keys(fresh, sid, [key], max_key_of(existing, sid)).select(*spec.column_names)
    return untouched.unionByName(matched).unionByName(numbered)


def upsert_customers(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Customer dimension with every feed customer's latest details."""
    spec = CUSTOMER_DIM
    rows = feed.where(F.col("Email").isNotNull()).select(
        *RECENCY, full_name("FirstName", "LastName").alias("Name"), "Email", "PhoneNumber", "Address",
        "City", "State", "Country", "ZipCode", "PreviousCity")
    rows = rows.where(F.size(limit_reasons(spec)) == 0)
    latest = pick_latest_per_key(rows, ["Email"], spec.attributes, RECENCY)
    return _merge(latest, existing, spec)


def upsert_products(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Product dimension with every feed product's latest category and prices.

    A product's source row is its latest row with a readable price, or its
    latest row when no price is readable.
    """
    spec = PRODUCT_DIM
    rows = feed.where(F.col("ProductName").isNotNull()).select(
        *RECENCY, "ProductName", "Category", money("Price").alias("Price"),
        money("PreviousPrice").alias("PreviousPrice"))
    rows = rows.where(F.size(limit_reasons(spec)) == 0).withColumn("_readable", F.col("Price").isNotNull())
    latest = pick_latest_per_key(rows, ["ProductName"], spec.attributes, ["_readable", *RECENCY])
    return _merge(latest, existing, spec)


def preload_promotions(warehouse: Warehouse, planned: DataFrame) -> None:
    """Add planned promotions (PromotionName, DiscountPercentage as text, PromotionType) the warehouse lacks.

    The active flag is not in the list and takes its declared default. Entries
    that break a length limit are set aside; running again adds nothing.
    """
    spec, key = PROMOTION_DIM, "PromotionName"
    entries = planned.where(F.col(key).isNotNull()).select(
        key, percent("DiscountPercentage").alias("DiscountPercentage"), "PromotionType")
    entries = entries.withColumn("reasons", limit_reasons(spec))
    existing = warehouse.read(spec.name)
    fitting = pick_one_per_key(entries.where(F.size("reasons") == 0), [key], ["DiscountPercentage", "PromotionType"])
    fresh = fitting.join(existing.select(key), key, "left_anti")
    none = F.lit(None)
    warehouse.append(REJECTS_TABLE, entries.select(
        F.lit(spec.name).alias("table_name"), F.explode("reasons").alias("reason"), none.alias("SourceFile"),
        none.alias("LineNo"), F.col(key).alias("key_value"), none.alias("batch_day")))
    warehouse.append(spec.name, assign_surrogate_keys(fresh, spec.surrogate_key, [key],
                                                      max_key_of(existing, spec.surrogate_key)))


def merge_duplicate_customers(warehouse: Warehouse) -> DataFrame:
    """Merge customers whose Emails differ only in case or surrounding spaces into the one with the lowest id.

    Returns ``(normalized_email, CustomerID, customers_removed, sales)`` per
    merged group. The facts move before the other customers go, so a stop in
    between leaves every fact with its customer, and running again finishes it.
    """
    customers = warehouse.read(CUSTOMER_DIM.name)
    email = normalize_email("Email").alias("normalized_email")
    groups = customers.groupBy(email).agg(
        F.min("CustomerID").alias("kept"), (F.count(F.lit(1)) - 1).alias("customers_removed"))
    groups = groups.where("normalized_email is not null and customers_removed > 0").checkpoint()
    removed = (customers.select("CustomerID", email).join(groups, "normalized_email")
               .where(F.col("CustomerID") != F.col("kept")).select("CustomerID", "kept"))
    facts = warehouse.read(SALES_FACT.name).join(removed, "CustomerID", "left")
    warehouse.replace(SALES_FACT.name, facts.withColumn("CustomerID", F.coalesce("kept", "CustomerID")))
    warehouse.replace(CUSTOMER_DIM.name, customers.join(removed, "CustomerID", "left_anti"))
    sales = warehouse.read(SALES_FACT.name).groupBy(F.col("CustomerID").alias("kept")).agg(F.count(F.lit(1)).alias("sales"))
    return groups.join(sales, "kept", "left").select(
        "normalized_email", F.col("kept").alias("CustomerID"), "customers_removed",
        F.coalesce("sales", F.lit(0)).alias("sales"))
