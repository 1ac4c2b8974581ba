"""Checks on the landed feed before and beside loading.

The feed arrives as daily files (``retail_sales_YYYYMMDD_rNN.csv``) whose lines
carry the file name, the line number and when the line landed. These jobs
confirm files arrived whole and on time, find repeated and re-sent lines,
validate and type every line by the warehouse's rules, and surface what
insert-only loading hides: attribute drift within a key, price changes, emails
that differ only in case, and customers' moves between cities.

All of them are single declarative plans over the feed. Aggregations run
partially before every shuffle, so a file, product or store that holds a large
share of the lines is reduced in every task rather than gathered in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import (
    active_flag, business_day, money, normalize_email, percent, phone_key, quantity, strip_spaces,
)
from starloom.operators.integrity import provider_conflicts
from starloom.plans.loads import DERIVE
from starloom.operators.components import connected_components
from starloom.schema import DIMENSIONS, FEED_FIELDS, LINE_ID
from starloom.session import ensure_checkpoint_dir, run_folder
from starloom.sources.tables import TableSet

FEED = "sales_feed"


# -- arrival ------------------------------------------------------------------------

def feed_file_counts(feed: DataFrame) -> DataFrame:
    """Lines, distinct line numbers and landing times of each daily file."""
    return feed.groupBy("SourceFile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("LineNo").alias("distinct_lines"),
        F.max("LineNo").alias("max_line"),
        F.min("IngestedAt").alias("first_landed_at"),
        F.max("IngestedAt").alias("last_landed_at"),
    ).select("SourceFile", business_day("SourceFile").alias("business_day"), "rows", "distinct_lines",
             "max_line", "first_landed_at", "last_landed_at")


def exact_duplicate_feed_lines(feed: DataFrame) -> DataFrame:
    """Lines that landed more than once with every field equal, with their number of copies.

    Rows equal in (SourceFile, LineNo, IngestedAt) are copies of one landing,
    so grouping on those three columns finds the same groups as grouping on all
    33 while shuffling far less.
    """
    return (feed.groupBy(*LINE_ID).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def resent_feed_files(feed: DataFrame) -> DataFrame:
    """Files with lines that landed again at a later time."""
    per_line = feed.groupBy("SourceFile", "LineNo").agg(
        F.countDistinct("IngestedAt").alias("landings"),
        F.min("IngestedAt").alias("first"), F.max("IngestedAt").alias("last"))
    return (per_line.groupBy("SourceFile").agg(
        F.sum(F.when(F.col("landings") > 1, 1).otherwise(0)).cast("bigint").alias("resent_lines"),
        F.max("landings").alias("landings"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"))
        .where(F.col("resent_lines") > 0))


def late_feed_lines(feed: DataFrame) -> DataFrame:
    """Sales that reached the feed more than one day after the purchase."""
    day = business_day("SourceFile")
    late = (feed.select("SourceFile", "LineNo", day.alias("business_day"), "PurchaseDate")
            .where(F.col("PurchaseDate") < F.date_sub("business_day", 1)))
    return (late.groupBy("SourceFile", "LineNo").agg(
        F.first("business_day").alias("business_day"), F.min("PurchaseDate").alias("PurchaseDate"))
        .withColumn("days_late", F.datediff("business_day", "PurchaseDate")))


def late_file_arrivals(feed: DataFrame) -> DataFrame:
    """Files that first landed after the day following their business day."""
    first = feed.groupBy("SourceFile").agg(F.min("IngestedAt").alias("first_landed_at"))
    due = F.date_add(business_day("SourceFile"), 1)
    return (first.select("SourceFile", business_day("SourceFile").alias("business_day"), "first_landed_at",
                         F.datediff(F.to_date("first_landed_at"), due).alias("days_late"))
            .where(F.col("days_late") >= 1))


# -- validation and typing --------------------------------------------------------------

# Load rules a line can break, as (reason, condition).
def _quarantine_rules() -> list[tuple[str, Column]]:
    return [
        ("email_missing", F.col("Email").isNull()),
        ("purchase_date_missing", F.col("PurchaseDate").isNull()),
        ("price_unreadable", money("Price").isNull()),
        ("quantity_unreadable", F.col("QuantitySold").isNull() | ~F.col("QuantitySold").rlike("[0-9]")),
        ("percent_unreadable", F.col("PromotionName").isNotNull() & percent("DiscountPercentage").isNull()),
        ("store_name_too_long", F.length("StoreName") > 50),
        ("product_name_too_long", F.length("ProductName") > 100),
        ("address_too_long", F.length("Address") > 255),
    ]


def feed_validation_quarantine(feed: DataFrame) -> DataFrame:
    """One row per (line, broken load rule); exact repeats of a line give one row."""
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in _quarantine_rules()]),
                       lambda x: x.isNotNull())
    return (feed.select(*LINE_ID, F.explode(reasons).alias("reason"))
            .dropDuplicates([*LINE_ID, "reason"]))


def clean_feed_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with its prices, amounts, quantity, percent and flag typed by the load rules."""
    return feed.select(
        *LINE_ID,
        *[money(c).alias(c) for c in ["Price", "PreviousPrice", "TotalSales", "DiscountAmount", "NetSales"]],
        quantity("QuantitySold").alias("QuantitySold"),
        percent("DiscountPercentage").alias("DiscountPercentage"),
        active_flag("IsActivePromotion").alias("IsActivePromotion"))


def feed_quality_profile(feed: DataFrame) -> DataFrame:
    """Per source field: rows, NULLs, blank text and distinct values.

    The 30 fields are unpivoted into (field, value) pairs and counted per
    distinct value first, so the profile costs one scan and one partially
    aggregated shuffle whatever the number of fields.
    """
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"),
                        F.lit(isinstance(t, T.StringType)).alias("is_text"))
               for name, t in FEED_FIELDS]
    pairs = feed.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    per_value = pairs.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("is_text") & (strip_spaces("value") == "")
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).cast("bigint").alias("empty_count"),
        F.count("value").alias("distinct_count"))
    return _one_row_each(profile, [name for name, _ in FEED_FIELDS])


def _one_row_each(counts: DataFrame, names: list[str]) -> DataFrame:
    """``counts`` with a row for every name in its first column, zeros for a name that has none."""
    key = counts.columns[0]
    every = counts.sparkSession.createDataFrame([(n,) for n in names], f"{key} string")
    return every.join(counts, key, "left").na.fill(0)


def sales_before_store_opening(feed: DataFrame) -> DataFrame:
    """Lines dated before the opening date of their store on the same line."""
    return (feed.where(F.col("PurchaseDate") < F.col("OpeningDate"))
            .select(*LINE_ID, "StoreName", "PurchaseDate", "OpeningDate",
                    F.datediff("OpeningDate", "PurchaseDate").alias("days_before"))
            .dropDuplicates(LINE_ID))


def feed_amount_reconciliation(feed: DataFrame) -> DataFrame:
    """Lines whose stated total, discount or net disagree with the ones recomputed from the line."""
    price, qty = money("Price"), quantity("QuantitySold")
    pct = F.when(F.col("PromotionName").isNull(), F.lit(0).cast("decimal(5,2)")).otherwise(
        percent("DiscountPercentage"))
    total = (price * qty)
    discount = F.round(total * pct * F.lit(0.01).cast("decimal(2,2)"), 2)
    lines = feed.select(
        *LINE_ID,
        money("TotalSales").alias("stated_total"), total.cast("decimal(38,2)").alias("computed_total"),
        money("DiscountAmount").alias("stated_discount"), discount.cast("decimal(38,2)").alias("computed_discount"),
        money("NetSales").alias("stated_net"), (total - discount).cast("decimal(38,2)").alias("computed_net"))
    values = ["stated_total", "computed_total", "stated_discount", "computed_discount", "stated_net", "computed_net"]
    any_null = F.lit(False)
    for v in values:
        any_null = any_null | F.col(v).isNull()
    off = F.lit(False)
    for stated, computed in [("stated_total", "computed_total"), ("stated_discount", "computed_discount"),
                             ("stated_net", "computed_net")]:
        off = off | (F.abs(F.col(stated) - F.col(computed)) > F.lit(0.01))
    return lines.where(any_null | off).dropDuplicates(LINE_ID)


# -- prices -------------------------------------------------------------------------------

def price_outlier_lines(feed: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Lines whose price is more than ``tolerance`` times the product's median price away from it.

    The median is exact (the lower middle value for an even count). Prices are
    first counted per (product, price), so a product sold on a large share of
    the lines adds only its distinct prices to the shuffle.
    """
    priced = feed.where(F.col("ProductName").isNotNull()).select(*LINE_ID, "ProductName", money("Price").alias("Price"))
    medians = (priced.where(F.col("Price").isNotNull())
               .groupBy("ProductName")
               .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY Price)").cast("decimal(10,2)")
                    .alias("median_price"))
               .where(F.col("median_price") != 0))
    flagged = (priced.join(medians, "ProductName")
               .where(F.abs(F.col("Price") - F.col("median_price")) > F.col("median_price") * F.lit(tolerance)))
    return (flagged.select(*LINE_ID, "ProductName", "Price", "median_price",
                           ((F.col("Price") - F.col("median_price")).cast("double")
                            / F.col("median_price").cast("double")).alias("deviation"))
            .dropDuplicates(LINE_ID))


def price_change_report(feed: DataFrame, product_dim: DataFrame) -> DataFrame:
    """For products both stored and in the feed: stored price against the prices the feed carries."""
    per_price = (feed.where(F.col("ProductName").isNotNull())
                 .groupBy("ProductName", money("Price").alias("p")).agg(F.count(F.lit(1)).alias("n")))
    stored = product_dim.select("ProductName", F.col("Price").alias("stored_price"))
    joined = per_price.join(stored, "ProductName")
    differs = F.col("p").isNotNull() & (F.col("stored_price").isNull() | (F.col("p") != F.col("stored_price")))
    return joined.groupBy("ProductName", "stored_price").agg(
        F.min("p").alias("min_feed_price"), F.max("p").alias("max_feed_price"),
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.when(differs, F.col("n")).otherwise(0)).cast("bigint").alias("lines_differing"))


# -- keys -----------------------------------------------------------------------------

# Natural keys of the feed and the descriptive fields that travel with each.
KEY_FIELDS = [
    ("customer", "Email", ["FirstName", "LastName", "PhoneNumber", "Address", "City", "State", "Country",
                           "ZipCode", "PreviousCity"]),
    ("product", "ProductName", ["Category", "Price", "PreviousPrice"]),
    ("store", "StoreName", ["StoreLocation", "StoreType", "OpeningDate", "ManagerName"]),
    ("payment", "PaymentType", ["Provider"]),
    ("promotion", "PromotionName", ["DiscountPercentage", "PromotionType", "IsActivePromotion"]),
]


def natural_key_drift(feed: DataFrame) -> DataFrame:
    """(dimension, key, field) where the field takes two or more values under one exact key."""
    entries = []
    for dim, key, fields in KEY_FIELDS:
        for f in fields:
            entries.append(F.struct(F.lit(dim).alias("dimension"), F.col(key).alias("key_value"),
                                    F.lit(f).alias("attribute"), F.col(f).cast("string").alias("value")))
    pairs = (feed.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
             .where(F.col("key_value").isNotNull() & F.col("value").isNotNull())
             .distinct())
    return (pairs.groupBy("dimension", "key_value", "attribute").agg(F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("distinct_values") >= 2))


# Feed key column and dimension key column of each dimension.
FEED_KEYS = [
    ("customer", "Email", "customer_dim", "Email"),
    ("product", "ProductName", "product_dim", "ProductName"),
    ("date", "PurchaseDate", "date_dim", "Date"),
    ("store", "StoreName", "store_dim", "StoreName"),
    ("payment", "PaymentType", "payment_method_dim", "PaymentType"),
    ("promotion", "PromotionName", "promotion_dim", "PromotionName"),
]


def unmatched_feed_keys(feed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: feed keys the warehouse lacks, the lines carrying them, and lines with no key."""
    entries = [F.struct(F.lit(dim).alias("dimension"), F.col(col).cast("string").alias("value"))
               for dim, col, _, _ in FEED_KEYS]
    counted = (feed.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
               .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n")))
    known = None
    for dim, _, table, col in FEED_KEYS:
        k = dims[table].select(F.lit(dim).alias("dimension"), F.col(col).cast("string").alias("value")).distinct()
        known = k if known is None else known.unionByName(k)
    marked = counted.join(known.withColumn("known", F.lit(True)), ["dimension", "value"], "left")
    new = F.col("value").isNotNull() & F.col("known").isNull()
    counts = marked.groupBy("dimension").agg(
        F.sum(F.when(new, 1).otherwise(0)).cast("bigint").alias("new_keys"),
        F.sum(F.when(new, F.col("n")).otherwise(0)).cast("bigint").alias("new_key_lines"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_lines"))
    return _one_row_each(counts, [dim for dim, *_ in FEED_KEYS])


def payment_provider_conflicts(feed: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Payment types seen with several providers, or with a provider other than the stored one.

    The payment dimension is bounded by the handful of payment types, so it is broadcast.
    """
    return provider_conflicts(feed, payment_dim)


def email_case_collisions(feed: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Normalised emails covering two or more exact emails across the feed and the customer table."""
    from_feed = (feed.where(F.col("Email").isNotNull()).groupBy("Email").agg(F.count(F.lit(1)).alias("lines"))
                 .withColumn("in_dim", F.lit(0)))
    from_dim = customer_dim.where(F.col("Email").isNotNull()).select(
        "Email", F.lit(0).cast("bigint").alias("lines"), F.lit(1).alias("in_dim"))
    per_email = from_feed.unionByName(from_dim).groupBy("Email").agg(
        F.sum("lines").alias("lines"), F.max("in_dim").alias("in_dim"))
    return (per_email.groupBy(normalize_email("Email").alias("normalized_email")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("lines").cast("bigint").alias("feed_lines"),
        F.sum("in_dim").cast("bigint").alias("in_dimension"))
        .where(F.col("variants") >= 2))


def dimension_limit_rejects(feed: DataFrame) -> DataFrame:
    """Feed lines that cannot supply a dimension row because a value breaks a declared length limit.

    One row per (table_name, reason): ``lines`` breaking it and distinct natural
    ``keys`` on those lines. Every limit of every dimension is checked in one
    scan of the feed.
    """
    checks = []
    for spec in DIMENSIONS:
        values = DERIVE[spec.name]()
        key = values[spec.natural_key[0]]
        for column, limit in spec.max_length.items():
            if column not in values:
                continue
            checks.append(F.when(key.isNotNull() & (F.length(values[column]) > limit), F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(f"{_snake(column)}_too_long").alias("reason"),
                key.cast("string").alias("key"))))
    found = feed.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("r")).select("r.*")
    return found.groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("key").alias("keys"))


def _snake(name: str) -> str:
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i and not name[i - 1].isupper():
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


# -- customer history and identity ---------------------------------------------------------

def customer_city_history(feed: DataFrame) -> DataFrame:
    """Each customer's periods of living in one city, in purchase order, as the feed shows them.

    A period is a maximal run of consecutive rows (by purchase date, landing
    time, file and line) with the same city. The rows are range-partitioned on
    that full order, so one customer's rows may span many tasks and no task
    holds more than its share of the feed. Runs are found inside each
    (partition, customer) slice, stitched across slice boundaries through a
    one-row-per-slice summary, and each period's end is found by an equi-join
    to the next period rather than by a window over the customer.
    """
    ensure_checkpoint_dir(feed.sparkSession)
    order = ["Email", "PurchaseDate", "IngestedAt", "SourceFile", "LineNo"]
    rows = (feed.where(F.col("Email").isNotNull() & F.col("City").isNotNull() & F.col("PurchaseDate").isNotNull())
            .select(*order, "City"))
    tagged = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint()  # both readers below must see the same partitions
              .withColumn("_part", F.shiftright("_row", 33)))
    in_slice = Window.partitionBy("_part", "Email").orderBy("_row")
    marked = (tagged.withColumn("_prev", F.lag("City").over(in_slice))
              .withColumn("_inner_start", F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("City")), 1)
                          .otherwise(0))
              .withColumn("_inner_runs", F.sum("_inner_start").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))))
    slices = marked.groupBy("_part", "Email").agg(
        F.min_by("City", "_row").alias("_first_city"), F.max_by("City", "_row").alias("_last_city"),
        F.sum("_inner_start").alias("_inner_total"))
    across = Window.partitionBy("Email").orderBy("_part")
    prev_last = F.lag("_last_city").over(across)
    slices = slices.withColumn("_opens", F.when(prev_last.isNull() | (prev_last != F.col("_first_city")), 1)
                               .otherwise(0))
    slices = slices.withColumn("_before", F.coalesce(F.sum(F.col("_opens") + F.col("_inner_total")).over(
        across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = (marked.join(slices.select("_part", "Email", "_opens", "_before"), ["_part", "Email"])
                .withColumn("period", (F.col("_before") + F.col("_opens") + F.col("_inner_runs")).cast("int")))
    periods = numbered.groupBy("Email", "period").agg(
        F.first("City").alias("City"), F.min("PurchaseDate").alias("valid_from"), F.count(F.lit(1)).alias("lines"))
    following = periods.select("Email", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("_next"))
    return (periods.join(following, ["Email", "period"], "left")
            .select("Email", "period", "City", "valid_from", F.date_sub("_next", 1).alias("valid_to"),
                    F.col("_next").isNull().alias("is_current"), "lines"))


def customer_identity_clusters(feed: DataFrame) -> DataFrame:
    """Emails grouped into likely persons: linked when equal after normalising or sharing a phone.

    Each email is linked to the smallest email with the same normalised form or
    the same phone digits; the clusters are the connected components of these
    links, chains of any length included. A cluster is named by its smallest email.
    """
    ensure_checkpoint_dir(feed.sparkSession)
    rows = feed.where(F.col("Email").isNotNull())
    shared = (rows.select("Email", F.concat(F.lit("e:"), normalize_email("Email")).alias("link"))
              .unionByName(rows.select("Email", F.concat(F.lit("p:"), phone_key("PhoneNumber")).alias("link"))
                           .where(F.col("link").isNotNull()))
              .distinct())
    least = shared.groupBy("link").agg(F.min("Email").alias("least"))
    labels = connected_components(shared.join(least, "link"), "Email", "least").select(
        F.col("node").alias("Email"), F.col("component").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("Email", "cluster_id", "cluster_size")


# -- jobs over a folder of tables ------------------------------------------------------------

def _feed(spark, tables_dir) -> DataFrame:
    return TableSet(spark, tables_dir).read(FEED)


def feed_file_counts_job(spark, tables_dir):
    return feed_file_counts(_feed(spark, tables_dir))


def exact_duplicate_feed_lines_job(spark, tables_dir):
    return exact_duplicate_feed_lines(_feed(spark, tables_dir))


def resent_feed_files_job(spark, tables_dir):
    return resent_feed_files(_feed(spark, tables_dir))


def late_feed_lines_job(spark, tables_dir):
    return late_feed_lines(_feed(spark, tables_dir))


def late_file_arrivals_job(spark, tables_dir):
    return late_file_arrivals(_feed(spark, tables_dir))


def feed_validation_quarantine_job(spark, tables_dir):
    """Write the quarantined lines with their reasons as a table and return it."""
    out = f"{run_folder(spark, 'feed-quarantine')}/quarantine.parquet"
    feed_validation_quarantine(_feed(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def clean_feed_lines_job(spark, tables_dir):
    """Write the typed feed lines as a table and return it."""
    out = f"{run_folder(spark, 'clean-feed')}/clean_feed_lines.parquet"
    clean_feed_lines(_feed(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def feed_quality_profile_job(spark, tables_dir):
    return feed_quality_profile(_feed(spark, tables_dir))


def sales_before_store_opening_job(spark, tables_dir):
    return sales_before_store_opening(_feed(spark, tables_dir))


def feed_amount_reconciliation_job(spark, tables_dir):
    return feed_amount_reconciliation(_feed(spark, tables_dir))


def price_outlier_lines_job(spark, tables_dir):
    return price_outlier_lines(_feed(spark, tables_dir))


def price_change_report_job(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    return price_change_report(t[FEED], t["product_dim"])


def natural_key_drift_job(spark, tables_dir):
    return natural_key_drift(_feed(spark, tables_dir))


def unmatched_feed_keys_job(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    dims = {name: t[name] for _, _, name, _ in FEED_KEYS}
    return unmatched_feed_keys(t[FEED], dims)


def payment_provider_conflicts_job(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    return payment_provider_conflicts(t[FEED], t["payment_method_dim"])


def email_case_collisions_job(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    return email_case_collisions(t[FEED], t["customer_dim"])


def dimension_limit_rejects_job(spark, tables_dir):
    return dimension_limit_rejects(_feed(spark, tables_dir))


def customer_city_history_job(spark, tables_dir):
    return customer_city_history(_feed(spark, tables_dir))


def customer_identity_clusters_job(spark, tables_dir):
    return customer_identity_clusters(_feed(spark, tables_dir))
