"""Business reports over the loaded star: the questions the warehouse exists to answer.

Every report is one declarative plan over ``sales_fact`` and its dimensions.
Only the dimension columns a report needs are read, aggregation is partial
before every shuffle, and windows run over already-aggregated rows. The date
and payment dimensions cannot grow with the data, so they are broadcast; the
other dimensions are joined as the optimizer and adaptive execution decide from
their measured size.

Conventions: a "left" report keeps every fact and puts unmatched or NULL keys in
a NULL group; a "matched" report counts only facts whose keys find their
dimension rows. Money sums are decimal(20,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import discount_amount
from starloom.sources.tables import TableSet

SUM_MONEY = "decimal(20,2)"


def _sum_money(col: str) -> Column:
    return F.sum(col).cast(SUM_MONEY)


def _sum_money_or_zero(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_MONEY)


def _dates(date_dim: DataFrame, *cols: str) -> DataFrame:
    """The calendar dimension, which holds one row per day at most, for a broadcast join."""
    return F.broadcast(date_dim.select("TimeID", *cols))


def net_sales_by_category_year(fact: DataFrame, product_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Quantity and the three sales measures per product category and calendar year."""
    joined = (fact.join(product_dim.select("ProductID", "Category"), "ProductID", "left")
              .join(_dates(date_dim, "Year"), "TimeID", "left"))
    return joined.groupBy("Category", "Year").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("QuantitySold").cast("bigint").alias("quantity"),
        _sum_money("TotalSales").alias("total_sales"),
        _sum_money("DiscountAmount").alias("discount_amount"),
        _sum_money("NetSales").alias("net_sales"))


def monthly_sales_by_store(fact: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sales, quantity and net sales per store and calendar month (matched facts)."""
    joined = (fact.join(store_dim.select("StoreID", "StoreName"), "StoreID")
              .join(_dates(date_dim, "Date"), "TimeID"))
    return joined.groupBy("StoreName", F.year("Date").alias("year"), F.month("Date").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("QuantitySold").cast("bigint").alias("quantity"),
        _sum_money("NetSales").alias("net_sales"))


def like_for_like_sales(fact: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Each month's net sales against the year before, over stores that sold in both months."""
    monthly = (fact.join(store_dim.select("StoreID"), "StoreID", "left_semi").join(_dates(date_dim, "Date"), "TimeID")
               .groupBy("StoreID", F.year("Date").alias("year"), F.month("Date").alias("month"))
               .agg(_sum_money("NetSales").alias("net")))
    year_before = monthly.select("StoreID", (F.col("year") + 1).alias("year"), "month", F.col("net").alias("previous"))
    growth = (F.col("net_sales") - F.col("previous_net_sales")).cast("double")
    return (monthly.join(year_before, ["StoreID", "year", "month"]).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("stores"), _sum_money("net").alias("net_sales"),
        _sum_money("previous").alias("previous_net_sales"))
        .withColumn("growth", F.try_divide(growth, F.col("previous_net_sales").cast("double"))))


def sales_by_payment_type_year(fact: DataFrame, payment_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sales per payment type and year, with each row's share of its year's sales."""
    joined = (fact.join(F.broadcast(payment_dim.select("PaymentMethodID", "PaymentType")), "PaymentMethodID", "left")
              .join(_dates(date_dim, "Year"), "TimeID", "left"))
    grouped = joined.groupBy("PaymentType", "Year").agg(
        F.count(F.lit(1)).alias("sales"), _sum_money("NetSales").alias("net_sales"))
    year_total = F.sum("sales").over(Window.partitionBy("Year"))
    return grouped.withColumn("share_of_year", (F.col("sales") / year_total).cast("double"))


def promotion_type_performance(fact: DataFrame, promotion_dim: DataFrame) -> DataFrame:
    """Sales and discounts per promotion type and active flag; no promotion is its own group."""
    joined = fact.join(promotion_dim.select("PromotionID", "PromotionType", "IsActivePromotion"),
                       "PromotionID", "left")
    grouped = joined.groupBy("PromotionType", "IsActivePromotion").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("QuantitySold").cast("bigint").alias("quantity"),
        _sum_money("TotalSales").alias("total_sales"),
        _sum_money("DiscountAmount").alias("discount_amount"),
        _sum_money("NetSales").alias("net_sales"))
    share = F.when(F.col("total_sales") != 0,
                   F.col("discount_amount").cast("double") / F.col("total_sales").cast("double"))
    return grouped.withColumn("discount_share", share)


def holiday_vs_regular_sales(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Per year, daily sales on holidays against ordinary days."""
    joined = fact.join(_dates(date_dim, "Date", "Year", "IsHoliday"), "TimeID")
    grouped = joined.groupBy("Year", F.coalesce("IsHoliday", F.lit(False)).alias("IsHoliday")).agg(
        F.countDistinct("Date").alias("days"),
        F.count(F.lit(1)).alias("sales"),
        _sum_money("NetSales").alias("net_sales"))
    return grouped.withColumn("net_per_day", F.col("net_sales").cast("double") / F.col("days"))


def weekday_sales_profile(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sales volume and average sale value per day of the week."""
    joined = fact.join(_dates(date_dim, "DayOfWeek"), "TimeID")
    return joined.groupBy("DayOfWeek").agg(
        F.count(F.lit(1)).alias("sales"),
        _sum_money("NetSales").alias("net_sales"),
        F.avg(F.col("NetSales").cast("double")).alias("avg_net_per_sale"))


def top_products_by_net_sales(fact: DataFrame, product_dim: DataFrame, per_category: int = 10) -> DataFrame:
    """The ``per_category`` products with the highest net sales in each category."""
    per_product = (fact.groupBy("ProductID").agg(
        _sum_money("NetSales").alias("net_sales"), F.count(F.lit(1)).alias("sales"))
        .where(F.col("net_sales").isNotNull()))
    named = per_product.join(product_dim.select("ProductID", "ProductName", "Category"), "ProductID")
    order = Window.partitionBy("Category").orderBy(F.desc("net_sales"), F.asc("ProductName"))
    ranked = named.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= per_category).select(
        "Category", "rank", "ProductName", "net_sales", "sales")


def top_customers_by_net_sales(fact: DataFrame, customer_dim: DataFrame, date_dim: DataFrame,
                               top: int = 100) -> DataFrame:
    """The ``top`` customers by total net sales, with purchase counts and last purchase date."""
    per_customer = (fact.join(_dates(date_dim, "Date"), "TimeID", "left")
                    .groupBy("CustomerID").agg(
                        _sum_money("NetSales").alias("net_sales"), F.count(F.lit(1)).alias("sales"),
                        F.max("Date").alias("last_purchase"))
                    .where(F.col("net_sales").isNotNull()))
    named = per_customer.join(customer_dim.select("CustomerID", "Email", "Name"), "CustomerID")
    # A global top-k: each task keeps its own best rows, then one small merge.
    best = named.orderBy(F.desc("net_sales"), F.asc("Email")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("net_sales"), F.asc("Email"))))
    return ranked.select("rank", "CustomerID", "Email", "Name", "net_sales", "sales", "last_purchase")


def sales_rollup_store_type_month(fact: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Net sales by store type, year and month with subtotals per (type, year), per type and overall."""
    joined = (fact.join(store_dim.select("StoreID", "StoreType"), "StoreID")
              .join(_dates(date_dim, "Date"), "TimeID")
              .select("StoreType", F.year("Date").alias("year"), F.month("Date").alias("month"), "NetSales"))
    rolled = joined.rollup("StoreType", "year", "month").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("sales"), _sum_money("NetSales").alias("net_sales"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(level.alias("level"), "StoreType", "year", "month", "sales", "net_sales")


def sales_cube_payment_promotion(fact: DataFrame, payment_dim: DataFrame, promotion_dim: DataFrame) -> DataFrame:
    """Net sales over every combination of payment type and promotion type, with subtotals."""
    joined = (fact.join(F.broadcast(payment_dim.select("PaymentMethodID", "PaymentType")), "PaymentMethodID", "left")
              .join(promotion_dim.select("PromotionID", "PromotionType"), "PromotionID", "left"))
    cubed = joined.cube("PaymentType", "PromotionType").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("sales"), _sum_money("NetSales").alias("net_sales"))
    grouping = (F.when(F.col("_gid") == 0, "both").when(F.col("_gid") == 1, "payment")
                .when(F.col("_gid") == 2, "promotion").otherwise("all"))
    return cubed.select(grouping.alias("grouping"), "PaymentType", "PromotionType", "sales", "net_sales")


def category_month_over_month(fact: DataFrame, product_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Net sales per category and month, with the previous calendar month's figure and the growth."""
    joined = (fact.join(product_dim.select("ProductID", "Category"), "ProductID")
              .join(_dates(date_dim, "Date"), "TimeID"))
    monthly = joined.groupBy("Category", F.trunc("Date", "month").alias("month_start")).agg(
        _sum_money_or_zero("NetSales").alias("net_sales"))
    w = Window.partitionBy("Category").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_net = F.lag("net_sales").over(w)
    previous = F.when(prev_month == F.add_months("month_start", -1), prev_net)
    out = monthly.withColumn("previous_net", previous.cast(SUM_MONEY))
    growth = F.when(F.col("previous_net") != 0,
                    (F.col("net_sales") - F.col("previous_net")).cast("double") / F.col("previous_net").cast("double"))
    return out.withColumn("growth", growth)


def state_quarter_sales(fact: DataFrame, customer_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Net sales per customer state and calendar quarter.

    The customer dimension grows with the data, so facts are first reduced to
    one row per (customer, quarter) with a partial aggregate; only those rows
    are shuffled to meet the customers. Each reduced row is one distinct
    customer of its quarter, so distinct customers become a plain count.
    """
    per_customer = (fact.join(_dates(date_dim, "Year", "Quarter"), "TimeID", "left")
                    .groupBy("CustomerID", "Year", "Quarter").agg(
                        F.count(F.lit(1)).alias("n"), F.sum("NetSales").alias("net")))
    joined = per_customer.join(customer_dim.select("CustomerID", "State"), "CustomerID", "left")
    return joined.groupBy("State", "Year", "Quarter").agg(
        F.count("CustomerID").alias("customers"),
        F.sum("n").cast("bigint").alias("sales"),
        F.sum("net").cast(SUM_MONEY).alias("net_sales"))


def running_net_sales_by_store(fact: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Each store's daily net sales with the running total to date."""
    joined = (fact.join(store_dim.select("StoreID", "StoreName"), "StoreID")
              .join(_dates(date_dim, "Date"), "TimeID"))
    daily = joined.groupBy("StoreName", "Date").agg(
        F.count(F.lit(1)).alias("sales"), _sum_money_or_zero("NetSales").alias("daily_net"))
    to_date = Window.partitionBy("StoreName").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_net", F.sum("daily_net").over(to_date).cast("decimal(30,2)"))


def discount_basis_comparison(fact: DataFrame, product_dim: DataFrame, promotion_dim: DataFrame) -> DataFrame:
    """Per promotion type, the stored one-unit discounts against discounting the whole line."""
    joined = (fact.join(product_dim.select("ProductID", "Price"), "ProductID")
              .join(promotion_dim.select("PromotionID", "PromotionType", "DiscountPercentage"), "PromotionID")
              .where(F.col("Price").isNotNull() & F.col("DiscountPercentage").isNotNull()
                     & F.col("QuantitySold").isNotNull()))
    price, pct, qty = F.col("Price"), F.col("DiscountPercentage"), F.col("QuantitySold")
    unit = F.round(discount_amount(price, pct, qty, "unit"), 2)
    line = F.round(discount_amount(price, pct, qty, "line"), 2)
    return joined.groupBy("PromotionType").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(unit).cast("decimal(30,2)").alias("unit_discount"),
        F.sum(line).cast("decimal(30,2)").alias("line_discount"))


# -- jobs over a folder of tables ------------------------------------------------

def _t(spark, tables_dir) -> TableSet:
    return TableSet(spark, tables_dir)


def net_sales_by_category_year_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return net_sales_by_category_year(t["sales_fact"], t["product_dim"], t["date_dim"])


def like_for_like_sales_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return like_for_like_sales(t["sales_fact"], t["store_dim"], t["date_dim"])


def monthly_sales_by_store_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return monthly_sales_by_store(t["sales_fact"], t["store_dim"], t["date_dim"])


def sales_by_payment_type_year_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return sales_by_payment_type_year(t["sales_fact"], t["payment_method_dim"], t["date_dim"])


def promotion_type_performance_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return promotion_type_performance(t["sales_fact"], t["promotion_dim"])


def holiday_vs_regular_sales_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return holiday_vs_regular_sales(t["sales_fact"], t["date_dim"])


def weekday_sales_profile_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return weekday_sales_profile(t["sales_fact"], t["date_dim"])


def top_products_by_net_sales_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return top_products_by_net_sales(t["sales_fact"], t["product_dim"])


def top_customers_by_net_sales_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return top_customers_by_net_sales(t["sales_fact"], t["customer_dim"], t["date_dim"])


def sales_rollup_store_type_month_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return sales_rollup_store_type_month(t["sales_fact"], t["store_dim"], t["date_dim"])


def sales_cube_payment_promotion_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return sales_cube_payment_promotion(t["sales_fact"], t["payment_method_dim"], t["promotion_dim"])


def category_month_over_month_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return category_month_over_month(t["sales_fact"], t["product_dim"], t["date_dim"])


def state_quarter_sales_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return state_quarter_sales(t["sales_fact"], t["customer_dim"], t["date_dim"])


def running_net_sales_by_store_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return running_net_sales_by_store(t["sales_fact"], t["store_dim"], t["date_dim"])


def discount_basis_comparison_job(spark, tables_dir):
    t = _t(spark, tables_dir)
    return discount_basis_comparison(t["sales_fact"], t["product_dim"], t["promotion_dim"])
