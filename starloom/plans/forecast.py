"""Forecast of each store's daily net sales for the coming weeks, from the loaded history.

The model is a seasonal mean: the forecast for a future day is the store's
mean net sales on the same weekday over the last ``weeks`` weeks of history
(days without sales count as zero; a newer store's mean is over the weeks since its first sale). It is robust for short, noisy per-store
series and needs only aggregations: history is reduced to one row per
(store, weekday) before the future dates are generated, so the work after the
first aggregation is bounded by stores times days forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.tables import TableSet


def daily_net_sales_forecast(fact: DataFrame, store_dim: DataFrame, date_dim: DataFrame,
                             horizon: int = 28, weeks: int = 8) -> DataFrame:
    """``(StoreName, forecast_date, DayOfWeek, forecast_net, history_sales)`` for the next ``horizon`` days."""
    daily = (fact.join(store_dim.select("StoreID", "StoreName"), "StoreID")
             .join(F.broadcast(date_dim.select("TimeID", "Date")), "TimeID")
             .groupBy("StoreName", "Date").agg(F.coalesce(F.sum("NetSales"), F.lit(0)).alias("net"),
                                               F.count(F.lit(1)).alias("sales")))
    as_of = daily.agg(F.max("Date")).scalar()
    recent = daily.where(F.col("Date") > F.date_sub(as_of, 7 * weeks))
    profile = recent.groupBy("StoreName", F.dayofweek("Date").alias("dow")).agg(
        F.sum("net").alias("net"), F.sum("sales").alias("history_sales"))
    stores = daily.groupBy("StoreName").agg(F.min("Date").alias("first"))
    known_weeks = F.least(F.lit(weeks), F.ceil((F.datediff(as_of, "first") + 1) / 7))
    future = stores.select("StoreName", known_weeks.alias("weeks"), F.explode(F.sequence(F.date_add(as_of, 1), F.date_add(as_of, horizon)))
                           .alias("forecast_date"))
    return (future.withColumn("dow", F.dayofweek("forecast_date"))
            .join(profile, ["StoreName", "dow"], "left")
            .select("StoreName", "forecast_date", F.date_format("forecast_date", "EEEE").alias("DayOfWeek"),
                    F.coalesce(F.col("net") / F.col("weeks"), F.lit(0)).cast("decimal(20,2)").alias("forecast_net"),
                    F.coalesce(F.col("history_sales"), F.lit(0)).cast("bigint").alias("history_sales")))


def daily_net_sales_forecast_job(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    return daily_net_sales_forecast(t["sales_fact"], t["store_dim"], t["date_dim"])
