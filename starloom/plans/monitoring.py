"""Watching the feed and the loads: alerts, returns, lost or doubled sales, growth and set-aside lines.

The feed reports reduce lines to one row per day, product or key before anything
else. The load reports read the counts and the set-aside lines that every load
writes before its rows, so a load that stopped and resumed is reported once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import business_day, quantity, strip_spaces
from starloom.plans.loads import DAY, REJECTS_TABLE
from starloom.plans.refresh import LOAD_ORDER, backfill, backfill_report
from starloom.plans.warehouse_jobs import FEED, scratch_warehouse
from starloom.schema import FACT_KEYS, FEED_FIELDS
from starloom.sources.tables import TableSet
from starloom.sources.warehouse import Warehouse

ALERT_DAYS = 28


def daily_feed_alerts(feed: DataFrame) -> DataFrame:
    """Days whose line count or share of empty values departs from the 28 days before.

    ``lines`` is in alarm below half or above twice its usual value, a field
    when its empty share is more than 0.1 above the usual one. Comparisons are
    made on whole numbers, so a value exactly at a bound never raises an alarm.
    """
    names = [name for name, _ in FEED_FIELDS]
    empty = {n: F.col(n).isNull() | (strip_spaces(n) == "" if isinstance(t, T.StringType) else F.lit(False))
             for n, t in FEED_FIELDS}
    daily = (feed.withColumn("business_day", business_day("SourceFile")).where("business_day is not null")
             .groupBy("business_day").agg(F.count(F.lit(1)).alias("lines"),
                                          *[F.count_if(empty[n]).alias(n) for n in names]))
    span = daily.agg(F.min("business_day").alias("first"), F.max("business_day").alias("last")).where("first is not null")
    days = span.select("first", F.explode(F.sequence("first", "last")).alias("business_day"))
    # One row per calendar day from here on.
    before = Window.orderBy("business_day").rowsBetween(-ALERT_DAYS, -1)
    measures = ["lines", *names]
    filled = days.join(daily, "business_day", "left").na.fill(0, measures)
    past_sums = filled.withColumns({f"past_{m}": F.sum(m).over(before) for m in measures})
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("n"), F.col(f"past_{m}").alias("past"))
                        for m in measures])
    compared = (past_sums.where(F.datediff("business_day", "first") >= ALERT_DAYS)
                .select("business_day", "lines", F.col("past_lines").alias("all_lines"), F.inline(entries)))
    n, past, lines, all_lines = (F.col(c) for c in ("n", "past", "lines", "all_lines"))
    wide = lambda c: c.cast("decimal(18,0)")
    of_lines = F.col("measure") == "lines"
    volume = of_lines & ((2 * ALERT_DAYS * n < past) | (ALERT_DAYS * n > 2 * past))
    share = ~of_lines & (lines > 0) & (all_lines > 0) & (
        10 * (wide(n) * wide(all_lines) - wide(past) * wide(lines)) > wide(lines) * wide(all_lines))
    return compared.where(volume | share).select(
        "business_day", "measure", F.when(of_lines, n.cast("double")).otherwise(F.try_divide(n, lines)).alias("value"),
        F.when(of_lines, past / ALERT_DAYS).otherwise(F.try_divide(past, all_lines)).alias("usual"))


def product_return_rates(feed: DataFrame) -> DataFrame:
    """Units sold and returned per product; each file line counts once, as it first landed."""
    first = feed.groupBy("SourceFile", "LineNo").agg(
        F.min_by(F.struct("ProductName", "QuantitySold"), "IngestedAt").alias("line")).select("line.*")
    units = first.select("ProductName", quantity("QuantitySold").cast("long").alias("units"),
                         F.col("QuantitySold").rlike(r"^\s*-").alias("returned")).where("ProductName is not null")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("units"))), F.lit(0))
    return (units.where("units is not null").groupBy("ProductName")
            .agg(total(~F.col("returned")).alias("units_sold"), total(F.col("returned")).alias("units_returned"))
            .withColumn("return_rate", F.try_divide("units_returned", "units_sold")))


def load_reconciliation_by_date(feed: DataFrame, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Feed lines without a fact, and facts beyond the feed's lines, per purchase date since the feed began.

    Lines and facts meet in one aggregation by date and the five other keys, in
    which NULL equals NULL; no join between the two large tables is needed.
    """
    keys = [(key, spec, column) for key, spec, column in FACT_KEYS if key != "TimeID"]
    ids = [key for key, _, _ in keys]
    start = feed.agg(F.min(business_day("SourceFile"))).scalar()
    columns = [column for _, _, column in keys]
    lines = (feed.where(F.col("PurchaseDate") >= start).groupBy(F.col("PurchaseDate").alias("sale_date"), *columns)
             .agg(F.count(F.lit(1)).alias("lines")))
    for key, spec, column in keys:
        known = dims[spec.name].select(key, F.col(spec.natural_key[0]).alias(column))
        lines = lines.join(known, column, "left")
    dates = dims["date_dim"].where(F.col("Date") >= start).select("TimeID", F.col("Date").alias("sale_date"))
    facts = fact.join(F.broadcast(dates), "TimeID").select("sale_date", *ids, F.lit(0).alias("lines"), F.lit(1).alias("facts"))
    both = lines.select("sale_date", *ids, "lines", F.lit(0).alias("facts")).unionByName(facts)
    matched = both.groupBy("sale_date", *ids).agg(F.sum("lines").alias("lines"), F.sum("facts").alias("facts"))
    return matched.groupBy("sale_date").agg(
        F.sum("lines").alias("feed_lines"), F.sum("facts").alias("facts"),
        F.sum(F.when(F.col("facts") == 0, F.col("lines")).otherwise(0)).alias("lines_without_fact"),
        F.sum(F.greatest(F.col("facts") - F.col("lines"), F.lit(0))).alias("surplus_facts"))


def warehouse_growth_by_day(warehouse: Warehouse) -> DataFrame:
    """Rows inserted per loaded business day and table, and the table's rows after that day."""
    given = reduce(DataFrame.unionByName, [
        warehouse.read_seed(t).agg(F.count(F.lit(1)).alias("given")).withColumn("table_name", F.lit(t))
        for t in LOAD_ORDER])
    so_far = Window.partitionBy("table_name").orderBy("business_day")
    return backfill_report(warehouse).join(F.broadcast(given), "table_name").select(
        "business_day", "table_name", "rows_inserted",
        (F.col("given") + F.sum("rows_inserted").over(so_far)).alias("rows_total"))


def load_rejects_report(warehouse: Warehouse) -> DataFrame:
    """Feed lines that loads have set aside, per business day, table and reason."""
    return warehouse.read(REJECTS_TABLE).groupBy(F.col(DAY).alias("business_day"), "table_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"))


def daily_feed_alerts_job(spark, tables_dir):
    return daily_feed_alerts(TableSet(spark, tables_dir)[FEED])


def product_return_rates_job(spark, tables_dir):
    return product_return_rates(TableSet(spark, tables_dir)[FEED])


def load_reconciliation_by_date_job(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    return load_reconciliation_by_date(t[FEED], t["sales_fact"], {spec.name: t[spec.name] for _, spec, _ in FACT_KEYS})


def _loaded(spark, tables_dir, job: str) -> Warehouse:
    warehouse = scratch_warehouse(spark, tables_dir, job)
    backfill(warehouse, TableSet(spark, tables_dir)[FEED])
    return warehouse


def warehouse_growth_by_day_job(spark, tables_dir):
    """Load every business day of the feed, then report the growth of each table."""
    return warehouse_growth_by_day(_loaded(spark, tables_dir, "warehouse-growth"))


def load_rejects_report_job(spark, tables_dir):
    """Load every business day of the feed, then report the lines set aside."""
    return load_rejects_report(_loaded(spark, tables_dir, "load-rejects"))
