"""Loading from CSV, planned promotions, merged customers, and reports over finished loads."""

import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans.feed_audit import dimension_limit_rejects
from starloom.plans.merge import merge_duplicate_customers, preload_promotions
from starloom.plans.monitoring import load_rejects_report, warehouse_growth_by_day
from starloom.plans.quality import export_fact_partitioned, partition_summary
from starloom.plans.refresh import backfill, daily_refresh, facts_by_natural_key, load_csv_folder, open_warehouse
from starloom.schema import DIMENSIONS, STAGING_TABLE
from starloom.sources.csv import read_landed_csv, write_feed_csv
from starloom.sources.tables import TableSet


def new_warehouse(spark, seed=None):
    return open_warehouse(spark, tempfile.mkdtemp(prefix="starloom-upkeep-"), seed=seed)


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    return TableSet(spark, sf0001)["sales_feed"]


@pytest.fixture(scope="module")
def csv_files(feed):
    folder = tempfile.mkdtemp(prefix="starloom-upkeep-") + "/files"
    write_feed_csv(feed, folder)
    return folder


def test_csv_lines_are_numbered_within_their_file(spark, feed, csv_files):
    lines = read_landed_csv(spark, csv_files).groupBy("SourceFile").agg(
        F.count("*"), F.min("LineNo"), F.max("LineNo"), F.countDistinct("LineNo")).collect()
    sizes = {r[0]: r[1] for r in feed.groupBy("SourceFile").count().collect()}
    assert {r[0]: tuple(r)[1:] for r in lines} == {name: (n, 1, n, n) for name, n in sizes.items()}


def test_daily_refresh_from_csv_equals_the_table(spark, sf0001, feed, csv_files):
    from_table = daily_refresh(new_warehouse(spark, sf0001), feed).collect()
    from_csv = daily_refresh(new_warehouse(spark, sf0001), read_landed_csv(spark, csv_files)).collect()
    assert sorted(from_csv) == sorted(from_table)


def test_csv_folder_fills_a_new_warehouse(spark, feed, csv_files):
    warehouse = new_warehouse(spark)
    assert load_csv_folder(warehouse, csv_files) == feed.count() == warehouse.read(STAGING_TABLE).count()
    assert load_csv_folder(warehouse, csv_files) == feed.count()
    got = Counter(r.PurchaseDate for r in facts_by_natural_key(warehouse).collect())
    set_aside = warehouse.read("load_rejects").where("table_name = 'sales_fact'").select("SourceFile", "LineNo").distinct()
    assert sum(got.values()) == feed.count() - set_aside.count()
    assert set(got) == {r[0] for r in feed.select("PurchaseDate").distinct().collect()}


def test_each_csv_folder_adds_its_own_lines(spark, feed):
    warehouse, folder = new_warehouse(spark), tempfile.mkdtemp(prefix="starloom-upkeep-")
    counts = []
    for name, line in (("first", 1), ("second", 2)):
        write_feed_csv(feed.where(F.col("LineNo") == line), f"{folder}/{name}")
    for name in ("first", "second", "first", "second"):
        assert load_csv_folder(warehouse, f"{folder}/{name}") > 0
        counts.append(warehouse.read("sales_fact").count())
    assert 0 < counts[0] < counts[1] == counts[2] == counts[3]


def test_planned_promotions_take_the_default_flag(spark, sf0001):
    warehouse = new_warehouse(spark, sf0001)
    before = warehouse.read("promotion_dim").collect()
    # Made-up promotions for the test.
    planned = spark.createDataFrame(
        [("Kettle Days", " 12.5", "Weekly"), ("Kettle Days", " 12.5", "Weekly"), ("Odd Percent", "15%", None),
         ("x" * 101, "5", "Weekly"), (before[0].PromotionName, "99", "Changed"), (None, "1", "Weekly")],
        "PromotionName string, DiscountPercentage string, PromotionType string")
    preload_promotions(warehouse, planned)
    preload_promotions(warehouse, planned)
    after = warehouse.read("promotion_dim").collect()
    new = [r for r in after if r not in before]
    assert len(after) == len(before) + 2 and min(r.PromotionID for r in new) > max(r.PromotionID for r in before)
    assert sorted(tuple(r)[1:] for r in new) == [
        ("Kettle Days", Decimal("12.50"), "Weekly", True), ("Odd Percent", None, None, True)]
    assert {r.reason for r in warehouse.read("load_rejects").collect()} == {"PromotionName_too_long"}


def test_omitted_required_column_is_refused(spark):
    with pytest.raises(ValueError, match="PromotionName"):
        new_warehouse(spark).append("promotion_dim", spark.createDataFrame([(1,)], "PromotionID long"))


def test_merged_customers_keep_all_sales(spark):
    warehouse = new_warehouse(spark)
    # Made-up customers for the test.
    customers = [(1, "a", "Ann@x.example"), (2, "b", " ann@x.example"), (3, "c", "bo@x.example"), (5, "d", "ANN@x.example ")]
    warehouse.append("customer_dim", spark.createDataFrame(customers, "CustomerID long, Name string, Email string"))
    sales = [(i, c, Decimal(i)) for i, c in enumerate([1, 2, 2, 3, 5, None, 9], 1)]
    warehouse.append("sales_fact", spark.createDataFrame(sales, "SalesID long, CustomerID long, NetSales decimal(10,2)"))
    assert [tuple(r) for r in merge_duplicate_customers(warehouse).collect()] == [("ann@x.example", 1, 2, 4)]
    assert merge_duplicate_customers(warehouse).count() == 0
    assert sorted(r.CustomerID for r in warehouse.read("customer_dim").collect()) == [1, 3]
    moved = {r.SalesID: (r.CustomerID, r.NetSales) for r in warehouse.read("sales_fact").collect()}
    assert moved == {i: (1 if c in (2, 5) else c, net) for i, c, net in sales}


def test_growth_and_rejects_after_a_backfill(spark, sf0001, feed):
    warehouse = new_warehouse(spark, sf0001)
    backfill(warehouse, feed)
    growth = warehouse_growth_by_day(warehouse).collect()
    last = max(r.business_day for r in growth)
    for spec in DIMENSIONS:
        assert [r.rows_total for r in growth if (r.business_day, r.table_name) == (last, spec.name)] == [
            warehouse.read(spec.name).count()]
    rejects = Counter()
    for r in load_rejects_report(warehouse).where("table_name <> 'sales_fact'").collect():
        rejects[r.table_name, r.reason.replace("_", "").lower()] += r.lines
    assert rejects == {(r.table_name, r.reason.replace("_", "")): r.lines for r in dimension_limit_rejects(feed).collect()}


def test_a_new_export_replaces_the_last(spark, sf0001):
    tables, target = TableSet(spark, sf0001), tempfile.mkdtemp(prefix="starloom-upkeep-") + "/export"
    export_fact_partitioned(tables["sales_fact"], tables["date_dim"], target)
    kept = tables["sales_fact"].where("SalesID % 2 = 0")
    export_fact_partitioned(kept, tables["date_dim"], target)
    assert partition_summary(spark, target).agg(F.sum("rows")).first()[0] == kept.count()
