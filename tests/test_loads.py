"""Insert-only loads: existing rows never change, ids grow, reruns add nothing, steps equal days."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans import warehouse_jobs as jobs
from starloom.plans.loads import fact_candidates, load_dimension, with_batch_day
from starloom.plans.refresh import backfill, completed_days, daily_refresh, feed_days, group_days, open_warehouse
from starloom.schema import DIMENSIONS, SALES_FACT, STAGING_COLUMNS, TABLES
from starloom.sources.tables import TableSet

LOAD_JOBS = {
    "customer_dim": jobs.load_customer_dim_job, "product_dim": jobs.load_product_dim_job,
    "date_dim": jobs.load_date_dim_job, "store_dim": jobs.load_store_dim_job,
    "payment_method_dim": jobs.load_payment_method_dim_job, "promotion_dim": jobs.load_promotion_dim_job,
}


def scratch(spark, seed=None):
    return open_warehouse(spark, tempfile.mkdtemp(prefix="starloom-test-"), seed)


@pytest.mark.parametrize("table", list(LOAD_JOBS))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_dimension_load_rules(spark, request, folder, table):
    tables_dir = request.getfixturevalue(folder)
    spec = TABLES[table]
    key, sid = spec.natural_key[0], spec.surrogate_key
    t = TableSet(spark, tables_dir)
    before = {tuple(r) for r in t[table].collect()}
    after_df = LOAD_JOBS[table](spark, tables_dir)
    after = [tuple(r) for r in after_df.collect()]
    assert before <= set(after)
    assert len(after) == len(set(after))
    new = [r for r in after if r not in before]
    old_max = max((r[0] for r in before), default=0)
    assert all(r[0] > old_max for r in new)
    assert len({r[0] for r in after}) == len(after)
    keys = [r[after_df.columns.index(key)] for r in after]
    assert len(keys) == len(set(keys))
    feed_key = {"date_dim": "PurchaseDate"}.get(table, key)
    feed_keys = {r[0] for r in t["sales_feed"].select(feed_key).collect() if r[0] is not None}
    assert set(keys) <= feed_keys | {r[after_df.columns.index(key)] for r in before}
    # A rerun against the loaded table adds nothing.
    batch = with_batch_day(t["sales_feed"].select(*STAGING_COLUMNS))
    assert load_dimension(batch, after_df, spec).new_rows.count() == 0


def test_new_customers_take_values_from_one_fitting_line(spark, odd):
    t = TableSet(spark, odd)
    after = jobs.load_customer_dim_job(spark, odd)
    existing = {r.Email for r in t["customer_dim"].collect()}
    feed = t["sales_feed"].select(
        F.concat_ws(" ", "FirstName", "LastName").alias("Name"), "Email", "PhoneNumber", "Address", "City", "State",
        "Country", "ZipCode", "PreviousCity").collect()
    fitting = {}
    for r in feed:
        if r.Email is None:
            continue
        too_long = (r.Address is not None and len(r.Address) > 255) or (r.ZipCode is not None and len(r.ZipCode) > 20) \
            or any(v is not None and len(v) > 100 for v in (r.Name, r.Email, r.PhoneNumber, r.City, r.State,
                                                            r.Country, r.PreviousCity))
        if not too_long:
            fitting.setdefault(r.Email, set()).add(tuple(r))
    new = [r for r in after.collect() if r.Email not in existing]
    assert {r.Email for r in new} == set(fitting) - existing
    for r in new:
        assert tuple(r)[1:] in fitting[r.Email]


def made_up_line(**changes):
    """A feed line with made-up values, for tests only."""
    base = dict(FirstName="Oda", LastName="Krill", Email="oda.krill@example.org", PhoneNumber="001-555-010-4477x123",
                Address="12 Tinker Row", City="Fennmouth", State="Westmark", Country="Norland",
                ZipCode="10101", PreviousCity="Oldbridge", ProductName="blue kettle", Category="kitchen",
                Price="$510.98", PreviousPrice="$499.00", PurchaseDate=dt.date(2021, 11, 14), StoreName="Kettle Corner",
                StoreLocation="3 Harbour Lane", StoreType="Outlet", OpeningDate=dt.date(2019, 3, 2),
                ManagerName="Ivo Brandt", PaymentType="debit card", Provider="Northpay",
                PromotionName="spring kettle week", DiscountPercentage="30.24",
                PromotionType="Weekly", IsActivePromotion=1, QuantitySold="5 units", TotalSales="$2554.9",
                DiscountAmount="$154.5", NetSales="$2400.4", SourceFile="retail_sales_20211114_r00.csv", LineNo=1)
    base.update(changes)
    return base


def batch_of(spark, lines, day=None):
    from starloom.schema import STAGING_SCHEMA
    rows = [tuple(line[c] for c in STAGING_COLUMNS) for line in lines]
    return with_batch_day(spark.createDataFrame(rows, STAGING_SCHEMA), F.lit(day) if day else None)


def load_all(spark, wh, batch, segment, null_safe=False):
    from starloom.plans.refresh import load_batch
    return load_batch(wh, batch, segment, [], null_safe=null_safe)


def test_facts_look_up_new_rows_as_written(spark):
    """Rows read as they lie have a known size, so small dimensions reach the lines and not the other way round."""
    loaded = load_all(spark, scratch(spark), batch_of(spark, [made_up_line()]), "b1")
    for spec in DIMENSIONS:
        assert "Join" not in loaded[spec.name].new_rows._jdf.queryExecution().executedPlan().toString()


def test_documented_line_into_empty_warehouse(spark):
    wh = scratch(spark)
    load_all(spark, wh, batch_of(spark, [made_up_line()]), "b1")
    for spec in DIMENSIONS:
        assert [r[0] for r in wh.read(spec.name).collect()] == [1]
    d = wh.read("date_dim").first()
    assert (d.DayOfWeek, d.Month, d.Quarter, d.Year, d.IsHoliday) == ("Sunday", "November", "4", 2021, False)
    f = wh.read("sales_fact").first()
    assert (f.QuantitySold, f.TotalSales, f.DiscountAmount, f.NetSales) == (
        5, Decimal("2554.90"), Decimal("154.52"), Decimal("2400.38"))


def test_edge_lines(spark):
    lines = [
        made_up_line(LineNo=1, Email=None),
        made_up_line(LineNo=2, ProductName="p-comma", Price="$1,234.50"),
        made_up_line(LineNo=3, ProductName="p-na", Price="n/a"),
        made_up_line(LineNo=4, ProductName="p-big", Price="$99999999.99"),
        made_up_line(LineNo=5, QuantitySold="none", ProductName="p-none"),
        made_up_line(LineNo=6, PromotionName=None, ProductName="p-nopromo"),
        made_up_line(LineNo=7, StoreName="S" * 51),
        made_up_line(LineNo=8, PurchaseDate=None, ProductName="p-nodate"),
    ]
    wh = scratch(spark)
    load_all(spark, wh, batch_of(spark, lines), "b1")
    cand = {r.LineNo: r for r in fact_candidates(
        batch_of(spark, lines), {s.name: wh.read(s.name) for s in DIMENSIONS}).collect()}
    assert cand[1].CustomerID is None
    assert (cand[2].TotalSales, cand[2].DiscountAmount, cand[2].NetSales) == (
        Decimal("6172.50"), Decimal("373.31"), Decimal("5799.19"))
    assert (cand[3].TotalSales, cand[3].DiscountAmount, cand[3].NetSales) == (None, None, None)
    assert cand[4].out_of_range == ["TotalSales_out_of_range", "NetSales_out_of_range"]
    assert (cand[5].QuantitySold, cand[5].TotalSales, cand[5].DiscountAmount, cand[5].NetSales) == (
        None, None, Decimal("154.52"), None)
    assert (cand[6].PromotionID, cand[6].DiscountAmount, cand[6].NetSales) == (None, None, None)
    assert cand[6].TotalSales == Decimal("2554.90")
    assert cand[7].StoreID is None
    assert cand[8].TimeID is None
    stores = [r.StoreName for r in wh.read("store_dim").collect()]
    assert "S" * 51 not in stores
    rejects = {(r.table_name, r.reason, r.LineNo) for r in wh.read("load_rejects").collect()}
    assert ("store_dim", "StoreName_too_long", 7) in rejects
    assert ("sales_fact", "TotalSales_out_of_range", 4) in rejects
    assert wh.read("sales_fact").count() == 7


def test_incremental_batches(spark):
    wh = scratch(spark)
    first = made_up_line()
    load_all(spark, wh, batch_of(spark, [first, dict(first, LineNo=2)]), "b1")
    assert wh.read("sales_fact").count() == 2
    load_all(spark, wh, batch_of(spark, [first, dict(first, LineNo=2)]), "b2")
    assert wh.read("sales_fact").count() == 2
    load_all(spark, wh, batch_of(spark, [dict(first, QuantitySold="7 units")]), "b3")
    assert wh.read("sales_fact").count() == 2
    load_all(spark, wh, batch_of(spark, [dict(first, Price="$600.00", PurchaseDate=dt.date(2021, 11, 15))]), "b4")
    new_fact = wh.read("sales_fact").where("SalesID = 3").first()
    assert new_fact.TimeID == 2 and new_fact.TotalSales == Decimal("2554.90")
    load_all(spark, wh, batch_of(spark, [dict(first, PromotionName=None)]), "b5")
    load_all(spark, wh, batch_of(spark, [dict(first, PromotionName=None)]), "b6")
    assert wh.read("sales_fact").count() == 5
    # The same segment again is a no-op for readers.
    load_all(spark, wh, batch_of(spark, [dict(first, PromotionName=None)]), "b6")
    assert wh.read("sales_fact").count() == 5
    assert [r.Provider for r in wh.read("payment_method_dim").collect()] == ["Northpay"]


def test_null_safe_keys_make_reloads_add_nothing(spark):
    wh = scratch(spark)
    line = made_up_line(PromotionName=None)
    load_all(spark, wh, batch_of(spark, [line]), "b1", null_safe=True)
    load_all(spark, wh, batch_of(spark, [line]), "b2", null_safe=True)
    assert wh.read("sales_fact").count() == 1
    load_all(spark, wh, batch_of(spark, [line]), "b3")
    assert wh.read("sales_fact").count() == 2


def test_refresh_rerun_adds_only_facts_with_a_null_key(spark, sf0001):
    feed = TableSet(spark, sf0001).read("sales_feed")
    wh = scratch(spark, sf0001)
    day = feed_days(feed)[-1]
    first = {r.table_name: r.rows_inserted for r in daily_refresh(wh, feed, day).collect()}
    assert first["sales_fact"] > 0
    again = {r.table_name: r.rows_inserted for r in daily_refresh(wh, feed, day).collect()}
    assert all(again[t.name] == 0 for t in DIMENSIONS)
    facts = wh.read("sales_fact")
    null_key = F.lit(False)
    for k in ["CustomerID", "ProductID", "TimeID", "StoreID", "PaymentMethodID", "PromotionID"]:
        null_key = null_key | F.col(k).isNull()
    newest = facts.orderBy(F.desc("SalesID")).limit(again["sales_fact"])
    assert newest.where(~null_key).count() == 0


def test_backfill_steps_resume_and_match_daily_loads(spark, sf0001):
    feed = TableSet(spark, sf0001).read("sales_feed")
    days = feed_days(feed)[:6]
    small = feed.where(F.col("SourceFile").rlike("|".join(d.strftime("%Y%m%d") for d in days)))
    one_by_one = scratch(spark, sf0001)
    report_daily = {tuple(r) for r in backfill(one_by_one, small, step_days=1).collect()}
    chunked = scratch(spark, sf0001)
    backfill(chunked, small, step_days=4, max_steps=1)
    report_chunked = {tuple(r) for r in backfill(chunked, small, step_days=4).collect()}
    assert report_daily == report_chunked
    assert len(report_daily) == 6 * 7
    for name in [s.name for s in DIMENSIONS] + [SALES_FACT.name]:
        a = sorted(map(tuple, one_by_one.read(name).collect()), key=str)
        b = sorted(map(tuple, chunked.read(name).collect()), key=str)
        assert a == b, name
    # A finished backfill run again loads nothing more.
    assert {tuple(r) for r in backfill(chunked, small, step_days=4).collect()} == report_daily


def test_upserts_keep_ids_and_are_stable(spark, odd):
    before = {r.Email: r.CustomerID for r in TableSet(spark, odd)["customer_dim"].collect()}
    after = jobs.upsert_customer_dim_job(spark, odd).collect()
    ids = [r.CustomerID for r in after]
    assert len(ids) == len(set(ids))
    for r in after:
        if r.Email in before:
            assert r.CustomerID == before[r.Email]
        else:
            assert r.CustomerID > max(before.values())
    products = jobs.upsert_product_dim_job(spark, odd)
    assert products.count() == products.select("ProductName").distinct().count()


def test_load_reports_conflicts_and_skips(spark):
    wh = scratch(spark)
    first = made_up_line()
    load_all(spark, wh, batch_of(spark, [first, dict(first, LineNo=2, Provider="Visa")]), "b1")
    conflicts = wh.read("payment_conflicts").collect()
    assert [(r.PaymentType, r.feed_providers) for r in conflicts] == [("debit card", ["Northpay", "Visa"])]
    load_all(spark, wh, batch_of(spark, [first]), "b2")
    assert sum(r.skipped_as_loaded for r in wh.read("load_skipped").collect()) == 1


def feed_of(spark, lines):
    from starloom.schema import LANDED_SCHEMA
    stamp = dt.datetime(2021, 11, 15, 3)
    return spark.createDataFrame([tuple(line.get(f.name, stamp) for f in LANDED_SCHEMA.fields) for line in lines],
                                 LANDED_SCHEMA)


@pytest.mark.parametrize("stopped_at", ["customer_dim", "sales_fact"])
def test_stopped_refresh_resumes_with_its_own_lines_and_ids(spark, monkeypatch, stopped_at):
    wh = scratch(spark)
    lines = [made_up_line(LineNo=i, Email=f"buyer{i}@example.org") for i in (2, 3)]
    append = wh.append

    def stop(name, rows, segment=None):
        if name == stopped_at:
            raise RuntimeError("stopped")
        return append(name, rows, segment)

    monkeypatch.setattr(wh, "append", stop)
    with pytest.raises(RuntimeError):
        daily_refresh(wh, feed_of(spark, lines), run_id="r")
    monkeypatch.setattr(wh, "append", append)
    late = made_up_line(LineNo=1, Email="a.first@example.org")  # sorts before the others
    daily_refresh(wh, feed_of(spark, [late, *lines]), run_id="r")
    sales = wh.read("sales_fact").join(wh.read("customer_dim"), "CustomerID")
    assert sorted(r.Email for r in sales.collect()) == ["buyer2@example.org", "buyer3@example.org"]


def test_backfill_loads_a_day_that_lands_between_loaded_days(spark):
    line = lambda day: made_up_line(Email=f"d{day}@example.org", SourceFile=f"retail_sales_202111{day}_r00.csv")
    wh = scratch(spark)
    backfill(wh, feed_of(spark, [line(14), line(16)]))
    counts = backfill(wh, feed_of(spark, [line(14), line(15), line(16)])).where("table_name = 'sales_fact'")
    assert {r.business_day.day: r.rows_inserted for r in counts.collect()} == {14: 1, 15: 1, 16: 1}


def test_large_days_are_steps_of_their_own():
    assert group_days({1: 2, 2: 9, 3: 3, 4: 3, 5: 1, 6: 1}, step_days=3, step_lines=6) == [[1], [2], [3, 4], [5, 6]]
    assert group_days({1: 1, 2: 1, 3: 1}, step_days=2, step_lines=6) == [[1, 2], [3]]
    assert group_days({}, 2, 6) == []


def test_stopped_backfill_repeats_no_recorded_day(spark):
    line = lambda day: made_up_line(Email=f"d{day}@example.org", SourceFile=f"retail_sales_202111{day}_r00.csv")
    wh, feed = scratch(spark), feed_of(spark, [line(14), line(14), line(15), line(16)])
    backfill(wh, feed, max_steps=1, step_lines=2)
    assert [d.day for d in completed_days(wh)] == [14]
    backfill(wh, feed, step_lines=2)
    assert sorted(d.day for d in completed_days(wh)) == [14, 15, 16]
    assert len(wh.segments("sales_fact")) == 2


def test_compacted_table_still_knows_its_segments(spark):
    wh = scratch(spark)
    load_all(spark, wh, batch_of(spark, [made_up_line(Email=None)]), "b1")
    wh.compact("sales_fact")
    assert not wh.append("sales_fact", wh.read("sales_fact"), "b1")
