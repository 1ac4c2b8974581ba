"""Streaming jobs over small landing folders built by the test, stopped and restarted."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starloom.schema import FEED_COLUMNS, LANDED_SCHEMA
from starloom.streaming import feed_stream as fs


def landed(spark, rows):
    """Made-up landed lines for the test: (SourceFile, LineNo, IngestedAt, PurchaseDate, NetSales, QuantitySold)."""
    full = []
    for sf, ln, at, pd_, net, qty in rows:
        values = {c: None for c in FEED_COLUMNS}
        values.update(PurchaseDate=pd_, NetSales=net, QuantitySold=qty, StoreName="S1", Email=f"{ln}@x.com")
        full.append((sf, ln, at, *[values[c] for c in FEED_COLUMNS]))
    return spark.createDataFrame(full, LANDED_SCHEMA)


def test_dedup_window_and_restart(spark):
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    t0 = dt.datetime(2025, 11, 2, 3, 0)
    d0 = dt.date(2025, 11, 1)
    first = [("f1.csv", 1, t0, d0, "$1", "1 unit"), ("f1.csv", 2, t0, d0, "$2", "2 units")]
    again = [("f1.csv", 1, t0 + dt.timedelta(days=3), d0, "$1", "1 unit")]
    late = [("f1.csv", 1, t0 + dt.timedelta(days=20), d0, "$1", "1 unit"),
            ("f2.csv", 1, t0 + dt.timedelta(days=20), d0 + dt.timedelta(days=19), "$5", "none")]
    landed(spark, first).coalesce(1).write.parquet(f"{root}/landing/w1")
    fs.run_dedup_feed_lines(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)
    landed(spark, again).coalesce(1).write.parquet(f"{root}/landing/w2")
    landed(spark, late).coalesce(1).write.parquet(f"{root}/landing/w3")
    out = fs.run_dedup_feed_lines(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)
    kept = sorted((r.SourceFile, r.LineNo, r.IngestedAt) for r in out.collect())
    assert kept == [("f1.csv", 1, t0), ("f1.csv", 1, t0 + dt.timedelta(days=20)), ("f1.csv", 2, t0),
                    ("f2.csv", 1, t0 + dt.timedelta(days=20))]


def test_dedup_keeps_lines_landing_out_of_order(spark):
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    t0, day = dt.datetime(2025, 11, 30, 3, 0), dt.date(2025, 11, 1)
    landings = [[("b.csv", 1, t0)],
                [("a.csv", 1, t0 - dt.timedelta(days=40)), ("b.csv", 1, t0 - dt.timedelta(days=2))],
                [("a.csv", 1, t0 - dt.timedelta(days=40 - n)) for n in (0, 0, 14, 15, 20)]]
    for i, lines in enumerate(landings):
        landed(spark, [(*line, day, "$1", "1 unit") for line in lines]).write.parquet(f"{root}/landing/w{i}")
        out = fs.run_dedup_feed_lines(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt")
    assert sorted((r.SourceFile, r.IngestedAt) for r in out.collect()) == [
        ("a.csv", t0 - dt.timedelta(days=40)), ("a.csv", t0 - dt.timedelta(days=25)), ("b.csv", t0)]


def test_dedup_moves_only_lines_with_copies(spark):
    t0, day = dt.datetime(2025, 11, 2, 3, 0), dt.date(2025, 11, 1)
    hours = [("a.csv", 1, 0), ("a.csv", 2, 0), ("a.csv", 2, 0), ("a.csv", 3, 0), ("a.csv", 3, 5), ("a.csv", 4, 5)]
    lines = landed(spark, [(f, n, t0 + dt.timedelta(hours=h), day, "$1", "1 unit") for f, n, h in hours])
    kept = landed(spark, [("a.csv", 4, t0, day, "$1", "1 unit")])
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for lines too many to broadcast
    try:
        firsts = fs.first_landings(lines, kept, 14)
        plan = firsts._jdf.queryExecution().executedPlan().toString()
        found = sorted((r.LineNo, r.IngestedAt) for r in firsts.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert "SortMergeJoin" not in plan
    assert found == [(1, t0), (2, t0), (3, t0)]


def test_facts_load_once_with_their_own_customers(spark):
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    t0, day = dt.datetime(2025, 11, 2, 3, 0), dt.date(2025, 11, 1)
    warehouse = fs.open_warehouse(spark, f"{root}/warehouse")
    for i, numbers in enumerate([(1, 2, 3), (3, 4), ()]):
        if numbers:
            lines = landed(spark, [("sales_20251101_r01.csv", n, t0, day, "$1", f"{n} units") for n in numbers])
            lines = lines.withColumns({c: F.lit(v) for c, v in [
                ("ProductName", "Lamp"), ("Price", "$2.50"), ("PaymentType", "Cash"), ("PromotionName", "Spring"),
                ("DiscountPercentage", "10")]})
            lines.select(*LANDED_SCHEMA.fieldNames()).write.parquet(f"{root}/landing/w{i}")
        facts = fs.run_fact_load(spark, f"{root}/landing", warehouse, f"{root}/ckpt")
    sales = facts.join(warehouse.read("customer_dim"), "CustomerID").select("Email", "QuantitySold", "TotalSales")
    assert sorted((r.Email, r.QuantitySold, float(r.TotalSales)) for r in sales.collect()) == [
        (f"{n}@x.com", n, 2.5 * n) for n in (1, 2, 3, 4)]
    assert facts.count() == facts.select("SalesID").distinct().count() == 4


def test_daily_net_sales_drops_lines_over_thirty_days_late(spark):
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    t0 = dt.datetime(2025, 12, 1, 3, 0)
    rows = [("a.csv", 1, t0, dt.date(2025, 11, 30), "$1,000.50", "2 units"),
            ("a.csv", 2, t0, dt.date(2025, 11, 1), "$3", "1 unit"),
            ("a.csv", 3, t0, dt.date(2025, 10, 31), "$7", "1 unit"),
            ("a.csv", 4, t0, None, "$7", "1 unit"),
            ("a.csv", 5, t0, dt.date(2025, 11, 30), "n/a", "none")]
    landed(spark, rows).coalesce(1).write.parquet(f"{root}/landing/w1")
    out = fs.run_daily_net_sales(spark, f"{root}/landing", f"{root}/upd", f"{root}/ckpt")
    got = {r.PurchaseDate: (r.lines, r.quantity, str(r.net_sales)) for r in out.collect()}
    assert got == {dt.date(2025, 11, 30): (2, 2, "1000.50"), dt.date(2025, 11, 1): (1, 1, "3.00")}
    # A second day of lines updates the same date.
    more = [("b.csv", 1, t0 + dt.timedelta(days=1), dt.date(2025, 11, 30), "$1", "3 units")]
    landed(spark, more).coalesce(1).write.parquet(f"{root}/landing/w2")
    out = fs.run_daily_net_sales(spark, f"{root}/landing", f"{root}/upd", f"{root}/ckpt")
    got = {r.PurchaseDate: (r.lines, r.quantity, str(r.net_sales)) for r in out.collect()}
    assert got[dt.date(2025, 11, 30)] == (3, 5, "1001.50")
    # A new checkpoint counts the folder again without adding to the old totals.
    anew = fs.run_daily_net_sales(spark, f"{root}/landing", f"{root}/upd", f"{root}/ckpt2")
    assert sorted(anew.collect()) == sorted(out.collect())


def test_hourly_counts_survive_a_new_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    at = dt.datetime(2025, 12, 1, 3, 5)
    landed(spark, [("a.csv", n, at, at.date(), "$1", "1 unit") for n in range(5)]).write.parquet(f"{root}/landing/w1")
    for checkpoint in ("first", "second"):
        counts = fs.run_hourly_landing_counts(spark, f"{root}/landing", f"{root}/upd", f"{root}/{checkpoint}")
        assert [(r.lines, r.files, r.stores) for r in counts.collect()] == [(5, 1, 1)]


def test_continuous_query_starts_and_stops(spark):
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    landed(spark, [("a.csv", 1, dt.datetime(2025, 12, 1), dt.date(2025, 12, 1), "$1", "1 unit")]) \
        .write.parquet(f"{root}/landing/w1")
    query = fs.start_feed_to_staging(spark, f"{root}/landing", f"{root}/log", f"{root}/ckpt", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert fs.read_staging_log(spark, f"{root}/log").where(F.col("LineNo") == 1).count() == 1
