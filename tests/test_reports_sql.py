"""Each report with a SQL statement of its result gives the same rows as DuckDB running that SQL."""

import importlib

import pytest

MODULES = ["starloom.plans.reports", "starloom.plans.customers", "starloom.plans.feed_audit",
           "starloom.plans.quality", "starloom.plans.approx", "starloom.plans.monitoring",
           "starloom.plans.warehouse_jobs"]


def job_for(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ImportError:
            continue
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


#: Jobs whose new ids may be in any order, so that the SQL leaves them out; tests/test_loads.py checks them.
OPEN_IDS = {"load_sales_fact"}


def test_city_history_with_one_hot_customer(spark):
    """A customer holding most rows, moving back and forth, gives the same periods as the plain rule."""
    import datetime as dt

    from starloom.plans.feed_audit import customer_city_history

    rows = []
    for i in range(3000):
        city = ["A", "A", "B", "C", "C", "C", "A"][i % 7] if i < 2000 else "D"
        # Made-up landed lines for the test.
        rows.append(("hot@x.com", city, dt.date(2025, 1, 1) + dt.timedelta(days=i // 10),
                     dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i), "f.csv", i))
    rows += [("cold@x.com", "Z", dt.date(2025, 1, 5), dt.datetime(2025, 1, 5), "g.csv", 1)]
    feed = spark.createDataFrame(rows, "Email string, City string, PurchaseDate date, IngestedAt timestamp_ntz, "
                                       "SourceFile string, LineNo int").repartition(7)
    expected = []
    by_email = {}
    for r in sorted(rows, key=lambda r: (r[0], r[2], r[3], r[4], r[5])):
        by_email.setdefault(r[0], []).append(r)
    for email, rs in by_email.items():
        periods = []
        for r in rs:
            if periods and periods[-1][1] == r[1]:
                periods[-1][3] += 1
            else:
                periods.append([email, r[1], r[2], 1])
        for i, (e, city, start, n) in enumerate(periods):
            nxt = periods[i + 1][2] if i + 1 < len(periods) else None
            expected.append((e, i + 1, city, start, nxt - dt.timedelta(days=1) if nxt else None, nxt is None, n))
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(map(tuple, customer_city_history(feed).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == sorted(expected)
