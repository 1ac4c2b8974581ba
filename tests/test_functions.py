"""Column functions on the edge values the feed is known to send."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import (
    active_flag, business_day, full_name, holiday_calendar, money, normalize_email, percent, phone_key, quantity,
)
from starloom.functions.measures import discount_amount, gross_sales, net_sales, to_money


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_money(spark):
    got = one_col(spark, ["$510.98", "$1,234.50", " $12.5 ", "n/a", "TBD", "$ -", "", None, "$99999999.99",
                          "$100000000.00", "$1.005"], money)
    assert got == [Decimal("510.98"), Decimal("1234.50"), Decimal("12.50"), None, None, None, None, None,
                   Decimal("99999999.99"), None, Decimal("1.01")]


def test_quantity(spark):
    got = one_col(spark, ["5 units", "1 unit", "7", "-3 units", "2.5 kg", "none", "N/A", "five", "", None,
                          "99999999999 units"], quantity)
    assert got == [5, 1, 7, 3, 25, None, None, None, None, None, None]


def test_percent_and_flag(spark):
    assert one_col(spark, ["30.24", " 12.5", "15%", "n/a", "", None], percent) == [
        Decimal("30.24"), Decimal("12.50"), None, None, None, None]
    assert one_col(spark, [1, 0, 2, None], active_flag, "int") == [True, False, False, False]


def test_full_name(spark):
    df = spark.createDataFrame([("Oda", "Krill"), ("Oda", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == ["Oda Krill", "Oda", ""]


def test_email_and_phone_keys(spark):
    assert one_col(spark, ["  Oda.Krill@Example.ORG ", "ÅSA@x.se"], normalize_email) == ["oda.krill@example.org", "åsa@x.se"]
    assert one_col(spark, ["001-555-010-4477x123", "(555) 608-9876", "12-34", None], phone_key) == [
        "5550104477123", "5556089876", None, None]


def test_business_day(spark):
    assert one_col(spark, ["retail_sales_20251101_r00.csv", "junk.csv"], business_day) == [dt.date(2025, 11, 1), None]


def test_holidays(spark):
    days = {r.date for r in holiday_calendar(spark).collect()}
    assert len(days) == 66
    assert dt.date(2021, 7, 5) in days and dt.date(2021, 12, 31) in days and dt.date(2021, 6, 18) in days
    assert dt.date(2021, 7, 4) not in days and dt.date(2022, 1, 1) not in days and dt.date(2027, 1, 1) not in days
    assert dt.date(2025, 11, 27) in days  # fourth Thursday of November 2025
    assert dt.date(2026, 5, 25) in days  # last Monday of May 2026


def test_measures(spark):
    df = spark.createDataFrame([(Decimal("510.98"), 5, Decimal("30.24")), (Decimal("1.00"), 1, Decimal("12.50")),
                                (Decimal("1234.50"), 5, Decimal("30.24")), (None, 5, Decimal("30.24")),
                                (Decimal("510.98"), None, Decimal("30.24"))],
                               "p decimal(10,2), q int, d decimal(5,2)")
    p, q, d = F.col("p"), F.col("q"), F.col("d")
    rows = df.select(to_money(gross_sales(p, q)), to_money(discount_amount(p, d)), to_money(net_sales(p, q, d)),
                     to_money(discount_amount(p, d, q, "line")), to_money(net_sales(p, q, d, "line"))).collect()
    assert tuple(rows[0]) == (Decimal("2554.90"), Decimal("154.52"), Decimal("2400.38"), Decimal("772.60"),
                              Decimal("1782.30"))
    assert tuple(rows[1])[:3] == (Decimal("1.00"), Decimal("0.13"), Decimal("0.88"))
    assert tuple(rows[2])[:3] == (Decimal("6172.50"), Decimal("373.31"), Decimal("5799.19"))
    assert tuple(rows[3])[:3] == (None, None, None)
    assert tuple(rows[4])[:3] == (None, Decimal("154.52"), None)
