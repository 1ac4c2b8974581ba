"""The per-store forecast is the weekday mean of the last weeks of history, days without sales as zero."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from starloom.plans.forecast import daily_net_sales_forecast


def test_weekday_means(spark):
    start = dt.date(2025, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(70)]
    dates = spark.createDataFrame([(i + 1, d) for i, d in enumerate(days)], "TimeID long, Date date")
    stores = spark.createDataFrame([(1, "North"), (2, "South")], "StoreID long, StoreName string")
    facts = []
    sid = 0
    for i, d in enumerate(days):
        if i % 3:  # the North store has no sales every third day
            sid += 1
            facts.append((sid, 1, i + 1, Decimal(10 + (i % 7))))
        sid += 1
        facts.append((sid, 2, i + 1, Decimal("5.00")))
    fact = spark.createDataFrame(facts, "SalesID long, StoreID long, TimeID long, NetSales decimal(10,2)")
    got = {(r.StoreName, r.forecast_date): r.forecast_net for r in
           daily_net_sales_forecast(fact, stores, dates, horizon=14, weeks=8).collect()}
    as_of = days[-1]
    history = [d for d in days if d > as_of - dt.timedelta(days=56)]
    for k in range(1, 15):
        day = as_of + dt.timedelta(days=k)
        same = [d for d in history if d.weekday() == day.weekday()]
        north = sum(Decimal(10 + (days.index(d) % 7)) for d in same if days.index(d) % 3) / 8
        assert got[("North", day)] == north.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[("South", day)] == Decimal("5.00")
    assert len(got) == 28
