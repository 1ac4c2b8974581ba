"""Sketch-based estimates stay within their stated error bounds of the exact answers."""

from collections import Counter, defaultdict

import pytest

from starloom.functions import quantity
from starloom.plans.approx import (
    approx_distinct_customers_by_month, approx_quantity_quantiles_by_category, approx_top_products,
)
from starloom.sources.tables import TableSet


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_distinct_customers_within_five_percent(spark, request, folder):
    feed = TableSet(spark, request.getfixturevalue(folder)).read("sales_feed")
    rows = feed.select("Email", "PurchaseDate").collect()
    exact = defaultdict(set)
    lines = Counter()
    for r in rows:
        if r.Email is not None and r.PurchaseDate is not None:
            m = r.PurchaseDate.replace(day=1)
            exact[m].add(r.Email)
            lines[m] += 1
    got = {r.month_start: r for r in approx_distinct_customers_by_month(feed).collect()}
    assert set(got) == set(exact)
    for m, emails in exact.items():
        assert got[m].lines == lines[m]
        assert abs(got[m].approx_customers - len(emails)) <= 0.05 * len(emails)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    feed = TableSet(spark, request.getfixturevalue(folder)).read("sales_feed")
    values = defaultdict(list)
    for r in feed.select("Category", quantity("QuantitySold").alias("q")).collect():
        if r.q is not None:
            values[r.Category].append(r.q)
    got = {r.Category: r for r in approx_quantity_quantiles_by_category(feed).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].lines == n
        for p, v in ((0.5, got[cat].q50), (0.9, got[cat].q90), (0.99, got[cat].q99)):
            assert v in vs
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_top_products_thresholds(spark, request, folder):
    feed = TableSet(spark, request.getfixturevalue(folder)).read("sales_feed")
    counts = Counter(r.ProductName for r in feed.select("ProductName").collect() if r.ProductName is not None)
    n = sum(counts.values())
    got = {r.ProductName: r.approx_lines for r in approx_top_products(feed).collect()}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.009 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n
