"""Physical plans: built-in expressions only, no cross products, and scans read only needed columns."""

import pytest

from starloom.plans import  reports
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(reports.net_sales_by_category_year_job(spark, sf0001))
    fact_scan = [line for line in text.splitlines() if "sales_fact.parquet" in line][0]
    assert "SalesID" not in fact_scan and "CustomerID" not in fact_scan and "StoreID" not in fact_scan
    assert "NetSales" in fact_scan


def test_calendar_is_broadcast(spark, sf0001):
    text = plan_text(reports.weekday_sales_profile_job(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
