"""Comparing a Spark result with rows from DuckDB, as multisets of normalised tuples."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["sales_feed", "customer_dim", "product_dim", "date_dim", "store_dim",
          "payment_method_dim", "promotion_dim", "sales_fact"]


def duck(tables_dir: str, sql: str, extra_views: dict[str, str] | None = None):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    for name, path in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return (2, float(f"{float(v):.12g}")) if v != v.to_integral_value() else (2, float(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, expected_cols, expected_rows, ignore_order=True):
    cols, rows = rows_of(spark_df)
    assert [c.lower() for c in cols] == [c.lower() for c in expected_cols], (cols, expected_cols)
    got = sorted(tuple(_norm(v) for v in r) for r in rows)
    want = sorted(tuple(_norm(v) for v in r) for r in expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
