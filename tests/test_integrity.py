"""Fact keys that point at no dimension row."""

from starloom.operators.integrity import orphan_keys
from starloom.schema import FACT_KEYS, SALES_FACT


def test_orphans_are_reported_per_column(spark):
    columns = [key for key, _, _ in FACT_KEYS]
    dims = {spec.name: spark.createDataFrame([(1,), (2,)], f"{spec.surrogate_key} long") for _, spec, _ in FACT_KEYS}
    sales = [(10, *[1] * 6), (11, 7, *[2] * 5), (12, 7, *[None] * 5), (13, *[None] * 5, 9), (14, *[9] * 6)]
    fact = spark.createDataFrame(sales, ", ".join(f"{c} long" for c in [SALES_FACT.surrogate_key, *columns]))
    found = {(r.SalesID, r.column_name, r.missing_id) for r in orphan_keys(fact, dims).collect()}
    assert found == {(11, columns[0], 7), (12, columns[0], 7), (13, columns[5], 9), *[(14, c, 9) for c in columns]}
