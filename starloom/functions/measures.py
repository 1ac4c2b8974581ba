"""Sales measures, computed exactly in decimals from the stored dimension values.

The stored discount covers one unit of the sale (price times percent), not the
whole line; ``basis='line'`` gives the whole-line discount instead. Each measure
is rounded half up to cents once, from unrounded inputs: net sales is never
derived from an already rounded discount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schema import MONEY


def gross_sales(price: Column, qty: Column) -> Column:
    """Price times quantity, unrounded."""
    return price * qty


def discount_amount(price: Column, pct: Column, qty: Column | None = None, basis: str = "unit") -> Column:
    """Price times percent / 100, for one unit (``'unit'``) or the whole line (``'line'``)."""
    if basis == "unit":
        return price * pct * F.lit(0.01).cast("decimal(2,2)")
    if basis == "line":
        return price * qty * pct * F.lit(0.01).cast("decimal(2,2)")
    raise ValueError(f"unknown discount basis {basis!r}")


def net_sales(price: Column, qty: Column, pct: Column, basis: str = "unit") -> Column:
    """Gross minus discount, both unrounded."""
    return gross_sales(price, qty) - discount_amount(price, pct, qty, basis)


def to_money(value: Column) -> Column:
    """Round half up to cents and fit decimal(10,2); a value that does not fit gives NULL."""
    return F.round(value, 2).try_cast(MONEY)
