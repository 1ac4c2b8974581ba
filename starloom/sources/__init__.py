"""Where data comes from and goes to: table folders, the warehouse, CSV, staging, JDBC."""

from starloom.sources.tables import TableSet
from starloom.sources.warehouse import Warehouse

__all__ = ["TableSet", "Warehouse"]
