"""Declared schemas of the feed and of the seven warehouse tables.

The feed has 30 source fields, read by position. Landed lines carry three more
fields: the daily file they came in (``SourceFile``), the line within it
(``LineNo``) and when the line landed (``IngestedAt``).

Each warehouse table is described by a :class:`TableSpec`: its columns and
types, surrogate key, natural key, text length limits and required columns.
One generic dimension loader and one fact loader work from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 30 source fields of a feed line, in file order, with their declared types.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("FirstName", T.StringType()),
    ("LastName", T.StringType()),
    ("Email", T.StringType()),
    ("PhoneNumber", T.StringType()),
    ("Address", T.StringType()),
    ("City", T.StringType()),
    ("State", T.StringType()),
    ("Country", T.StringType()),
    ("ZipCode", T.StringType()),
    ("PreviousCity", T.StringType()),
    ("ProductName", T.StringType()),
    ("Category", T.StringType()),
    ("Price", T.StringType()),
    ("PreviousPrice", T.StringType()),
    ("PurchaseDate", T.DateType()),
    ("StoreName", T.StringType()),
    ("StoreLocation", T.StringType()),
    ("StoreType", T.StringType()),
    ("OpeningDate", T.DateType()),
    ("ManagerName", T.StringType()),
    ("PaymentType", T.StringType()),
    ("Provider", T.StringType()),
    ("PromotionName", T.StringType()),
    ("DiscountPercentage", T.StringType()),
    ("PromotionType", T.StringType()),
    ("IsActivePromotion", T.IntegerType()),
    ("QuantitySold", T.StringType()),
    ("TotalSales", T.StringType()),
    ("DiscountAmount", T.StringType()),
    ("NetSales", T.StringType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# Fields added when a line lands.
LANDING_FIELDS: list[tuple[str, T.DataType]] = [
    ("SourceFile", T.StringType()),
    ("LineNo", T.IntegerType()),
    ("IngestedAt", T.TimestampNTZType()),
]
LANDED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in LANDING_FIELDS + FEED_FIELDS]
)
LANDED_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]
LINE_ID = ["SourceFile", "LineNo", "IngestedAt"]

# Staging keeps the file and line of each row, then the 30 source fields.
STAGING_SCHEMA = T.StructType(
    [T.StructField("SourceFile", T.StringType(), True), T.StructField("LineNo", T.IntegerType(), True)]
    + [T.StructField(n, t, True) for n, t in FEED_FIELDS]
)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: columns, keys, limits, and the values of omitted columns."""

    name: str
    columns: list[tuple[str, T.DataType]]
    surrogate_key: str
    natural_key: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    required: list[str] = field(default_factory=list)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def attributes(self) -> list[str]:
        """Columns other than the surrogate and natural keys."""
        keys = {self.surrogate_key, *self.natural_key}
        return [n for n in self.column_names if n not in keys]


S = T.StringType()
L = T.LongType()

CUSTOMER_DIM = TableSpec(
    "customer_dim",
    [("CustomerID", L), ("Name", S), ("Email", S), ("PhoneNumber", S), ("Address", S),
     ("City", S), ("State", S), ("Country", S), ("ZipCode", S), ("PreviousCity", S)],
    surrogate_key="CustomerID",
    natural_key=["Email"],
    # Declared text limits of the customer table, in characters.
    max_length={"Name": 100, "Email": 100, "PhoneNumber": 100, "Address": 255, "City": 100,
                "State": 100, "Country": 100, "ZipCode": 20, "PreviousCity": 100},
    required=["Name", "Email"],
)
PRODUCT_DIM = TableSpec(
    "product_dim",
    [("ProductID", L), ("ProductName", S), ("Category", S), ("Price", MONEY), ("PreviousPrice", MONEY)],
    surrogate_key="ProductID",
    natural_key=["ProductName"],
    max_length={"ProductName": 100, "Category": 50},
    required=["ProductName"],
)
DATE_DIM = TableSpec(
    "date_dim",
    [("TimeID", L), ("Date", T.DateType()), ("DayOfWeek", S), ("Month", S), ("Quarter", S),
     ("Year", T.IntegerType()), ("IsHoliday", T.BooleanType())],
    surrogate_key="TimeID",
    natural_key=["Date"],
    max_length={"DayOfWeek": 15, "Month": 9, "Quarter": 2},
    required=["Date"],
    defaults={"IsHoliday": False},
)
STORE_DIM = TableSpec(
    "store_dim",
    [("StoreID", L), ("StoreName", S), ("StoreLocation", S), ("StoreType", S),
     ("OpeningDate", T.DateType()), ("ManagerName", S)],
    surrogate_key="StoreID",
    natural_key=["StoreName"],
    max_length={"StoreName": 50, "StoreLocation": 100, "StoreType": 50, "ManagerName": 50},
    required=["StoreName"],
)
PAYMENT_METHOD_DIM = TableSpec(
    "payment_method_dim",
    [("PaymentMethodID", L), ("PaymentType", S), ("Provider", S)],
    surrogate_key="PaymentMethodID",
    natural_key=["PaymentType"],
    max_length={"PaymentType": 50, "Provider": 50},
    required=["PaymentType"],
)
PROMOTION_DIM = TableSpec(
    "promotion_dim",
    [("PromotionID", L), ("PromotionName", S), ("DiscountPercentage", PERCENT),
     ("PromotionType", S), ("IsActivePromotion", T.BooleanType())],
    surrogate_key="PromotionID",
    natural_key=["PromotionName"],
    max_length={"PromotionName": 100, "PromotionType": 50},
    required=["PromotionName"],
    defaults={"IsActivePromotion": True},
)
SALES_FACT = TableSpec(
    "sales_fact",
    [("SalesID", L), ("CustomerID", L), ("ProductID", L), ("TimeID", L), ("StoreID", L),
     ("PaymentMethodID", L), ("PromotionID", L), ("QuantitySold", T.IntegerType()),
     ("TotalSales", MONEY), ("DiscountAmount", MONEY), ("NetSales", MONEY)],
    surrogate_key="SalesID",
)

#: The same facts kept by the feed line they came from, so that a line sent again corrects its sale.
SALES_BY_LINE = TableSpec(
    "sales_by_line",
    [*SALES_FACT.columns, ("SourceFile", S), ("LineNo", T.IntegerType()),
     ("IngestedAt", T.TimestampNTZType())],
    surrogate_key="SalesID",
)

DIMENSIONS = [CUSTOMER_DIM, PRODUCT_DIM, DATE_DIM, STORE_DIM, PAYMENT_METHOD_DIM, PROMOTION_DIM]
TABLES = {spec.name: spec for spec in DIMENSIONS + [SALES_FACT]}

# Fact foreign keys: fact column -> (dimension spec, feed column it is looked up by).
FACT_KEYS: list[tuple[str, TableSpec, str]] = [
    ("CustomerID", CUSTOMER_DIM, "Email"),
    ("ProductID", PRODUCT_DIM, "ProductName"),
    ("TimeID", DATE_DIM, "PurchaseDate"),
    ("StoreID", STORE_DIM, "StoreName"),
    ("PaymentMethodID", PAYMENT_METHOD_DIM, "PaymentType"),
    ("PromotionID", PROMOTION_DIM, "PromotionName"),
]
FACT_KEY_COLUMNS = [k for k, _, _ in FACT_KEYS]

STAGING_TABLE = "sales_data_staging"


def relational_column_types(spec: TableSpec) -> str:
    """Column types for creating ``spec``'s table in a relational database: text as VARCHAR(limit)."""
    return ", ".join(f"{name} VARCHAR({limit})" for name, limit in spec.max_length.items())
