"""Insert-only loading of the six dimensions and the fact from staged feed lines.

A batch is a DataFrame of staged lines (the 30 source fields plus ``SourceFile``
and ``LineNo``) with a ``batch_day`` column: the business day each line belongs
to, or NULL for a batch loaded as one. Loading several days at once gives
exactly the result of loading them one after the other, which lets a backfill
process a month per step:

- a dimension row is added for each natural key absent from the table, taking
  its values from one line of the earliest day the key has a valid line, and
  ids are numbered in (day, key) order;
- a line resolves a dimension key only if that key was in the table before the
  batch or first appeared on the line's day or earlier;
- a fact candidate whose six keys are all known is skipped when an existing
  fact, or a candidate of an earlier day, has the same six keys; equal
  candidates of the same day are all kept, and a NULL key never matches.

Lines that break a declared limit are set aside with a reason instead of
failing the load, and cannot supply a dimension row. Facts whose measures do
not fit decimal(10,2) are set aside the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import (
    active_flag, day_name, full_name, holiday_calendar, money, month_name, percent,
    quantity, quarter_text,
)
from starloom.functions.dates import DEFAULT_HOLIDAY_YEARS
from starloom.functions.measures import discount_amount, gross_sales, net_sales, to_money
from starloom.operators.dedup import pick_one_per_key
from starloom.operators.integrity import limit_reasons, provider_conflicts
from starloom.operators.keys import assign_surrogate_keys, max_key_of, number_rows
from starloom.operators.lookup import BOUNDED_DIMENSIONS
from starloom.schema import (
    CUSTOMER_DIM, DATE_DIM, FACT_KEY_COLUMNS, FACT_KEYS, PAYMENT_METHOD_DIM, PRODUCT_DIM,
    PROMOTION_DIM, SALES_FACT, STORE_DIM, TableSpec,
)

DAY = "batch_day"
REJECTS_TABLE = "load_rejects"
REJECTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("SourceFile", T.StringType()),
    T.StructField("LineNo", T.IntegerType()),
    T.StructField("key_value", T.StringType()),
    T.StructField(DAY, T.DateType()),
])

# How each dimension's columns are read from a staged feed line: column name -> expression.
DERIVE: dict[str, Callable[[], dict[str, Column]]] = {
    CUSTOMER_DIM.name: lambda: {
        "Name": full_name("FirstName", "LastName"), "Email": F.col("Email"), "PhoneNumber": F.col("PhoneNumber"),
        "Address": F.col("Address"), "City": F.col("City"), "State": F.col("State"), "Country": F.col("Country"),
        "ZipCode": F.col("ZipCode"), "PreviousCity": F.col("PreviousCity")},
    PRODUCT_DIM.name: lambda: {
        "ProductName": F.col("ProductName"), "Category": F.col("Category"), "Price": money("Price"),
        "PreviousPrice": money("PreviousPrice")},
    DATE_DIM.name: lambda: {"Date": F.col("PurchaseDate")},
    STORE_DIM.name: lambda: {
        "StoreName": F.col("StoreName"), "StoreLocation": F.col("StoreLocation"), "StoreType": F.col("StoreType"),
        "OpeningDate": F.col("OpeningDate"), "ManagerName": F.col("ManagerName")},
    PAYMENT_METHOD_DIM.name: lambda: {"PaymentType": F.col("PaymentType"), "Provider": F.col("Provider")},
    PROMOTION_DIM.name: lambda: {
        "PromotionName": F.col("PromotionName"), "DiscountPercentage": percent("DiscountPercentage"),
        "PromotionType": F.col("PromotionType"), "IsActivePromotion": active_flag("IsActivePromotion")},
}


@dataclass
class LoadResult:
    """New rows of one table (in table shape plus ``batch_day``) and the lines set aside."""

    table: str
    new_rows: DataFrame
    rejects: DataFrame
    skipped: DataFrame | None = None
    conflicts: DataFrame | None = None

    def counts_by_day(self) -> DataFrame:
        return self.new_rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("rows_inserted"))


def with_batch_day(batch: DataFrame, day: Column | None = None) -> DataFrame:
    """Tag every line with its business day (NULL: the whole batch is one load)."""
    return batch.withColumn(DAY, (day if day is not None else F.lit(None)).cast("date"))


def dimension_lines(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Lines with a non-NULL natural key, in the dimension's shape, with limit ``reasons``."""
    shaped = batch.select("SourceFile", "LineNo", DAY, *[c.alias(n) for n, c in DERIVE[spec.name]().items()])
    shaped = shaped.where(F.col(spec.natural_key[0]).isNotNull())
    return shaped.withColumn("reasons", limit_reasons(spec, present=shaped.columns))


def rejects_of(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (line, broken limit)."""
    return (lines.where(F.size("reasons") > 0)
            .select(F.lit(spec.name).alias("table_name"), F.explode("reasons").alias("reason"),
                    "SourceFile", "LineNo", F.col(spec.natural_key[0]).cast("string").alias("key_value"),
                    DAY))


def _date_attributes(rows: DataFrame, holiday_years: tuple[int, int]) -> DataFrame:
    holidays = holiday_calendar(rows.sparkSession, holiday_years).select(
        F.col("date").alias("_hday")).distinct()
    with_flag = rows.join(F.broadcast(holidays), rows["Date"] == holidays["_hday"], "left")
    return with_flag.select(
        "Date", day_name(F.col("Date")).alias("DayOfWeek"), month_name(F.col("Date")).alias("Month"),
        quarter_text(F.col("Date")).alias("Quarter"), F.year("Date").alias("Year"),
        F.col("_hday").isNotNull().alias("IsHoliday"), DAY)


def load_dimension(batch: DataFrame, existing: DataFrame, spec: TableSpec,
                   holiday_years: tuple[int, int] = DEFAULT_HOLIDAY_YEARS) -> LoadResult:
    """New rows of ``spec``'s dimension for the natural keys of ``batch`` absent from ``existing``.

    The returned ``new_rows`` carry their surrogate keys and are checkpointed,
    so writing and counting them see the same ids.
    """
    key = spec.natural_key[0]
    lines = dimension_lines(batch, spec)
    valid = lines.where(F.size("reasons") == 0)
    values = [c for c in valid.columns if c not in ("SourceFile", "LineNo", DAY, "reasons", key)]
    unknown = valid
    if not existing.isEmpty():
        # Most keys of a feed are known already; only lines of the others are compared with each other.
        new_keys = valid.select(F.col(key).alias("_new")).distinct().join(
            existing.select(F.col(key).alias("_k")), F.col("_new") == F.col("_k"), "left_anti")
        unknown = valid.join(new_keys, valid[key] == F.col("_new"), "left_semi")
    # Earliest day first, then the smallest values: deterministic under any partitioning.
    fresh = pick_one_per_key(unknown, [key], values + [DAY], order=[DAY] + values)
    if spec.name == DATE_DIM.name:
        fresh = _date_attributes(fresh, holiday_years)
    start = max_key_of(existing, spec.surrogate_key)
    numbered = assign_surrogate_keys(fresh, spec.surrogate_key, [DAY, key], start)
    new_rows = numbered.select(*spec.column_names, DAY)
    conflicts = provider_conflicts(batch, existing) if spec.name == PAYMENT_METHOD_DIM.name else None
    return LoadResult(spec.name, new_rows, rejects_of(lines, spec), conflicts=conflicts)


def _day_aware_side(existing: DataFrame, new_rows: DataFrame | None, spec: TableSpec,
                    extra: list[str]) -> DataFrame:
    """A dimension's (key, id, extras, first day) as the fact lookup sees it during a batch."""
    cols = [spec.natural_key[0], spec.surrogate_key, *extra]
    side = existing.select(*cols, F.lit(None).cast("date").alias("_since"))
    if new_rows is not None:
        side = side.unionByName(new_rows.select(*cols, F.col(DAY).alias("_since")))
    return side


def fact_candidates(batch: DataFrame, dims: dict[str, DataFrame],
                    new_dim_rows: dict[str, DataFrame] | None = None,
                    basis: str = "unit", carried: tuple[str, ...] = ()) -> DataFrame:
    """Every batch line resolved to the six keys, with quantity and the three measures.

    ``dims`` are the dimensions as they stood before the batch and
    ``new_dim_rows`` the rows the batch added to them (with ``batch_day``). ``carried`` names more columns of the lines to keep.
    Adds ``out_of_range``: the reasons ``<measure>_out_of_range`` of measures that do not fit decimal(10,2).
    """
    new_dim_rows = new_dim_rows or {}
    lines = batch.select(
        "SourceFile", "LineNo", DAY, *carried, "Email", "ProductName", "PurchaseDate", "StoreName",
        "PaymentType", "PromotionName", quantity("QuantitySold").alias("QuantitySold"))
    # Customers and products come last: by the time lines are moved to meet them, their other texts have become ids.
    for key, spec, feed_col in reversed(FACT_KEYS):
        extra = {"product_dim": ["Price"], "promotion_dim": ["DiscountPercentage"]}.get(spec.name, [])
        side = _day_aware_side(dims[spec.name], new_dim_rows.get(spec.name), spec, extra)
        side = side.select(F.col(spec.natural_key[0]).alias("_lk"), key,
                           *[F.col(c).alias(f"dim_{c}") for c in extra], "_since")
        if spec.name in BOUNDED_DIMENSIONS:
            side = F.broadcast(side)
        value = lines[feed_col]
        if spec.name not in BOUNDED_DIMENSIONS:
            # Lines without a key match nothing; a stand-in value spreads them over all tasks of the join.
            value = F.coalesce(value, F.xxhash64("SourceFile", "LineNo").cast("string"))
        cond = (value == side["_lk"]) & lines[feed_col].isNotNull() & (
            side["_since"].isNull() | (side["_since"] <= lines[DAY]))
        lines = lines.join(side, cond, "left").drop("_lk", "_since")
    price, pct, qty = F.col("dim_Price"), F.col("dim_DiscountPercentage"), F.col("QuantitySold")
    measures = {"TotalSales": gross_sales(price, qty), "DiscountAmount": discount_amount(price, pct, qty, basis),
                "NetSales": net_sales(price, qty, pct, basis)}
    reasons = [F.when(raw.isNotNull() & to_money(raw).isNull(), F.lit(f"{name}_out_of_range"))
               for name, raw in measures.items()]
    return lines.select(
        "SourceFile", "LineNo", DAY, *carried, *FACT_KEY_COLUMNS, "QuantitySold",
        *[to_money(raw).alias(name) for name, raw in measures.items()],
        F.filter(F.array(*reasons), lambda r: r.isNotNull()).alias("out_of_range"))


def load_facts(candidates: DataFrame, existing: DataFrame, multi_day: bool = True,
               null_safe: bool = False) -> LoadResult:
    """Facts to append: candidates whose six keys no existing fact (or earlier day) already has.

    By default a NULL key equals nothing, so a candidate with a missing key is
    always appended (and is appended again when its batch is loaded again).
    ``null_safe=True`` compares NULL keys as equal instead, so reloading a
    batch adds nothing at all.

    ``candidates`` should be materialised (checkpointed): they are read several
    times. Only existing facts dated on one of the candidates' dates can share
    their six keys, so the existing table is first narrowed to those TimeIDs, a
    list bounded by the calendar span of the batch; Parquet statistics then
    skip the row groups of other dates.
    """
    fits = F.size("out_of_range") == 0
    all_known = F.lit(True)
    for k in FACT_KEY_COLUMNS:
        all_known = all_known & F.col(k).isNotNull()
    known = candidates if null_safe else candidates.where(all_known)
    time_ids = [r[0] for r in known.select("TimeID").distinct().collect()]
    dated = F.col("TimeID").isin([t for t in time_ids if t is not None])
    if null_safe and None in time_ids:
        dated = dated | F.col("TimeID").isNull()
    narrowed = existing.where(dated if null_safe else dated & all_known)
    existing_keys = narrowed.select(*[F.col(k).alias(f"_e_{k}") for k in FACT_KEY_COLUMNS]).distinct()
    same_keys = [(F.col(k).eqNullSafe(F.col(f"_e_{k}")) if null_safe else F.col(k) == F.col(f"_e_{k}"))
                 for k in FACT_KEY_COLUMNS]
    cond = same_keys[0]
    for c in same_keys[1:]:
        cond = cond & c
    kept = known.join(existing_keys, cond, "left_anti")
    if multi_day:
        first_day = kept.where(fits).groupBy(*FACT_KEY_COLUMNS).agg(F.min(DAY).alias("_first")).select(
            *[F.col(k).alias(f"_e_{k}") for k in FACT_KEY_COLUMNS], "_first")
        kept = (kept.join(first_day, [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in FACT_KEY_COLUMNS], "left")
                .where(F.col("_first").isNull() | (F.col(DAY) <= F.col("_first")))
                .drop("_first", *[f"_e_{k}" for k in FACT_KEY_COLUMNS]))
    line = ["SourceFile", "LineNo", DAY]
    kept_lines = kept.select(*[F.col(c).alias(f"_l_{c}") for c in line]).distinct()
    skipped = known.join(kept_lines, [F.col(c).eqNullSafe(F.col(f"_l_{c}")) for c in line], "left_anti")
    due = kept if null_safe else kept.unionByName(candidates.where(~all_known))
    rejects = due.select(F.lit(SALES_FACT.name).alias("table_name"), F.explode("out_of_range").alias("reason"),
                         "SourceFile", "LineNo", F.lit(None).cast("string").alias("key_value"), DAY)
    numbered = number_rows(due.where(fits), SALES_FACT.surrogate_key, max_key_of(existing, SALES_FACT.surrogate_key))
    new_rows = numbered.select(*SALES_FACT.column_names, DAY)
    return LoadResult(SALES_FACT.name, new_rows, rejects, skipped)
