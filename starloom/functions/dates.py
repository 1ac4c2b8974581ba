"""Calendar attributes of the date dimension, and the holiday calendar.

Holidays are the observed US federal holidays. Fixed-date holidays that fall on
a Saturday are observed on the Friday before, and on a Sunday the Monday after,
so New Year's Day 2022 is observed on 2021-12-31.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed-date holidays as (name, month, day, first year observed).
FIXED_HOLIDAYS = [
    ("New Year's Day", 1, 1, None),
    ("Juneteenth", 6, 19, 2021),
    ("Independence Day", 7, 4, None),
    ("Veterans Day", 11, 11, None),
    ("Christmas Day", 12, 25, None),
]
# Floating holidays as (name, month, weekday, nth occurrence; -1 means the last one).
FLOATING_HOLIDAYS = [
    ("Martin Luther King Jr. Day", 1, "Mon", 3),
    ("Presidents Day", 2, "Mon", 3),
    ("Memorial Day", 5, "Mon", -1),
    ("Labor Day", 9, "Mon", 1),
    ("Columbus Day", 10, "Mon", 2),
    ("Thanksgiving Day", 11, "Thu", 4),
]
DEFAULT_HOLIDAY_YEARS = (2021, 2026)


def day_name(col: Column) -> Column:
    """English weekday name: ``Sunday``."""
    return F.date_format(col, "EEEE")


def month_name(col: Column) -> Column:
    """English month name: ``November``."""
    return F.date_format(col, "MMMM")


def quarter_text(col: Column) -> Column:
    """Calendar quarter as unpadded text, ``'1'`` to ``'4'``."""
    return F.quarter(col).cast("string")


def _observed(day: Column) -> Column:
    dow = F.dayofweek(day)  # 1 = Sunday, 7 = Saturday
    return (F.when(dow == 7, F.date_sub(day, 1))
            .when(dow == 1, F.date_add(day, 1))
            .otherwise(day))


def _nth_weekday(year: Column, month: int, weekday: str, nth: int) -> Column:
    if nth > 0:
        first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), weekday)
        return F.date_add(first, 7 * (nth - 1))
    last_day = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(last_day, 7), weekday)


def holiday_calendar(spark: SparkSession, years: tuple[int, int] = DEFAULT_HOLIDAY_YEARS) -> DataFrame:
    """Observed holidays whose observed date falls in the inclusive year range.

    Returns ``(holiday, date)``, at most 11 rows per year: a table whose size is
    fixed by the range, safe to broadcast. One extra year is generated on each
    side so that a holiday observed across a year boundary is found.
    """
    first, last = years
    year_rows = spark.range(first - 1, last + 2).select(F.col("id").cast("int").alias("year"))
    entries = []
    for name, month, day, since in FIXED_HOLIDAYS:
        date = _observed(F.make_date(F.col("year"), F.lit(month), F.lit(day)))
        if since is not None:
            date = F.when(F.col("year") >= since, date)
        entries.append(F.struct(F.lit(name).alias("holiday"), date.alias("date")))
    for name, month, weekday, nth in FLOATING_HOLIDAYS:
        entries.append(F.struct(F.lit(name).alias("holiday"),
                                _nth_weekday(F.col("year"), month, weekday, nth).alias("date")))
    return (year_rows
            .select(F.explode(F.array(*entries)).alias("h"))
            .select("h.holiday", "h.date")
            .where(F.col("date").isNotNull() & F.year("date").between(first, last)))
