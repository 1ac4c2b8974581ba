"""Reading the feed's text fields the way the warehouse rules read them.

The feed sends prices as ``$1,234.50``, quantities as ``5 units`` and percents as
``30.24``, with junk such as ``n/a`` or ``TBD`` mixed in. Every reader here uses
``try_cast``: unreadable or out-of-range text becomes NULL instead of failing
the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schema import MONEY, PERCENT


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """Price or amount text -> decimal(10,2).

    Every ``$`` and ``,`` is removed and surrounding white space ignored; more
    than two decimals round half up; anything that is not a number, or exceeds
    99999999.99, gives NULL.
    """
    return F.regexp_replace(_c(col), r"[$,]", "").try_cast(MONEY)


def quantity(col: Column | str) -> Column:
    """Quantity text -> int, keeping only the digits: ``-3 units`` is 3, ``2.5 kg`` is 25.

    No digit at all, or a value beyond the int range, gives NULL.
    """
    return F.regexp_replace(_c(col), r"[^0-9]", "").try_cast("int")


def percent(col: Column | str) -> Column:
    """Discount percent text (0-100 scale) -> decimal(5,2), nothing stripped: ``15%`` is NULL."""
    return _c(col).try_cast(PERCENT)


def active_flag(col: Column | str) -> Column:
    """1 means active; 0, 2, NULL or anything else means inactive. Never NULL."""
    return _c(col).eqNullSafe(F.lit(1))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, skipping a NULL one; ``''`` when both are NULL."""
    return F.concat_ws(" ", _c(first), _c(last))


def strip_spaces(col: Column | str) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def normalize_email(col: Column | str) -> Column:
    """Email with surrounding white space removed and Unicode lower-cased, nothing else folded."""
    return F.lower(strip_spaces(col))


def phone_key(col: Column | str, min_digits: int = 7) -> Column:
    """Digits of a phone number without a leading ``001`` (the US exit code).

    NULL when fewer than ``min_digits`` digits remain, so that short junk values
    never link two customers.
    """
    digits = F.regexp_replace(F.regexp_replace(_c(col), r"[^0-9]", ""), r"^001", "")
    return F.when(F.length(digits) >= min_digits, digits)


def business_day(source_file: Column | str) -> Column:
    """The business day of a daily feed file, read from the ``YYYYMMDD`` in its name."""
    digits = F.regexp_extract(_c(source_file), r"(\d{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
