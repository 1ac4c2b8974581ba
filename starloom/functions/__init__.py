"""Column expressions: every function takes and returns a :class:`pyspark.sql.Column`.

They are built from Spark's own functions only, so they stay inside whole-stage
code generation and push no Python into the hot path.
"""

from starloom.functions.clean import (
    active_flag,
    business_day,
    full_name,
    money,
    normalize_email,
    percent,
    phone_key,
    quantity,
    strip_spaces,
)
from starloom.functions.dates import day_name, holiday_calendar, month_name, quarter_text
from starloom.functions.measures import discount_amount, gross_sales, net_sales, to_money

__all__ = [
    "active_flag", "business_day", "full_name", "money", "normalize_email", "percent",
    "phone_key", "quantity", "strip_spaces", "day_name", "holiday_calendar", "month_name",
    "quarter_text", "discount_amount", "gross_sales", "net_sales", "to_money",
]
