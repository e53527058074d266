"""The order-day rule: how a text order date becomes a calendar date.

Accepted layouts are ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss`` (one space).  The time
of day is dropped.  Any other text, an impossible date such as ``2024-02-30`` or
``2024-13-45``, an ISO instant with ``T``/``Z``, empty text and null all give null.
Nothing raises, so one bad row never fails a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Shapes of the two accepted layouts; digits only, nothing before or after.
DATE_ONLY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def order_day(text: Column) -> Column:
    """Calendar date of an order-date text, or null when it does not read as one."""
    return (
        F.when(text.rlike(DATE_ONLY_PATTERN), F.try_to_date(text, DATE_FORMAT))
        .when(text.rlike(DATE_TIME_PATTERN),
              F.to_date(F.try_to_timestamp(text, F.lit(DATE_TIME_FORMAT))))
    )


def with_order_day(df: DataFrame, source: str = "order_date", name: str = "order_day") -> DataFrame:
    """Add the parsed order day beside the untouched text column."""
    return df.withColumn(name, order_day(F.col(source)))


def day_prefix_filter(day_text: str) -> Column:
    """A pushable pre-filter for rows that can only be dated ``day_text``.

    Both accepted layouts start with the date itself, so ``startswith`` keeps every row
    the order-day rule could place on that day, and Parquet can skip row groups by it.
    """
    return F.col("order_date").startswith(day_text)


def day_range_filter(first_text: str, after_last_text: str) -> Column:
    """A pushable pre-filter for rows that can only be dated in ``[first, after_last)``.

    Every accepted layout starts with the date, so text comparison keeps every row the
    order-day rule could place in the range and lets Parquet skip the rest.
    """
    text = F.col("order_date")
    return (text >= F.lit(first_text)) & (text < F.lit(after_last_text))
