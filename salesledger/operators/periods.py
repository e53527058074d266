"""The periods that the executive KPIs are reported for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = ["period", "period_start", "period_end"]
TRAILING_DAYS = 30


def reporting_periods(days: DataFrame) -> DataFrame:
    """Weeks from Monday, calendar months and trailing 30 days of the distinct ``order_day`` values.

    Each day ends a trailing period of its own.
    """
    day = F.col("order_day")
    week, month = F.trunc(day, "week"), F.trunc(day, "month")
    spans = {"week": (week, F.date_add(week, 6)), "month": (month, F.last_day(day)),
             f"last_{TRAILING_DAYS}_days": (F.date_sub(day, TRAILING_DAYS - 1), day)}
    return days.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("period"), start.alias("period_start"), end.alias("period_end"))
        for name, (start, end) in spans.items()]))).distinct()
