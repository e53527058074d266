"""Extraction: the six order columns, one order day, and the load stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions.dates import day_prefix_filter, order_day
from salesledger.schemas import ORDER_COLUMNS


def project_sales(df: DataFrame) -> DataFrame:
    """Keep the six order columns, in their declared order; new columns are ignored."""
    return df.select(*ORDER_COLUMNS)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def previous_day(run_date: str | dt.date) -> dt.date:
    """The order day a nightly run on ``run_date`` extracts: the day before."""
    return as_date(run_date) - dt.timedelta(days=1)


def orders_of_day(df: DataFrame, day: str | dt.date) -> DataFrame:
    """Rows whose order day is ``day``, at any time of day; undated rows drop out.

    A ``startswith`` pre-filter on the text goes to the Parquet scan so row groups of
    other days are skipped; the exact order-day rule then decides.
    """
    day = as_date(day)
    return (df.where(day_prefix_filter(day.isoformat()))
            .where(order_day(F.col("order_date")) == F.lit(day)))


def extract_previous_day(df: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The nightly extract: the six columns of every row dated the day before the run."""
    return project_sales(orders_of_day(df, previous_day(run_date)))


def stamp_load(df: DataFrame, loaded_at: dt.datetime, load_id: str) -> DataFrame:
    """Add the load time and load id shared by every row of one load."""
    return df.select(
        *ORDER_COLUMNS,
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
        F.lit(load_id).alias("_load_id"),
    )


def nightly_load_id(run_date: str | dt.date, attempt: int = 1) -> str:
    """``nightly-<run date>-<attempt>``: a rerun of one night reuses the same id."""
    return f"nightly-{as_date(run_date).isoformat()}-{attempt}"
