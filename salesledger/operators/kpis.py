"""Company KPIs: latest day, revenue, orders, average order, active reps, top region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions.money import amount_or_null
from salesledger.schemas import KPI_COLUMNS


def revenue_by_region(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum of non-null amounts per non-null region (0 when all are null)."""
    return (df.where(F.col("region").isNotNull())
            .groupBy(*keys, "region")
            .agg(F.coalesce(F.sum(amount_or_null(F.col("amount"))), F.lit(0.0)).alias("revenue")))


def top_region(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The region with the largest revenue; a tie goes to the first in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order, so the
    smallest ``(-revenue, region)`` pair names the winner.
    """
    ranked = revenue_by_region(df, keys)
    pick = F.min_by("region", F.struct((-F.col("revenue")).alias("r"), F.col("region")))
    return ranked.groupBy(*keys).agg(pick.alias("top_region")) if keys else \
        ranked.agg(pick.alias("top_region"))


def daily_kpis(df: DataFrame, day: str = "order_day", keys: Sequence[str] = ()) -> DataFrame:
    """One KPI row for the whole input, or one per group of ``keys``.

    ``report_date`` is the latest order day; ``total_revenue`` sums non-null amounts (0
    if none); ``total_orders`` counts every row; ``avg_order_value`` is revenue over the
    count of non-null amounts (null if none); ``active_reps`` counts distinct non-null
    reps exactly; ``top_region`` is as in :func:`top_region`.  NaN amounts count as null.

    The rows are summed once per key, region and rep; everything else follows from those
    sums, so the input is read once.
    """
    amount = amount_or_null(F.col("amount"))
    totals = df.groupBy(*keys, "region", "sales_rep").agg(
        F.max(F.col(day)).alias("_latest"), F.sum(amount).alias("revenue"),
        F.count(F.lit(1)).alias("orders"), F.count(amount).alias("priced"))
    return kpi_rows_from_totals(totals, keys, F.max("_latest").alias("report_date")).select(*keys, *KPI_COLUMNS)


def kpi_rows_from_totals(totals: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """KPI rows per key from pre-aggregated ``(keys, region, sales_rep)`` totals.

    ``totals`` holds ``revenue`` (sum of non-null amounts), ``orders`` (rows) and
    ``priced`` (non-null amounts) per key, region and rep, null region and rep included.
    ``more`` are further aggregates of the totals.  Without keys the result is one row.
    """
    by_region = F.coalesce(F.sum("revenue").over(Window.partitionBy(*keys, "region")), F.lit(0.0))
    ranked = totals.withColumn("_order", F.when(
        F.col("region").isNotNull(), F.struct((-by_region).alias("r"), F.col("region"))))
    revenue = F.coalesce(F.sum("revenue"), F.lit(0.0))
    return ranked.groupBy(*keys).agg(
        *more,
        revenue.alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.try_divide(revenue, F.sum("priced")).alias("avg_order_value"),
        F.count_distinct("sales_rep").alias("active_reps"),
        F.min_by("region", "_order").alias("top_region"),
    )
