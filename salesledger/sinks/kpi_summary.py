"""A summary per order day that answers the executive KPIs for any range of dates.

Revenue and counts add up over days, but distinct reps don't: most sell on many days.  So each day
keeps the set of its reps as bitmaps over numbered names, 4 KB for up to 32,768 of them, and the
union of the days' bitmaps counts every rep once.  The orders are read only when their day is
summarised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions.money import amount_or_null
from salesledger.operators.kpis import kpi_rows_from_totals
from salesledger.operators.ordering import with_positions
from salesledger.operators.periods import PERIOD
from salesledger.sinks.tables import replace_partitions, table_exists
from salesledger.workspace import cut_lineage

_NAMES = "sales_rep string, number bigint"
_REGIONS = "region string, revenue double, orders bigint, priced bigint, order_day date"
_REPS = "bucket bigint, reps binary, order_day date"


@dataclass(frozen=True)
class KpiSummary:
    """The summary's tables under one root, a folder per order day; one job writes at a time."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/warehouse/kpi_summary/{name}"

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        if not table_exists(spark, self.path(name)):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path(name))

    def put_days(self, orders: DataFrame) -> None:
        """Summarise ``orders`` (with ``order_day``), replacing what was known of their days.

        Rows without a day are left out.  New names get the numbers after those given before, and
        a name keeps its number for good.
        """
        spark, amount = orders.sparkSession, amount_or_null(F.col("amount"))
        totals = cut_lineage(orders.where("order_day IS NOT NULL").groupBy("order_day", "region", "sales_rep").agg(
            F.sum(amount).alias("revenue"), F.count("*").alias("orders"), F.count(amount).alias("priced")))

        known = self._read(spark, "names", _NAMES)
        new = totals.select("sales_rep").dropna().distinct().join(known, "sales_rep", "left_anti")
        last = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
        with_positions(new, [F.col("sales_rep")], "number").select(
            "sales_rep", F.col("number") + last).toDF("sales_rep", "number").write.mode("append").parquet(self.path("names"))

        numbered = totals.select("order_day", "sales_rep").distinct().join(
            self._read(spark, "names", _NAMES), "sales_rep", "left")
        # A day without any rep has an empty bitmap, which replaces the one it had.
        reps = numbered.groupBy("order_day", F.coalesce(F.bitmap_bucket_number("number"), F.lit(1)).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("reps"))
        regions = totals.groupBy("order_day", "region").agg(*[F.sum(c).alias(c) for c in ("revenue", "orders", "priced")])
        replace_partitions(reps, self.path("reps"), ["order_day"], one_file_each=True)
        replace_partitions(regions, self.path("regions"), ["order_day"], one_file_each=True)

    def days(self, spark: SparkSession) -> DataFrame:
        """The order days that have orders."""
        return self._read(spark, "regions", _REGIONS).select("order_day").distinct()

    def kpis(self, periods: DataFrame) -> DataFrame:
        """KPIs of each row of ``periods`` (``period``, ``period_start``, ``period_end``) with orders."""
        spark = periods.sparkSession
        days = periods.select(*PERIOD, F.explode(F.sequence("period_start", "period_end")).alias("order_day"))
        totals = self._read(spark, "regions", _REGIONS).join(days, "order_day").groupBy(*PERIOD, "region").agg(
            *[F.sum(c).alias(c) for c in ("revenue", "orders", "priced")]).withColumn("sales_rep", F.lit(None).cast("string"))
        reps = self._read(spark, "reps", _REPS).join(days, "order_day").groupBy(*PERIOD, "bucket").agg(
            F.bitmap_count(F.bitmap_or_agg("reps")).alias("reps")).groupBy(*PERIOD).agg(F.sum("reps").alias("active_reps"))
        return kpi_rows_from_totals(totals, PERIOD).drop("active_reps").join(reps, PERIOD).select(
            *PERIOD, "total_revenue", "total_orders", "avg_order_value", "active_reps", "top_region")
