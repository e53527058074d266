"""The sales team's monthly scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions.money import amount_or_null
from salesledger.workspace import cut_lineage


def loose_name(name: Column) -> Column:
    """A name without regard to case and to spaces at both ends; accents stay."""
    return F.lower(F.trim(name))


def roster_names(orders: DataFrame, roster: DataFrame) -> DataFrame:
    """The roster's name, ``rep``, for each distinct ``sales_rep`` text on the orders.

    An exact name counts first.  Another text belongs to the rep whose name it loosely equals, if
    there is only one; else ``rep`` is null.
    """
    exact = roster.select("sales_rep", F.col("sales_rep").alias("_exact"))
    loose = roster.groupBy(loose_name(F.col("sales_rep")).alias("_loose")).agg(
        F.min("sales_rep").alias("_only"), F.count("*").alias("_reps")).where("_reps = 1")
    typed = orders.select("sales_rep").dropna().distinct()
    return typed.join(exact, "sales_rep", "left").withColumn("_loose", loose_name(F.col("sales_rep"))).join(
        loose, "_loose", "left").select("sales_rep", F.coalesce("_exact", "_only").alias("rep"))


def rep_scorecard(orders: DataFrame, roster: DataFrame) -> DataFrame:
    """Revenue, orders and rank in the home region, per month with orders and rep of the roster.

    ``orders`` has ``order_day``; rows without one are left out.  Null and NaN amounts add nothing.
    Orders that belong to nobody on the roster are one more row a month, without a rep or rank.
    Orders are summed per month and name as typed before names are looked up.
    """
    typed = cut_lineage(orders.where("order_day IS NOT NULL").groupBy(F.trunc("order_day", "month").alias("month"), "sales_rep").agg(
        F.coalesce(F.sum(amount_or_null(F.col("amount"))), F.lit(0.0)).alias("revenue"), F.count("*").alias("orders")))
    sold = typed.join(roster_names(typed, roster), "sales_rep", "left").select(
        "month", F.col("rep").alias("sales_rep"), "revenue", "orders")
    # Calendar months, a few hundred at most.
    months = sorted(row.month for row in typed.select("month").distinct().collect())
    every = F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>"))
    idle = roster.select(every.alias("month"), "sales_rep", F.lit(0.0).alias("revenue"), F.lit(0).cast("bigint").alias("orders"))
    totals = sold.unionByName(idle).groupBy("month", "sales_rep").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    placed = totals.join(roster.select("sales_rep", "home_region"), "sales_rep", "left")
    in_region = Window.partitionBy("month", "home_region").orderBy(F.round(F.col("revenue") * 100).desc())
    return placed.select("month", "sales_rep", "home_region", "revenue", "orders",
                         F.when(F.col("sales_rep").isNotNull(), F.rank().over(in_region)).cast("bigint").alias("region_rank"))
