"""What users look at in the warehouse: named tables, newest-first listings and a sales cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions.money import amount_or_null
from salesledger.operators.ordering import first_k, with_positions
from salesledger.plans import inputs, nightly
from salesledger.sinks.store import LOAD_ID
from salesledger.workspace import new_run_folder

CUBE = ("month", "region", "product")
QUICK_CHECK_ROWS = 5


def _newest_facts() -> list[F.Column]:
    return [F.col("order_date").desc_nulls_last(), F.col(LOAD_ID).desc(), F.col("sales_rep"), F.col("region")]


def facts_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All loaded rep facts with their position, newest order date first."""
    return with_positions(nightly.warehouse_facts_from_staging(spark, tables_dir), _newest_facts())


def newest_facts(facts: DataFrame, rows: int = QUICK_CHECK_ROWS) -> DataFrame:
    """The quick check of a load: only the first rows of the listing."""
    return first_k(facts, _newest_facts(), rows)


def kpis_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI row of every load with its position, newest report date first, null dates before."""
    return with_positions(nightly.kpis_per_load(spark, tables_dir),
                          [F.col("report_date").desc_nulls_first(), F.col(LOAD_ID).desc()])


def publish_table(df: DataFrame, schema: str, table: str, path: str) -> None:
    """Write ``df`` to ``path`` and let users query it as ``schema.table``; replaces an older one."""
    df.sparkSession.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    df.write.mode("overwrite").option("path", path).saveAsTable(f"{schema}.{table}")


def named_layer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the source, staging and warehouse layers by name and sum up each table."""
    root = new_run_folder(spark, "layers")
    layers = {
        ("source_sys", "sales", "amount"): inputs.source_orders(spark, tables_dir),
        ("staging", "raw_sales", "amount"): inputs.staged_orders(spark, tables_dir),
        ("warehouse", "fact_sales_by_rep", "total_amount"): nightly.warehouse_facts_from_staging(spark, tables_dir),
        ("warehouse", "daily_kpis", "total_revenue"): nightly.kpis_per_load(spark, tables_dir),
    }
    totals = []
    for (schema, table, money), df in layers.items():
        publish_table(df, schema, table, f"{root}/{schema}/{table}")
        totals.append(spark.table(f"{schema}.{table}").agg(
            F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), F.count("*").alias("row_count"),
            F.coalesce(F.sum(amount_or_null(F.col(money))), F.lit(0.0)).alias("revenue")))
    first, *others = totals
    for other in others:
        first = first.unionByName(other)
    return first


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and active reps by month, region and product, with every subtotal.

    Orders are summed per rep first, so only those sums are copied for the subtotals.
    """
    orders = inputs.dated_orders(spark, tables_dir).withColumn("month", F.trunc("order_day", "month"))
    per_rep = orders.groupBy(*CUBE, "sales_rep").agg(
        F.sum(amount_or_null(F.col("amount"))).alias("_revenue"), F.count(F.lit(1)).alias("_orders"))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    return per_rep.cube(*CUBE).agg(
        names.alias("grouped_by"), F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
        F.sum("_orders").alias("orders"), F.count_distinct("sales_rep").alias("active_reps"),
    ).select("grouped_by", *CUBE, "revenue", "orders", "active_reps")
