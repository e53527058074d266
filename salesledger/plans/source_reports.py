"""Analyses of the whole source order table: facts, KPIs, the gate and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.operators import checks, facts, kpis, quality, scorecard
from salesledger.operators.ordering import with_positions
from salesledger.operators.periods import reporting_periods
from salesledger.operators.snapshot import snapshot_events
from salesledger.plans import inputs
from salesledger.schemas import ORDER_COLUMNS
from salesledger.sinks.kpi_summary import KpiSummary
from salesledger.workspace import new_run_folder


def source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row once, under the declared six-column schema."""
    return inputs.source_orders(spark, tables_dir)


def normalize_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row with the parsed ``order_day``; unreadable text gives null."""
    return inputs.dated_orders(spark, tables_dir).select(*ORDER_COLUMNS, "order_day")


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate over the whole source table: counts, verdict and failed rules."""
    return quality.gate(inputs.source_orders(spark, tables_dir))


def daily_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate run on each order day's rows alone: which nightly runs would load."""
    dated = inputs.dated_orders(spark, tables_dir).where(F.col("order_day").isNotNull())
    return quality.gate(dated, keys=["order_day"])


def fact_sales_by_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.fact_sales_by_rep(inputs.dated_orders(spark, tables_dir))


def fact_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rep facts numbered in report order: largest total first, then by key."""
    rows = facts.fact_sales_by_rep(inputs.dated_orders(spark, tables_dir))
    return with_positions(rows, facts.report_order())


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One company-wide KPI row over all source orders."""
    return kpis.daily_kpis(inputs.dated_orders(spark, tables_dir))


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.revenue_by_region(inputs.source_orders(spark, tables_dir))


def derive_warehouse_tables(orders: DataFrame) -> dict[str, DataFrame]:
    """Both warehouse tables from one input, lazily and without writing anything."""
    from salesledger.functions.dates import with_order_day
    dated = with_order_day(orders)
    return {"fact_sales_by_rep": facts.fact_sales_by_rep(dated),
            "daily_kpis": kpis.daily_kpis(dated)}


def warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both warehouse tables over all source orders, stacked with a ``table`` column."""
    tables = derive_warehouse_tables(inputs.source_orders(spark, tables_dir))
    stacked = [df.select(F.lit(name).alias("table"), "*") for name, df in tables.items()]
    return stacked[0].unionByName(stacked[1], allowMissingColumns=True)


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_order_ids(inputs.source_orders(spark, tables_dir))


def referential_rep_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unknown_reps(inputs.source_orders(spark, tables_dir),
                               inputs.rep_roster(spark, tables_dir))


def amount_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.amounts_out_of_range(inputs.dated_orders(spark, tables_dir))


def row_count_change_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.row_count_changes(inputs.dated_orders(spark, tables_dir))


def sales_outside_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders a rep booked on days before joining or after leaving, per rep and day."""
    return checks.sales_outside_employment(inputs.dated_orders(spark, tables_dir),
                                           inputs.rep_roster(spark, tables_dir))


def region_alias_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per region text beside the roster region it loosely means."""
    return checks.region_aliases(inputs.source_orders(spark, tables_dir),
                                 inputs.rep_roster(spark, tables_dir))


def unparseable_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unreadable_dates(inputs.dated_orders(spark, tables_dir))


def fact_revenue_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.fact_revenue_gap(inputs.dated_orders(spark, tables_dir))


def snapshot_to_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_events(inputs.source_orders(spark, tables_dir))


def kpis_over_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The executive KPIs per week, month and trailing 30 days, answered from a daily summary."""
    summary = KpiSummary(new_run_folder(spark, "kpi-periods"))
    summary.put_days(inputs.dated_orders(spark, tables_dir))
    return summary.kpis(reporting_periods(summary.days(spark)))


def rep_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and rank in the home region, per month and rostered rep."""
    return scorecard.rep_scorecard(inputs.dated_orders(spark, tables_dir), inputs.rep_roster(spark, tables_dir))
