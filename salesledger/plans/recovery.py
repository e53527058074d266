"""Jobs that put loads right: reload changed days, replay dead letters, rebuild or replace tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions.dates import with_order_day
from salesledger.operators.facts import fact_sales_by_rep
from salesledger.operators.quality import gate, passing_groups, row_passes
from salesledger.operators.reconcile import day_outcomes, last_loads, rejected_rows
from salesledger.plans import change_feed, inputs, streams
from salesledger.schemas import FACT_COLUMNS, ORDER_COLUMNS
from salesledger.sinks.day_warehouse import DayWarehouse
from salesledger.sinks.store import LOAD_ID, Store
from salesledger.sinks.tables import replace_partitions
from salesledger.sinks.versioned import VersionedTable
from salesledger.streaming.dead_letters import replay_dead_letters as replay
from salesledger.workspace import cut_lineage, new_run_folder


def passing_loads(staged: DataFrame) -> DataFrame:
    """The staged rows of all loads that pass the quality gate."""
    return staged.join(passing_groups(gate(staged, [LOAD_ID]), [LOAD_ID]), LOAD_ID, "left_semi")


def reload_days(source: DataFrame, staged: DataFrame, store: Store, warehouse: DayWarehouse,
                loaded_at: dt.datetime) -> DataFrame:
    """Stage the days that changed since their last load again and load those that pass.

    ``source`` and ``staged`` have ``order_day``.  Each changed day is staged as a load of its
    own, ``reload-<time>-<day>``.  Days that are current, and days that fail the gate, keep their
    warehouse rows.  Returns a row per order day with its differences and outcome.
    """
    outcomes = cut_lineage(day_outcomes(source, staged))

    def orders_of(kind: str) -> DataFrame:
        # One row per calendar day; else every use would shuffle the source table.
        return source.join(F.broadcast(outcomes.where(kind).select("order_day")), "order_day", "left_semi")
    load = F.concat(F.lit(f"reload-{loaded_at:%Y%m%dT%H%M%S}-"), F.col("order_day").cast("string"))
    store.write_staging(orders_of("outcome <> 'current'").select(
        *ORDER_COLUMNS, F.lit(loaded_at).cast("timestamp").alias("_loaded_at"), load.alias(LOAD_ID)))
    warehouse.load_days(orders_of("outcome = 'reloaded'"))
    return outcomes


def reload_changed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the days that staging lacks or holds in an older state, over a warehouse as staged."""
    root = new_run_folder(spark, "reload-days")
    staged = with_order_day(inputs.staged_orders(spark, tables_dir))
    warehouse = DayWarehouse(root)
    warehouse.load_days(last_loads(passing_loads(staged)))
    return reload_days(inputs.dated_orders(spark, tables_dir), staged, Store(root), warehouse,
                       dt.datetime.now(dt.timezone.utc))


def salvage_days(staged: DataFrame, warehouse: DayWarehouse, quarantine: str) -> DataFrame:
    """Load the good rows of the days that the gate rejected and put the bad ones into ``quarantine``.

    ``staged`` has ``order_day``.  The quarantine table keeps the bad rows of each load with their
    problems.  A rerun replaces its own rows, and days that passed keep theirs.  Returns all
    distinct rows of the rejected days.
    """
    rows = cut_lineage(rejected_rows(staged))
    replace_partitions(rows.where("problems IS NOT NULL"), quarantine, [LOAD_ID])
    good = rows.where("problems IS NULL")
    warehouse.load_days(good)
    warehouse.clear_days(rows.select("order_day").distinct().join(good, "order_day", "left_anti"))
    return rows.select("order_day", *ORDER_COLUMNS, "copies", "problems")


def salvage_rejected_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salvage the staged days that the gate rejected, over a warehouse that holds the others."""
    root = new_run_folder(spark, "salvage")
    staged = with_order_day(inputs.staged_orders(spark, tables_dir))
    warehouse = DayWarehouse(root)
    warehouse.load_days(last_loads(passing_loads(staged)))
    return salvage_days(staged, warehouse, f"{root}/staging/quarantine")


def replay_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dead letter of the drained stream, and the order it holds if it could be loaded."""
    return replay(spark, streams.run_consumer_from_start(spark, tables_dir, "cdc"))


def all_orders(staged: DataFrame, current: DataFrame) -> DataFrame:
    """Each order once, from the nightly loads or else from the change stream.

    Of the nightly loads that pass the gate, the last one counts for each order day.  A streamed
    order counts in its present state, if its amount is valid and no nightly order has its id.
    """
    nightly = last_loads(passing_loads(with_order_day(staged))).select("order_id", "sales_rep", "region", "amount", "order_day")
    # A merge, as the ids of all nightly orders don't fit in every task's memory.
    streamed = current.where(row_passes(F.col("amount"))).hint("merge").join(nightly.select("order_id"), "order_id", "left_anti")
    return nightly.unionByName(streamed.select("order_id", "sales_rep", "region", "amount", F.col("order_date").alias("order_day")))


def consolidated_sales_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company-wide fact table over nightly loads and change stream, as written to the warehouse."""
    orders = all_orders(inputs.staged_orders(spark, tables_dir), change_feed.apply_updates_deletes(spark, tables_dir))
    table = VersionedTable(new_run_folder(spark, "consolidated") + "/warehouse/consolidated_sales_facts")
    table.replace(fact_sales_by_rep(orders).select(*FACT_COLUMNS))
    return table.read(spark)


def replace_source_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source order table after all its rows and columns were replaced, as read back.

    Before, the table holds the staged orders with their load columns.
    """
    table = VersionedTable(new_run_folder(spark, "source-system") + "/source/orders")
    table.replace(inputs.staged_orders(spark, tables_dir))
    table.replace(inputs.source_orders(spark, tables_dir))
    return table.read(spark)
