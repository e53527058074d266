"""Analyses of the stored change log: dispositions, per-event rows, upserts and audits.

Each reads the whole log.  Decoding is a narrow per-record projection; only the
upsert, the audits and the roll-ups shuffle, and each of those aggregates before it
shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.operators import cdc, facts, kpis, restatements, upsert, versions
from salesledger.plans import inputs
from salesledger.schemas import KPI_COLUMNS
from salesledger.sinks.order_ranges import OrderRanges, merge_report
from salesledger.sinks.tables import replace_partitions, table_exists
from salesledger.sources.tables import read_change_log
from salesledger.workspace import cut_lineage, new_run_folder

# The example merge adds the records of the log's last day.
MERGE_SINCE = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
# Ids in a range of the example's table; one day of orders then falls into one or two ranges.
MERGE_RANGE_IDS = 1 << 12


def cdc_dispositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.dispositions(inputs.decoded_changes(spark, tables_dir))


def change_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.disposition_counts(inputs.decoded_changes(spark, tables_dir))


def cdc_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.fact_rows(inputs.accepted_changes(spark, tables_dir))


def cdc_kpi_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.kpi_rows(inputs.accepted_changes(spark, tables_dir))


def stream_facts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-event fact rows rolled up to one row per rep, region and order day."""
    return facts.rollup_fact_rows(cdc.fact_rows(inputs.accepted_changes(spark, tables_dir)))


def typed_cdc_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.wire_typed_values(inputs.decoded_changes(spark, tables_dir))


def keep_extra_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.events_with_extras(inputs.decoded_changes(spark, tables_dir))


def skip_loaded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.first_new_deliveries(inputs.accepted_changes(spark, tables_dir),
                                    inputs.staged_orders(spark, tables_dir))


def late_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.late_events(inputs.accepted_changes(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind the end of the change log, per partition."""
    return cdc.consumer_lag(read_change_log(spark, inputs.change_log_path(tables_dir)),
                            inputs.consumer_offsets(spark, tables_dir))


def merge_into_current_orders(spark: SparkSession, changes: DataFrame, path: str,
                              buckets: int = upsert.BUCKETS) -> None:
    """Merge decoded change records into the current-orders state table at ``path``.

    Only the hash buckets the changes touch are rewritten.  Applying the same records
    again leaves the table as it was.
    """
    records = upsert.change_records(changes)
    existing = None
    if table_exists(spark, path):
        existing = spark.read.schema(upsert.STATE_SCHEMA).parquet(path)
    merged = upsert.merge_changes(existing, records, buckets)
    if existing is not None:
        # The merge reads the buckets it replaces: materialise it before writing.
        merged = cut_lineage(merged)
    # The number of buckets is fixed, so they grow with the table and one task can't take a whole one.
    replace_partitions(merged, path, ["_bucket"])


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    return upsert.current_orders(spark.read.schema(upsert.STATE_SCHEMA).parquet(path))


def apply_updates_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-orders table after merging the whole change log into a new table."""
    path = new_run_folder(spark, "current-orders") + "/current_orders"
    merge_into_current_orders(spark, inputs.decoded_changes(spark, tables_dir), path)
    return read_current_orders(spark, path)


def current_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One KPI row per order day over the current orders, deletes and updates applied."""
    current = apply_updates_deletes(spark, tables_dir).where(F.col("order_date").isNotNull())
    rows = kpis.daily_kpis(current, day="order_date", keys=["order_date"])
    return rows.drop("report_date").withColumnRenamed("order_date", "report_date") \
        .select(*KPI_COLUMNS)


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order with the time it was valid, so past states can be queried."""
    return versions.order_versions(upsert.change_records(inputs.decoded_changes(spark, tables_dir)))


def kpi_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order day's revenue and orders as known at the end of every day on which messages came."""
    log = read_change_log(spark, inputs.change_log_path(tables_dir))
    return restatements.kpi_restatements(upsert.change_records(inputs.decoded_changes(spark, tables_dir)),
                                         log.select(F.to_date("timestamp").alias("known_on")).distinct())


def order_range_merge(spark: SparkSession, tables_dir: str, since: dt.datetime = MERGE_SINCE,
                      range_ids: int = MERGE_RANGE_IDS) -> DataFrame:
    """What merging the newest records did to a current-orders table stored by order-id range.

    The table first takes the records before ``since``; the new ones are, in each topic
    partition, the first record sent then or later and all that follow it.
    """
    log = read_change_log(spark, inputs.change_log_path(tables_dir))
    first_new = log.where(F.col("timestamp") >= F.lit(since).cast("timestamp")).groupBy(
        F.col("partition").alias("_partition")).agg(F.min("offset").alias("_from"))
    # One row per topic partition.
    records = cut_lineage(upsert.change_records(inputs.decoded_changes(spark, tables_dir))
                          .join(F.broadcast(first_new), "_partition", "left"))
    is_new = F.coalesce(F.col("_offset") >= F.col("_from"), F.lit(False))
    table = OrderRanges(new_run_folder(spark, "order-ranges") + "/current_orders", range_ids)
    table.merge(records.where(~is_new))
    return merge_report(table, table.merge(records.where(is_new)))
