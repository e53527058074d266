"""The streaming jobs, run over the stored change log until it is drained.

Each subscribes to the log as a stream from its earliest offsets, runs the job with
a fresh checkpoint in the session's shared folder, waits until everything available
was processed, and returns what the job wrote, read back from its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions.dates import order_day
from salesledger.plans import inputs
from salesledger.schemas import DEAD_LETTER_SCHEMA, with_load_id
from salesledger.sources.change_stream import committed_positions, read_change_stream
from salesledger.streaming.consumer import ConsumerTables, capture_change_log, run_change_consumer
from salesledger.streaming.incremental_kpis import IncrementalKpiTables, run_incremental_kpis
from salesledger.streaming.live_facts import LiveFactTables, run_live_facts
from salesledger.streaming.live_repeats import LiveRepeatTables, run_live_repeats
from salesledger.workspace import new_run_folder

CONSUMER_OUTPUT = ["partition", "offset", "order_id", "sales_rep", "region", "product",
                   "amount", "order_date"]
# Files of the mirrored log in one micro-batch, so a first start is not one batch of it all.
FILES_PER_BATCH = 64
DEAD_LETTER_COLUMNS = ["partition", "offset", "timestamp", "disposition", "value"]


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log as a stream, taken in batches of a bounded number of files."""
    return read_change_stream(spark, inputs.change_log_path(tables_dir), max_files_per_trigger=FILES_PER_BATCH)


def consumed_rows(spark: SparkSession, tables: ConsumerTables) -> DataFrame:
    """The consumer's staged rows as order rows with their log position and order day."""
    staged = tables.read_staging(spark)
    return staged.select(F.col("_partition").alias("partition"),
                         F.col("_offset").alias("offset"),
                         "order_id", "sales_rep", "region", "product", "amount",
                         order_day(F.col("order_date")).alias("order_date"))


def run_consumer_from_start(spark: SparkSession, tables_dir: str, name: str) -> ConsumerTables:
    tables = ConsumerTables(new_run_folder(spark, name))
    run_change_consumer(_log_stream(spark, tables_dir), tables, consumer=name)
    return tables


def change_stream_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the log, captured by a checkpointed stream from the start."""
    root = new_run_folder(spark, "change-capture")
    capture_change_log(_log_stream(spark, tables_dir), f"{root}/changes",
                       f"{root}/_checkpoints/capture")
    return spark.read.parquet(f"{root}/changes").select(
        "partition", "offset", "timestamp", "key", "value")


def cdc_stream_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per accepted record, as the consumer staged it."""
    return consumed_rows(spark, run_consumer_from_start(spark, tables_dir, "cdc"))


def dead_letter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's dead-letter table after it drained the log."""
    tables = run_consumer_from_start(spark, tables_dir, "cdc")
    return (spark.read.schema(with_load_id(DEAD_LETTER_SCHEMA)).parquet(tables.dead_letter)
            .select(*DEAD_LETTER_COLUMNS))


def cdc_resume_after_stop(spark: SparkSession, tables_dir: str,
                          group_id: str = "orders-loader") -> DataFrame:
    """Restart the consumer from a group's committed offsets and return what it staged."""
    positions = committed_positions(inputs.consumer_offsets(spark, tables_dir), group_id)
    tables = ConsumerTables(new_run_folder(spark, "cdc-resume"))
    run_change_consumer(_log_stream(spark, tables_dir), tables, consumer="cdc-resume",
                        group_id=group_id, positions=positions)
    return consumed_rows(spark, tables)


def incremental_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = IncrementalKpiTables(new_run_folder(spark, "incremental-kpis"))
    run_incremental_kpis(_log_stream(spark, tables_dir), tables)
    return tables.read_kpis(spark)


def live_sales_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rep facts over the orders as they are after the whole log, kept up to date batch by batch."""
    tables = LiveFactTables(new_run_folder(spark, "live-facts"))
    run_live_facts(_log_stream(spark, tables_dir), tables)
    return tables.read_facts(spark)


def drop_live_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted record: loaded, or dropped as a repeat of one loaded less than a week before."""
    tables = LiveRepeatTables(new_run_folder(spark, "live-repeats"))
    run_live_repeats(_log_stream(spark, tables_dir), tables)
    loaded = tables.loaded(spark).withColumn("repeat_of", F.lit(None).cast("bigint"))
    return loaded.select("partition", "offset", "order_id", F.lit(True).alias("loaded"), "repeat_of").unionByName(
        tables.repeats(spark).select("partition", "offset", "order_id", F.lit(False).alias("loaded"), "repeat_of"))
