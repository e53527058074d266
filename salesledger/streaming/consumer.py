"""The change consumer: decode, judge, stage and load each accepted event alone.

Every micro-batch is written as one load, ``<consumer>-<batch id>``, into five tables
partitioned by that load id:

``staging``      accepted rows, raw fields plus the load stamp and their log position
``facts``        one rep-fact row per accepted event with a rep, a region and a day
``kpis``         one KPI row per accepted event
``dead_letter``  malformed, badly typed and rejected records with their raw bytes
``progress``     per topic partition, the next offset to read after this batch

Each table is written with dynamic partition overwrite, so when Spark replays a batch
after a failure it rewrites the very same partitions and nothing is duplicated.  No
expression can raise on a bad message, so no message stops the stream.  Reports are
never written by the stream.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.functions.events import FAILED_DISPOSITIONS, ROW_FIELDS, accepted_rows, decode_change_log
from salesledger.operators.cdc import failed_events, fact_rows, kpi_rows
from salesledger.sinks.tables import replace_partitions
from salesledger.sources.change_stream import from_positions

LOAD_KEY = "_load_id"


@dataclass(frozen=True)
class ConsumerTables:
    """Folders of the consumer's output tables under one root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def staging(self) -> str:
        return self.path("staging/raw_sales")

    @property
    def facts(self) -> str:
        return self.path("warehouse/fact_sales_by_rep")

    @property
    def kpis(self) -> str:
        return self.path("warehouse/daily_kpis")

    @property
    def dead_letter(self) -> str:
        return self.path("staging/dead_letter")

    @property
    def progress(self) -> str:
        return self.path("staging/consumer_progress")

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoints/consumer")

    def read_staging(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.STREAM_STAGED_ORDERS).parquet(self.staging)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


def _stage_rows(accepted: DataFrame, loaded_at: F.Column, load_id: str) -> DataFrame:
    return accepted.select(
        "order_id", "sales_rep", "region", "product", "amount",
        F.col("order_date_text").alias("order_date"),
        loaded_at.alias("_loaded_at"), F.lit(load_id).alias(LOAD_KEY),
        F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))


def _progress_rows(batch: DataFrame, group_id: str, topic: str | None,
                   committed_at: F.Column) -> DataFrame:
    """Next offset per topic partition seen in the batch: one row per partition."""
    return (batch.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group_id).alias("group_id"),
                    F.coalesce(F.col("topic"), F.lit(topic)).alias("topic"),
                    "partition", "committed_offset", committed_at.alias("committed_at")))


def _judged_once(decoded: DataFrame) -> DataFrame:
    """Cache what the batch's tables need: the order fields, and raw bytes of failed records alone.

    Messages are many times larger than the orders they hold, and every table reads the cache.
    """
    failed = F.col("disposition").isin(*FAILED_DISPOSITIONS)
    return decoded.select("topic", "partition", "offset", "timestamp", "disposition", *ROW_FIELDS,
                          F.when(failed, F.col("value")).alias("value")).persist()


def load_rows(accepted: DataFrame, tables: ConsumerTables, load_id: str, stamp: F.Column) -> None:
    """Stage accepted rows and load each one alone, as the load ``load_id``; a repeat replaces it."""
    replace_partitions(_stage_rows(accepted, stamp, load_id), tables.staging, [LOAD_KEY])
    for path, rows in ((tables.facts, fact_rows(accepted)), (tables.kpis, kpi_rows(accepted))):
        replace_partitions(rows.withColumn(LOAD_KEY, F.lit(load_id)), path, [LOAD_KEY])


def write_consumer_batch(batch: DataFrame, batch_id: int, tables: ConsumerTables,
                         consumer: str, group_id: str, topic: str | None = None,
                         loaded_at: dt.datetime | None = None) -> None:
    """Write one micro-batch of change-log records as one load of every table."""
    load_id = f"{consumer}-{batch_id:012d}"
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    decoded = decode_change_log(batch.select(*schemas.CHANGE_LOG.fieldNames()), keep=["topic"])
    decoded = _judged_once(decoded)
    try:
        load_rows(accepted_rows(decoded), tables, load_id, stamp)
        for path, rows in ((tables.dead_letter, failed_events(decoded)),
                           (tables.progress, _progress_rows(decoded, group_id, topic, stamp))):
            replace_partitions(rows.withColumn(LOAD_KEY, F.lit(load_id)), path, [LOAD_KEY])
    finally:
        decoded.unpersist()


def run_change_consumer(log_stream: DataFrame, tables: ConsumerTables, consumer: str,
                        group_id: str = "orders-loader", positions: DataFrame | None = None,
                        topic: str | None = None, available_now: bool = True,
                        loaded_at: dt.datetime | None = None):
    """Start the consumer on a streaming change log.

    ``positions`` (``partition``, ``committed_offset``) makes a restart continue from a
    group's committed offsets when the log is a file mirror; with the Kafka source pass
    them as ``startingOffsets`` instead.  ``consumer`` names this consumer's loads and
    must change whenever its checkpoint folder is new.  With ``available_now`` the
    query processes what is there and stops; the call then returns after it finished.
    """
    log = from_positions(log_stream, positions)
    writer = (log.writeStream
              .foreachBatch(lambda batch, batch_id: write_consumer_batch(
                  batch, batch_id, tables, consumer, group_id, topic, loaded_at))
              .option("checkpointLocation", tables.checkpoint)
              .queryName(f"change-consumer-{consumer}"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def capture_change_log(log_stream: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True):
    """Copy the log's records unchanged into a Parquet table, checkpointing progress.

    The file sink records every finished batch in its own log, so a restart neither
    loses nor repeats a record.
    """
    query = (log_stream.select("partition", "offset", "timestamp", "key", "value")
             .writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        started = query.trigger(availableNow=True).start()
        started.awaitTermination()
        return started
    return query.start()
