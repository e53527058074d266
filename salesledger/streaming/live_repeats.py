"""Applies the gate's rule against repeated order ids to the live stream.

An order sent again within a week of the time it was loaded is dropped.  Time is the latest message
time seen in the topic partition, so it never runs back.

The staged orders are the job's only memory of orders.  They lie in folders by the day they were
loaded on, and a micro-batch reads the ids of the last week's folders alone: what is older can't
make anything a repeat and is forgotten.  Beside it the job keeps the time that each topic partition
has reached.  A batch looks only at loads before its own and replaces its own rows, so a batch
repeated after a failure gives the same again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.functions.events import accepted_rows, decode_change_log
from salesledger.sinks.tables import replace_partitions, table_exists
from salesledger.workspace import cut_lineage

WINDOW = dt.timedelta(days=7)
#: Log positions whose latest time one task finds; more of a partition are spread over tasks.
STRETCH = 1 << 16
ORDER = ["partition", "order_id"]
#: What names a record of the log.
POSITION = ["partition", "offset"]

_POSITION = "partition int, offset bigint, order_id bigint, "
_LOADED = _POSITION + ("sales_rep string, region string, product string, amount double, order_date string, "
                       "time timestamp, _day date, _load_id string")
_REPEATS = _POSITION + "repeat_of bigint, _load_id string"
_CLOCKS = "partition int, time timestamp, _load_id string"


@dataclass(frozen=True)
class LiveRepeatTables:
    """Folders of the job under one root; checkpoint and tables belong together."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        path = self.path(f"staging/{name}")
        return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)

    def loaded(self, spark: SparkSession) -> DataFrame:
        """The staged orders."""
        return self._read(spark, "orders", _LOADED)

    def repeats(self, spark: SparkSession) -> DataFrame:
        """The dropped records, each with the position of the loaded record that it repeats."""
        return self._read(spark, "repeats", _REPEATS)

    def clocks(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "clocks", _CLOCKS)


def with_time(records: DataFrame, clocks: DataFrame) -> DataFrame:
    """Add ``time``, the latest timestamp of the topic partition up to each record.

    ``clocks`` has the ``time`` that partitions had reached before.  The latest time is first found
    for stretches of the log, then inside each, so one busy partition isn't one task's work.
    Joins of records are merges here: messages compress so well that Spark takes a batch for small
    and would send all of it through the driver.
    """
    cut = records.withColumn("_stretch", F.floor(F.col("offset") / STRETCH))
    before = Window.partitionBy("partition").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = cut.groupBy("partition", "_stretch").agg(F.max("timestamp").alias("_latest")).withColumn(
        "_latest", F.max("_latest").over(before)).join(clocks.withColumnRenamed("time", "_clock"), "partition", "left")
    inside = Window.partitionBy("partition", "_stretch").orderBy("offset")
    return cut.hint("merge").join(stretches, ["partition", "_stretch"]).withColumn(
        "time", F.greatest("_clock", "_latest", F.max("timestamp").over(inside))).drop("_stretch", "_latest", "_clock")


def judge_repeats(records: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``repeat_of`` to ``records``: null for those to load, else the offset of the loaded one.

    ``known`` has each order's last loaded ``offset`` and ``time``.  Each round finds the next record
    to load of every order that still has one, and the repeats of it.  Only records a week or more
    after it go on to the next round; so there are only as many rounds as weeks in ``records``, and
    most have few rows.  Records without an id are always loaded.
    """
    last = known.select(*ORDER, F.struct("offset", "time").alias("_last"))
    rest = records.where("order_id IS NOT NULL").select(*ORDER, "offset", "time").hint("merge").join(last, ORDER, "left")
    free = F.col("_last").isNull() | (F.col("time") >= F.col("_last.time") + F.lit(WINDOW))
    next_load = F.first(F.when(free, F.struct("offset", "time")), ignorenulls=True).over(
        Window.partitionBy(*ORDER).orderBy("offset"))
    repeats = []
    while True:
        later = cut_lineage(rest.withColumn("_last", F.coalesce(next_load, "_last")).where("offset > _last.offset"))
        repeats.append(later.where(~free).select(*POSITION, F.col("_last.offset").alias("repeat_of")))
        rest = later.where(free)
        if rest.isEmpty():
            break
    return records.hint("merge").join(reduce(DataFrame.unionByName, repeats), POSITION, "left")


def write_repeats_batch(batch: DataFrame, batch_id: int, tables: LiveRepeatTables) -> None:
    """Load the new orders of one micro-batch of change-log records and note its repeats."""
    spark, load = batch.sparkSession, f"{batch_id:012d}"
    clocks = cut_lineage(tables.clocks(spark).where(F.col("_load_id") < load).groupBy("partition").agg(F.max("time").alias("time")))
    # The messages are decoded once, though their times are read twice.
    accepted = cut_lineage(accepted_rows(decode_change_log(batch.select(*schemas.CHANGE_LOG.fieldNames())))
                           .drop("order_date").withColumnRenamed("order_date_text", "order_date"))
    # Positions, ids and times are enough to judge by; the orders' other fields are joined to the verdicts.
    records = cut_lineage(with_time(accepted.select(*ORDER, "offset", "timestamp"), clocks).drop("timestamp"))

    known = tables.loaded(spark).where((F.col("_load_id") < load) & F.col("order_id").isNotNull())
    # No record of this batch is older than the partition that is furthest behind.
    oldest = records.agg(F.to_date(F.min("time") - F.lit(WINDOW))).first()[0]
    known = known.where(F.col("_day") >= F.lit(oldest).cast("date")).groupBy(*ORDER).agg(
        F.max(F.struct("offset", "time")).alias("_last")).select(*ORDER, "_last.*")
    fields = accepted.drop("order_id", "timestamp")
    judged = cut_lineage(fields.hint("merge").join(judge_repeats(records, known), POSITION)).withColumn("_load_id", F.lit(load))

    loaded = judged.where("repeat_of IS NULL").withColumn("_day", F.to_date("time"))
    columns = [c.split()[0] for c in _LOADED.split(", ")]
    replace_partitions(loaded.select(*columns), tables.path("staging/orders"), ["_day", "_load_id"])
    repeats = judged.where("repeat_of IS NOT NULL").select(*ORDER, "offset", "repeat_of", "_load_id")
    replace_partitions(repeats, tables.path("staging/repeats"), ["_load_id"])
    reached = judged.groupBy("partition", "_load_id").agg(F.max("time").alias("time"))
    replace_partitions(reached, tables.path("staging/clocks"), ["_load_id"], one_file_each=True)


def run_live_repeats(log_stream: DataFrame, tables: LiveRepeatTables, available_now: bool = True):
    """Start the job; with ``available_now`` it processes what is there and stops.

    Each topic partition's records must come in the order of their offsets, as a topic gives them.
    """
    writer = (log_stream.writeStream.foreachBatch(lambda batch, batch_id: write_repeats_batch(batch, batch_id, tables))
              .option("checkpointLocation", tables.path("_checkpoints/repeats")).queryName("live-repeats"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
