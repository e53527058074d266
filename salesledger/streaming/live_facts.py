"""Rep facts that stay right while orders are created, changed and deleted.

Each order counts once, in its present state.  A change takes the order's old row out of its fact
and adds the new one, so an order that gets another rep, region or date moves between facts.

A micro-batch first writes down what it is going to put in place: the compared orders and the new
facts of the days they touch.  Only then does it replace the stored ranges and days.  If the batch
is repeated after a failure, it puts the same rows in place again, so nothing is subtracted or
added twice.  Amounts are summed as decimals, which cancel exactly; so the result doesn't depend
on how records are grouped into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger import schemas
from salesledger.functions.events import decode_change_log
from salesledger.functions.money import MONEY, cancelling_parts
from salesledger.operators.facts import FACT_KEYS
from salesledger.operators.quality import row_passes
from salesledger.operators.upsert import change_records, newest_per_order
from salesledger.sinks import hadoop_fs
from salesledger.sinks.order_ranges import FIELDS, OrderRanges
from salesledger.sinks.tables import replace_partitions, table_exists

TOTALS = T.StructType([
    T.StructField("sales_rep", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("exact", MONEY),
    T.StructField("huge", T.DoubleType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("order_date", T.DateType()),
])


@dataclass(frozen=True)
class LiveFactTables:
    """Folders of the job under one root; checkpoint and tables belong together."""

    root: str

    @property
    def orders(self) -> OrderRanges:
        return OrderRanges(f"{self.root.rstrip('/')}/staging/current_orders")

    @property
    def totals(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse/live_sales_facts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/live_facts"

    def journal(self, batch_id: int) -> str:
        return f"{self.root.rstrip('/')}/_journal/{batch_id:012d}"

    def read_totals(self, spark: SparkSession) -> DataFrame:
        if not table_exists(spark, self.totals):
            return spark.createDataFrame([], TOTALS)
        return spark.read.schema(TOTALS).parquet(self.totals)

    def read_facts(self, spark: SparkSession) -> DataFrame:
        """The facts of all orders that exist; a fact without orders has no row."""
        return self.read_totals(spark).where("order_count > 0").select(
            *FACT_KEYS, (F.col("exact").cast("double") + F.col("huge")).alias("total_amount"), "order_count")


def fact_changes(compared: DataFrame) -> DataFrame:
    """What the compared orders add to and take from each fact.

    Orders without a rep, region, date or valid amount are in no fact.
    """
    now = F.when(~F.col("_deleted"), F.struct(*FIELDS))
    rows = compared.where("changed").select(F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("was").alias("row")),
        F.struct(F.lit(1).alias("sign"), now.alias("row")))).alias("side")).select("side.sign", "side.row.*")
    exact, huge = cancelling_parts(F.col("amount") * F.col("sign"))
    return (rows.where(row_passes(F.col("amount"))).dropna(subset=FACT_KEYS).groupBy(*FACT_KEYS)
            .agg(F.sum(exact).cast(MONEY).alias("exact"), F.sum(huge).alias("huge"),
                 F.sum("sign").alias("order_count")))


def _written(spark: SparkSession, path: str, rows) -> DataFrame:
    """The table at ``path``, written from ``rows()`` unless an earlier attempt finished it."""
    if not hadoop_fs.exists(spark, f"{path}/_SUCCESS"):
        rows().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_live_batch(batch: DataFrame, batch_id: int, tables: LiveFactTables) -> None:
    """Merge one micro-batch of change-log records into the orders and the facts."""
    spark = batch.sparkSession
    journal = tables.journal(batch_id)
    log = batch.select(*schemas.CHANGE_LOG.fieldNames())
    newest = _written(spark, f"{journal}/changes",
                      lambda: newest_per_order(change_records(decode_change_log(log))))
    compared = _written(spark, f"{journal}/orders", lambda: tables.orders.compare(newest))

    def new_totals() -> DataFrame:
        changes = fact_changes(compared)
        # At most the distinct order days of one micro-batch.
        days = F.broadcast(changes.select("order_date").distinct())
        stored = tables.read_totals(spark).join(days, "order_date", "left_semi")
        return (stored.unionByName(changes).groupBy(*FACT_KEYS)
                .agg(F.sum("exact").cast(MONEY).alias("exact"), F.sum("huge").alias("huge"),
                     F.sum("order_count").alias("order_count")))
    totals = _written(spark, f"{journal}/totals", new_totals)
    tables.orders.put(compared)
    replace_partitions(totals, tables.totals, ["order_date"], one_file_each=True)


def run_live_facts(log_stream: DataFrame, tables: LiveFactTables, available_now: bool = True):
    """Start the job; with ``available_now`` it processes what is there and stops."""
    spark = log_stream.sparkSession
    done: list[int] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_live_batch(batch, batch_id, tables)
        # The stream has moved past the batch before, so its journal is not needed again.
        if done:
            hadoop_fs.remove_own_folder(spark, tables.journal(done.pop()))
        done.append(batch_id)

    writer = (log_stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", tables.checkpoint).queryName("live-sales-facts"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
