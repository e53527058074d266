"""Daily KPIs kept up to date by a stream of accepted change events.

Exact distinct counts and a ranked top region cannot be kept by one streaming
aggregation.  The stream therefore keeps, in its checkpointed state store, the totals
per order day, region and rep (revenue, orders, priced orders), null region and rep
included.  Each micro-batch receives the groups whose totals changed, folds them into a
``totals`` table partitioned by order day, and recomputes the KPI rows of exactly the
days it touched from those totals.  A late event only rewrites its own day.

The totals are sums, so the result does not depend on batch boundaries or arrival
order.  Both tables are written by dynamic partition overwrite of the touched days, so
a replayed batch rewrites the same partitions with the same values.  The state holds
one row per (day, region, rep): it grows with the number of days and reps, not with
the number of events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.functions.events import accepted_rows, decode_change_log
from salesledger.operators.kpis import kpi_rows_from_totals
from salesledger.schemas import CHANGE_LOG, KPI_COLUMNS, KPI_TABLE_SCHEMA
from salesledger.sinks import hadoop_fs
from salesledger.sinks.tables import replace_partitions, table_exists
from salesledger.workspace import new_run_folder

TOTAL_KEYS = ["order_date", "region", "sales_rep"]
TOTAL_VALUES = ["revenue", "orders", "priced"]
TOTALS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("sales_rep", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("orders", T.LongType()),
    T.StructField("priced", T.LongType()),
    T.StructField("order_date", T.DateType()),
])


@dataclass(frozen=True)
class IncrementalKpiTables:
    root: str

    @property
    def totals(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse/daily_totals"

    @property
    def kpis(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse/daily_kpis_current"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/incremental_kpis"

    def read_kpis(self, spark: SparkSession) -> DataFrame:
        """The KPI rows; none before the first accepted, dated event."""
        if not table_exists(spark, self.kpis):
            return spark.createDataFrame([], KPI_TABLE_SCHEMA)
        return spark.read.schema(KPI_TABLE_SCHEMA).parquet(self.kpis).select(*KPI_COLUMNS)


def running_totals(log_stream: DataFrame) -> DataFrame:
    """Streaming totals per (order day, region, rep) over accepted, dated events."""
    rows = accepted_rows(decode_change_log(log_stream.select(*CHANGE_LOG.fieldNames())))
    return (rows.where(F.col("order_date").isNotNull())
            .groupBy(*TOTAL_KEYS)
            .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.count("amount").alias("priced")))


def fold_updates(spark: SparkSession, updates: DataFrame, tables: IncrementalKpiTables) -> None:
    """Fold one batch of changed group totals into the totals and KPI tables."""
    # The batch is read by several actions; keep it so the stream's plan runs once.
    updates = updates.persist()
    try:
        if not updates.isEmpty():
            _fold(spark, updates, tables)
    finally:
        updates.unpersist()


def _fold(spark: SparkSession, updates: DataFrame, tables: IncrementalKpiTables) -> None:
    days = updates.select("order_date").distinct()
    fresh = updates.select(*TOTAL_KEYS, *TOTAL_VALUES, F.lit(1).alias("_fresh"))
    if table_exists(spark, tables.totals):
        stored = (spark.read.schema(TOTALS_SCHEMA).parquet(tables.totals)
                  .join(F.broadcast(days), "order_date", "left_semi")
                  .select(*TOTAL_KEYS, *TOTAL_VALUES, F.lit(0).alias("_fresh")))
        fresh = stored.unionByName(fresh)
    # A changed group carries its full new totals; they replace the stored ones.  The
    # grouping treats null region and rep as values, unlike an equi-join.
    merged = (fresh.groupBy(*TOTAL_KEYS)
              .agg(F.max_by(F.struct(*TOTAL_VALUES), F.col("_fresh")).alias("_t"))
              .select(*TOTAL_KEYS, *[F.col(f"_t.{c}").alias(c) for c in TOTAL_VALUES]))
    # The new totals are computed from the table they replace: materialise them first.
    scratch = new_run_folder(spark, "daily-totals")
    merged.write.parquet(scratch)
    merged = spark.read.schema(TOTALS_SCHEMA).parquet(scratch)
    replace_partitions(merged, tables.totals, ["order_date"], one_file_each=True)
    kpis = (kpi_rows_from_totals(merged, ["order_date"])
            .withColumnRenamed("order_date", "report_date")
            .select(*KPI_COLUMNS))
    replace_partitions(kpis, tables.kpis, ["report_date"], one_file_each=True)
    hadoop_fs.remove_own_folder(spark, scratch)


def run_incremental_kpis(log_stream: DataFrame, tables: IncrementalKpiTables,
                         available_now: bool = True):
    """Start the job; with ``available_now`` it processes what is there and stops."""
    spark = log_stream.sparkSession

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        fold_updates(spark, updates, tables)

    writer = (running_totals(log_stream).writeStream.outputMode("update")
              .foreachBatch(on_batch)
              .option("checkpointLocation", tables.checkpoint)
              .queryName("incremental-daily-kpis"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
