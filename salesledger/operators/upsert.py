"""Current orders from the change log: creates and updates set a row, deletes remove it.

Spark's Parquet tables have no MERGE, so the current-orders table keeps, per order id,
the newest change seen (its log position and whether it deleted the order).  A merge
takes the newest change per id among the stored rows and the incoming ones, so applying
a record twice, or an older record after a newer one, changes nothing.  The table is
partitioned by a hash bucket of the id and a merge rewrites only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.functions.dates import order_day

APPLIED_OPS = ["c", "r", "u", "d"]
CURRENT_COLUMNS = ["order_id", "sales_rep", "region", "product", "amount", "order_date"]
STATE_COLUMNS = ["order_id", "_offset", "_partition", "_deleted", "sales_rep", "region",
                 "product", "amount", "order_date"]
BUCKETS = 64
STATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("_offset", T.LongType()),
    T.StructField("_partition", T.IntegerType()),
    T.StructField("_deleted", T.BooleanType()),
    T.StructField("sales_rep", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("_bucket", T.IntegerType()),
])


def change_records(decoded: DataFrame) -> DataFrame:
    """Decoded changes that can be applied: op c, r, u or d with an integer order id
    (from ``after``; for a delete also from ``before``).  ``_at`` is the time of the message."""
    usable = decoded.where(~F.col("disposition").isin("tombstone", "malformed")
                           & F.col("op").isin(*APPLIED_OPS))
    order_id = F.when(F.col("op") == "d", F.coalesce("order_id", "before_order_id")) \
        .otherwise(F.col("order_id"))
    gone = (F.col("op") == "d") | F.col("after").isNull() | (F.size("after") == 0)
    date = F.when(F.col("date_type") == "STRING", order_day(F.col("order_date"))) \
        .when(F.col("date_type") == "BIGINT", F.date_from_unix_date("order_date_days"))
    return usable.select(
        order_id.alias("order_id"), F.col("offset").alias("_offset"),
        F.col("partition").alias("_partition"), gone.alias("_deleted"),
        "sales_rep", "region", "product", "amount", date.alias("order_date"),
        F.col("timestamp").alias("_at"),
    ).where(F.col("order_id").isNotNull())


def newest_per_order(changes: DataFrame) -> DataFrame:
    """The change with the highest log position per order id.

    All changes of one order share a topic partition, so the offset orders them.  The
    aggregation is partial per task, so a frequently changed order sends one row per task.
    """
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "order_id"])
    newest = (changes.groupBy("order_id")
              .agg(F.max_by(payload, F.struct("_offset", "_partition")).alias("_s")))
    return newest.select("order_id", *[F.col(f"_s.{c}").alias(c)
                                      for c in STATE_COLUMNS if c != "order_id"])


def with_bucket(state: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    return state.withColumn("_bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int"))


def merge_changes(existing: DataFrame | None, changes: DataFrame,
                  buckets: int = BUCKETS) -> DataFrame:
    """New state rows for every bucket the changes touch.

    ``existing`` is the stored state (with ``_bucket``) or None for a new table.  The
    result replaces exactly the touched buckets.
    """
    incoming = with_bucket(changes.select(*STATE_COLUMNS), buckets)
    if existing is None:
        combined = incoming
    else:
        touched = incoming.select("_bucket").distinct()
        kept = existing.join(touched, "_bucket", "left_semi").select(*STATE_COLUMNS, "_bucket")
        combined = kept.unionByName(incoming)
    return with_bucket(newest_per_order(combined.drop("_bucket")), buckets)


def current_orders(state: DataFrame) -> DataFrame:
    """The visible current-orders table: one row per live order."""
    return state.where(~F.col("_deleted")).select(*CURRENT_COLUMNS)
