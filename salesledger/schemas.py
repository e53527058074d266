"""Declared schemas of the tables the jobs read and write.

Nothing is inferred: sources are read under these types so a new source column or a
drifting type is caught at the reader, not deep inside an aggregate.
"""

from pyspark.sql import types as T

# The six order columns, in the order the operational table holds them.
ORDER_COLUMNS = ["order_id", "sales_rep", "region", "product", "amount", "order_date"]

SOURCE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("sales_rep", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("order_date", T.StringType()),
])

# Staging adds one load stamp and one load id to the raw order columns.
STAGED_ORDERS = T.StructType(SOURCE_ORDERS.fields + [
    T.StructField("_loaded_at", T.TimestampType()),
    T.StructField("_load_id", T.StringType()),
])

# The stream stages the same columns plus the log position of each event.
STREAM_STAGED_ORDERS = T.StructType(STAGED_ORDERS.fields + [
    T.StructField("_partition", T.IntegerType()),
    T.StructField("_offset", T.LongType()),
])

# Columns of a message-queue reader (the layout Spark's Kafka source produces).
CHANGE_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

REP_ROSTER = T.StructType([
    T.StructField("sales_rep", T.StringType()),
    T.StructField("home_region", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("hired_on", T.DateType()),
    T.StructField("left_on", T.DateType()),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

FACT_COLUMNS = ["sales_rep", "region", "order_date", "total_amount", "order_count"]
KPI_COLUMNS = ["report_date", "total_revenue", "total_orders", "avg_order_value",
               "active_reps", "top_region"]

FACT_TABLE_SCHEMA = T.StructType([
    T.StructField("sales_rep", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("order_count", T.LongType()),
])

KPI_TABLE_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("active_reps", T.LongType()),
    T.StructField("top_region", T.StringType()),
])

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("disposition", T.StringType()),
    T.StructField("value", T.BinaryType()),
])


def with_load_id(schema: T.StructType) -> T.StructType:
    """A warehouse table's schema with the ``_load_id`` partition column appended."""
    return T.StructType(schema.fields + [T.StructField("_load_id", T.StringType())])
