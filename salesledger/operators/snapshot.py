"""Snapshot events: turn an order table into ``op = "r"`` change events.

The events bootstrap or replay the change stream.  Each value is a JSON object
``{"op": "r", "after": {...}}`` with all six order fields under their column names;
nulls are written, never dropped, the order date keeps its text and a NaN amount is
written as null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions.money import amount_or_null
from salesledger.schemas import ORDER_COLUMNS


def snapshot_events(orders: DataFrame) -> DataFrame:
    after = F.struct(*[amount_or_null(F.col(c)).alias(c) if c == "amount" else F.col(c)
                       for c in ORDER_COLUMNS])
    event = F.struct(F.lit("r").alias("op"), after.alias("after"))
    return orders.select("order_id",
                         F.to_json(event, {"ignoreNullFields": "false"}).alias("value"))


def as_change_log(events: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Give snapshot events queue-reader columns: the key ``{"order_id": N}`` and one
    partition per order id, so every change of one order stays in one partition."""
    key = F.to_json(F.struct("order_id"))
    return events.select(
        key.cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("order_id"), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
