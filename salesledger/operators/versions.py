"""Every version of each order, with the time span it was valid, from the ordered change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.operators.upsert import CURRENT_COLUMNS

ORDER_FIELDS = CURRENT_COLUMNS[1:]
VERSION_COLUMNS = ["order_id", "version", *ORDER_FIELDS, "valid_from", "valid_to"]


def order_versions(changes: DataFrame) -> DataFrame:
    """Versions of each order from its change records (``upsert.change_records``).

    A record that leaves the order as the record before it did, such as a message sent twice,
    changes nothing.  Every other one ends the open version, and opens the next unless it deletes
    the order.  ``version`` counts from 1; ``valid_to`` is null for what is valid now.  Times are
    those of the messages, which may run backwards; the log position decides the order.

    One shuffle by order id serves both steps; an order's records are sorted there and may spill.
    """
    log_order = Window.partitionBy("order_id").orderBy("_offset", "_partition")
    # Null while the order does not exist, so a delete of a missing order changes nothing either.
    state = F.when(~F.col("_deleted"), F.struct(*ORDER_FIELDS))
    turns = (changes.withColumn("_state", state)
             .withColumn("_before", F.lag("_state").over(log_order))
             .where(~F.col("_state").eqNullSafe(F.col("_before"))))
    spans = turns.withColumn("valid_to", F.lead("_at").over(log_order)).where(~F.col("_deleted"))
    return spans.withColumn("version", F.row_number().over(log_order).cast("bigint")).withColumnRenamed(
        "_at", "valid_from").select(*VERSION_COLUMNS)


def orders_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The orders as they stood at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) \
        .select(*CURRENT_COLUMNS)
