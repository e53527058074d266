"""What each order day's figures were at the end of every day since, from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions.money import MONEY, cancelling_parts


def known_orders(changes: DataFrame) -> DataFrame:
    """The states in which orders were known at the end of a day, ``known_from`` to before ``known_until``.

    ``changes`` are as from ``change_records``.  At the end of a day, the change with the highest
    log position counts, among those sent until then; a change sent late but logged before a newer
    one is never seen.  A frequently changed order is reduced to a row a day in each task first.
    """
    position = F.struct("_offset", "_partition")
    newest = changes.groupBy("order_id", F.to_date("_at").alias("known_from")).agg(
        F.max_by(F.struct("_offset", "_partition", "_deleted", "amount", "order_date"), position).alias("row"))
    by_day = Window.partitionBy("order_id").orderBy("known_from")
    place = F.struct("row._offset", "row._partition")
    overtaken = F.max(place).over(by_day.rowsBetween(Window.unboundedPreceding, -1)) > place
    seen = newest.withColumn("_overtaken", F.coalesce(overtaken, F.lit(False))).where("NOT _overtaken")
    return seen.withColumn("known_until", F.lead("known_from").over(by_day)).where("NOT row._deleted").select(
        "order_id", "row.amount", "row.order_date", "known_from", "known_until")


def kpi_restatements(changes: DataFrame, sent_on: DataFrame) -> DataFrame:
    """Revenue and number of orders per order date as known at the end of each day in ``sent_on``.

    ``sent_on`` has the distinct dates, ``known_on``, on which messages were sent.  An order adds to
    its date when it becomes known and is taken away when it is changed or deleted; the figures
    are running sums of that, so the work doesn't grow with the time an order stays as it is.
    """
    states = known_orders(changes).where("order_date IS NOT NULL")
    exact, huge = cancelling_parts(F.coalesce("amount", F.lit(0.0)))
    moves = states.select("order_date", exact.alias("exact"), huge.alias("huge"), F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("known_from").alias("day")),
        F.struct(F.lit(-1).alias("sign"), F.col("known_until").alias("day")))).alias("move")).where("move.day IS NOT NULL")
    sign = F.col("move.sign")
    sums = moves.groupBy("order_date", F.col("move.day").alias("day")).agg(
        F.sum(F.when(sign > 0, F.col("exact")).otherwise(-F.col("exact"))).cast(MONEY).alias("exact"),
        F.sum(F.col("huge") * sign).alias("huge"), F.sum(sign).alias("orders"))
    # One row per order date and day with changes.
    by_day = Window.partitionBy("order_date").orderBy("day")
    figures = sums.select("order_date", "day", F.lead("day").over(by_day).alias("next"),
                          *[F.sum(c).over(by_day).alias(c) for c in ("exact", "huge", "orders")]).where("orders > 0")
    last = sent_on.agg(F.max("known_on")).first()[0]
    until = F.coalesce(F.date_sub("next", 1), F.lit(last).cast("date"))
    return figures.withColumn("known_on", F.explode(F.sequence("day", until))).join(sent_on, "known_on", "left_semi").select(
        "order_date", "known_on", (F.col("exact").cast("double") + F.col("huge")).alias("total_revenue"),
        F.col("orders").alias("total_orders"))
