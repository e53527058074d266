"""Current orders stored by order-id range, so that a merge rewrites only what it changes.

Order ids ascend as orders come in, so most changes fall into the newest ranges.  Each range is
one folder that can hold a fixed number of ids: a growing table gets more ranges, not larger ones.
A merge reads the ranges of the incoming ids, compares every order there with its newest change,
and writes the ranges in which an order differs.  All other files stay as they are.

Deleted orders are kept as markers with their log position, so an older record that comes again
cannot bring them back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.operators.upsert import (
    CURRENT_COLUMNS, STATE_COLUMNS, STATE_SCHEMA, current_orders, newest_per_order,
)
from salesledger.sinks.tables import table_exists, write_partitions
from salesledger.workspace import cut_lineage

RANGE = "range_start"
#: Ids in one range.
RANGE_IDS = 1 << 16
FIELDS = CURRENT_COLUMNS[1:]
STORED = T.StructType([STATE_SCHEMA[c] for c in STATE_COLUMNS] + [T.StructField(RANGE, T.LongType())])


@dataclass(frozen=True)
class OrderRanges:
    """The table at ``path``.  ``range_ids`` may not change once it holds rows."""

    path: str
    range_ids: int = RANGE_IDS

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows, markers of deleted orders included."""
        if not table_exists(spark, self.path):
            return spark.createDataFrame([], STORED)
        return spark.read.schema(STORED).parquet(self.path)

    def orders(self, spark: SparkSession) -> DataFrame:
        """One row per order that exists."""
        return current_orders(self.read(spark))

    def compare(self, newest: DataFrame) -> DataFrame:
        """Every order of the ranges that ``newest`` touches, before and after merging it.

        ``newest`` has one change per order and is read twice.  The state columns hold the order
        afterwards; ``was`` holds its fields before, null if it did not exist; ``changed`` says
        whether the order differs and ``rewrite`` whether any order of its range does.
        """
        start = F.col("order_id") - F.pmod("order_id", F.lit(self.range_ids).cast("bigint"))
        incoming = newest.select(*STATE_COLUMNS, start.alias(RANGE))
        # One number per touched range; the table has a folder for each.
        touched = [row[0] for row in incoming.select(RANGE).distinct().collect()]
        stored = self.read(newest.sparkSession).where(F.col(RANGE).isin(touched))
        state = F.struct(*[c for c in STATE_COLUMNS if c != "order_id"])
        sides = stored.withColumn("_stored", F.lit(True)).unionByName(incoming.withColumn("_stored", F.lit(False)))
        # The one shuffle of a merge: a range's orders meet in one task, which pairs and judges them.
        # There are at most as many as the range has ids, for each side.
        both = sides.repartition(RANGE).groupBy(RANGE, "order_id").agg(
            F.max(F.when(F.col("_stored"), state)).alias("_old"), F.max(F.when(~F.col("_stored"), state)).alias("_new"))
        position = [F.struct(F.col(f"{side}._offset"), F.col(f"{side}._partition")) for side in ("_old", "_new")]
        newer = F.col("_new").isNotNull() & (F.col("_old").isNull() | (position[1] > position[0]))
        merged = both.withColumn("_state", F.when(newer, F.col("_new")).otherwise(F.col("_old")))

        def visible(side: str):
            return F.when(~F.col(f"{side}._deleted"), F.struct(*[F.col(f"{side}.{c}") for c in FIELDS]))
        return merged.select(
            "order_id", RANGE, "_state.*", visible("_old").alias("was"),
            (~visible("_old").eqNullSafe(visible("_state"))).alias("changed"),
        ).withColumn("rewrite", F.max("changed").over(Window.partitionBy(RANGE)))

    def put(self, compared: DataFrame) -> None:
        """Write the ranges that changed; writing them again gives the same table.

        ``compared`` must be stored already, as it was read from the files that it replaces.  Its
        rows of a range lie together, so they are written without another shuffle.
        """
        write_partitions(compared.where("rewrite").select(*STATE_COLUMNS, RANGE), self.path, [RANGE])

    def merge(self, changes: DataFrame) -> DataFrame:
        """Merge change records and return the comparison of :meth:`compare`."""
        compared = cut_lineage(self.compare(cut_lineage(newest_per_order(changes))))
        self.put(compared)
        return compared


def merge_report(table: OrderRanges, compared: DataFrame) -> DataFrame:
    """What a merge did to each order that existed before or after it.

    ``change`` is ``inserted``, ``updated``, ``deleted`` or ``unchanged``; ``rewritten`` says
    whether the order's range was written.  Orders of ranges that the merge didn't touch are
    read from the table.
    """
    change = (F.when(F.col("was").isNull(), "inserted").when(F.col("_deleted"), "deleted")
              .when(F.col("changed"), "updated").otherwise("unchanged"))
    after = [F.when(~F.col("_deleted"), F.col(c)).alias(c) for c in FIELDS]
    met = compared.where(F.col("was").isNotNull() | ~F.col("_deleted")).select(
        "order_id", *after, change.alias("change"), RANGE, F.col("rewrite").alias("rewritten"))
    touched = [row[0] for row in compared.select(RANGE).distinct().collect()]
    others = table.read(compared.sparkSession).where(~F.col(RANGE).isin(touched) & ~F.col("_deleted"))
    return met.unionByName(others.select(
        *CURRENT_COLUMNS, F.lit("unchanged").alias("change"), RANGE, F.lit(False).alias("rewritten")))
