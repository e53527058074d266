"""Positions 1..N in a total order, computed without funnelling rows through one task.

A window ``row_number()`` with no partition moves every row to a single task.  Instead
the rows are range-partitioned and sorted, each partition counts its rows, a running sum
over those few counts gives every partition its starting position, and each row adds
its index within the partition.  The sorted copy is checkpointed once so the counting
pass and the numbering pass see identical partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.workspace import cut_lineage


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1 for the first row in ``order``, N for the last, no gaps.

    ``order`` must be a total order (for instance it ends with the row's key); ties
    would otherwise be numbered arbitrarily.
    """
    sorted_rows = cut_lineage(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            # The id is (partition index << 33) + row index within the partition.
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    per_part = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the running sum is tiny whatever the data size.
    starts = per_part.select(
        "_part",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_start"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = sorted_rows.join(F.broadcast(starts), "_part")
    return numbered.select(
        (F.col("_start") + local_index + 1).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns])


def first_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k (a top-k report).

    Each task keeps only its own best ``k`` rows before they are merged, so at most
    ``k`` rows per task move, whatever the table size.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name), "*")
