"""Table writers.

Tables are Parquet folders.  Loads are partitioned by their load id and written with
dynamic partition overwrite: a new load id appends, and a retried load id replaces only
its own partition, so a rerun or a replayed stream batch never duplicates rows and never
touches other loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesledger.sinks import hadoop_fs

# The three layers of the store, as folders (namespaces) under one root.
LAYERS = ("source", "staging", "warehouse")


def ensure_namespaces(spark: SparkSession, root: str, names: Sequence[str] = LAYERS) -> list[str]:
    """Create the layer folders if absent; safe to repeat."""
    paths = [f"{root.rstrip('/')}/{name}" for name in names]
    for path in paths:
        hadoop_fs.mkdirs(spark, path)
    return paths


def table_exists(spark: SparkSession, path: str) -> bool:
    return hadoop_fs.exists(spark, path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       one_file_each: bool = False) -> None:
    """Write ``df`` into the partitions it holds, leaving every other partition as it was.

    Creates the table on first use.  Writing the same partition values again replaces
    them, which makes a retried load or a replayed micro-batch harmless.  With
    ``one_file_each`` the rows of each partition value are first gathered into one
    task, so a table of many small partitions (a day of totals, a bucket of state) gets
    one file per partition instead of one per task and partition; leave it off for
    large partitions such as a whole load, which must stay spread over many tasks.
    """
    if one_file_each:
        # A fixed number of tasks: small partitions would else be merged into one task, which then
        # opens one file after another.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(tasks, *partition_by)
    else:
        # Rebalancing gives each partition value few files and splits those that grow large.
        df = df.hint("rebalance", *partition_by)
    write_partitions(df, path, partition_by)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Like :func:`replace_partitions`, for rows whose partition values already lie together.

    Each task writes a file per partition value that it holds; nothing is shuffled.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Write ``df`` as the partition ``column = value``, replacing it even by no rows."""
    (df.hint("rebalance").write.mode("overwrite").parquet(f"{path}/{column}={value}"))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole table with ``df``."""
    df.write.mode("overwrite").parquet(path)
