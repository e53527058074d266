"""Dated CSV reports written as one file each.

Spark writes a folder of part files; a report reader expects one named file.  The rows
are written by one task into a scratch folder next to the target and the part file is
then renamed onto the report name, replacing an earlier report of the same run date.
Reports hold one day's facts or one KPI row, so a single task is enough to sort and
write them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.sinks import hadoop_fs

# CSV dialect of the reports: quote only when needed, double embedded quotes, write
# null as an empty field and never trim text.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}


def write_single_csv(df: DataFrame, folder: str, file_name: str,
                     order_by: Sequence[Column] | None = None) -> str:
    """Write ``df`` as ``folder/file_name`` with a header; returns the file's path."""
    spark = df.sparkSession
    scratch = f"{folder.rstrip('/')}/_writing-{uuid.uuid4().hex[:12]}"
    if order_by:
        one = df.repartition(1).sortWithinPartitions(*order_by)
    else:
        one = df.repartition(1)
    one.write.mode("errorifexists").options(**CSV_OPTIONS).csv(scratch)
    parts = hadoop_fs.list_files(spark, scratch, ".csv")
    target = f"{folder.rstrip('/')}/{file_name}"
    hadoop_fs.replace_file(spark, parts[0], target)
    hadoop_fs.remove_own_folder(spark, scratch)
    return target


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType,
                    position: str | None = None) -> DataFrame:
    """Read a report file back under ``schema``, in the dialect it was written in.

    ``multiLine`` lets quoted fields hold line breaks; it also keeps one file in one
    partition, so with ``position`` the rows are numbered in line order from 1.
    """
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"}
    df = spark.read.schema(schema).options(**options).option("multiLine", "true").csv(path)
    if position is None:
        return df
    return df.select((F.monotonically_increasing_id() + 1).alias(position), "*")
