"""Batch readers.  Each declares its schema; none infers one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesledger import schemas


@dataclass(frozen=True)
class TableSet:
    """A folder holding one Parquet dataset per table, named ``<table>.parquet``."""

    base: str

    def path(self, table: str) -> str:
        return f"{self.base.rstrip('/')}/{table}.parquet"


def read_source_orders(spark: SparkSession, path: str) -> DataFrame:
    """The operational order table under its six declared columns.

    Extra stored columns are not read (the declared schema prunes them at the scan) and
    values are untouched: no trimming, case change, date parsing or null filling.
    """
    return spark.read.schema(schemas.SOURCE_ORDERS).parquet(path)


def read_source_orders_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                            partition_column: str = "order_id", lower_bound: int | None = None,
                            upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """The order table from a relational database, read in parallel ranges of order ids.

    With bounds and ``num_partitions`` > 1 each task reads one id range; filters and the
    column list are pushed into the database query.
    """
    reader = spark.read.option("customSchema", ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.SOURCE_ORDERS.fields))
    if num_partitions > 1 and lower_bound is not None and upper_bound is not None:
        df = reader.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties)
    else:
        df = reader.jdbc(url, table, properties=properties)
    return df.select(*schemas.ORDER_COLUMNS)


def read_staged_orders(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STAGED_ORDERS).parquet(path)


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """A stored copy of the change topic, in the columns a queue reader produces."""
    return spark.read.schema(schemas.CHANGE_LOG).parquet(path)


def read_rep_roster(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.REP_ROSTER).parquet(path)


def read_consumer_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CONSUMER_OFFSETS).parquet(path)
