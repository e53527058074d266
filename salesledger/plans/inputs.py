"""Loading the named tables of a table folder."""

from pyspark.sql import DataFrame, SparkSession

from salesledger.functions.dates import with_order_day
from salesledger.functions.events import accepted_rows, decode_change_log
from salesledger.sources.tables import (
    TableSet, read_change_log, read_consumer_offsets, read_rep_roster, read_source_orders,
    read_staged_orders,
)


def source_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source_orders(spark, TableSet(tables_dir).path("source_orders"))


def dated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source orders with the parsed ``order_day`` beside the text date."""
    return with_order_day(source_orders(spark, tables_dir))


def staged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staged_orders(spark, TableSet(tables_dir).path("staged_orders"))


def rep_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_rep_roster(spark, TableSet(tables_dir).path("rep_roster"))


def consumer_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_consumer_offsets(spark, TableSet(tables_dir).path("consumer_offsets"))


def change_log_path(tables_dir: str) -> str:
    return TableSet(tables_dir).path("order_changes")


def decoded_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_change_log(read_change_log(spark, change_log_path(tables_dir)))


def accepted_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_rows(decoded_changes(spark, tables_dir))
