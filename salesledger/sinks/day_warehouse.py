"""Warehouse facts and KPIs stored by order day, for jobs that load whole days again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.operators.facts import fact_sales_by_rep
from salesledger.operators.kpis import daily_kpis
from salesledger.sinks.tables import replace_partition, replace_partitions, table_exists


@dataclass(frozen=True)
class DayWarehouse:
    """``fact_sales_by_rep`` and ``daily_kpis`` under one root, a folder per order day."""

    root: str

    @property
    def facts(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse/fact_sales_by_day"

    @property
    def kpis(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse/kpis_by_day"

    def load_days(self, orders: DataFrame) -> None:
        """Make these orders the only ones of their days; the files of other days stay.

        ``orders`` has ``order_day`` and no row without one.
        """
        facts = fact_sales_by_rep(orders)
        kpis = daily_kpis(orders, keys=["order_day"]).select(*schemas.KPI_COLUMNS)
        replace_partitions(kpis, self.kpis, ["report_date"], one_file_each=True)
        replace_partitions(facts, self.facts, ["order_date"], one_file_each=True)
        # A day whose orders all lack a rep or region has no facts, so nothing replaced its old ones.
        known = F.col("sales_rep").isNotNull() & F.col("region").isNotNull()
        bare = orders.groupBy("order_day").agg(F.count_if(known).alias("_known")).where("_known = 0")
        for row in bare.collect():
            replace_partition(facts.where("false").drop("order_date"), self.facts, "order_date", str(row.order_day))

    def clear_days(self, days: DataFrame) -> None:
        """Leave the days in ``order_day`` without facts and KPIs, if they have any."""
        spark = days.sparkSession
        for read, path, column, schema in ((self.read_facts, self.facts, "order_date", schemas.FACT_TABLE_SCHEMA),
                                           (self.read_kpis, self.kpis, "report_date", schemas.KPI_TABLE_SCHEMA)):
            known = read(spark).select(F.col(column).alias("order_day")).distinct()
            for row in known.join(days, "order_day", "left_semi").collect():
                replace_partition(spark.createDataFrame([], schema).drop(column), path, column, str(row.order_day))

    def read_facts(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.facts, schemas.FACT_TABLE_SCHEMA)

    def read_kpis(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.kpis, schemas.KPI_TABLE_SCHEMA)

    @staticmethod
    def _read(spark: SparkSession, path: str, schema) -> DataFrame:
        if not table_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
