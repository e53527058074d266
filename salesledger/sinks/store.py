"""The store the batch jobs write: a staging table, two warehouse tables and reports.

All three tables are Parquet folders partitioned by load id.  Writing goes through
:func:`replace_partitions`, so a load id written again replaces exactly its own rows
and nothing else; that is what makes a rerun of a night, or a retried task, harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.sinks import hadoop_fs
from salesledger.sinks.tables import ensure_namespaces, replace_partition, replace_partitions

LOAD_ID = "_load_id"


@dataclass(frozen=True)
class Store:
    """Table locations under one root folder (``source``/``staging``/``warehouse``)."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/staging/orders"

    @property
    def facts(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse/fact_sales_by_rep"

    @property
    def kpis(self) -> str:
        return f"{self.root.rstrip('/')}/warehouse/daily_kpis"

    @property
    def reports(self) -> str:
        return f"{self.root.rstrip('/')}/reports"

    def create(self, spark: SparkSession) -> Store:
        """Create the layer folders if absent; safe to repeat."""
        ensure_namespaces(spark, self.root)
        hadoop_fs.mkdirs(spark, self.reports)
        return self

    def _read(self, spark: SparkSession, path: str, schema, load_id: str | None) -> DataFrame:
        if not hadoop_fs.exists(spark, path):
            return spark.createDataFrame([], schema)
        df = spark.read.schema(schema).parquet(path)
        # A filter on the partition column prunes the read to that load's folder.
        return df if load_id is None else df.where(F.col(LOAD_ID) == load_id)

    def read_staging(self, spark: SparkSession, load_id: str | None = None) -> DataFrame:
        return self._read(spark, self.staging, schemas.STAGED_ORDERS, load_id)

    def read_facts(self, spark: SparkSession, load_id: str | None = None) -> DataFrame:
        return self._read(spark, self.facts, schemas.with_load_id(schemas.FACT_TABLE_SCHEMA),
                          load_id)

    def read_kpis(self, spark: SparkSession, load_id: str | None = None) -> DataFrame:
        return self._read(spark, self.kpis, schemas.with_load_id(schemas.KPI_TABLE_SCHEMA),
                          load_id)

    def write_staging(self, stamped: DataFrame) -> None:
        """Append stamped rows of any loads; a load id already present is replaced, others stay."""
        replace_partitions(stamped.select(*schemas.STAGED_ORDERS.fieldNames()),
                           self.staging, [LOAD_ID])

    def write_facts(self, facts: DataFrame) -> None:
        replace_partitions(facts.select(*schemas.FACT_COLUMNS, LOAD_ID), self.facts, [LOAD_ID])

    def replace_staged_load(self, stamped: DataFrame, load_id: str) -> None:
        """Make ``stamped`` the load's staged rows; with none, the load has none afterwards."""
        replace_partition(stamped.drop(LOAD_ID), self.staging, LOAD_ID, load_id)

    def replace_loaded(self, facts: DataFrame, kpis: DataFrame, load_id: str) -> None:
        """Make these the load's facts and KPI row; rows of other loads stay."""
        replace_partition(facts.select(*schemas.FACT_COLUMNS), self.facts, LOAD_ID, load_id)
        replace_partition(kpis.select(*schemas.KPI_COLUMNS), self.kpis, LOAD_ID, load_id)
