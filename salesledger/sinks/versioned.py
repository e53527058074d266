"""Tables that are replaced whole, without a moment in which readers see half of one.

Every replacement is written to a folder of its own.  A small pointer file names the current one
and is swapped in one rename, so a reader gets either the old table or the new one, and the new rows
may come from the old table.  Earlier versions stay until the store's owner removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesledger.sinks import hadoop_fs


@dataclass(frozen=True)
class VersionedTable:
    """A table under the folder ``path``."""

    path: str

    @property
    def pointer(self) -> str:
        return f"{self.path.rstrip('/')}/current.txt"

    def replace(self, df: DataFrame) -> None:
        """Make ``df`` the whole table, columns included; creates the table if it is absent."""
        spark, name = df.sparkSession, uuid.uuid4().hex[:12]
        df.write.parquet(f"{self.path.rstrip('/')}/version-{name}")
        scratch = f"{self.path.rstrip('/')}/_pointing-{name}"
        spark.createDataFrame([(f"version-{name}",)], "name string").coalesce(1).write.text(scratch)
        hadoop_fs.replace_file(spark, hadoop_fs.list_files(spark, scratch, ".txt")[0], self.pointer)
        hadoop_fs.remove_own_folder(spark, scratch)

    def exists(self, spark: SparkSession) -> bool:
        return hadoop_fs.exists(spark, self.pointer)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it is now; a later replacement doesn't disturb this DataFrame."""
        return spark.read.parquet(f"{self.path.rstrip('/')}/{spark.read.text(self.pointer).first()[0]}")
