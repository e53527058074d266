"""What the text operators share: the documents table, words, and Arrow map tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.sources.tables import TableSet
from salesledger.workspace import new_run_folder

#: A word is a run of characters other than space, tab and the line breaks up to \r.
WORD = r"[^\x20\x09-\x0D]+"
#: Text handled at once inside a map task; longer batches are cut into slices of whole rows.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(TableSet(tables_dir).path(name)).select(*columns)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table to the session's shared folder and read back.

    That cuts its lineage and survives lost executors.  Spark knows the size of a table, so it
    sends a small one to the other side of a join and shuffles a large one.
    """
    path = f"{new_run_folder(df.sparkSession, 'step')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each."""
    average = max(1, batch.column(column).nbytes // max(1, batch.num_rows))
    step = max(1, size // average)
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def map_text(df: DataFrame, column: str, schema: str,
             start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]],
             size: int = SLICE_BYTES) -> DataFrame:
    """Run a function over Arrow slices of ``df``.

    ``start`` is called once per task and returns the function, so a task can keep a
    cache or a loaded model between slices.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, column, size):
                if part.num_rows and (out := work(part)) is not None:
                    yield out
    return df.mapInArrow(task, schema)
