"""Replays dead-letter events: what can be read now is loaded, the rest waits on.

Events with wire-typed values (amounts as base64 decimals, dates as day numbers) fail the stream's
type check but hold whole orders.  A replay decodes them, gates them again and loads those that
pass like the consumer does.

The ``replayed`` table lists the log positions that a replay has loaded.  It is written last and
names the next replay's load: a replay that stopped half-way is repeated under the same load id and
replaces its own rows, and one that finished is never repeated.  The dead-letter table keeps all
its records with their raw bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.functions.events import ROW_FIELDS, decode_change_log
from salesledger.operators.cdc import wire_typed_rows
from salesledger.operators.quality import row_passes
from salesledger.schemas import DEAD_LETTER_SCHEMA, with_load_id
from salesledger.sinks.tables import replace_partitions, table_exists
from salesledger.streaming.consumer import LOAD_KEY, ConsumerTables, load_rows
from salesledger.workspace import cut_lineage

REPLAYED = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                         T.StructField(LOAD_KEY, T.StringType())])
POSITION = ["partition", "offset"]


def replayed_positions(spark: SparkSession, tables: ConsumerTables) -> DataFrame:
    """Log positions of dead letters that replays have loaded, with the replay's load id."""
    path = tables.path("staging/replayed")
    if not table_exists(spark, path):
        return spark.createDataFrame([], REPLAYED)
    return spark.read.schema(REPLAYED).parquet(path)


def waiting_dead_letters(spark: SparkSession, tables: ConsumerTables) -> DataFrame:
    """Dead letters that no replay has loaded yet, with their raw bytes."""
    if not table_exists(spark, tables.dead_letter):
        return spark.createDataFrame([], with_load_id(DEAD_LETTER_SCHEMA))
    letters = spark.read.schema(with_load_id(DEAD_LETTER_SCHEMA)).parquet(tables.dead_letter)
    return letters.join(replayed_positions(spark, tables), POSITION, "left_anti")


def replay_dead_letters(spark: SparkSession, tables: ConsumerTables) -> DataFrame:
    """Load the waiting dead letters that pass now; returns each one and whether it was loaded.

    A loaded record has its order columns filled.  Only the amount is gated: an order may lack
    an id, rep, region or date, as in the stream.
    """
    letters = waiting_dead_letters(spark, tables).withColumnRenamed("disposition", "_noted")
    # The letters are read and decoded once; both the orders to load and the outcome come from this.
    rows = cut_lineage(wire_typed_rows(decode_change_log(letters, keep=["_noted"]), beside=["_noted"])
                       .withColumn("loaded", F.coalesce(row_passes(F.col("amount")), F.lit(False))))
    passing = rows.where("loaded").drop("_noted", "loaded")
    outcome = rows.select(*POSITION, F.col("_noted").alias("disposition"), "loaded",
                          *[F.when(F.col("loaded"), F.col(name)).alias(name) for name in ROW_FIELDS])
    finished = replayed_positions(spark, tables).select(F.count_distinct(LOAD_KEY)).first()[0]
    load_id = f"replay-{finished:06d}"
    load_rows(passing, tables, load_id, F.current_timestamp())
    replace_partitions(passing.select(*POSITION, F.lit(load_id).alias(LOAD_KEY)), tables.path("staging/replayed"), [LOAD_KEY])
    return outcome
