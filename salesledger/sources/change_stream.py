"""The change log as a stream.

In production the log is a message topic read with Spark's Kafka source.  Where the
topic is mirrored to files (or in tests) the same columns are streamed from Parquet.
Either way the first start reads every partition from its earliest offset, and the
query's checkpoint carries progress across restarts.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.sinks import hadoop_fs


def committed_positions(offsets: DataFrame, group_id: str) -> DataFrame:
    """``(partition, committed_offset)`` of one consumer group; one row per partition."""
    return (offsets.where(F.col("group_id") == group_id)
            .groupBy("partition").agg(F.max("committed_offset").alias("committed_offset")))


def kafka_starting_offsets(positions: DataFrame, topic: str, partitions: int) -> str:
    """The ``startingOffsets`` JSON for Spark's Kafka source.

    Collects one row per topic partition, a number fixed by the topic's configuration.  The
    source wants all ``partitions`` of the topic listed; those the group never committed
    start at the earliest offset (-2).
    """
    committed = {r["partition"]: int(r["committed_offset"]) for r in positions.collect()}
    return json.dumps({topic: {str(p): committed.get(p, -2) for p in range(partitions)}})


def from_positions(log: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Keep records at or after each partition's committed offset.

    Partitions without a committed offset are read from the start.  ``positions`` has
    one row per topic partition, so it is joined as a broadcast map of that fixed size.
    """
    if positions is None:
        return log
    start = F.broadcast(positions.select(
        F.col("partition").alias("_p"), F.col("committed_offset").alias("_from")))
    joined = log.join(start, log["partition"] == start["_p"], "left")
    keep: Column = F.col("_from").isNull() | (F.col("offset") >= F.col("_from"))
    return joined.where(keep).drop("_p", "_from")


def read_change_stream(spark: SparkSession, path: str | None = None, *,
                       kafka_options: dict | None = None, topic: str | None = None,
                       starting_offsets: str = "earliest",
                       max_files_per_trigger: int | None = None,
                       max_offsets_per_trigger: int | None = None,
                       min_partitions: int | None = None) -> DataFrame:
    """Subscribe to the change log as a streaming DataFrame of queue-reader columns.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the topic is read with
    the Kafka source from ``starting_offsets``; otherwise Parquet files under ``path``
    are streamed under the declared schema; a single file is streamed as the only
    matching file of its folder.

    A first start from the earliest offsets would otherwise take the whole retained log
    as one micro-batch: ``max_offsets_per_trigger`` (Kafka) and ``max_files_per_trigger``
    (files) bound each batch.  ``min_partitions`` splits Kafka offset ranges so a topic
    with few partitions is still decoded by many tasks.
    """
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").options(**kafka_options)
        reader = reader.option("subscribe", topic).option("startingOffsets", starting_offsets)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        return reader.load().select(*[f.name for f in schemas.CHANGE_LOG.fields])
    reader = spark.readStream.schema(schemas.CHANGE_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if hadoop_fs.is_file(spark, path):
        # A file stream watches a folder: watch the file's folder for that name only.
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
