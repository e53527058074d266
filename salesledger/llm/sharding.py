"""Shards of nearly equal bytes by a k-d tree over document metadata, with DataFrame functions only.

A node of the tree is split along its widest metadata column, at the value that has the wanted
share of the node's bytes on its left, until every leaf is one shard.  So a shard holds documents
that are alike in source, language or size.  Equal values are told apart by a checksum of the id,
so a source with most of the rows is split like any other.

The cuts are found by counting.  Each round adds up the bytes in a few thousand ranges per node
and goes on inside the range where the cut must lie; about three rounds find the exact cut among
billions of documents.  Rows stay where they are: only sums move between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.llm.documents import read_table, stored
from salesledger.operators.ordering import with_positions

AXES = ("source", "lang", "size")
#: Places on an axis, and ranges that a node's values are counted in at once.
PLACES, RANGES = 1 << 20, 1 << 12
_TIES = 1 << 32


def _places(points: DataFrame, axes: Sequence[str]) -> list[Column]:
    """Each axis as a whole number below ``PLACES``; nulls come first.

    Numbers keep their order and are stretched over the whole axis.  Texts lie at their checksum,
    which keeps equal ones together.
    """
    numbers = [a for a in axes if isinstance(points.schema[a].dataType, T.NumericType)]
    finite = {a: F.when(F.abs(F.col(a).cast("double")) < float("inf"), F.col(a).cast("double")) for a in numbers}
    bounds = points.agg(F.count("*"), *[f(finite[a]).alias(f"{f.__name__}_{a}") for a in numbers for f in (F.min, F.max)]).first()

    def place(axis: str) -> Column:
        if axis not in finite:
            return F.shiftright(F.crc32(F.col(axis).cast("string").cast("binary")), 12)
        low, high = bounds[f"min_{axis}"], bounds[f"max_{axis}"]
        if low is None or low == high:
            return F.lit(1)
        return 1 + F.floor((finite[axis] - low) / (high - low) * (PLACES - 2))
    return [F.coalesce(place(a), F.lit(0)).cast("bigint") for a in axes]


def _cuts(points: DataFrame, axes: int) -> DataFrame:
    """For every node (``shard``) that is more than one shard, its ``axis`` and last ``key`` on the left."""
    spans = points.where("shards > 1").groupBy("shard", "shards").agg(
        F.sum("size").alias("bytes"), *[f(F.col("places")[a]).alias(f"{name}{a}") for a in range(axes)
                                        for name, f in (("low", F.min), ("high", F.max))])
    widest = F.array_max(F.array(*[F.struct((F.col(f"high{a}") - F.col(f"low{a}")).alias("width"), F.lit(-a).alias("axis"),
                                            F.col(f"low{a}").alias("low"), F.col(f"high{a}").alias("high")) for a in range(axes)]))
    nodes = stored(spans.withColumn("widest", widest).select(
        "shard", (-F.col("widest.axis")).alias("axis"), (F.col("widest.low") * _TIES).alias("low"),
        (F.col("widest.high") * _TIES + _TIES - 1).alias("high"),
        # Half of the shards go to the left, and their share of the bytes with them.
        (F.col("bytes") / F.col("shards") * F.floor(F.col("shards") / 2)).alias("wanted"),
        F.lit(0.0).alias("own")))
    while not nodes.where("low < high").isEmpty():
        width = F.floor((F.col("high") - F.col("low")) / RANGES) + 1
        counted = points.join(F.broadcast(nodes), "shard").withColumn("key", _key(F.col("axis"))).where(
            F.col("key").between(F.col("low"), F.col("high"))).groupBy(
            "shard", "axis", "wanted", F.floor((F.col("key") - F.col("low")) / width).alias("range")).agg(
            F.sum("size").cast("double").alias("own"), F.min("key").alias("low"), F.max("key").alias("high"))
        upto = F.sum("own").over(Window.partitionBy("shard").orderBy("range"))
        last = F.row_number().over(Window.partitionBy("shard").orderBy(F.col("range").desc())) == 1
        reached = counted.withColumn("upto", upto).withColumn("last", last).where(
            (F.col("upto") >= F.col("wanted")) | F.col("last"))
        nodes = stored(reached.groupBy("shard").agg(F.min_by(F.struct(
            "axis", "low", "high", (F.col("wanted") - F.col("upto") + F.col("own")).alias("wanted"), "own"), "range").alias("at"))
            .select("shard", "at.*"))
    # The document at the cut goes to the side that it leaves nearer to its share.
    return nodes.select("shard", "axis", F.when(F.col("wanted") * 2 >= F.col("own"), F.col("low"))
                        .otherwise(F.col("low") - 1).alias("cut"))


def _key(axis: Column) -> Column:
    """A document's place on an axis, ties broken by its id's checksum."""
    return F.element_at("places", axis + 1) * _TIES + F.col("tie")


def shard_documents(docs: DataFrame, shards: int, axes: Sequence[str] = AXES) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the UTF-8 length of ``text`` and 1 more; a null text has no bytes.  Shards are
    numbered from 0 and their sizes are as near to each other as single documents allow; slots
    number the documents of each shard without gaps, from 0.  ``axes`` are columns of ``docs``, or
    ``size``.  Rows with equal ids and metadata stay together, and ties, nulls and empty texts
    are documents like others.  With fewer documents than shards some shards stay empty.
    """
    text = F.col("text").cast("binary")
    sized = stored(docs.select("doc_id", *[a for a in axes if a != "size"],
                               (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
                               F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32")))
    points = sized.select("doc_id", "size", "text_crc32", F.array(*_places(sized, axes)).alias("places"),
                          F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")).alias("tie"),
                          F.lit(0).alias("shard"), F.lit(shards).alias("shards"))
    for _ in range((shards - 1).bit_length()):
        # One row per node, at most as many as there are shards.
        halves = points.join(F.broadcast(_cuts(points, len(axes))), "shard", "left")
        left = F.floor(F.col("shards") / 2).cast("int")
        right = _key(F.col("axis")) > F.col("cut")
        points = stored(halves.select(
            "doc_id", "size", "text_crc32", "places", "tie",
            F.when(right, F.col("shard") + left).otherwise(F.col("shard")).alias("shard"),
            F.when(F.col("cut").isNull(), F.col("shards")).when(right, F.col("shards") - left).otherwise(left).alias("shards")))
    return _with_slots(points.select("doc_id", "size", "text_crc32", "shard"))


def shards_for(docs: DataFrame, target_bytes: int) -> int:
    """How many shards of at most about ``target_bytes`` the texts fill."""
    total = docs.agg(F.sum(F.octet_length("text") + F.lit(1).cast("bigint"))).first()[0] or 0
    return max(1, -(-total // target_bytes))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, in the order of their ids."""
    placed = with_positions(rows, [F.col("shard"), F.col("doc_id"), F.col("text_crc32")])
    first = placed.groupBy("shard").agg(F.min("position").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """All documents in shards of nearly equal bytes.

    ``law`` names what holds for the shards.  ``grown_shard``, the place with one shard more, is
    null: more shards change the tree.
    """
    docs = read_table(spark, tables_dir, "documents", "doc_id", "source", "lang", "text")
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
