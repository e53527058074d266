"""Mixing sources to target weights.

Every source is cut into blocks by a hash of the document id.  A source that should give
more words than it has is read several times; the rest of its target comes from part of
its blocks.  The exact number of blocks each source owes is then dealt to the output
shards by a splitting tree of multivariate-hypergeometric draws, so every shard gets a
random but exactly counted share of every source and no block is drawn twice.  Inside a
shard the documents are shuffled locally.

Only counts travel: one row per source and one per block.  The number of blocks is bounded
by ``BLOCKS`` plus the number of sources, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.llm.documents import read_table, word_count
from salesledger.operators.ordering import with_positions
from salesledger.workspace import cut_lineage

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
#: No source gives more than this many times its own words.
MOST_REPEATS = 3
#: Blocks over all sources, dealt to the sources by size (each has one at least).
BLOCKS = 2048
#: Sources are dealt to this many groups; the driver splits quotas of groups, tasks those of sources.
GROUPS = 256
SHARDS = 16
EVERY = (1 << 63) - 1


def _source_key(source: Column) -> Column:
    """A key without nulls; the null source has one of its own."""
    return F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source))


def _order_key(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id)


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    The sources share the sum of all sizes by weight.  A target above ``MOST_REPEATS`` times
    the source's size is cut to that and the excess shared again by weight, until none is
    above.  Each pass is one aggregate of which the driver sees two sums; the number of
    passes is the number of times new sources reach their limit.
    """
    ranked = with_positions(sources, [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = cut_lineage(ranked.withColumn("_weight", weight)
                         .withColumn("_most", F.col("source_size") * float(MOST_REPEATS)))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_most = F.col("_most") <= F.col("_weight") * level
        taken, weights_left, count = ranked.agg(
            F.coalesce(F.sum(F.when(at_most, F.col("_most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_most, F.col("_weight"))), F.lit(0.0)),
            F.count_if(at_most)).first()
        if count == full or not weights_left:
            break
        level, full = (total - taken) / weights_left, count
    return ranked.select(*sources.columns,
                         F.least(F.col("_most"), F.col("_weight") * level).alias("target"))


def split_quotas(pools: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Deal the items counted in ``pools`` to shards of the exact sizes ``shares``.

    Returns a (shard, pool) table of counts.  Each node of the tree draws the left half's
    items without replacement from what the node holds, then both halves are split again.
    """
    if len(shares) == 1:
        return pools[None, :]
    half = len(shares) // 2
    left = rng.multivariate_hypergeometric(pools, int(shares[:half].sum()), method="marginals")
    return np.vstack([split_quotas(left, shares[:half], rng),
                      split_quotas(pools - left, shares[half:], rng)])


def _deal_units(units: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` to block draws (``_key``, ``_block``, ``_pass``, ...)."""
    grouped = units.withColumn("_group", F.pmod(F.xxhash64("_key"), F.lit(GROUPS)).cast("int"))
    counts = np.zeros(GROUPS, dtype=np.int64)
    for group, count in grouped.groupBy("_group").count().collect():  # at most GROUPS rows
        counts[group] = count
    total = int(counts.sum())
    shares = np.array([total * (i + 1) // shards - total * i // shards for i in range(shards)])
    quotas = split_quotas(counts, shares, np.random.default_rng(seed))

    def deal(pdf: pd.DataFrame) -> pd.DataFrame:
        group = int(pdf["_group"].iloc[0])
        rng = np.random.default_rng([seed, group])
        pdf = pdf.sort_values(["_key", "_pass", "_block"]).reset_index(drop=True)
        codes, _ = pd.factorize(pdf["_key"])
        own = split_quotas(np.bincount(codes).astype(np.int64), quotas[:, group], rng)
        permuted = rng.permutation(len(pdf))
        permuted = permuted[np.argsort(codes[permuted], kind="stable")]
        shard = np.empty(len(pdf), dtype=np.int32)
        shard[permuted] = np.concatenate([np.repeat(np.arange(shards), own[:, source])
                                          for source in range(own.shape[1])])
        return pdf.assign(shard=shard).drop(columns="_group")

    schema = units.schema.simpleString()[len("struct<"):-1] + ",shard:int"
    return grouped.groupBy("_group").applyInPandas(deal, schema)


def mixing_plan(sized: DataFrame, weights: Sequence[int] = WEIGHTS, shards: int = SHARDS,
                seed: int = 0) -> DataFrame:
    """One row per source and block: its source's size and target, and its draws.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  A draw (pass, shard, upto, also)
    takes the block's documents whose order key is at most ``upto``, and the one whose key
    is ``also``; most draws take the whole block.
    """
    docs = sized.select(_source_key(F.col("source")).alias("_key"), "source", "size",
                        _order_key(F.col("doc_id"), seed).alias("_order"))
    sources = cut_lineage(docs.groupBy("_key", "source").agg(F.sum("size").alias("source_size")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = source_targets(sources, weights).withColumn(
        "_blocks", F.greatest(F.lit(1), F.floor(F.col("source_size") * BLOCKS / max(total, 1))))
    targets = cut_lineage(targets)
    placed = docs.drop("source").join(targets.select("_key", "_blocks"), "_key").withColumn(
        "_block", F.pmod("_order", "_blocks").cast("int"))
    blocks = placed.groupBy("_key", "_block").agg(F.sum("size").alias("_words"))
    blocks = cut_lineage(blocks.join(targets.drop("source"), "_key"))

    # Whole passes over a source, then whole blocks of one more pass, then part of one block.
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0).cast("int")
    within = Window.partitionBy("_key").orderBy(F.xxhash64(F.lit(seed), "_key", "_block"), "_block")
    ordered = (blocks.where("_words > 0").withColumn("_whole", whole)
               .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
               .withColumn("_upto", F.sum("_words").over(within)))
    fits = F.col("_upto") <= F.col("_rest")
    passes = ordered.withColumn("_passes", F.col("_whole") + fits.cast("int")).where("_passes > 0")
    units = passes.select("_key", "_block", F.explode(F.sequence(F.lit(1), "_passes")).alias("_pass"),
                          F.lit(EVERY).alias("upto"), F.lit(None).cast("bigint").alias("also"))
    edge = (ordered.where(~fits & (F.col("_upto") - F.col("_words") < F.col("_rest")))
            .select("_key", "_block", (F.col("_whole") + 1).alias("_pass"),
                    (F.col("_rest") - F.col("_upto") + F.col("_words")).alias("_need")))
    units = cut_lineage(units.unionByName(_part_of_block(placed, edge)))
    dealt = _deal_units(units, shards, seed).groupBy("_key", "_block").agg(
        F.sort_array(F.collect_list(F.struct("_pass", "shard", "upto", "also"))).alias("draws"))
    return cut_lineage(blocks.select("_key", "_block", "_blocks", "source_size", "target")
                       .join(dealt, ["_key", "_block"], "left"))


def _part_of_block(placed: DataFrame, edge: DataFrame) -> DataFrame:
    """Documents of each source's last, partly taken block: a run in hash order that stays
    within the need, and the one document whose size is nearest to what is then missing."""
    run = Window.partitionBy("_key").orderBy("_order").rangeBetween(Window.unboundedPreceding, 0)
    docs = (placed.where("size > 0").join(edge, ["_key", "_block"])
            .withColumn("_sum", F.sum("size").over(run))
            .withColumn("_in", F.col("_sum") <= F.col("_need")))
    reached = F.coalesce(F.max(F.when(F.col("_in"), F.col("_sum"))).over(Window.partitionBy("_key")),
                         F.lit(0))
    docs = docs.withColumn("_missing", F.col("_need") - reached)
    gap = F.abs(F.col("_missing") - F.col("size"))
    return docs.groupBy("_key", "_block", "_pass").agg(
        F.coalesce(F.max(F.when(F.col("_in"), F.col("_order"))), F.lit(-EVERY - 1)).alias("upto"),
        F.min_by("_order", F.when(~F.col("_in") & (gap < F.col("_missing")),
                                  F.struct(gap.alias("gap"), F.col("_order")))).alias("also"))


def with_draws(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``doc``, each whole row of ``docs``, with its ``draws``, ``source_size`` and ``target`` by the mixing plan."""
    per_source = plan.groupBy("_key").agg(F.max("_blocks").alias("_blocks"))
    keyed = docs.select(F.struct("*").alias("doc"), _source_key(F.col("source")).alias("_key"),
                        _order_key(F.col("doc_id"), seed).alias("_order"))
    placed = keyed.join(per_source, "_key").withColumn(
        "_block", F.pmod("_order", "_blocks").cast("int")).drop("_blocks")
    taken = F.filter("draws", lambda d: (F.col("_order") <= d["upto"])
                     | F.coalesce(F.col("_order") == d["also"], F.lit(False)))
    return placed.join(plan.drop("_blocks"), ["_key", "_block"]).select(
        "doc", F.coalesce(taken, F.array()).alias("draws"), "source_size", "target")


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, shards: int = SHARDS,
                  seed: int = 0, shard_column: str | None = None) -> DataFrame:
    """The mixed corpus in the columns of ``docs`` (``doc_id``, ``text``, ``source``, any others).

    Whole documents are taken, each at most ``MOST_REPEATS`` times; a repeated document gives
    repeated rows.  The rows come shard after shard, shuffled within each; ``shard_column`` adds
    a column of that name with the shard's number, for instance to write a folder per shard.
    Documents without words are never taken.  Reruns over the same rows give the same mix;
    repeated rows and null ids are taken or left together.  An empty table gives an empty mix.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    drawn = with_draws(docs, mixing_plan(sized, weights, shards, seed), seed)
    rows = drawn.select("doc", F.explode("draws").alias("draw"))
    shuffled = rows.orderBy("draw.shard", F.xxhash64(F.lit(seed), F.col("draw._pass"), F.col("doc.doc_id")))
    return shuffled.select("doc.*", *[F.col("draw.shard").alias(name) for name in [shard_column] if name])


def mixed_source_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each document."""
    sized = cut_lineage(read_table(spark, tables_dir, "documents", "doc_id", "source", "text")
                        .select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return with_draws(sized, mixing_plan(sized)).select(
        "doc.doc_id", "doc.size", "source_size", "target", (F.col("doc.size") * F.size("draws")).alias("taken"))
