"""Near-duplicate documents by MinHash with tensored banding.

Each document has ``BANDS`` short band keys, made of ``ROWS`` minhashes each.  The tables in
which candidates meet are keyed by pairs of band keys, so n band keys serve n(n-1)/2 tables
and only about the square root of the usual number of minhashes is computed.  Two documents
with similarity 0.8 miss each other in all tables with probability 0.0007, more similar ones
far less often.

Documents with equal shingle sets are one class from the start.  In each table entry the
classes are compared with one hub only, on the full shingle sets.  Two classes that the hub
does not link can still be similar, but only if they deviate from the hub in the same way:
see :func:`_deviations`.  Such pairs are found by their common deviations and confirmed too, so
no entry emits all its pairs and no link that the tables hold is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.llm.components import connected_components
from salesledger.llm.documents import SLICE_BYTES, map_text, read_table, slices, stored

BANDS, ROWS = 10, 2
#: Least similarity of linked documents, in percent.
SIMILAR = 80
SHINGLE_WORDS = 5
#: Places in the filter of wanted ids: 64 to a row, so at most 2 ** 20 rows of 16 bytes, whatever the input.
FILTER_PLACES = 1 << 26

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(1).integers(0, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``width`` words, A-Z lower-cased.

    A text with fewer words has one shingle of them all; one without words has none.
    """
    words = [t.lower().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(w) for ws in words for w in ws), np.uint64, int(sizes.sum()))
    sets, start = [], 0
    for size in sizes.tolist():
        own, start = hashes[start:start + size], start + size
        run = min(size, width)
        shingles = np.full(max(0, size - run + 1) if size else 0, run, np.uint64)
        for place in range(run):
            shingles = _mixed(shingles + own[place:place + len(shingles)])
        sets.append(np.unique(shingles))
    return sets


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size of its shingle set, a digest of the set, and its band keys."""
    def start() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets([t or b"" for t in batch.column("_text").to_pylist()], width)
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            some, every = np.flatnonzero(sizes), np.concatenate(sets)
            starts = np.cumsum(sizes[some]) - sizes[some]
            digests, bands = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), BANDS), np.uint64)
            if len(some):
                digests[0, some] = np.add.reduceat(_mixed(every), starts)
                digests[1, some] = np.add.reduceat(_mixed(every + _MIX), starts)
                for place, (factor, shift) in enumerate(_FACTORS.T):
                    least = np.minimum.reduceat((every ^ shift) * factor, starts)
                    bands[some, place // ROWS] = _mixed(bands[some, place // ROWS] + least)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view(np.int64)), BANDS)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, digests.view(np.int64)), bands.cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "_digest", "_digest2", "_bands"])
        return work

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("_text"))
    return map_text(rows, "_text", "doc_id bigint, n_shingles bigint, _digest bigint, _digest2 bigint, _bands array<bigint>", start)


def _deviations(hub: np.ndarray, other: np.ndarray) -> tuple[bool, int, int, np.ndarray, int, np.ndarray]:
    """Whether two shingle sets are similar, and shingles by which to find missed partners.

    Let r shingles of the hub be missing in a set x and u be added to it, likewise r' and u' in
    y, and let the two share s of these deviations.  With S = SIMILAR and h the hub's size:

    - x and y are similar only if (S + 100) s >= 100 (r + r') + S (u + u') - (100 - S) h.  If
      the hub does not link one of them, that is more than 100 r + S u of the other; and y is
      at most as near to the hub as x and (100 - S) % more, which bounds r' + u' from below.
    - They share at least u - (100 - S) % of x's size among the added shingles alone.

    Sets that share t elements share one of their first n - t + 1 in any common order.  Here
    added shingles come first and :func:`_rarest` orders them.  Returns all added ones, how many
    of them are enough to find a partner, and the missing ones that are needed besides; before
    them the number of all deviations and the set's part of the right side above.
    """
    both = np.concatenate([hub, other])
    order = np.argsort(both, kind="stable")
    values = both[order]
    twice = values[1:] == values[:-1]
    once = ~(np.append(twice, False) | np.append(False, twice))
    shared, rest = int(twice.sum()), 100 - SIMILAR
    union = len(both) - shared
    linked = 100 * shared >= SIMILAR * union
    added, missing = values[once & (order >= len(hub))], values[once & (order < len(hub))]
    surely = 100 * len(missing) + SIMILAR * len(added)
    count, weight = len(added) + len(missing), surely - (rest * len(hub) + 1) // 2
    if not linked:
        apart = max(0.0, 1 - shared / union - rest / 100)
        surely += int(SIMILAR * apart * len(hub) - 1e-6) - rest * len(hub)
    needed = max(1, -(-surely // (100 + SIMILAR)))
    first = max(0, count - needed + 1)
    if 100 * len(added) > rest * len(other):
        first = min(first, len(added), rest * len(other) // 100 + 1)
    return linked, count, weight, added, first, missing[:max(0, first - len(added))]


def _wanted(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``; both name it in their first column.

    Few documents have partners.  A filter of bounded size, sent to every task, stops most other
    texts before the exact join, which would move them all between tasks.
    """
    name = ids.columns[0]
    ids = ids.distinct()
    place = F.pmod(F.xxhash64(name), F.lit(FILTER_PLACES))
    row, bit = F.floor(place / 64).alias("_row"), F.pmod(place, F.lit(64)).cast("int").alias("_bit")
    known = ids.select(row, bit).groupBy("_row").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    likely = texts.select("*", row, bit).join(F.broadcast(known), "_row").where(F.getbit("_bits", "_bit") == 1)
    return likely.select(*texts.columns).join(ids, name)


def _compared(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``pairs`` (a, b) with ``linked``, b's ``size`` and its deviations from a.

    Texts move between tasks, not their shingles, which take several times the room.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, None
        for batch in (part for whole in batches for part in slices(whole, "_text_b", SLICE_BYTES)):
            rows = []
            others = shingle_sets([t or b"" for t in batch.column("_text_b").to_pylist()], width)
            for a, text, other in zip(batch.column("a").to_pylist(), batch.column("_text_a"), others):
                if a != last:
                    last, hub = a, shingle_sets([text.as_py() or b""], width)[0]
                linked, count, weight, added, first, missing = _deviations(hub, other)
                rows.append((linked, len(other), count, weight, added.view(np.int64), first, missing.view(np.int64)))
            tokens = pa.list_(pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.bool_(), *[pa.int64()] * 3, tokens, pa.int64(), tokens))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *columns],
                                                 ["a", "b", "linked", "size", "count", "weight", "added", "first", "missing"])

    texts = lambda side: _wanted(docs.select(F.col("doc_id").alias(side), F.col("text").cast("binary").alias(f"_text_{side}")),
                                 pairs.select(side))
    both = pairs.join(texts("b"), "b").join(texts("a"), "a")
    return stored(both.select("a", "b", "_text_a", "_text_b").mapInArrow(
        compare, "a bigint, b bigint, linked boolean, size bigint, count bigint, weight bigint, added array<bigint>, first bigint, missing array<bigint>"))


def _rarest(compared: DataFrame) -> DataFrame:
    """The deviations by which to find partners, as rows with ``token`` and ``left``, the number
    of deviations from there on.  Of the added shingles those that the fewest documents add to
    the same hub come first.

    What only one document adds finds no partner.  Such shingles, most of them all, are first in
    the order, so places are counted from its end and the shingles are left out.
    """
    kept = ["a", "b", "linked", "size", "count", "weight", "component"]
    added = compared.select("a", "b", (F.size("added") - F.col("first")).alias("_skip"), F.explode("added").alias("token"))
    common = added.withColumn("_n", F.count("*").over(Window.partitionBy("a", "token"))).where("_n > 1")
    from_end = F.row_number().over(Window.partitionBy("a", "b").orderBy(F.desc("_n"), F.desc("token")))
    rare = common.withColumn("_place", from_end).where("_place > _skip").join(
        compared.select(*kept, F.size("added").alias("_added")), ["a", "b"])
    missing = compared.select(*kept, F.size("added").alias("_added"), F.posexplode("missing").alias("_place", "token"))
    return rare.select(*kept, "token", (F.col("count") - F.col("_added") + F.col("_place")).alias("left")).unionByName(
        missing.select(*kept, "token", (F.col("count") - F.col("_added") - F.col("_place")).alias("left")))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id linked to it by a chain.

    Documents are linked if the sizes of their shingle sets' intersection and union are as
    ``SIMILAR`` to 100 or more.  A null text, or one without words, is linked with nothing.
    Repeated rows of one id are one document; an empty table gives an empty result.
    """
    signed = stored(_signatures(docs, width))
    same = ["_digest", "_digest2", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc"), F.any_value("_bands").alias("_bands"))
    tables = F.array(*[F.xxhash64(F.lit(i * BANDS + j), F.col("_bands")[i], F.col("_bands")[j])
                       for i, j in combinations(range(BANDS), 2)])
    entries = classes.select("doc", F.explode(tables).alias("key"))
    hub = F.first("doc").over(Window.partitionBy("key").orderBy("doc"))
    pairs = stored(entries.select(hub.alias("a"), F.col("doc").alias("b")).where("a <> b").distinct())
    compared = _compared(pairs, docs, width)
    links = compared.where("linked").select("a", "b")

    stars = connected_components(links)
    # Only hubs whose documents are not all in one component can have parted similar ones.
    places = stored(_with_component(compared.select("a", "b", F.col("b").alias("doc")), stars).drop("doc"))
    parted = places.groupBy("a").agg(F.min("component").alias("_min"), F.max("component").alias("_max")).where("_min <> _max")
    placed = stored(compared.join(places.join(parted.select("a"), "a", "left_semi"), ["a", "b"]))
    tokens = stored(_rarest(placed).select("a", "b", "linked", "size", "weight", "component", "token", "left"))
    apart = tokens.where(~F.col("linked")).select("a", "token", F.col("b").alias("c"), F.col("size").alias("_size"),
                                                  F.col("weight").alias("_weight"), F.col("component").alias("_other"), F.col("left").alias("_left"))
    # Sizes must fit, and enough deviations must be left from the first common one on.
    alike = ((F.least("size", "_size") * 100 >= F.greatest("size", "_size") * SIMILAR)
             & (F.least("left", "_left") * (100 + SIMILAR) >= F.col("weight") + F.col("_weight")))
    missed = stored(tokens.join(apart, ["a", "token"]).where((F.col("component") != F.col("_other")) & alike).select(
        F.least("b", "c").alias("a"), F.greatest("b", "c").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"))
    links = stars.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(
        _compared(missed, docs, width).where("linked").select("a", "b"))

    final = _with_component(classes.select(*same, "doc"), connected_components(links))
    return signed.select("doc_id", *same).join(final.drop("doc"), same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).distinct()


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` to rows with a ``doc``; one without links is its own."""
    found = components.select(F.col("node").alias("doc"), F.col("component").alias("_found"))
    return rows.join(found, "doc", "left").withColumn("component", F.coalesce("_found", "doc")).drop("_found")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    copies = near_duplicates(docs, width).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of two words."""
    found = near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"), width=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
