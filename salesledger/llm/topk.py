"""Exact top-k inner products by a Voronoi join.

A bounded sample of the vectors gives the pivots; each vector belongs to the cell of its
nearest pivot, and a summary holds each cell's count and radius.  The same sample gives every
query a score that its k-th best partner reaches at least.  A cell whose best possible score
for a group of queries stays below that is skipped; to all other cells the group is copied.
Large cells are cut into blocks of even size, so a very common vector does not fill one task.
The number of cells and the size of blocks grow with the square root of the table, so a query
is copied to more blocks only as that root grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.llm.documents import read_table
from salesledger.workspace import cut_lineage

#: Cells at least and at most; the driver gets a summary row of each.
PIVOTS = (64, 1024)
#: Vectors sampled for pivots and score bounds; the driver gets no more than these.
SAMPLE_ROWS = 4096
#: Vectors in a block at least and at most; blocks of data and of queries are multiplied with each other.
BLOCK = (256, 4096)


def fixed_point(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x); null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _packed(group: pa.StructArray, size: int) -> tuple[bytes, bytes]:
    """Ids and components of a block of vectors, the components as narrow as they fit."""
    order = np.argsort(group.field("vec_id").to_numpy(), kind="stable")
    values = group.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)[order]
    most = int(np.abs(values).max(initial=0))
    kind = np.int16 if most < 1 << 15 else np.int64
    return group.field("vec_id").to_numpy()[order].tobytes(), values.astype(kind).tobytes()


def _unpacked(ids: bytes, values: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    kind = np.int16 if len(values) == 2 * size * len(ids) else np.int64
    return ids, np.frombuffer(values, kind).reshape(-1, size).astype(np.float64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where that is exact."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _by_root(count: int, bounds: tuple[int, int], share: float = 1.0) -> int:
    return int(np.clip(share * np.sqrt(count), *bounds))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best partners.

    ``vectors`` has ``vec_id`` and ``vector`` (integers; shorter vectors count as filled with
    zeros, null ones take no part).  Every row but the query's own id is a partner; ties go to
    the smaller id, and with fewer than ``k`` partners all are returned.
    """
    rows = cut_lineage(vectors.where("vector is not null").select("vec_id", "vector", is_query.alias("_query")))
    count, longest = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    size, block = max(1, longest or 0), _by_root(count, BLOCK)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    share = min(1.0, SAMPLE_ROWS / max(1, count))
    sample = rows.select("vec_id", "vector").sample(share, seed=0).limit(SAMPLE_ROWS).toArrow()
    sample_ids = sample["vec_id"].to_numpy()
    known = _matrix(sample["vector"].combine_chunks(), size)
    pivots = np.unique(known, axis=0)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(_by_root(count, PIVOTS, 0.25), len(pivots))).astype(int)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), size)
            far = (x ** 2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots ** 2).sum(1)
            cell = far.argmin(1) if len(x) else np.empty(0, np.int64)
            away = np.sqrt(((x - pivots[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away)],
                                             [*batch.schema.names, "_cell", "_away"])

    cells = cut_lineage(rows.mapInArrow(assign, "vec_id bigint, vector array<bigint>, _query boolean, _cell int, _away double"))
    summary = cells.groupBy("_cell").agg(F.count("*"), F.count_if("_query"), F.max("_away")).collect()  # a row per pivot
    blocks, query_blocks, radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for cell, members, asking, away in summary:
        blocks[cell], query_blocks[cell] = -(-members // block), -(-asking // block)
        radius[cell] = away * (1 + 1e-9) + 1e-6

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each group of queries with the cells it needs and a score each query reaches."""
        for batch in batches:
            for row in range(batch.num_rows):
                group = batch.column("_rows").slice(row, 1).flatten()
                ids, x = group.field("vec_id").to_numpy(), _matrix(group.field("vector"), size)
                scores = _products(x, known).astype(np.float64)
                scores[ids[:, None] == sample_ids] = -np.inf
                least = np.partition(scores, -k, 1)[:, -k] if scores.shape[1] >= k else np.full(len(x), -np.inf)
                reach = x @ pivots.T + np.sqrt((x ** 2).sum(1))[:, None] * radius
                needed = np.flatnonzero((reach + 1e-6 >= least[:, None]).any(0) & (blocks > 0))
                packed_ids, packed_vectors = _packed(group, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([packed_ids]), pa.array([packed_vectors]),
                     pa.array([least[np.argsort(ids, kind="stable")].tobytes()]),
                     pa.array([[{"cell": int(c), "blocks": int(blocks[c])} for c in needed]],
                              pa.list_(pa.struct([("cell", pa.int32()), ("blocks", pa.int32())])))],
                    ["_ids", "_vectors", "_least", "_needed"])

    def placed(rows: DataFrame, blocks: np.ndarray) -> DataFrame:
        """The rows packed by block; a cell's rows are dealt evenly to its blocks."""
        counts = F.element_at(F.array(*[F.lit(int(b)) for b in blocks] or [F.lit(1)]), F.col("_cell") + 1)
        part = F.pmod(F.xxhash64("vec_id", "vector"), counts).cast("int").alias("_part")
        return rows.groupBy("_cell", part).agg(F.collect_list(F.struct("vec_id", "vector")).alias("_rows"))

    queries = (placed(cells.where("_query"), query_blocks).select("_rows")
               .mapInArrow(bounded, "_ids binary, _vectors binary, _least binary, _needed array<struct<cell:int,blocks:int>>")
               .withColumn("_need", F.explode("_needed"))
               .select("_ids", "_vectors", "_least", F.col("_need.cell").alias("_cell"),
                       F.explode(F.sequence(F.lit(0), F.col("_need.blocks") - 1)).alias("_part")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks_ = [_packed(batch.column("_rows").slice(row, 1).flatten(), size) for row in range(batch.num_rows)]
            columns = [pa.array([b[i] for b in blocks_], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("_cell"), batch.column("_part"), *columns],
                                             ["_cell", "_part", "_other_ids", "_others"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for queries_, vectors_, least_, others_, data_ in zip(*(batch.column(c).to_pylist() for c in (
                    "_ids", "_vectors", "_least", "_other_ids", "_others"))):
                (ids, x), (others, y) = _unpacked(queries_, vectors_, size), _unpacked(others_, data_, size)
                scores = _products(x, y)
                fits = (scores >= np.frombuffer(least_, np.float64)[:, None]) & (ids[:, None] != others)
                for query in np.flatnonzero(fits.sum(1) > k):  # of many ties only the first k can count
                    at = np.flatnonzero(fits[query])
                    fits[query, at[np.argsort(-scores[query, at], kind="stable")[k:]]] = False
                query, other = np.nonzero(fits)
                found.append((ids[query], others[other], scores[query, other]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    data = placed(cells, blocks).mapInArrow(pack, "_cell int, _part int, _other_ids binary, _others binary")
    near = queries.join(data, ["_cell", "_part"]).drop("_cell", "_part").mapInArrow(
        solve, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners, by inner product in 1/64 steps, of every 20th embedding."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return top_inner_products(vectors.select("vec_id", fixed_point(F.col("embedding"), 64).alias("vector")),
                              F.col("vec_id") % 20 == 0, 20)
