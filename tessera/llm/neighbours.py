"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots, in order.  Each pivot has an
inverted file of the vectors that have it, with its place in their order.
Going through the files of a query's own pivots adds up how closely the orders
agree (Spearman's footrule over the kept pivots); the vectors that agree best
are ranked anew by their true inner product with the query.

The index is cut into tiles that each hold all pivots' files for some of the
vectors, and blocks of queries visit every tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import shuffle_width
from tessera.sources.tables import read_table

NEAREST = 20
# Pivots are vectors of the table itself, this many at most, and reach every task.
PIVOTS = 128
PIVOTS_KEPT = 32
# Share of a tile that is ranked by inner product, and the least number for each wanted neighbour.
# Over random directions in 64 dimensions, the hardest case, 96 % of the true 20 nearest are found.
RERANKED = 0.3
LEAST_RERANKED = 20
TILE = 2048
QUERY_TILE = 512
QUERY_STEP = 20
# A task passes its results on once it holds those of so many blocks of queries.
BLOCKS_HELD = 64


class PivotOrders:
    """Orders of the nearest pivots of vectors.

    A further dimension brings all vectors to the same length, so that the
    largest inner product is the smallest angle; queries have 0 there.
    """

    def __init__(self, pivots: np.ndarray, longest: float, kept: int = PIVOTS_KEPT):
        self._longest, self.kept = longest, min(kept, len(pivots))
        self._pivots = self._lifted(pivots)
        self.count = len(pivots)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.maximum(self._longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(missing)])

    def of(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        lifted = np.column_stack([vectors, np.zeros(len(vectors))]) if queries else self._lifted(vectors)
        return np.argsort(-(lifted @ self._pivots.T), axis=1, kind="stable")[:, :self.kept].astype(np.int16)


def agreement(orders: np.ndarray, query_orders: np.ndarray, pivots: int) -> np.ndarray:
    """How well each query's order of pivots (rows) agrees with each vector's (columns).

    A shared pivot adds the number kept less the worse of its two places,
    which ranks vectors as the footrule distance does, from near to far.
    """
    kept = orders.shape[1]
    found = np.zeros((len(query_orders), len(orders)), np.int32)
    files, asked = (np.argsort(o, axis=None, kind="stable") for o in (orders, query_orders))
    starts = np.searchsorted(orders.ravel()[files], np.arange(pivots + 1))
    query_starts = np.searchsorted(query_orders.ravel()[asked], np.arange(pivots + 1))
    for pivot in range(pivots):
        file = files[starts[pivot]:starts[pivot + 1]]
        visitors = asked[query_starts[pivot]:query_starts[pivot + 1]]
        if len(file) and len(visitors):
            found[np.ix_(visitors // kept, file // kept)] += kept - np.maximum(
                (visitors % kept)[:, None], (file % kept)[None, :])
    return found


def nearest_in_tile(ids: np.ndarray, vectors: np.ndarray, agreed: np.ndarray, query_id: int,
                    query: np.ndarray, nearest: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the best vectors among those that agree best with a query."""
    ranked = min(len(ids), max(int(np.ceil(share * len(ids))), LEAST_RERANKED * nearest))
    least = np.partition(agreed, len(ids) - ranked)[len(ids) - ranked]
    near = np.flatnonzero((agreed >= least) & (ids != query_id))
    # Summed row by row, so that equal vectors get equal scores.
    scores = (vectors[near] * query).sum(axis=1)
    best = np.lexsort((ids[near], -scores))[:nearest]
    return ids[near][best], scores[best]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(vec_id, vector)`` of the rows with an id and a finite vector other than zero."""
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where("vec_id is not null and vector is not null").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST,
                       pivots: int = PIVOTS, share: float = RERANKED, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``nearest`` vectors found for each query, by largest inner product.

    Returns ``query_id, rank, vec_id, score``; equal scores are ranked by
    smaller id, and a query never finds its own id.  Vectors that are missing,
    zero, or hold a missing or non-finite component take no part, on either
    side.  Vectors of different lengths have no inner product, so each length
    has an index of its own.  Rows that repeat an id are found each.  Other
    columns are not read.  No queries or no vectors give no rows.
    """
    rows, asked = usable(vectors, id_column, vector_column), usable(queries, id_column, vector_column)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    kinds = rows.groupBy(F.size("vector").alias("size")).agg(F.max(length).alias("longest")).orderBy("size").collect()
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for size, longest in kinds:
        found = found.unionByName(_found(rows.where(F.size("vector") == size), asked.where(F.size("vector") == size),
                                         size, longest, nearest, pivots, share))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def _found(rows: DataFrame, asked: DataFrame, size: int, longest: float, nearest: int, pivots: int,
           share: float) -> DataFrame:
    """``(query_id, vec_id, score)``: the best of what each task searches, among vectors of one length."""
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    orders = PivotOrders(np.array([r["vector"] for r in chosen]).reshape(len(chosen), size), longest)

    def tiles(tile_rows: int, as_queries: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, tile_rows):
                    tile = batch.slice(at, tile_rows)
                    matrix = tile.column(1).flatten().to_numpy().reshape(-1, size)
                    yield pa.RecordBatch.from_pylist([{
                        "ids": tile.column(0).to_numpy().tobytes(), "vectors": matrix.tobytes(),
                        "orders": orders.of(matrix, as_queries).tobytes()}])
        return pack

    def unpacked(ids: bytes, matrix: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.frombuffer(ids, np.int64), np.frombuffer(matrix, np.float64).reshape(-1, size),
                np.frombuffer(places, np.int16).reshape(-1, orders.kept))

    def best(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        ids, scores = (np.concatenate(x) for x in zip(*found))
        kept = np.lexsort((ids, -scores))[:nearest]
        return ids[kept], scores[kept]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}  # by block of queries: the best of the tiles that this task has searched

        def passed_on() -> Iterator[pa.RecordBatch]:
            for block, near in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.frombuffer(block, np.int64), [len(ids) for ids, _ in near])),
                     *(pa.array(np.concatenate(x)) for x in zip(*near))], ["query_id", "vec_id", "score"])
            found.clear()

        for batch in batches:
            for pair in zip(*batch.columns):
                pair = [x.as_py() for x in pair]
                ids, matrix, places = unpacked(*pair[:3])
                query_ids, query_matrix, query_places = unpacked(*pair[3:])
                agreed = agreement(places, query_places, orders.count)
                near = [nearest_in_tile(ids, matrix, *query, nearest, share)
                        for query in zip(agreed, query_ids, query_matrix)]
                before = found.get(pair[3])
                found[pair[3]] = [best(x) for x in zip(before, near)] if before else near
                if len(found) > BLOCKS_HELD:
                    yield from passed_on()
        yield from passed_on()

    # Tasks form a square: each searches some of the tiles for some of the query blocks.
    side = max(1, round(shuffle_width(rows) ** 0.5))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(side - 1).cast("long"))
    kinds = "ids binary, vectors binary, orders binary"
    index = rows.mapInArrow(tiles(TILE, False), kinds).select(
        "*", F.pmod(F.xxhash64("ids"), F.lit(side)).alias("row"), F.explode(numbers).alias("column"))
    blocks = asked.mapInArrow(tiles(QUERY_TILE, True), kinds).select(
        *[F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "orders")],
        F.explode(numbers).alias("row"), F.pmod(F.xxhash64("ids"), F.lit(side)).alias("column"))
    square = side * side
    pairs = (index.repartition(square, "row", "column")
             .join(blocks.repartition(square, "row", "column"), ["row", "column"])
             .select("ids", "vectors", "orders", "query_ids", "query_vectors", "query_orders"))
    return pairs.mapInArrow(search, "query_id long, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all embeddings for the neighbours of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
