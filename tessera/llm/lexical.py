"""Ranked lexical search with hashed max-sketches.

The index keeps, for each document, its terms with their counts and a sketch:
terms are hashed to coordinates, and each coordinate holds the largest count
that falls on it.  A term's impact on a score grows with its count, so the
sketch bounds from above what any query can score, and one matrix product
bounds a whole batch of queries for a block of documents.  Documents are then
scored exactly from the highest bound down, until the bounds fall below the
lowest score that still ranks.

Scores are whole numbers.  A term weighs more the fewer documents hold it; its
impact levels off with its count, sooner in short documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import saved
from tessera.llm.terms import LETTERS_DIGITS, terms
from tessera.sources.tables import read_table

BEST = 50
COORDINATES = 4096
# Counts from this one on look alike in a sketch.
MOST_COUNT = 255
BLOCK = 512
QUERIES_AT_ONCE = 1024
# Documents that are searched first, for scores that every ranked document has to reach.
FIRST_DOCS = 8192
# Documents scored between two looks at the threshold.
STEP = 64
_IMPACT = 1_000_000_000
_NO_ID = -(2 ** 63)

# Terms are joined by spaces, so that a document's row holds few values.
INDEX = "doc_id long, n long, coordinates binary, maxima binary, terms binary, counts binary"


def _sketch(found: Counter) -> tuple[bytes, bytes]:
    """Coordinates that a document's terms fall on, and the largest count at each."""
    at = np.fromiter(map(crc32, found), np.int64, len(found)) % COORDINATES
    most = np.zeros(COORDINATES, np.uint8)
    np.maximum.at(most, at, np.minimum(np.fromiter(found.values(), np.int64, len(found)), MOST_COUNT).astype(np.uint8))
    used = np.flatnonzero(most)
    return used.astype(np.uint16).tobytes(), most[used].tobytes()


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its number of terms, its sketch, and its terms with counts.

    Missing texts have no terms.  Ids are integers and may repeat or be
    missing.  Other columns are not read.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                rows = []
                for text in part.column(1):
                    found = Counter()
                    for some in terms(text.as_py(), LETTERS_DIGITS):
                        found.update(some)
                    rows.append((found.total(), *_sketch(found), b" ".join(found),
                                 np.fromiter(found.values(), np.int32, len(found)).tobytes()))
                kinds = (pa.int64(), *[pa.binary()] * 4)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, kind) for c, kind in zip(zip(*rows), kinds))],
                    ["doc_id", "n", "coordinates", "maxima", "terms", "counts"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, INDEX)


class Batch(NamedTuple):
    """A batch of queries: ids, the vocabulary of all, and each query's terms and weights in it."""
    ids: list[int | None]
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    documents: int
    length: int

    def on_coordinates(self) -> np.ndarray:
        """The weight that each query (column) puts on each coordinate (row)."""
        at = np.array([crc32(term) % COORDINATES for term in self.vocabulary], np.int64)
        table = np.zeros((COORDINATES, len(self.ids)), np.float32)
        for query, (own, weights) in enumerate(zip(self.terms, self.weights)):
            np.add.at(table, (at[own], query), weights)
        return table


class Ranking:
    """The best documents found so far for each query of a batch."""

    def __init__(self, batch: Batch, best: int, least: np.ndarray):
        self.batch, self.best, self.least = batch, best, least.copy()
        self.ids = [np.zeros(0, np.int64) for _ in batch.ids]
        self.scores = [np.zeros(0, np.int64) for _ in batch.ids]
        self._on_coordinates = batch.on_coordinates()
        self._vocabulary = pa.array(list(batch.vocabulary), pa.binary())

    def add(self, docs: pa.RecordBatch) -> None:
        """Rank a block of index rows among those found before."""
        ids = docs.column(0).to_numpy()
        slow = np.array([50 + 50 * n * self.batch.documents // self.batch.length
                         for n in docs.column(1).to_pylist()], np.int64)
        bounds = self._bounds(docs, slow)
        impacts = None
        for query in np.flatnonzero((bounds >= self.least).any(axis=0)):
            order = np.argsort(-bounds[:, query], kind="stable")
            for start in range(0, len(order), STEP):
                near = order[start:start + STEP]
                near = near[bounds[near, query] >= self.least[query]]
                if not len(near):
                    break
                if impacts is None:
                    impacts = self._impacts(docs, slow)
                scores = impacts[np.ix_(near, self.batch.terms[query])] @ self.batch.weights[query]
                self._keep(query, ids[near], scores)

    def _bounds(self, docs: pa.RecordBatch, slow: np.ndarray) -> np.ndarray:
        """No document's (row) score for a query (column) is above its bound."""
        table = np.zeros((docs.num_rows, COORDINATES), np.float32)
        for row, (at, most, m) in enumerate(zip(docs.column(2).to_pylist(), docs.column(3).to_pylist(), slow)):
            counts = np.frombuffer(most, np.uint8).astype(np.float32)
            table[row, np.frombuffer(at, np.uint16)] = np.where(
                counts < MOST_COUNT, _IMPACT * counts / (1000 * counts + 20 * float(m)), _IMPACT / 1000)
        # Room for what single precision rounds off.
        return (table @ self._on_coordinates) * np.float32(1.0001) + 1

    def _impacts(self, docs: pa.RecordBatch, slow: np.ndarray) -> np.ndarray:
        """Exact impact of each term of the vocabulary (column) in each document (row)."""
        lists = pc.split_pattern(docs.column(4), b" ")
        at = pc.index_in(lists.flatten(), value_set=self._vocabulary).fill_null(-1).to_numpy()
        rows = np.repeat(np.arange(docs.num_rows), pc.list_value_length(lists).to_numpy())
        ours = at >= 0
        counts = np.frombuffer(b"".join(docs.column(5).to_pylist()), np.int32)[ours].astype(np.int64)
        rows, at = rows[ours], at[ours]
        table = np.zeros((docs.num_rows, len(self.batch.vocabulary)), np.int64)
        table[rows, at] = _IMPACT * counts // (1000 * counts + 20 * slow[rows])
        return table

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate([self.ids[query], ids[scores > 0]])
        scores = np.concatenate([self.scores[query], scores[scores > 0]])
        kept = np.lexsort((ids, -scores))[:self.best]
        self.ids[query], self.scores[query] = ids[kept], scores[kept]
        if len(kept) == self.best:
            self.least[query] = max(self.least[query], scores[kept[-1]])


def _batches(queries: DataFrame, id_column: str, text_column: str) -> Iterator[dict[int | None, set[bytes]]]:
    """The terms of each query, so many queries at once; only one batch is held at a time."""
    rows = queries.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).orderBy(id_column)
    batch = {}
    for query, texts in groupby(rows.toLocalIterator(), key=lambda row: row[0]):
        if len(batch) == QUERIES_AT_ONCE:
            yield batch
            batch = {}
        batch[query] = {term for _, text in texts for some in terms(text, LETTERS_DIGITS) for term in some}
    if batch:
        yield batch


def _documents_holding(index: DataFrame, vocabulary: list[bytes]) -> dict[bytes, int]:
    """In how many documents each term of the vocabulary stands."""
    wanted = index.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_wanted, totals = pa.array(wanted.value, pa.binary()), Counter()
        for batch in batches:
            words = pc.split_pattern(batch.column(0), b" ").flatten()
            found = words.filter(pc.is_in(words, value_set=terms_wanted)).value_counts()
            totals.update(dict(zip(found.field(0).to_pylist(), found.field(1).to_pylist())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.binary()), pa.array(list(totals.values()), pa.int64())], ["term", "docs"])

    counts = index.select("terms").mapInArrow(count, "term binary, docs long").groupBy("term").agg(F.sum("docs"))
    return {bytes(term): docs for term, docs in counts.collect()}


def _ranked(index: DataFrame, batch: Batch, best: int, least: np.ndarray) -> DataFrame:
    """``(item_id, doc_id, score)``: the best of what each task searches."""
    shared = index.sparkSession.sparkContext.broadcast((batch, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(shared.value[0], best, shared.value[1])
        for rows in batches:
            for start in range(0, rows.num_rows, BLOCK):
                ranking.add(rows.slice(start, BLOCK))
        for query, ids, scores in zip(ranking.batch.ids, ranking.ids, ranking.scores):
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, best: int = BEST, id_column: str = "item_id",
           text_column: str = "text") -> DataFrame:
    """The ``best`` documents for each query: ``item_id, rank, doc_id, score``.

    ``index`` comes from :func:`build_index` and is read several times, so it
    should be a written table.  All its documents are searched.  Only scores
    above 0 rank; equal scores rank by ascending id, missing ids first.
    Queries whose id repeats are one query with the terms of all its rows.
    Queries without any term that a document holds give no rows, and so do an
    empty index and no queries.
    """
    spark = index.sparkSession
    documents, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    index = index.where("n > 0").withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    for wanted in _batches(queries, id_column, text_column) if documents else ():
        holding = _documents_holding(index, sorted(set().union(*wanted.values())))
        vocabulary = {term: i for i, term in enumerate(sorted(holding))}
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                           for t in vocabulary], np.int64)
        own = [np.array(sorted(vocabulary[t] for t in query if t in vocabulary), np.int64) for query in wanted.values()]
        batch = Batch(list(wanted), vocabulary, own, [weight[at] for at in own], documents, length)
        least = np.ones(len(wanted), np.int64)
        some = index.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(documents // FIRST_DOCS, 1))) == 0)
        first = _ranked(some, batch, best, least).withColumn("rank", rank).where(F.col("rank") == best)
        reached = {row.item_id: row.score for row in first.collect()}
        least = np.array([reached.get(query, 1) for query in wanted], np.int64)
        found = found.unionByName(_ranked(index, batch, best, least))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all documents for every benchmark item, to show where its text may have leaked."""
    index = saved(build_index(read_table(spark, tables_dir, "documents")), "lexical-index")
    return search(index, read_table(spark, tables_dir, "benchmark"))
