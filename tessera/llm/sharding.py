"""Reproducible shuffles into shards: a Feistel permutation of global row numbers.

Rows are numbered in the order of their ids.  A keyed permutation of the
numbers gives each row its place in the shuffle; places are dealt to shards in
turn.  So the seed, the row count and a row's number are enough to compute its
shard and slot, and the inverse tells which row stands in a slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import order_bounds, shuffle_width, slice_of
from tessera.sources.tables import read_table

SHARDS = 24
SEED = 20240
ROUNDS = 6
ROWS_PER_FILE = 1_000_000


class Permutation:
    """A keyed one-to-one map of the numbers below ``rows`` onto themselves.

    A Feistel network permutes a power of four that is at least ``rows``;
    results that are too large go through it again until they fit.
    """

    def __init__(self, rows: int, seed: int = SEED):
        self.rows = rows
        self._half = np.uint64(max(1, (max(rows - 1, 1).bit_length() + 1) // 2))
        self._mask = np.uint64((1 << int(self._half)) - 1)
        self._keys = np.random.default_rng(seed).integers(0, 2**63, ROUNDS, dtype=np.uint64)

    def _mixed(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        mixed = (half + key) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(32)) & self._mask

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self._half, x & self._mask
        for key in self._keys:
            left, right = right, left ^ self._mixed(right, key)
        return (left << self._half) | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self._half, x & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ self._mixed(left, key), left
        return (left << self._half) | right

    def _walk(self, step, numbers) -> np.ndarray:
        x = step(np.asarray(numbers, np.uint64))
        while (outside := x >= self.rows).any():
            x[outside] = step(x[outside])
        return x.astype(np.int64)

    def places(self, numbers) -> np.ndarray:
        """The place in the shuffle of each row number."""
        return self._walk(self._forward, numbers)

    def numbers(self, places) -> np.ndarray:
        """The row number that stands at each place."""
        return self._walk(self._backward, places)


def to_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED,
              id_column: str = "doc_id") -> DataFrame:
    """The rows with two more columns, ``shard`` and ``slot``; columns of these names are replaced.

    Shards' row counts differ by one at most and slots run from 0 without
    gaps.  Ids are integers.  Rows that repeat an id, or lack one, are numbered
    in the order of their other columns' hash, so that only equal rows may
    change places in a rerun.  An empty table gives no rows.
    """
    bounds = order_bounds(docs, id_column, shuffle_width(docs))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                       F.col(id_column).cast("long").alias("id"))
    rows = rows.withColumn("slice", slice_of(F.col("id"), bounds))
    counts = {r["slice"]: r["count"] for r in rows.groupBy("slice").count().collect()}
    before = np.cumsum([0] + [counts.get(i, 0) for i in range(len(bounds) + 1)]).tolist()
    permutation = Permutation(before[-1], seed)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.places(numbers))

    in_slice = F.row_number().over(Window.partitionBy("slice").orderBy("id", F.xxhash64("row")))
    number = F.get(F.array(*map(F.lit, before)), F.col("slice")) + in_slice - 1
    placed = rows.select("row", number.cast("long").alias("number")).withColumn(
        "place", place("number"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write each shard to its own folder, in files of consecutive slots in their order."""
    part = F.floor(F.col("slot") / rows_per_file)
    (sharded.repartition("shard", part).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of all documents, with the size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return to_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
