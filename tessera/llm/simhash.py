"""Near-duplicate texts by SimHash fingerprints, compared exactly tile against tile.

A fingerprint's 64 bits are majority votes over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  Distinct
fingerprints are sorted by their number of ones (in all, then by quarter) and
packed into tiles.  Two fingerprints within ``radius`` bits also have counts
of ones within ``radius``, so most tile pairs are skipped; the others are
compared whole with exclusive-or and bit counts.  Nothing is missed, and the
comparisons left grow with the square of the number of distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.components import connected_components
from tessera.llm.steps import saved, shuffle_width, spread_join
from tessera.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TILE = 4096
# Tiles of one count of ones are dealt to this many tasks, and to one more for every so many tiles.
TILE_PARTS = 8
TILES_OF_A_PART = 32
_VOTES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    A text of fewer words than a shingle is one shingle; one without words has
    fingerprint 0.  A bit is 1 if it is set in over half of the shingle hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends)]
    digest, last = xxhash.xxh64_digest, min(shingle_words, len(words)) - 1
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[last:])])
    bits = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    votes = sum(np.unpackbits(bits[i:i + _VOTES_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
                for i in range(0, len(bits), _VOTES_AT_ONCE))
    return int.from_bytes(np.packbits(votes * 2 > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` of every row; ``bits`` is the fingerprint as a signed long."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["doc_id", "bits"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, bits long")


def tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Positions in two tiles of fingerprints that link what lies within ``radius`` bits.

    All pairs are compared, but a group of near copies gives a link for each
    member instead of each pair: whatever the pairs connect stays connected.
    """
    group = np.arange(len(b))
    left, right = [], []
    for start in range(0, len(a), 64):
        near = np.bitwise_count(a[start:start + 64, None] ^ b[None, :]) <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            columns = np.flatnonzero(near[i])
            groups, first = np.unique(group[columns], return_index=True)
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            left += [start + int(i)] * len(first)
            right += columns[first].tolist()
    return left, right


def near_links(classes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` between the ids of distinct fingerprints within ``radius`` bits.

    ``classes`` has one row for each fingerprint: ``bits`` and ``first_id``.
    """
    width = shuffle_width(classes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, *quarters, bits, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            edges = np.flatnonzero(np.diff(ones)) + 1
            cuts = sorted({0, len(ones), *edges.tolist(), *range(0, len(ones), TILE)})
            tiles = [slice(x, y) for x, y in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_pylist([{
                "ones": int(ones[t][0]), "tile": int(bits[t].min()),
                "low": [int(q[t].min()) for q in quarters],
                "high": [int(q[t].max()) for q in quarters],
                "bits": bits[t].tobytes(), "ids": ids[t].tobytes()} for t in tiles], TILES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                a, b = (np.frombuffer(pair[x], np.uint64) for x in ("bits", "near_bits"))
                left, right = tile_links(a, b, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(pair[x], np.int64)[at].astype(np.int64))
                     for x, at in (("ids", np.array(left, int)), ("near_ids", np.array(right, int)))],
                    names=["a", "b"])

    quarters = [F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    sorted_prints = (
        classes.select(F.bit_count("bits").alias("ones"),
                       *[q.alias(f"q{i}") for i, q in enumerate(quarters)], "bits", "first_id")
        .repartitionByRange(width, "ones", "q0", "q1", "q2", "bits")
        .sortWithinPartitions("ones", "q0", "q1", "q2", "bits"))
    tiles = saved(sorted_prints.mapInArrow(
        pack, "ones int, tile long, low array<int>, high array<int>, bits binary, ids binary"),
        "simhash-tiles")

    gap = sum((F.greatest(F.lit(0), F.col("low")[i] - F.col("near_high")[i],
                          F.col("near_low")[i] - F.col("high")[i]) for i in range(4)), F.lit(0))
    # All fingerprints may have the same count of ones, so the number of parts follows that of all tiles.
    parts = max(TILE_PARTS, tiles.count() // TILES_OF_A_PART)
    here = (tiles.withColumn("near_ones", F.explode(F.sequence("ones", F.col("ones") + radius)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
            .repartition(width, "near_ones", "part"))
    there = (tiles.select(*[F.col(c).alias(f"near_{c}") for c in tiles.columns])
             .withColumn("part", F.pmod(F.hash("near_tile"), F.lit(parts)))
             .repartition(width, "near_ones", "part"))
    pairs = (here.join(there, ["near_ones", "part"])
             .where((F.col("ones") < F.col("near_ones")) | (F.col("tile") <= F.col("near_tile")))
             .where(gap <= radius)
             .select("bits", "ids", "near_bits", "near_ids"))
    return pairs.mapInArrow(compare, "a long, b long").where("a != b")


TILES = pa.schema([("ones", pa.int32()), ("tile", pa.int64()), ("low", pa.list_(pa.int32())),
                   ("high", pa.list_(pa.int32())), ("bits", pa.binary()), ("ids", pa.binary())])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: its fingerprint and the smallest id that its links reach.

    Documents with fingerprints within ``radius`` bits are linked; equal and
    empty texts too, since their fingerprints are equal.  Missing texts count
    as empty.  Ids are integers; rows that repeat an id are kept, and a row
    without one gets the group of its fingerprint, if that has any id.
    Columns beside id and text are not read.  An empty table gives no rows.
    """
    prints = saved(fingerprints(docs, id_column, text_column, shingle_words), "simhash")
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(classes.where("first_id is not null"), radius))
    groups = classes.join(linked, classes["first_id"] == linked["node"], "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id"))
    return spread_join(prints, groups, "bits", by="doc_id").select(
        "doc_id", _hex(F.col("bits")).alias("fingerprint"), "component_id")


def _hex(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near copies among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows without an id stay only if no row of their group has one.  Rows that
    repeat an id are told apart by their fingerprints; of those that are equal
    in both, one stays.  Missing texts count as empty, and all other columns
    are kept as they are.  An empty table gives no rows.
    """
    prints = saved(fingerprints(docs), "simhash")
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    # Fingerprints stand for themselves here, so that a repeated id doesn't join two groups.
    linked = connected_components(near_links(classes.select("bits", F.col("bits").alias("first_id")), radius))
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "bits")).alias("first")
    staying = (classes.join(linked, classes["bits"] == linked["node"], "left")
               .groupBy(F.coalesce("component", "bits")).agg(first)
               .select(F.col("first.first_id").alias("staying_id"), F.col("first.bits").alias("staying_bits")))

    pairs = prints.groupBy("doc_id", "bits").agg(F.count("*").alias("rows"))
    stays = (F.col("bits") == F.col("staying_bits")) & F.col("doc_id").eqNullSafe(F.col("staying_id"))
    ids = saved(pairs.join(staying, stays, "left").groupBy("doc_id").agg(
        F.sum("rows").alias("rows"), F.collect_set("staying_bits").alias("staying_bits"))
        .where("rows > 1 or doc_id is null or size(staying_bits) = 0"), "near-copies")
    kept = docs.where("doc_id is not null").join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)

    shared = ids.select(F.col("doc_id").alias("shared_id"), F.explode("staying_bits").alias("shared_bits"))
    if shared.isEmpty():
        return kept
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    some = shared.select("shared_id").distinct()
    rows = rows.join(some, F.col("row.doc_id").eqNullSafe(F.col("shared_id")), "left_semi")
    rows = rows.withColumn("bits", _bits_of(F.col("row.text").cast("binary")))
    rows = rows.join(shared, (F.col("bits") == F.col("shared_bits"))
                     & F.col("row.doc_id").eqNullSafe(F.col("shared_id")), "left_semi")
    one = rows.groupBy("row.doc_id", "bits").agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return kept.unionByName(one.select("row.*"))


@F.pandas_udf(LongType())
def _bits_of(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([text_fingerprint(text) for text in texts], np.uint64).view(np.int64))
