"""Document fingerprints by winnowing: a sparse, position-keeping choice of k-gram hashes.

Of every ``window`` consecutive k-gram hashes the smallest is chosen, the
rightmost one of equals.  Two texts that share a passage of at least
``window + gram - 1`` characters therefore share a chosen hash, and the kept
positions tell where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import order_bounds, shuffle_width, slice_of
from tessera.sources.tables import read_table

GRAM_CHARS = 12
WINDOW_GRAMS = 32
_BASE = 0x9E3779B97F4A7C15


class Winnowed(NamedTuple):
    """Chosen 32-bit hashes and the positions of their k-grams, in text order."""
    hashes: np.ndarray
    positions: np.ndarray

    def digest(self) -> str:
        """The hashes as hexadecimal text, eight digits each."""
        return self.hashes.astype(">u4").tobytes().hex()


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit rolling hash of each run of ``gram`` code points."""
    power = codes.astype(np.uint64) + np.uint64(1)  # hashes of runs of 1, 2, 4, ... code points
    length, done, total = 1, 0, None
    while True:
        if gram & length:
            shift = np.uint64(pow(_BASE, length, 1 << 64))
            total = power[done:] if total is None else (
                total[:len(power) - done] * shift + power[done:done + len(total)])
            done += length
        if done == gram:
            break
        power = power[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + power[length:]
        length *= 2
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return total >> np.uint64(32)


def winnow(text: str, gram: int = GRAM_CHARS, window: int = WINDOW_GRAMS) -> Winnowed:
    """Fingerprint of a text; shorter ones than a k-gram count as one, empty ones have none."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(codes):
        return Winnowed(np.zeros(0, np.uint32), np.zeros(0, np.int64))
    hashes = gram_hashes(codes, min(gram, len(codes)))
    # The hash comes first in a key, then the distance from the right end.
    least = (hashes << np.uint64(32)) | np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64)
    width, covered = min(window, len(hashes)), 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    chosen = least[np.append(True, least[1:] != least[:-1])]
    positions = len(hashes) - 1 - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return Winnowed((chosen >> np.uint64(32)).astype(np.uint32), positions)


def likeness(a: Winnowed, b: Winnowed) -> float:
    """Shared hashes among all hashes of two fingerprints (Jaccard); 1 if both are empty."""
    one, other = set(a.hashes.tolist()), set(b.hashes.tolist())
    return len(one & other) / len(one | other) if one or other else 1.0


def fingerprints(docs: DataFrame, gram: int = GRAM_CHARS, window: int = WINDOW_GRAMS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, hashes, positions)`` of every row.

    Missing texts count as empty.  Ids may repeat or be missing and are passed
    on.  Other columns are not read.  An empty table gives no rows.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [winnow(text.as_py() or "", gram, window) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p.hashes.astype(np.int64) for p in prints], pa.list_(pa.int64())),
                 pa.array([p.positions for p in prints], pa.list_(pa.int64()))],
                ["doc_id", "hashes", "positions"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc_id {kind}, hashes array<long>, positions array<long>")


def with_next(docs: DataFrame) -> DataFrame:
    """Rows ``(slice, guest, doc_id, text)``, sorted so that each document stands before the next one.

    ``docs`` has an integer ``doc_id`` and a ``text``.  Each slice of the id
    order is one partition and ends in a guest: a copy of the first row of the
    following slice, or after the last slice of the first row of all.
    """
    slices = shuffle_width(docs)
    bounds = order_bounds(docs, "doc_id", slices)
    rows = docs.withColumn("slice", slice_of(F.col("doc_id"), bounds))
    firsts = sorted((r["slice"], r["first_id"]) for r in
                    rows.where("doc_id is not null").groupBy("slice").agg(F.min("doc_id").alias("first_id")).collect())
    if not firsts:
        return rows.select("slice", F.lit(False).alias("guest"), "doc_id", "text")
    hosts = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    ids, of_slices = (F.array(*[F.lit(x).cast("long") for x in xs]) for xs in (hosts, hosts.values()))
    host = F.get(of_slices, F.array_position(ids, F.col("doc_id")).cast("int") - 1).cast("int")
    own = F.struct(F.col("slice"), F.lit(False).alias("guest"))
    places = F.when(F.col("doc_id").isin(list(hosts)), F.array(
        own, F.struct(host.alias("slice"), F.lit(True).alias("guest")))).otherwise(F.array(own))
    return (rows.select(F.inline(places), "doc_id", "text")
            .repartitionById(slices, F.col("slice"))
            .sortWithinPartitions("slice", "guest", "doc_id", "text"))


def edit_sensitivity(docs: DataFrame, gram: int = GRAM_CHARS, window: int = WINDOW_GRAMS,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: each text against itself with its second half replaced.

    The last ``floor(n_chars / 2)`` characters give way to as many first ones
    of the next document by ascending id (the first one follows the last).
    Returns the digests of both fingerprints, the positions of the text's own
    hashes, and the likeness to the edited text and to the next document.
    Missing texts count as empty.  Ids are integers; rows that repeat an id
    follow each other by text, rows without an id come first.  Other columns
    are not read.  An empty table gives no rows; if no row has an id, nothing
    follows the last one.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            found = []
            for at, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                row = (at, guest, doc_id, text, winnow(text, gram, window))
                if before and before[0] == at and not before[1]:
                    found.append(compared(before, row))
                before = row
            if found:
                yield pa.RecordBatch.from_pylist(found, _COMPARED)
        if before and not before[1]:  # only where no row has an id
            yield pa.RecordBatch.from_pylist([compared(before, (0, True, None, "", winnow("")))], _COMPARED)

    def compared(row: tuple, following: tuple) -> dict:
        _, _, doc_id, text, own = row
        half = len(text) // 2
        edited = text[:len(text) - half] + following[3][:half]
        changed = winnow(edited, gram, window)
        return {"doc_id": doc_id, "n_chars": len(text),
                "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                "fingerprint": own.digest(), "edited_fingerprint": changed.digest(),
                "near_edited": likeness(own, changed), "near_next": likeness(own, following[4]),
                "positions": own.positions}

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return with_next(rows).mapInArrow(
        of_batches, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double, positions array<int>")


_COMPARED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
    ("near_edited", pa.float64()), ("near_next", pa.float64()), ("positions", pa.list_(pa.int32()))])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents and their edited texts."""
    return edit_sensitivity(read_table(spark, tables_dir, "documents"))
