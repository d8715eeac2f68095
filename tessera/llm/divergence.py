"""How far the sources of each language differ in their use of words.

The counts of a language's common terms by source form a matrix that is mostly
zero where sources are many.  It is cut into tiles of some sources and some
terms, and each tile is kept as a quadtree: a quadrant without any count is a
single empty node.  Two groups of sources are compared by walking their trees
jointly.  Where both are empty, all terms add the same price, so the quadrant
is priced at once; only leaves with counts are compared term by term.

Frequencies are whole numbers: parts in a billion, each count raised by a
little so that no term has frequency zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import saved
from tessera.llm.terms import LETTERS, terms
from tessera.sources.tables import read_table

LEAST_DOCS = 30
BEST_TERMS = 50
PARTS = 1_000_000_000
RAISED = 5
# Sources and terms of a tile, and of a leaf of its tree.
TILE_SOURCES, TILE_TERMS = 256, 4096
LEAF_SOURCES, LEAF_TERMS = 8, 128
# A task passes its counts on once it holds so many.
MOST_HELD = 500_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, count, docs)``: occurrences, and documents that hold the term.

    Each group of language and source also has a row without a term.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (found, holding) in counts.items():
                words = [None, *found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string()),
                     pa.array(words, pa.binary()), pa.array([0, *found.values()], pa.int64()),
                     pa.array([0, *(holding[word] for word in found)], pa.int64())],
                    ["lang", "source", "term", "count", "docs"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                group = (lang.as_py(), source.as_py())
                found, holding = counts.setdefault(group, (Counter(), Counter()))
                own = set()
                for some in terms(text.as_py(), LETTERS):
                    found.update(some)
                    own.update(some)
                holding.update(own)
            if sum(len(found) for found, _ in counts.values()) > MOST_HELD:
                yield from passed_on()
        yield from passed_on()

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                       F.col("text").cast("binary"))
    partial = rows.mapInArrow(count, "lang string, source string, term binary, count long, docs long")
    return partial.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def frequency(count: str, total: str, kept: str) -> Column:
    """A count's parts in a billion among ``total`` occurrences of ``kept`` terms; exact at any size."""
    return F.expr(f"1 + (CAST({PARTS} AS DECIMAL(10, 0)) * CAST({count} + {RAISED} AS DECIMAL(20, 0)))"
                  f" div CAST(greatest({total} + {RAISED} * {kept}, 1) AS DECIMAL(20, 0))")


class Quadtree:
    """Frequencies of some terms (columns) in some sources (rows), and where they are all resting.

    A resting frequency is that of a term which the source doesn't hold.
    ``levels`` run from leaves to the root; each cell tells whether a quadrant
    has any count, and joins two by two cells of the level below.
    """

    def __init__(self, frequencies: np.ndarray, held: np.ndarray, resting: np.ndarray):
        sources, columns = held.shape
        depth = max(-(-sources // LEAF_SOURCES) - 1, -(-columns // LEAF_TERMS) - 1).bit_length()
        side = 1 << depth
        self.frequencies, self.resting, self.columns = frequencies, resting, columns
        padded = np.zeros((side * LEAF_SOURCES, side * LEAF_TERMS), bool)
        padded[:sources, :columns] = held
        self.levels = [padded.reshape(side, LEAF_SOURCES, side, LEAF_TERMS).any(axis=(1, 3))]
        for _ in range(depth):
            cells = self.levels[-1]
            self.levels.append(cells.reshape(len(cells) // 2, 2, len(cells) // 2, 2).any(axis=(1, 3)))

    def distances(self) -> np.ndarray:
        """Sum over all terms of the difference of each two sources; filled above the diagonal."""
        found = np.zeros((len(self.resting),) * 2, np.int64)
        self._walk(found, len(self.levels) - 1, 0, 0, 0)
        return found

    def _walk(self, found: np.ndarray, level: int, a: int, b: int, column: int) -> None:
        """Add what quadrants ``a`` and ``b`` of sources differ by within a quadrant of terms."""
        height, width = LEAF_SOURCES << level, LEAF_TERMS << level
        ours, theirs = slice(a * height, (a + 1) * height), slice(b * height, (b + 1) * height)
        start, end = column * width, min((column + 1) * width, self.columns)
        if start >= end or b * height >= len(found):
            return
        cells = self.levels[level]
        if not (cells[a, column] or cells[b, column]):
            found[ours, theirs] += (end - start) * np.abs(self.resting[ours, None] - self.resting[None, theirs])
        elif level == 0:
            found[ours, theirs] += np.abs(self.frequencies[ours, None, start:end]
                                          - self.frequencies[None, theirs, start:end]).sum(axis=2)
        else:
            for i in (2 * a, 2 * a + 1):
                for j in (2 * b, 2 * b + 1):
                    if i <= j:
                        for k in (2 * column, 2 * column + 1):
                            self._walk(found, level - 1, i, j, k)


def _tile_distances(tile: pd.DataFrame) -> pd.DataFrame:
    """Differences of all pairs of sources of a tile that belong to its two blocks."""
    resting = tile[tile["term"].isna()].sort_values(["block", "source"])
    row_of = {source: i for i, source in enumerate(resting["source"])}
    cells = tile[tile["term"].notna()]
    at, words = pd.factorize(cells["term"])
    # Terms that many sources hold stand together, which leaves larger empty quadrants.
    place = np.empty(len(words), np.int64)
    place[np.argsort(-np.bincount(at, minlength=len(words)), kind="stable")] = np.arange(len(words))
    rows, columns = cells["source"].map(row_of).to_numpy(np.int64), place[at]
    low = resting["frequency"].to_numpy(np.int64)
    frequencies, held = np.repeat(low[:, None], len(words), axis=1), np.zeros((len(low), len(words)), bool)
    frequencies[rows, columns], held[rows, columns] = cells["frequency"].to_numpy(np.int64), True
    found = Quadtree(frequencies, held, low).distances()
    a, b = np.triu_indices(len(low), 1)
    first, last, blocks = tile["first"].iloc[0], tile["last"].iloc[0], resting["block"].to_numpy()
    ours = (blocks[a] == first) & (blocks[b] == last)
    a, b, names = a[ours], b[ours], resting["source"].to_numpy()
    return pd.DataFrame({"lang": tile["lang"].iloc[0], "a": names[a], "b": names[b], "value": found[a, b],
                         "columns": len(words), "apart": np.abs(low[a] - low[b])})


def _pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, a, b, value)``: the difference of each two sources of a language over all its terms."""
    block = F.pmod(F.xxhash64("source"), F.ceil(F.col("sources") / TILE_SOURCES)).cast("int").alias("block")
    blocks = F.explode(F.expr(f"sequence(0, CAST(ceil(sources / {TILE_SOURCES}) AS INT) - 1)")).alias("other")
    tiles = f"greatest(CAST(ceil(kept / {TILE_TERMS}) AS INT), 1)"
    tile = F.expr(f"CAST(pmod(xxhash64(term), {tiles}) AS INT)").alias("tile")
    resting = groups.withColumn("tile", F.explode(F.expr(f"sequence(0, {tiles} - 1)"))).select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.col("resting").alias("frequency"), "tile",
        block, blocks)
    # Each block of sources meets every block, itself too, in each tile of terms.
    rows = cells.select("lang", "source", "term", "frequency", tile, block, blocks).unionByName(resting)
    rows = rows.withColumns({"first": F.least("block", "other"), "last": F.greatest("block", "other")}).drop("other")
    found = rows.groupBy("lang", "tile", "first", "last").applyInPandas(
        _tile_distances, "lang string, a string, b string, value long, columns long, apart long")
    found = found.groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"), F.sum("columns").alias("columns"), F.max("apart").alias("apart"))
    kept = groups.groupBy("lang").agg(F.max("kept").alias("kept"))
    return found.join(kept, "lang").select(
        "lang", "a", "b", (F.col("value") + (F.col("kept") - F.col("columns")) * F.col("apart")).alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, best_terms: int = BEST_TERMS) -> DataFrame:
    """How far sources of a language differ, and by which terms each stands out.

    ``docs`` has ``lang``, ``source`` and ``text``; other columns are not read,
    and missing values count as empty.  A language's terms are those of at
    least ``least_docs`` of its documents.  Returns ``lang, source, part, item,
    value, rank``: in part ``pair``, every other source of the language with
    the sum of differences in frequency; in part ``term``, the terms that are
    most frequent beyond the language as a whole.  Equal values rank by item.
    A source without terms is there too; an empty table gives no rows.
    """
    counts = saved(term_counts(docs), "term-counts")
    words = counts.where("term is not null")
    kept = saved(words.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"), F.sum("docs").alias("holding"))
                 .where(F.col("holding") >= least_docs).drop("holding"), "kept-terms")
    words = words.drop("docs").join(kept, ["lang", "term"])
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("lang_total"))
    totals = words.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").fillna(0, ["total", "kept", "lang_total"])
    groups = saved(groups.select(
        "*", F.count("*").over(Window.partitionBy("lang")).alias("sources"),
        frequency("0", "total", "kept").alias("resting")), "groups")
    cells = words.join(groups, ["lang", "source"]).withColumn("frequency", frequency("count", "total", "kept"))

    pairs = _pairs(cells, groups)
    pairs = pairs.select("lang", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("of"), "value")
    ahead = F.col("frequency") - frequency("in_lang", "lang_total", "kept")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    standing_out = (cells.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                 ahead.alias("value")).where("value > 0")
                    .withColumn("rank", ranked).where(F.col("rank") <= best_terms))
    return (pairs.select("lang", "of.source", F.lit("pair").alias("part"), "of.item", "value")
            .withColumn("rank", ranked).unionByName(standing_out))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents within each language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
