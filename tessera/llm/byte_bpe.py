"""Byte-level BPE: texts to token ids and back, by tree reduction over halves of a text.

A long text is encoded by halves.  Neighbours are joined by encoding a window
around their boundary anew: it grows until both its ends are places where any
split of the text has a boundary, whatever stands further away.  The tokens
outside the window are then those of the whole text, so the joined ids equal
those of the text encoded at once.  Ids are decoded up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The pattern that the vocabulary was made with: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# No match of the pattern crosses from a visible character to white space after
# it, nor from a common Han or kana letter to the punctuation after it.
STABLE_CUT = regex.compile(r"(?<=\S)(?=[ \n\t])|(?<=[ぁ-ゖァ-ヺ一-龥])(?=[、。，])")
# White space as the pattern takes it, in runs that are too long for the pattern's own search.  The last character
# before a visible one belongs to what follows.
LONG_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}+")
LEAF_CHARS = 16384
LEAF_IDS = 65536
FIRST_WINDOW = 64


class ByteBpe:
    """The vocabulary of a rank file (base64 token and rank in each line)."""

    def __init__(self, ranks: bytes, split_pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in ranks.splitlines() if line)
        by_token = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("ranks", pat_str=split_pattern,
                                           mergeable_ranks=by_token, special_tokens={})
        self._length = {rank: len(token) for token, rank in by_token.items()}

    def encode(self, text: str, leaf: int = LEAF_CHARS) -> list[int]:
        """Ids of a text, by halves; texts up to ``leaf`` characters are encoded at once.

        A very long run of white space is one piece of the vocabulary's own, and
        the texts before and behind it are encoded each by itself.
        """
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._encode(text, at, run.start(), max(leaf, 1))
            ids += self._encoding._encode_single_piece(text[run.start():end])
            at = end
        return ids + self._encode(text, at, len(text), max(leaf, 1))

    def _encode(self, text: str, start: int, end: int, leaf: int) -> list[int]:
        if end - start <= leaf:
            return self._encoding.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle, leaf),
                          self._encode(text, middle, end, leaf))

    def _join(self, text: str, start: int, middle: int, end: int,
              left: list[int], right: list[int]) -> list[int]:
        width = FIRST_WINDOW
        while True:
            low, high = max(start, middle - width), min(end, middle + width)
            before = [m.start() for m in STABLE_CUT.finditer(text, max(low, start + 1), middle)
                      if m.start() < middle]
            after = STABLE_CUT.search(text, middle + 1, high)
            if (before or low == start) and (after or high == end):
                break
            width *= 2
        low = before[-1] if before else start
        high = after.start() if after else end
        kept = self._tokens_within(reversed(left), text[low:middle])
        skipped = self._tokens_within(right, text[middle:high])
        window = self._encoding.encode_ordinary(text[low:high])
        return left[:len(left) - kept] + window + right[skipped:]

    def _tokens_within(self, ids: Iterator[int] | list[int], text: str) -> int:
        """How many of the ids, from the first on, spell a text that ends at a token's end."""
        left, count = len(text.encode()), 0
        for token in ids:
            if left <= 0:
                break
            left, count = left - self._length[token], count + 1
        return count

    def decode(self, ids: list[int], leaf: int = LEAF_IDS) -> bytes:
        """The bytes that ids spell, concatenated up a tree of halves."""
        if len(ids) <= max(leaf, 1):
            return self._encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle], leaf) + self.decode(ids[middle:], leaf)


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def _shared_vocabulary(spark: SparkSession, ranks_path: str):
    """The rank file's content (about a megabyte) on every executor."""
    with open(ranks_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """``(doc_id, tokens)`` of every row; a missing or empty text has no tokens.

    Ids may repeat or be missing and are passed on.  Other columns are not
    read.  An empty table gives no rows.
    """
    ranks = _shared_vocabulary(docs.sparkSession, ranks_path)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            for part in _few_rows(batch):
                tokens = pa.array([vocabulary.encode(text.as_py()) for text in part.column(1)],
                                  pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), tokens], ["doc_id", "tokens"])

    rows = _texts(docs, id_column, text_column)
    return rows.mapInArrow(of_batches, f"doc_id {rows.schema[0].dataType.simpleString()}, tokens array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, tokens)``; missing tokens give an empty text."""
    ranks = _shared_vocabulary(encoded.sparkSession, ranks_path)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            texts = [vocabulary.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(
        of_batches, f"doc_id {kind}, text binary").withColumn("text", F.col("text").cast("string"))


def round_trip(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Digests of every text's ids and of the bytes that they decode to.

    Encodes and decodes in one pass, so that neither ids nor texts have to be
    kept to audit a vocabulary: ``ids_sha256`` covers the decimal ids joined by
    commas, ``decoded_sha256`` equals the digest of the text's UTF-8 bytes.
    Rows are treated as in :func:`encode`.
    """
    ranks = _shared_vocabulary(docs.sparkSession, ranks_path)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for text in batch.column(1):
                ids = vocabulary.encode(text.as_py())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                of_texts.append(hashlib.sha256(vocabulary.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = _texts(docs, id_column, text_column)
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        of_batches, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _few_rows(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that the ids of only a few texts are held at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents, and return counts and digests."""
    return round_trip(read_table(spark, tables_dir, "documents"), _default_ranks())


def document_tokens(docs: DataFrame) -> DataFrame:
    """The token ids of documents, ready to be packed for training."""
    return encode(docs, _default_ranks())
