"""Token counts of texts under a SentencePiece BPE model, huge texts included.

Long texts are encoded in overlapping chunks with token offsets.  Where both
encodings of an overlap hold the same token at the same place, one is left
and the other entered behind that token.  This is exact: BPE gives a sequence
of tokens if and only if it gives each neighbouring pair, and every pair of
the spliced sequence stands next to each other in one of the two encodings.
Overlaps without such a token are widened, at last to the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 4096
OVERLAP_CHARS = 64
TOKEN_LIMIT = 4096
SPACE_MARK = "▁"


class PieceCounter:
    """Counts the tokens of a BPE model whose normalizer leaves texts as they are."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._length = [
            1 if self._model.is_byte(i) else _length(self._model.id_to_piece(i))
            for i in range(self._model.get_piece_size())]

    def _encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)

    def count(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        """Tokens of a text, without begin and end tokens."""
        if len(text) <= chunk:
            return len(self._encode(text))
        start, end = 0, chunk
        ids, entered, total = self._encode(text[:end]), 0, 0
        while end < len(text):
            shared, following, splice = overlap, [], None
            next_end = min(len(text), end + chunk - overlap)
            while splice is None and end - shared > start:
                following = self._encode(text[end - shared:next_end])
                splice = self._common_boundary(ids, following, _length(text[end - shared:end]), entered)
                next_start, shared = end - shared, 2 * shared
            if splice is None:
                return len(self._encode(text))
            left, right = splice
            total += left - entered
            start, end, ids, entered = next_start, next_end, following, right
        return total + len(ids) - entered

    def _common_boundary(self, ids: list[int], following: list[int], shared: int,
                         entered: int) -> tuple[int, int] | None:
        """Behind which token of each encoding to change over; offsets count from the overlap's start."""
        places, at, i = {}, shared, len(ids)
        while i > entered:
            i -= 1
            at -= self._length[ids[i]]
            if at < 0:
                break
            places[at] = i
        at = -1  # the model puts a space before each text
        for j, token in enumerate(following):
            if at >= shared:
                break
            if at in places and ids[places[at]] == token:
                return places[at] + 1, j + 1
            at += self._length[token]
        return None


def _length(text: str) -> int:
    """Bytes of a text in which spaces and the model's marks for them count alike."""
    return len(text.replace(SPACE_MARK, " ").encode())


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every row.

    A missing text counts as empty: no bytes, no tokens.  Ids may repeat or be
    missing and are passed on.  Other columns are not read.  An empty table
    gives no rows.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"),
                       F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of all documents."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return token_counts(read_table(spark, tables_dir, "documents"), model)
