"""Tokens, token counts and fingerprints of texts against the libraries and plain rules."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken

from tessera.llm import byte_bpe, fingerprints, token_counts

PIECES = ["a", " ", "   ", "\n", "\t", "'s", "'re", "'", "don't", "123", "，", "。", "中文", "é", "😀", " of", "▁",
          "AAAA", "----", "\x1c", "\x85", "tion"]


def made_texts(count: int = 400) -> list[str]:
    """Random texts, some of a single kind of character, which no white space ever breaks."""
    rng = random.Random(4)
    return ["", " ", "x" * 3000, " " * 700 + "end"] + [
        "".join(rng.choices(rng.sample(PIECES, rng.randint(1, len(PIECES))), k=rng.choice([1, 9, 80, 600])))
        for _ in range(count)]


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)


def test_halves_join_to_the_ids_of_the_whole_text(ranks):
    with open(ranks, "rb") as file:
        vocabulary = byte_bpe.ByteBpe(file.read())
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=vocabulary._encoding._mergeable_ranks)
    for i, text in enumerate(made_texts()):
        ids = vocabulary.encode(text, leaf=(1, 5, 40, 200)[i % 4])
        assert ids == whole.encode_ordinary(text)
        assert vocabulary.decode(ids, leaf=3) == text.encode()


def test_chunks_splice_to_the_count_of_the_whole_text(model):
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as file:
        counter = token_counts.PieceCounter(file.read())
    for i, text in enumerate(made_texts()):
        count = counter.count(text, chunk=(40, 150, 500)[i % 3], overlap=(1, 8, 32)[i % 3])
        assert count == len(whole.encode(text))


def test_encoding_keeps_odd_rows_and_ignores_other_columns(spark, ranks):
    docs = spark.createDataFrame(
        [(1, None, "x"), (1, "", "y"), (None, "two words", None), (2, "two words", "z")],
        "doc_id long, text string, tokens string")
    encoded = byte_bpe.encode(docs, ranks)
    rows = sorted(encoded.collect(), key=str)
    assert [len(r.tokens) for r in rows if r.doc_id == 1] == [0, 0]
    assert sum(r.doc_id is None for r in rows) == 1
    texts = sorted(r.text for r in byte_bpe.decode(encoded, ranks).collect())
    assert texts == ["", "", "two words", "two words"]
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0
    assert byte_bpe.round_trip(docs.limit(0), ranks).count() == 0


def test_token_counts_of_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, 9), (None, "a b", 9), (2, "", 9), (3, "é " * 5000, 9)],
                                 "doc_id long, text string, n_tokens int")
    rows = {r.doc_id: r for r in token_counts.token_counts(docs, model).collect()}
    assert rows[1].n_tokens == rows[1].n_bytes == rows[2].n_tokens == 0
    assert rows[None].n_tokens == 2 and not rows[None].over_limit
    assert rows[3].n_bytes == 15000 and rows[3].over_limit
    assert token_counts.token_counts(docs.limit(0), model).count() == 0


def test_winnowing_takes_the_rightmost_least_hash_of_each_window():
    for text in made_texts(60):
        gram, window = 5, 7
        found = fingerprints.winnow(text, gram, window)
        if not text:
            assert not len(found.hashes)
            continue
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        hashes = fingerprints.gram_hashes(codes, min(gram, len(codes))).tolist()
        assert len(set(hashes)) == len({text[i:i + gram] for i in range(len(hashes))})
        chosen = set()
        for start in range(max(1, len(hashes) - window + 1)):
            part = hashes[start:start + window]
            chosen.add(start + max(i for i, h in enumerate(part) if h == min(part)))
        assert sorted(chosen) == found.positions.tolist()
        assert [hashes[i] for i in sorted(chosen)] == found.hashes.tolist()


def test_texts_that_share_a_passage_share_a_hash():
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    for _ in range(50):
        passage = word(fingerprints.GRAM_CHARS + fingerprints.WINDOW_GRAMS - 1)
        one, other = (fingerprints.winnow(word(90) + passage + word(70)) for _ in range(2))
        assert set(one.hashes.tolist()) & set(other.hashes.tolist())


def test_edited_texts_take_the_next_document_in_any_partitioning(spark):
    texts = [None, "", "abcdef", "xyz", "😀é12345", "abcdef"] * 5
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, slice string")
    for parts in (1, 5):
        rows = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs.repartition(parts)).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            text, after = text or "", texts[(i + 1) % len(texts)] or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            assert rows[3 * i].n_chars == len(text)
            assert rows[3 * i].edited_fingerprint == fingerprints.winnow(edited).digest()
            assert 0 <= rows[3 * i].near_edited <= 1
    no_ids = docs.selectExpr("cast(null as long) AS doc_id", "text")
    assert fingerprints.edit_sensitivity(no_ids).count() == len(texts)
    assert fingerprints.edit_sensitivity(docs.limit(0)).count() == 0
    assert fingerprints.fingerprints(docs).count() == len(texts)
