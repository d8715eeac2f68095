"""License wordings, random keys, long white space, mixed lengths and the digests of the jobs over documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, licenses, mixing, neighbours, secrets, sharding, token_counts, toxicity

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND"""
NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GNU = """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation; either
# version {} of the License, or (at your option) any later version."""


@pytest.mark.parametrize("license, text", [
    ("MIT", "The code in this repository is released under the MIT License."),
    ("MIT", "License: MIT"), ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file'),
    ("GPL-2.0", GNU.format("", 2)), ("GPL-3.0", GNU.format("", 3)), ("LGPL-2.1", GNU.format("Lesser ", 2.1)),
    ("AGPL-3.0", GNU.format("Affero ", 3)), ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("BSD-2-Clause", BSD.format("")), ("BSD-3-Clause", BSD.format(NO_ENDORSEMENT)),
    ("ISC", """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"),
])
def test_common_license_wordings_are_found_within_other_words(license, text):
    found = licenses.LicenseScanner().scan(f"A made-up project with words before it. {text} And some words follow here.")
    assert [f.license for f in found] == [license]


def test_other_uses_of_the_cues_are_no_licenses(spark):
    texts = ["He lost his driving license.", "Works in the public domain are free.", "The license fee of version 3 is due.",
             "They sell free software, mit freundlichen Grüßen."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert licenses.license_statements(docs).count() == 0 == licenses.license_statements(docs.limit(0)).count()


# ------------------------------------------------------------------------ secrets

# Made-up keys, drawn at random by the test.
ALPHABETS = {"base32": string.ascii_uppercase + "234567", "lower": string.ascii_lowercase + string.digits,
             "hex": "0123456789abcdef", "base62": string.ascii_letters + string.digits}


def test_random_keys_of_every_alphabet_are_found_and_ordinary_tokens_left_alone(spark):
    rng = random.Random(8)
    rows = [(f"{name} {length}", f"see {''.join(rng.choices(symbols, k=length))} there")
            for name, symbols in ALPHABETS.items() for length in (20, 31, 48) for _ in range(60)]
    keys = spark.createDataFrame(rows, "kind string, text string")
    found = secrets.with_spans(keys).groupBy("kind").agg(F.avg((F.size("spans") > 0).cast("int")).alias("share"))
    shares = {r.kind: r.share for r in found.collect()}
    assert all(share >= (0.7 if kind.endswith("20") else 0.9) for kind, share in shares.items()), shares
    words = "report invoice customer production database backup final version meeting summary draft photo".split()
    ordinary = [("x", "_".join(rng.choices(words, k=rng.randint(2, 4))) + rng.choice(["_2024", "-v2", "2", "_20240131"]))
                for _ in range(2000)]
    found = secrets.with_spans(spark.createDataFrame(ordinary, "kind string, text string"))
    assert found.where(F.size("spans") > 0).count() <= 4


def test_time_of_a_text_with_very_many_secrets_grows_with_their_number(spark):
    text = " ".join(f"token=abcdefgh{i}" for i in range(40_000)) + " end"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    clean = secrets.redacted(docs).first()
    assert clean.text == "[SECRET] " * 40_000 + "end" and time.monotonic() - start < 60


def test_redaction_in_blocks_keeps_overlaps_and_other_columns(spark, monkeypatch):
    monkeypatch.setattr(secrets, "BLOCK", 2)
    run = "0123456789abcdef" * 2  # a made-up run that reaches into the name behind it
    texts = [f"é {run}api_key={run} x {run} yé {run} token={run}z", "none", None]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = [tuple(r) for r in secrets.redacted(docs).orderBy("doc_id").collect()]
    assert rows == [(0, "é [SECRET] x [SECRET] yé [SECRET] [SECRET]", "mine"), (1, "none", "mine"), (2, None, "mine")]


# ----------------------------------------------------------- tokens, vectors, toxicity, mix

@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


def test_very_long_white_space_is_encoded(ranks):
    vocabulary = byte_bpe.ByteBpe(open(ranks, "rb").read())
    text = "a" + " " * 5_000_000 + "b"
    ids = vocabulary.encode(text)
    assert vocabulary.decode(ids) == text.encode()
    for gap in (" " * 5000, "\n" * 4999 + " ", " \n" * 3000, "　" * 4100, "\x1c" * 5000):
        for text in (f"word{gap}next", f"{gap}1", f"end{gap}", f"it{gap}'s {gap}\n!"):
            assert vocabulary.encode(text) == vocabulary._encoding.encode_ordinary(text)


def test_vectors_of_another_length_leave_the_rest_alone(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(40)] + [(100, [1.0] * 9), (101, [2.0] * 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id in (0, 100)"), 5).collect()
    near = {q: [(r.vec_id, round(r.score, 9)) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in (0, 100)}
    scores = sorted(((-float(np.dot(rows[0][1], v)), i) for i, v in rows[1:40]))[:5]
    assert near == {0: [(i, round(-s, 9)) for s, i in scores], 100: [(101, 18.0)]}


def test_texts_without_spaces_and_categories_of_the_caller(spark):
    # Made-up labels: texts that hold one phrase are of the category, wherever it stands.
    rng = random.Random(2)
    signs, phrase = "山川田中村上下大小高木林森石水火土金", "坏话坏话"

    def text(bad: int) -> str:
        rest = "".join(rng.choices(signs, k=60))
        return rest[:40] + phrase * bad + rest[40:]

    rows = [(text(i % 3 == 0), int(i % 5 == 0), int(i % 3 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "text string, spam int, `hate speech` int")
    chain = toxicity.fit_chain(labelled, categories=("spam", "hate speech"))
    judged = labelled.select(toxicity.toxicity(F.col("text"), chain)["hate speech"].alias("p"), "hate speech").collect()
    assert np.mean([(p > 0.5) == bool(truth) for p, truth in judged]) > 0.95


def test_mixed_documents_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "some words here", "a", i, i) for i in range(20)],
                                 "doc_id long, text string, source string, _id int, copies int")
    taken = mixing.mixed(docs)
    assert taken.columns == docs.columns and taken.distinct().count() == 20


# -------------------------------------------------------------- digests of the jobs

@pytest.fixture(scope="module")
def documents(spark, odd) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def test_round_trip_digests_of_all_documents(spark, odd, documents, ranks):
    encoding = byte_bpe.ByteBpe(open(ranks, "rb").read())._encoding
    got = {r.doc_id: tuple(r)[1:] for r in byte_bpe.document_round_trip(spark, odd).collect()}
    want = {}
    for i, text in documents.items():
        ids = encoding.encode_ordinary(text)
        want[i] = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                   hashlib.sha256(text.encode()).hexdigest())
    assert got == want


def test_shard_sizes_and_checksums_of_all_documents(spark, odd, documents):
    rows = sharding.document_shards(spark, odd).collect()
    assert {(r.doc_id, r.text_crc32) for r in rows} == {(i, zlib.crc32(t.encode())) for i, t in documents.items()}


def test_token_limits_of_all_documents(spark, odd, documents):
    rows = token_counts.document_token_counts(spark, odd).collect()
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len(t.encode()) for i, t in documents.items()}
    assert all(r.over_limit == (r.n_tokens > 4096) for r in rows)


def test_written_spans_and_digests_of_all_documents(spark, odd, documents):
    shapes = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
              ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    for r in secrets.document_secrets(spark, odd).collect():
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(shapes)
                       for m in re.finditer(pattern, documents[r.doc_id]) if len(m.group(group)) >= least)
        written = [f"{shapes[k][0]}:{start}:{end}" for start, k, end in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == j for _, k, _ in spans) for j in range(3))
        assert set(written) <= set(r.spans.split(",")) | {""}
