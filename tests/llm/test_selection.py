"""Mixing, shards, licenses, secrets, toxicity and the pipeline on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import licenses, mixing, secrets, sharding, toxicity

# Made-up secrets, for these tests only.
KEY = "AKIA" + "Q7ZX2M4LPN8RT5VW"
HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
TOKEN = "q7Zp2xV9Lm4Kt8Rw1Ny6Bc3Hd5"


def test_targets_fill_up_small_sources_and_share_the_rest(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "é": 0, None: 90, "d": 2000}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    names = ["a", "b", "c", "d", "é", None]
    share = dict(zip(names, [5, 2, 1, 5, 2, 1]))
    full: set = set()
    while True:  # share out, stop what is above three times its size, share the excess again
        rest = sum(sizes.values()) - sum(3 * sizes[n] for n in full)
        level = rest / sum(share[n] for n in names if n not in full)
        above = {n for n in names if n not in full and level * share[n] > 3 * sizes[n]}
        if not above:
            break
        full |= above
    want = {n: 3 * sizes[n] if n in full else level * share[n] for n in names}
    assert got == pytest.approx(want) and sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_mix_takes_whole_epochs_first_and_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", "hot", "hot", "hot", None]), " ".join(["word"] * rng.randint(0, 40)), 1)
            for i in range(3000)] + [(9000, "a", None, 1), (9001, "a", "\x0b\xa0 x\ty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, bucket int")
    got = mixing.mix(docs.repartition(5)).toPandas().set_index("doc_id")
    again = mixing.mix(docs.coalesce(1)).toPandas().set_index("doc_id")
    assert (got["copies"] == again["copies"].reindex(got.index)).all()
    sources = {i: s for i, s, *_ in rows}
    assert got.loc[9000, "size"] == 0 and got.loc[9001, "size"] == 3
    for _, part in got.groupby([str(sources[i]) for i in got.index]):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 5
        assert part["source_size"].iloc[0] == part["size"].sum()
        words = part[part["size"] > 0]
        assert words["copies"].max() <= 3 and words["copies"].max() - words["copies"].min() <= 1
    taken = mixing.mixed(docs)
    assert taken.columns == docs.columns and taken.count() == got["copies"].sum()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_quality_is_learned_from_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = mixing.fit_quality(docs, labels.where(~held_out))
    found = mixing.traits(F.col("text"))
    judged = docs.where("text <> ''").join(labels.where(held_out), "doc_id").select(
        "quality", *[c.alias(name) for name, c in found.items()]).select("quality", model.probability().alias("p")).toPandas()
    ranks, good = judged["p"].rank(), judged["quality"] == 1
    above = ranks[good].sum() - good.sum() * (good.sum() + 1) / 2
    assert above / (good.sum() * (~good).sum()) > 0.9  # share of pairs of a good and a bad text in the right order
    nothing = mixing.fit_quality(docs, labels.limit(0))
    assert {r.p for r in spark.range(2).select(*[F.lit(None).cast("double").alias(n) for n in found]).select(
        nothing.probability().alias("p")).collect()} == {0.5}


def test_a_partial_draw_takes_the_smallest_weighted_keys(spark):
    # Texts of ten words each: prose and made-up junk.
    texts = ["only good words are found in this text of ten", "$$ ## 11 %% $$ ## 22 %% $$ ##"]
    docs = spark.createDataFrame([(i, texts[i % 2], "abc"[i % 3]) for i in range(6000)], "doc_id long, text string, source string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = mixing.fit_quality(docs, labels)
    got = mixing.mix(docs, model).toPandas().set_index("doc_id")
    uniform = docs.select("doc_id", ((F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(mixing.SEED)), 11) + 0.5)
                                     / 2.0 ** 53).alias("u")).toPandas().set_index("doc_id")["u"]
    for source in range(3):
        part = got[got.index % 3 == source]
        epochs, rest = divmod(part["target"].iloc[0] / 10, len(part))
        key = -np.log(uniform[part.index]) / np.where(part.index % 2 == 0, 4, 1)
        drawn = set(key.sort_values().index[:round(rest)])
        assert part["copies"].to_dict() == {i: int(epochs) + (i in drawn) for i in part.index}


def test_permutation_is_one_to_one_and_invertible():
    for rows in (1, 2, 3, 17, 1000, 4097):
        permutation = sharding.Permutation(rows, seed=3)
        places = permutation.places(np.arange(rows))
        assert sorted(places) == list(range(rows))
        assert permutation.numbers(places).tolist() == list(range(rows))
    assert sharding.Permutation(4097, 3).places(np.arange(9)).tolist() == places[:9].tolist()
    assert sharding.Permutation(4097, 4).places(np.arange(9)).tolist() != places[:9].tolist()


def test_shards_are_even_gapless_and_computable(spark, tmp_path):
    docs = spark.createDataFrame([(i * 7, f"t{i % 5}", "old") for i in range(1000)],
                                 "doc_id long, text string, shard string")
    sharded = sharding.to_shards(docs.repartition(6), shards=7, seed=5)
    rows = sharded.toPandas().sort_values("doc_id")
    places = sharding.Permutation(1000, 5).places(np.arange(1000))
    assert (rows["shard"] == places % 7).all() and (rows["slot"] == places // 7).all()
    assert rows.groupby("shard").size().agg(["min", "max"]).tolist() == [142, 143]
    sharding.write_shards(sharded, f"{tmp_path}/shards", rows_per_file=50)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == 1000 and back.where("shard = 3").agg(F.max("slot")).first()[0] in (141, 142)
    repeated = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, "b")], "doc_id long, text string")
    assert {(r.shard, r.slot) for r in sharding.to_shards(repeated, 2).collect()} == {(0, 0), (0, 1), (1, 0), (1, 1)}
    assert sharding.to_shards(docs.limit(0)).count() == 0


def test_license_statements_are_confirmed_word_by_word(spark):
    texts = [
        "Intro.\nLicensed under the Apache License, Version 2.0.\nMore.",
        "Licensed under the Apache License, Version 1.1.",
        "released under the MIT license. And released under the MIT License",
        "A driving licence is needed to drive.", "License", "", None,
        "x\n" + " ".join(next(w.text for w in licenses.WORDINGS if len(w.text) > 200).split()).replace("hereby", "here"),
        "This work is licensed under the GNU General Public License, version 3.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_statements(docs).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in found] == [
        (0, "Apache-2.0"), (2, "MIT"), (2, "MIT"), (7, "MIT"), (8, "GPL-3.0"), (9, "LGPL-3.0")]
    assert texts[0][found[0].start:found[0].end] == "Licensed under the Apache License, Version 2.0"
    assert found[3].differences == ["-hereby", "+here"] and not found[4].differences


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """The known shapes by plain scanning."""
    shapes = [(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
              ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(shapes)
                  for m in re.finditer(pattern, text) if len(m.group(group)) >= least)


def test_secrets_of_known_shape_match_a_plain_scan(spark):
    rng = random.Random(6)
    parts = ["token", "PASSWORD", "api_key", "=", ":", " ", "'", '"', "é", "😀", "\x01", "\x02", "\n", KEY, "AKIA12",
             HEX, "abc", "short", "longer-value_1", "$1", "\\"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in secrets.with_spans(docs).collect():
        known = [(s.start, s.kind, s.end) for s in row.spans if s.kind < len(secrets.SHAPES)]
        assert known == base_spans(texts[row.doc_id] or ""), repr(texts[row.doc_id])
    assert secrets.with_spans(docs.limit(0)).count() == 0


def test_random_tokens_are_told_from_words_and_numbers(spark):
    texts = [f"see {TOKEN} there", "an internationalization2 of words_and_names_in_2024", "12345678901234567890",
             "abcdefghijklmnop1234567890", "aaaaaaaaaaaaaaaaaaaaaaaa1", "path/to/some/file/version2/readme"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.with_spans(docs).collect()}
    assert found == {0: [(4, len(secrets.SHAPES), 4 + len(TOKEN))], **{i: [] for i in range(1, len(texts))}}


def test_redaction_leaves_the_rest_of_a_text(spark):
    texts = [f"é token = {HEX} ok {KEY}", "nothing here", None]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars long")
    rows = {r.doc_id: r for r in secrets.redacted(docs).collect()}
    assert rows[0].text == "é [SECRET] ok [SECRET]" and rows[0].n_chars == len(rows[0].text)
    assert rows[1].text == texts[1] and rows[2].text is None


def made_documents(count: int, seed: int) -> list[tuple[str, int]]:
    """Made-up texts, some of them toxic, with their label."""
    rng = random.Random(seed)
    clean = [f"{a}{b}" for a in ("mor", "tel", "san", "vik", "pol") for b in ("ning", "eton", "dal", "ura", "ist")]
    rows = []
    for _ in range(count):
        words, toxic = rng.choices(clean, k=rng.randint(10, 80)), int(rng.random() < 0.2)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice([*toxicity.INSULTS, *toxicity.CONTEMPT]))
        rows.append((" ".join(words), toxic))
    return rows


def test_chain_judges_texts_it_has_not_seen(spark):
    train = [(i, t, y) for i, (t, y) in enumerate(made_documents(900, 1))]
    docs = spark.createDataFrame([(i, t) for i, t, _ in train], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in train] + [(None, 1), (3, None)], "doc_id long, toxic int")
    chain = toxicity.fit_chain(toxicity.labelled_documents(docs, labels))
    assert list(chain.models) == list(toxicity.CATEGORIES)
    held_out = made_documents(500, 2)
    judged = chain.judge([t for t, _ in held_out])
    right = (judged[:, -1] >= toxicity.THRESHOLD) == np.array([y for _, y in held_out], bool)
    assert right.mean() > 0.97 and judged.shape == (500, 3)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 100_000)], "doc_id long, text string")
    assert all(0 <= r[0].toxic < 0.5 for r in odd.select(toxicity.toxicity(F.col("text"), chain)).collect())


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "idiot")], "doc_id long, text string")
    none = toxicity.labelled_documents(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.fit_chain(none) is None
    assert toxicity.without_toxic(docs, none).count() == 1


def test_linear_model_reaches_the_best_penalised_fit():
    rng = np.random.default_rng(4)
    matrix, labels = rng.random((200, 5)) < 0.4, rng.random(200) < 0.3
    rows, features = np.nonzero(matrix)
    model = toxicity.fit_linear(toxicity.Sparse(features, rows, 200), np.zeros((200, 0)), labels.astype(float), 5,
                                penalty=0.01, iterations=3000)

    def loss(weights: np.ndarray, intercept: float) -> float:
        margins = matrix @ weights + intercept
        importance = np.where(labels, toxicity.POSITIVE_WEIGHT, 1.0)
        return float((importance * np.logaddexp(0, np.where(labels, -margins, margins))).mean() + 0.01 * np.abs(weights).sum())

    best = loss(model.stems, model.intercept)
    for _ in range(300):
        moved = model.stems + rng.normal(size=5) * 0.02  # the intercept may only go down
        assert loss(moved, model.intercept - rng.exponential() * 0.02) >= best - 1e-9


def test_pipeline_runs_over_odd_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, odd)
        assert docs.schema.names == before.schema.names, name
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.columns == ["doc_id", "tokens"] and 600 < tokens.count() < 1000
    empty = spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd).count() == 0, name
    assert math.isfinite(tokens.agg(F.sum(F.size("tokens"))).first()[0])
