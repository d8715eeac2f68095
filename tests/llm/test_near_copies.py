"""Near copies, components and neighbours against brute force on small rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tessera.llm import neighbours, simhash
from tessera.llm.components import connected_components


def reachable(nodes, links) -> dict:
    """The smallest node that each node reaches."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    links += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)]
    frame = spark.createDataFrame([*links, (5, 5), (None, 7), (7, None), links[0]], "a long, b long")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    want = reachable({n for link in links for n in link}, links)
    assert got == {n: low for n, low in want.items() if n != low}
    assert connected_components(frame.limit(0)).count() == 0


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(300)]
    texts = [None, "", "  \n", "One two", "ONE TWO", "one\x0btwo", "é É"]
    for _ in range(25):  # texts of a group differ in a few words
        base = rng.choices(words, k=rng.choice([5, 60, 400]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs.repartition(3)).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = reachable(range(len(texts)), links)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == dict(enumerate(prints))
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    a, b, c, d = ("alpha beta gamma delta epsilon", "one two three four five six", "red green blue white", "lone words")
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (None, a, "x"),  # one group, its id repeated
            (1, b, "x"), (3, b, "x"), (4, b, "x"),                               # other texts under the same id
            (4, c, "x"), (None, d, "x"), (None, d, "x"), (5, None, "x"), (6, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    kept = simhash.keep_one_of_each(docs.repartition(4))
    assert kept.columns == docs.columns
    found = kept.collect()
    assert sorted(((r.doc_id or 0, r.text or "") for r in found)) == [(0, d), (1, a), (1, b), (4, c), (5, "")]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_tile_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    near = rng.integers(0, 2**63, dtype=np.uint64) ^ (np.uint64(1) << rng.integers(0, 64, 150, dtype=np.uint64))
    tile = np.unique(np.append(near, rng.integers(0, 2**63, 150, dtype=np.uint64)))
    left, right = simhash.tile_links(tile, tile, 4)
    pairs = [(i, j) for i in range(len(tile)) for j in range(i) if int(tile[i] ^ tile[j]).bit_count() <= 4]
    assert reachable(range(len(tile)), list(zip(left, right))) == reachable(range(len(tile)), pairs)
    assert len(left) < 3 * len(tile) < len(pairs)


def test_neighbours_reach_nine_tenths_and_are_ranked_exactly(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))
    matrix[50:80] = matrix[50]
    vectors = [row.tolist() for row in matrix]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0], [float("inf")] * 24]
    frame = spark.createDataFrame([*enumerate(vectors), *((5000 + i, v) for i, v in enumerate(odd))],
                                  "vec_id long, embedding array<double>")
    queries = frame.where("vec_id % 60 = 0 or vec_id >= 5000")
    found = neighbours.nearest_neighbours(frame.repartition(3), queries).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 60)) and (found.groupby("query_id").size() == 20).all()
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        scores = matrix @ matrix[query]
        assert np.allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        assert rows.vec_id.tolist() == sorted(rows.vec_id, key=lambda i: (-rows.score[rows.vec_id == i].iloc[0], i))
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:20]) & set(rows.vec_id))
    assert hits >= 0.9 * len(found)
    few = frame.where("vec_id < 5")
    assert neighbours.nearest_neighbours(few, few).count() == 20
    assert neighbours.nearest_neighbours(frame.limit(0), queries).count() == 0


def test_agreement_ranks_as_the_footrule_does():
    rng = np.random.default_rng(3)
    orders = np.array([rng.permutation(12)[:5] for _ in range(40)], np.int16)
    found = neighbours.agreement(orders, orders[:6], 12)
    places = np.full((40, 12), 5)
    np.put_along_axis(places, orders.astype(int), np.arange(5)[None], axis=1)
    footrule = np.abs(places[:6, None] - places[None]).sum(axis=2)
    assert (footrule + 2 * found == footrule[0, 0] + 2 * found[0, 0]).all()
