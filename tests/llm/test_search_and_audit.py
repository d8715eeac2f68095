"""URL rules, lexical search and source divergence against plain computations on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import divergence, lexical, url_rules
from tessera.llm.terms import LETTERS_DIGITS, terms

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
RARE = ("", "\x00", "é", "Ünder", "日本語", "a1b2", "\U0010ffff", "don't", "x_y")


def made_up_texts(count: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [*("the of and to in model data Word TEXT".split()), *RARE, *(f"w{i}" for i in range(60))]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(count)]
    return [*texts, None, "", "!?", texts[0], texts[0], "the " * 3000]


def test_terms_are_not_cut_between_pieces(monkeypatch):
    monkeypatch.setattr("tessera.llm.terms.PIECE_BYTES", 7)
    text = "Some words, andaverylongoneindeed x1-Y2 \xa0é end"
    want = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
    assert [t.decode() for some in terms(text.encode(), LETTERS_DIGITS) for t in some] == want
    assert list(terms(None, LETTERS_DIGITS)) == []


# ------------------------------------------------------------------ URL rules

def expected_verdict(url: str | None, rules) -> tuple:
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.translate(LOWER)
    fitting = [(len(h.split(".")) if h else 0, len(p), h + p, verdict) for h, p, verdict in rules
               if (not h or host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fitting)[2:] if fitting else (None, "allow"))


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is not None, x) for x in r))


def test_nested_rules_against_trying_each(spark):
    rng = random.Random(3)

    def host():
        return ".".join(rng.choice(["com", "example", "a", "b", "é", "", "net", "WWW"]) for _ in range(rng.randint(1, 4)))

    def path():
        return "/" + "".join(rng.choice(["/", "a", "en", "/en/", "\U0010ffff", "\x00"]) for _ in range(rng.randint(0, 4)))

    places = {(host().translate(LOWER) if rng.random() < .95 else "", path()) for _ in range(150)}
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in sorted(places)]
    urls = [(i if i % 7 else None, rng.choice(["http://", "x", "HTTP://"]) + host() + path()
             + rng.choice(["", "?q=://", "#x"])) for i in range(1500)]
    urls += [(1, None), (1, ""), (1, "://"), (2, "http://com"), (3, "http://com?x")]
    urls += [(5, "http://www.example.com/en/a")] * 1500  # one URL on half of all rows
    pages = spark.createDataFrame([(*row, "clash") for row in urls], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judged_urls(pages, table).collect()
    assert in_order(got) == in_order((i, *expected_verdict(url, rules)) for i, url in urls)


def test_url_rules_on_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    none = url_rules.rules_table(spark).limit(0)
    assert [tuple(r) for r in url_rules.judged_urls(pages, none, "block").collect()] == [(1, "a.com", "/x", None, "block")]
    assert url_rules.judged_urls(pages.limit(0), url_rules.rules_table(spark)).count() == 0


def test_url_rules_run_without_python(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    plan = url_rules.judged_urls(pages, url_rules.rules_table(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "MapIn" not in plan


# ------------------------------------------------------------- lexical search

def expected_ranks(texts: dict[int, str | None], items: dict[int, str], best: int) -> list[tuple]:
    def found(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = {i: Counter(found(text)) for i, text in texts.items()}
    n = {i: c.total() for i, c in counts.items()}
    documents, length = sum(v > 0 for v in n.values()), sum(n.values())
    holding = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * n[i] * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(found(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best])]
    return rows


@pytest.mark.parametrize("best, at_once, first", [(5, 1024, 8192), (5, 3, 20), (1000, 7, 1)])
def test_search_against_scoring_every_document(spark, monkeypatch, best, at_once, first):
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical, "FIRST_DOCS", first)
    texts = dict(enumerate(made_up_texts(400, 1)))
    items = dict(enumerate(t or "" for t in made_up_texts(12, 2)))
    docs = spark.createDataFrame([(i, text, 0) for i, text in texts.items()], "doc_id long, text string, score int")
    queries = spark.createDataFrame([*items.items(), (0, items[0]), (99, "unseen"), (98, None)], "item_id long, text string")
    index = lexical.build_index(docs.repartition(5))
    got = [tuple(r) for r in lexical.search(index, queries, best).collect()]
    assert sorted(got) == sorted(expected_ranks(texts, items, best))


def test_search_without_documents_queries_or_ids(spark):
    docs = spark.createDataFrame([(None, "some words"), (None, "some words"), (1, "some"), (2, "other")],
                                 "doc_id long, text string")
    queries = spark.createDataFrame([(1, "words")], "item_id long, text string")
    index = lexical.build_index(docs)
    assert [(r.rank, r.doc_id) for r in lexical.search(index, queries).orderBy("rank").collect()] == [(1, None), (2, None)]
    assert lexical.search(index, queries.limit(0)).count() == 0
    assert lexical.search(lexical.build_index(docs.limit(0)), queries).count() == 0


# ---------------------------------------------------------- source divergence

def expected_divergence(rows, least_docs: int, best: int) -> list[tuple]:
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        holding[lang or ""].update(set(found))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holding[lang].items() if n >= least_docs]
        sources = [s for other, s in counts if other == lang]

        def parts(c):
            return {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}

        p, q = {s: parts(counts[lang, s]) for s in sources}, parts(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            ahead = sorted((q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])
            for part, ranked in (("pair", pairs), ("term", ahead[:best])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return out


@pytest.mark.parametrize("sources, columns", [(256, 4096), (4, 9)])
def test_divergence_against_comparing_every_term(spark, monkeypatch, sources, columns):
    monkeypatch.setattr(divergence, "TILE_SOURCES", sources)
    monkeypatch.setattr(divergence, "TILE_TERMS", columns)
    rng = random.Random(5)
    rows = [(text, rng.choice(["en", "en", "de", None]), rng.choice(["hot"] * 9 + [f"s{i}" for i in range(20)] + [None]))
            for text in made_up_texts(500, 4)] + [(None, "xx", "alone"), ("only here", "yy", "a"), ("", "yy", "b")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, term int")
    got = divergence.source_divergence(docs.repartition(4), least_docs=5, best_terms=10).collect()
    assert sorted(map(tuple, got)) == sorted(expected_divergence(rows, 5, 10))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_empty_quadrants_cost_the_same_as_comparing_them():
    import numpy as np
    rng = np.random.default_rng(1)
    resting = rng.integers(1, 50, 37)
    held = np.zeros((37, 900), bool)
    held[rng.integers(0, 37, 60), rng.integers(0, 300, 60)] = True
    frequencies = np.where(held, rng.integers(50, 900, held.shape), resting[:, None])
    found = divergence.Quadtree(frequencies, held, resting).distances()
    want = np.abs(frequencies[:, None] - frequencies[None]).sum(axis=2)
    above = np.triu_indices(37, 1)
    assert (found[above] == want[above]).all()
