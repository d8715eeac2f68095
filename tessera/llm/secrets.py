"""Secrets in texts: known shapes, and other tokens that a battery of tests finds random.

Known shapes are assignments to names such as ``password``, cloud access keys
and long hexadecimal runs.  For every other token of letters, digits and a few
signs, the likely encoding is inferred first: the smallest alphabet that holds
it.  Then the symbols of that alphabet have to be equally frequent
(chi-squared) and neighbours uncorrelated (serial correlation), and a runs test
compares how often lower case, upper case and digits take turns, and which
letters they are, with ordinary writing.  The runs tests of a text are judged
together: the expected share of false reports is bounded (Benjamini and
Hochberg), with more allowance for longer tokens, which carry more evidence.

Everything is a column expression, so Spark runs no Python.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Kind, pattern, the group whose length counts, and its least length.
SHAPES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Tokens of 16 or more that hold a digit; the test battery decides.  What has a known shape is passed over.
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
TOKEN = ("|".join(f"(?:{shape})" for _, shape, *_ in SHAPES)
         + rf"|(?<!{_TOKEN_CHARACTER})(?=[A-Za-z+/_-]*[0-9])({_TOKEN_CHARACTER}{{16,}}={{0,2}})", 3, 16)
KINDS = (*(kind for kind, *_ in SHAPES), "random")
# The share of false reports that the runs tests of a text may make.
FALSE_SHARE = 0.001
# How often neighbours in words, names and numbers differ in case or kind.
ORDINARY_CHANGES = 0.2
# Normal quantiles beyond which a token is not random: 1 in 1000.
UNEVEN, CORRELATED = 3.09, 3.29
REDACTED = "[SECRET]"
# Matches are collected in blocks of this many, so that time grows with their number and not its square.
BLOCK = 256

_SPAN = "struct<start:int,kind:int,end:int,value:string>"
_UPPER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Patterns of encodings and their symbols, the smallest alphabet first.
_ENCODINGS = (("^[0-9a-f]+$", _DIGITS + "abcdef"), ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
              ("^[A-Z2-7]+$", _UPPER + "234567"), ("^[a-z2-7]+$", _UPPER.lower() + "234567"),
              ("^[0-9a-z]+$", _UPPER.lower() + _DIGITS), ("^[0-9A-Z]+$", _UPPER + _DIGITS))
_LETTERS_DIGITS = _UPPER + _UPPER.lower() + _DIGITS
# Rough shares of the letters a to z in European writing, in thousandths.
_LETTER_SHARES = (85, 15, 30, 45, 150, 12, 16, 35, 75, 4, 8, 50, 27, 80, 60, 22, 6, 68, 70, 70, 40, 11, 11, 4, 10, 6)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often lambdas inside refer to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                       lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def _length(part: Column) -> Column:
    return F.char_length(F.substring_index(part, "\x02", 1))


def _matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches from left to right, in characters; too short ones are dropped.

    Matches are fenced off by a control character and the text is split there:
    every second part is a match, and lengths add up to positions, first of
    whole blocks of parts, then within each.
    """
    def add(state: Column, part: Column) -> Column:
        value, end = F.substring_index(part, "\x02", -1), state["at"] + _length(part)
        span = F.struct(state["at"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        value.alias("value"))
        long_enough = state["inside"] & (F.char_length(value) >= least)
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(long_enough, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    none = F.expr(f"cast(array() as array<{_SPAN}>)")

    def within(block: Column, start: Column) -> Column:
        # Blocks have an even number of parts, so each begins outside a match.
        state = F.struct(start.alias("at"), F.lit(False).alias("inside"), none.alias("found"))
        return F.aggregate(block, state, add, lambda s: s["found"])

    def starts(blocks: Column) -> Column:
        return F.aggregate(blocks, F.array(F.lit(0)), lambda found, block: F.concat(found, F.array(
            F.element_at(found, -1) + F.aggregate(block, F.lit(0), lambda total, part: total + _length(part)))))

    def spans(parts: Column) -> Column:
        many = _with(_in_blocks(parts), lambda blocks: F.flatten(F.zip_with(
            blocks, F.slice(starts(blocks), 1, F.size(blocks)), within)))
        return F.when(F.size(parts) == 1, none).when(F.size(parts) <= BLOCK, within(parts, F.lit(0))).otherwise(many)

    return _with(F.split(F.regexp_replace(text, pattern, f"\x01$0\x02${group}\x01"), "\x01"), spans)


def _measured(token: Column) -> Column:
    """A token with its length, the symbols of its likely encoding, and its letters and digits."""
    plain = F.regexp_replace(token["value"], "[^A-Za-z0-9]", "")
    symbols = F.lit(_LETTERS_DIGITS)
    for pattern, of_encoding in reversed(_ENCODINGS):
        symbols = F.when(plain.rlike(pattern), F.lit(of_encoding)).otherwise(symbols)
    return F.struct(token.alias("span"), symbols.alias("symbols"), plain.alias("plain"),
                    F.char_length(plain).cast("double").alias("n"))


def _coded(token: Column) -> Column:
    """Add each character's number in the encoding, its class (digit, lower or upper case) and how usual it is."""
    characters = F.filter(F.split(token["plain"], ""), lambda c: c != "")
    usual = F.array(*[F.lit(math.log(share / 1000)) for share in _LETTER_SHARES], *[F.lit(math.log(0.1))] * 10)
    return F.struct(
        token["span"].alias("span"), token["symbols"].alias("symbols"), token["plain"].alias("plain"),
        token["n"].alias("n"),
        F.transform(characters, lambda c: F.position(c, token["symbols"]).cast("double")).alias("codes"),
        F.transform(characters, lambda c: F.when(c <= "9", 0).when(c <= "Z", 1).otherwise(2)).alias("classes"),
        _total(F.transform(characters, lambda c: F.get(
            usual, F.position(F.lower(c), F.lit(_UPPER.lower() + _DIGITS)) - 1))).alias("usual"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _tested(token: Column) -> Column:
    """The span, the runs test's p-value, and whether the other tests let it pass as random."""
    n, codes, classes = token["n"], token["codes"], token["classes"]
    rest = F.greatest(F.size(codes) - 1, F.lit(0))
    # Chi-squared against equal frequencies, as a normal deviate (Wilson and Hilferty).
    squares = _total(F.transform(F.split(token["symbols"], ""), lambda c: F.pow(
        n - F.char_length(F.replace(token["plain"], c, F.lit(""))), F.lit(2.0))))
    free = F.char_length(token["symbols"]) - 1
    chi = (free + 1) * squares / n - n
    uneven = (F.cbrt(F.greatest(chi, F.lit(0.0)) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    # Correlation of neighbours, times the root of the length.
    mean = _total(codes) / n
    spread = _total(F.transform(codes, lambda x: (x - mean) * (x - mean)))
    together = _total(F.zip_with(F.slice(codes, 1, rest), F.slice(codes, 2, rest),
                                 lambda x, y: (x - mean) * (y - mean)))
    correlated = F.coalesce(F.try_divide(together, spread), F.lit(1.0)) * F.sqrt(n)
    # How much likelier the encoding gives the token than ordinary writing does, where one class mostly goes on
    # and letters have their usual shares.  Ordinary writing reaches a ratio of r once in r times at most.
    changes = _total(F.zip_with(F.slice(classes, 1, rest), F.slice(classes, 2, rest),
                                lambda x, y: F.when(x != y, 1.0).otherwise(0.0)))
    ordinary = (token["usual"] + changes * math.log(ORDINARY_CHANGES / 2)
                + (rest - changes) * math.log(1 - ORDINARY_CHANGES))
    ratio = -n * F.log(F.char_length(token["symbols"]).cast("double")) - ordinary
    p = F.least(F.lit(1.0), (len(_ENCODINGS) + 1) * F.exp(-F.greatest(ratio, F.lit(0.0))))
    return F.struct(token["span"].alias("span"), n.alias("n"), p.alias("p"),
                    ((uneven < UNEVEN) & (F.abs(correlated) < CORRELATED)).alias("even"))


def _searched(docs: DataFrame, text_column: str) -> DataFrame:
    """``(row, spans)``: each row whole, and the secrets of its text."""
    # Fence characters that the text itself may hold become another one that no pattern takes.
    text = F.translate(F.coalesce(F.col(f"`{text_column}`"), F.lit("")), "\x01\x02", "\x03\x03")
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("plain")).select(
        "row", F.concat(*[_matches(F.col("plain"), i, *shape[1:]) for i, shape in enumerate(SHAPES)]).alias("known"),
        _matches(F.col("plain"), len(SHAPES), *TOKEN).alias("tokens"))
    # A token may hold a known shape, or end in the name that a value is assigned to.
    inside = "|".join(shape for _, shape, *_ in SHAPES[1:]) + f"|{SHAPES[0][1].split('[')[0]}=*$"
    others = F.filter("tokens", lambda t: ~t["value"].rlike(inside))
    found = found.select("row", "known", F.transform(others, _measured).alias("tokens"))
    found = found.select("row", "known", F.transform(
        F.filter("tokens", lambda t: t["n"] > 1), _coded).alias("tokens"))
    found = found.select("row", "known", F.transform("tokens", _tested).alias("tokens"))
    # Longer tokens count for more: p-values are divided by relative length.
    mean = _total(F.transform("tokens", lambda t: t["n"])) / F.size("tokens")
    found = found.select("row", "known", F.transform("tokens", lambda t: F.struct(
        t["span"].alias("span"), t["even"].alias("even"), (t["p"] * mean / t["n"]).alias("p"))).alias("tokens"))
    bound = F.array_max(F.transform(
        F.array_sort(F.transform("tokens", lambda t: t["p"])),
        lambda p, i: F.when(p <= (i + 1) * FALSE_SHARE / F.size("tokens"), p).otherwise(-1.0)))
    found = found.select("row", "known", "tokens", bound.alias("bound"))
    random = F.transform(F.filter("tokens", lambda t: t["even"] & (t["p"] <= F.col("bound"))),
                         lambda t: t["span"])
    spans = F.transform(F.concat("known", random), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("row", F.array_sort(spans).alias("spans"))


def with_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows with a column ``spans``: start, kind, end; it takes the place of a column of that name.

    ``kind`` is a position in ``KINDS``; start and end count characters, the
    end excluded; spans are in the order of start, then kind.  A missing or
    empty text has none, and texts of any length are searched whole.  All rows
    and other columns are kept as they are; an empty table stays empty.
    """
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != "spans"]
    return _searched(docs, text_column).select(*kept, "spans")


def _written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets in all documents: counts by known shape, and all spans."""
    found = with_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["kind"] < len(SHAPES))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{shape[0]}")
              for i, shape in enumerate(SHAPES)]
    return found.select("doc_id", "spans").select(
        "doc_id", *counts, F.sha2(_written(known), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def _blacked_out(text: Column, spans: Column) -> Column:
    """The text with a mark for each span; what overlaps the span before goes with it.

    The text is cut where blocks of spans end, so that no span is looked for
    from the start of a long text.
    """
    def until(block: Column) -> Column:
        return F.array_max(F.transform(block, lambda s: s["end"]))

    def cut(block: Column, start: Column) -> Column:
        here = F.substring(text, start + 1, F.greatest(until(block) - start, F.lit(0)))

        def add(state: Column, span: Column) -> Column:
            gap = F.substring(state["here"], state["at"] - state["start"] + 1, span["start"] - state["at"])
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"), state["start"].alias("start"), state["here"].alias("here"),
                F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(REDACTED)))
                .otherwise(state["out"]).alias("out"))

        begin = F.struct(start.alias("at"), start.alias("start"), here.alias("here"), F.lit("").alias("out"))
        return F.aggregate(block, begin, add, lambda s: s["out"])

    def all_cut(blocks: Column) -> Column:
        # Where each block begins: the farthest end of the blocks before it.
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda found, block: F.concat(
            found, F.array(F.greatest(F.element_at(found, -1), until(block)))))
        return _with(ends, lambda ends: F.concat(
            F.array_join(F.zip_with(blocks, F.slice(ends, 1, F.size(blocks)), cut), ""),
            F.substring(text, F.element_at(ends, -1) + 1, F.char_length(text))))

    return _with(_in_blocks(spans), all_cut)


def redacted(docs: DataFrame) -> DataFrame:
    """Documents with every secret in ``text`` replaced by a mark; ``n_chars``, if there, follows the text.

    All rows and other columns stay as they are.
    """
    rows = _searched(docs, "text")
    has_any, text = F.size("spans") > 0, F.col("row.text")
    rows = rows.select("row", has_any.alias("has_any"), F.when(
        has_any, _blacked_out(text, F.col("spans"))).otherwise(text).alias("clean"))
    replaced = {"text": F.col("clean"), "n_chars": F.when(
        F.col("has_any"), F.char_length("clean").cast("long")).otherwise(F.col("row.n_chars"))} if "n_chars" in docs.columns else {
        "text": F.col("clean")}
    return rows.select(*[replaced.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
