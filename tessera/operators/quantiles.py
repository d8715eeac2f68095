"""Exact and approximate order statistics of many columns at once.

Exact quantiles are needed for outlier fences (interpolated quartiles) and for
median fills (the lower median, an observed value).  Spark's exact
``percentile`` keeps every distinct value of a column in one aggregation
buffer, which does not survive a large table.  Instead the value at a rank is
guessed and confirmed in rounds, each of two aggregates:

1. a sketch of the values that can still have the rank proposes the value at
   the rank and one on either side of it;
2. the table is counted against the proposals: how many values are below each,
   and how many are at most as large.

A proposal whose counts enclose the rank is the exact value.  Otherwise the
counts tell between which proposals it lies, and the next round looks only
there, at some thousandth of the values.  Repeated values end the search
early.  Only sketches and counts leave a task, never rows, at any table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.missing import double_sql, present, present_sql

# Relative accuracy of the sketches; their size is bounded by it.
DEFAULT_ACCURACY = 10_000


def present_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Number of values that are neither NULL nor NaN, per column."""
    row = df.selectExpr(*[f"count({present_sql(df, c, as_double=False)}) AS n{i}"
                          for i, c in enumerate(columns)]).first()
    return {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}


class _Search(NamedTuple):
    """A rank and the values it lies between, both excluded; ``below`` counts those up to ``low``."""
    column: str
    rank: int
    low: float | None
    high: float | None
    below: int
    inside: int


def _proposals(df: DataFrame, searches: list[_Search], accuracy: int) -> list[list[float]]:
    """For each search, values near its rank among those still in question.

    Searches of the same column and range share one sketch.
    """
    shares: dict[tuple, list[float]] = {}
    for s in searches:
        at = (s.rank - s.below) / s.inside
        shares.setdefault((s.column, s.low, s.high), []).extend(
            min(1.0, max(0.0, at + off / accuracy)) for off in (-3, 0, 3))
    sketches = []
    for (column, low, high), wanted in shares.items():
        value = present_sql(df, column)
        limits = ([f"{value} > {double_sql(low)}"] if low is not None else []) + (
            [f"{value} < {double_sql(high)}"] if high is not None else [])
        if limits:
            value = f"CASE WHEN {' AND '.join(limits)} THEN {value} END"
        listed = ", ".join(map(double_sql, wanted))
        sketches.append(f"percentile_approx({value}, array({listed}), {int(accuracy)}) AS s{len(sketches)}")
    found = {key: iter(values) for key, values in zip(shares, df.selectExpr(*sketches).first())}
    return [sorted({next(found[(s.column, s.low, s.high)]) for _ in range(3)}) for s in searches]


def values_at_ranks(df: DataFrame, wanted: dict[str, Iterable[int]],
                    counts: dict[str, int] | None = None,
                    accuracy: int = DEFAULT_ACCURACY) -> dict[tuple[str, int], float]:
    """Exact value at each 1-based rank of the present values of each column."""
    if counts is None:
        counts = present_counts(df, list(wanted))
    searches = [_Search(c, rank, None, None, 0, counts[c])
                for c, ranks in wanted.items() for rank in sorted(set(map(int, ranks)))
                if 1 <= rank <= counts[c]]
    found = {}
    while searches:
        proposals = _proposals(df, searches, accuracy)
        asked = sorted({(s.column, value) for s, values in zip(searches, proposals) for value in values})
        tallies = []
        for i, (column, value) in enumerate(asked):
            present_value = present_sql(df, column)
            tallies += [f"count_if({present_value} < {double_sql(value)}) AS l{i}",
                        f"count_if({present_value} <= {double_sql(value)}) AS u{i}"]
        row = df.selectExpr(*tallies).first()
        tally = {key: (row[f"l{i}"], row[f"u{i}"]) for i, key in enumerate(asked)}
        open_searches = []
        for s, values in zip(searches, proposals):
            low, high, below, up_to = s.low, s.high, s.below, s.below + s.inside
            for value in values:
                less, at_most = tally[(s.column, value)]
                if less < s.rank <= at_most:
                    found[(s.column, s.rank)] = value
                    break
                if at_most < s.rank:
                    low, below = value, at_most
                elif less < up_to:
                    high, up_to = value, less
            else:
                open_searches.append(_Search(s.column, s.rank, low, high, below, up_to - below))
        searches = open_searches
    return found


def interpolated_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                           accuracy: int = DEFAULT_ACCURACY
                           ) -> dict[str, tuple[int, list[float | None]]]:
    """Quantiles by linear interpolation at position (n - 1) p of sorted values.

    Returns ``{column: (n, [q for each p])}``; quantiles are None when n = 0.
    """
    counts = present_counts(df, columns)
    wanted: dict[str, list[int]] = {}
    for c in columns:
        n = counts[c]
        ranks = []
        for p in probs:
            if n:
                pos = (n - 1) * p
                lo = math.floor(pos)
                ranks += [lo + 1, min(lo + 2, n)]
        wanted[c] = ranks
    at = values_at_ranks(df, wanted, counts, accuracy)
    out = {}
    for c in columns:
        n = counts[c]
        qs: list[float | None] = []
        for p in probs:
            if not n:
                qs.append(None)
                continue
            pos = (n - 1) * p
            lo = math.floor(pos)
            frac = pos - lo
            a, b = at[(c, lo + 1)], at[(c, min(lo + 2, n))]
            qs.append(a + (b - a) * frac if frac else a)
        out[c] = (n, qs)
    return out


def lower_medians(df: DataFrame, columns: Sequence[str],
                  accuracy: int = DEFAULT_ACCURACY) -> dict[str, tuple[int, float | None]]:
    """The observed value at rank ceil(n / 2) of each column's present values."""
    counts = present_counts(df, columns)
    wanted = {c: [max(1, math.ceil(counts[c] / 2))] for c in columns if counts[c]}
    at = values_at_ranks(df, wanted, counts, accuracy)
    return {c: (counts[c], at.get((c, max(1, math.ceil(counts[c] / 2)))) if counts[c] else None)
            for c in columns}


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each column, one row per column, in one aggregate.

    ``percentile_approx`` keeps a bounded sketch per column, so this is a
    single pass with partial aggregation; the rank error is at most n / accuracy.
    """
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.count(present(df, c)).alias("n"),
                        F.percentile_approx(present(df, c).cast("double"), 0.5, accuracy)
                        .alias("median"))
               for c in columns]
    return (df.agg(F.array(*entries).alias("m"))
            .select(F.explode("m").alias("m")).select("m.*"))
