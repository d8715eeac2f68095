"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from tessera.sources.tables import RAW_TABLES


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise_value(v):
    """One form for each value; NULL stays None and NaN becomes the text "NaN"."""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, datetime.datetime):
        utc = v if v.tzinfo else v.replace(tzinfo=datetime.timezone.utc)
        return (utc - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) // datetime.timedelta(microseconds=1)
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_normalise_value(x) for x in v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((1, f"{round(float(v), 6):.6f}"))
        else:
            key.append((2, repr(v)))
    return key


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, tables_dir: str, rel: float = 1e-9) -> None:
    """The Spark result and the statement's have the same columns and, in any order, the same rows."""
    cols = df.columns
    got = [tuple(map(_normalise_value, row)) for row in df.collect()]
    table = duckdb_connection(tables_dir).execute(sql).to_arrow_table()
    assert cols == table.column_names, f"columns differ: {cols} vs {table.column_names}"
    expected = [tuple(map(_normalise_value, row)) for row in zip(*(c.to_pylist() for c in table.columns))]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    for g, e in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel), f"column {c}: {a!r} vs {b!r}\nrow {g}\nvs  {e}"
