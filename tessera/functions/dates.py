"""Strict parsing of date strings.

A string is a date only when, after removing surrounding white space, it has
the expected shape (four-digit year, one- or two-digit month and day, the
given separator and order) and names a real calendar day.  Anything else,
including empty strings and other patterns, gives NULL; parsing never fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import strip_ws

_DAY_US = 86_400_000_000  # microseconds per day

# Accepted layouts: the shape each trimmed string must match and the pattern
# Spark parses it with.
LAYOUTS = {
    "iso": (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    "us": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    "day_first": (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
}


def parse_date(c: Column, layout: str) -> Column:
    """The date a string names in the given layout, else NULL."""
    shape, pattern = LAYOUTS[layout]
    s = strip_ws(c)
    return F.when(s.rlike(shape), F.try_to_date(s, pattern))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_US).cast("int"))
