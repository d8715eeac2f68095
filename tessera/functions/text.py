"""Text expressions: trimming, case keys and list splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (space, tab, line breaks, form feed).
_SURROUNDING_WS = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """The text with surrounding white space removed; NULL stays NULL."""
    return F.regexp_replace(c, _SURROUNDING_WS, "")


def case_key(c: Column) -> Column:
    """A key where case and surrounding white space do not matter."""
    return F.lower(strip_ws(c))


def split_parts(c: Column, sep: str = ",") -> Column:
    """Split at every separator, keeping every part exactly (empty ones too).

    ``split`` with limit -1 keeps trailing empty parts, so 'a,b,' gives
    ['a', 'b', ''] and '' gives [''].  NULL stays NULL.
    """
    return F.split(c, sep, -1)


def part(parts: Column, i: int) -> Column:
    """The i-th part (1-based) of an array, NULL past its end."""
    return F.try_element_at(parts, F.lit(i))


def remove_spaces(c: Column) -> Column:
    """The text with every space character (U+0020) removed."""
    return F.regexp_replace(c, " ", "")
