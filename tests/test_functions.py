"""Column helpers: strict dates, keyed uniforms, splitting, distribution tails."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import parse_date
from tessera.functions.distributions import chi_square_upper, student_t_two_sided
from tessera.functions.keyed import keyed_uniform
from tessera.functions.missing import double_sql, missing_sql, present_sql, string_sql
from tessera.functions.text import case_key, part, split_parts


@pytest.mark.parametrize("text,layout,expected", [
    ("04/02/2015", "us", dt.date(2015, 4, 2)),
    ("4/2/2015", "us", dt.date(2015, 4, 2)),
    (" 12/31/2020  ", "us", dt.date(2020, 12, 31)),
    ("31/31/2015", "us", None),
    ("13/01/2020", "us", None),
    ("2015-4-2", "iso", dt.date(2015, 4, 2)),
    ("2019-02-30", "iso", None),
    ("2020-02-29", "iso", dt.date(2020, 2, 29)),
    ("15-04-02", "iso", None),
    ("", "iso", None),
    ("n/a", "iso", None),
    (None, "iso", None),
    ("31-02-2019", "day_first", None),
    ("4-2-2015", "day_first", dt.date(2015, 2, 4)),
    ("2015-02-04", "day_first", None),
])
def test_strict_date_parsing(spark, text, layout, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_date(F.col("s"), layout)).first()[0] == expected


def test_keyed_uniform_matches_md5_rule(spark):
    keys = [1, 123456789012, 10000031156, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = [r[0] for r in df.select(keyed_uniform(F.col("k"), 123)).collect()]
    for k, u in zip(keys, got):
        digest = hashlib.md5(f"123:{k}".encode()).hexdigest()
        assert u == int(digest[:8], 16) / 2 ** 32


def test_split_keeps_every_part(spark):
    # Made-up tag lists for the test.
    df = spark.createDataFrame([("a, B,,c,",), ("",), (None,)], "s string")
    rows = df.select(split_parts(F.col("s")).alias("p")).collect()
    assert rows[0].p == ["a", " B", "", "c", ""]
    assert rows[1].p == [""]
    assert rows[2].p is None
    third = df.select(part(split_parts(F.col("s")), 3)).collect()
    assert [r[0] for r in third] == ["", None, None]


def test_case_key_trims_and_lowers(spark):
    df = spark.createDataFrame([("  MixedCase\t",), ("Été ",)], "s string")
    assert [r[0] for r in df.select(case_key(F.col("s"))).collect()] == ["mixedcase", "été"]


def test_distribution_tails_match_known_values():
    assert math.isclose(student_t_two_sided(2.228138851986, 10), 0.05, rel_tol=1e-9)
    assert math.isclose(student_t_two_sided(1.959963984540, 1e9), 0.05, rel_tol=1e-6)
    assert math.isclose(student_t_two_sided(0.0, 5), 1.0)
    assert math.isclose(chi_square_upper(3.841458820694, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi_square_upper(15.50731305586, 8), 0.05, rel_tol=1e-9)
    assert math.isclose(chi_square_upper(124.342113404, 100), 0.05, rel_tol=1e-8)
    assert student_t_two_sided(None, 3) is None


def test_sql_text_helpers_round_trip(spark):
    values = [0.1, 1 / 3, -2.5e-300, 5e-324, 1.7976931348623157e308, 123456789.00000001]
    row = spark.range(1).selectExpr(*[f"{double_sql(v)} AS v{i}" for i, v in enumerate(values)],
                                    f"{string_sql(chr(39) + 'a' + chr(92) + 'b')} AS s").first()
    assert [row[f"v{i}"] for i in range(len(values))] == values
    assert row["s"] == "'a\\b"
    # A column name with a backquote and a space, and NaN counted as missing.
    schema = T.StructType([T.StructField("od`d x", T.DoubleType())])
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], schema)
    got = df.selectExpr(f"count({present_sql(df, 'od`d x')}) AS n",
                        f"count_if({missing_sql(df, 'od`d x')}) AS m").first()
    assert (got["n"], got["m"]) == (1, 2)
