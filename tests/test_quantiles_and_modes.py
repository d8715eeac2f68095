"""Exact quantiles, lower medians and modes on small hand-built tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import clean
from tessera.operators.aggregate import column_modes
from tessera.operators.quantiles import (interpolated_quantiles, lower_medians,
                                         values_at_ranks)


def test_quartiles_and_fences_of_small_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    n, (q1, q3) = interpolated_quantiles(df, ["x"], [0.25, 0.75])["x"]
    assert n == 4 and q1 == 1.75 and q3 == 4.75
    fences = clean.fit_fences(df, ["x"])
    assert fences["x"].lower == -1.25 and fences["x"].upper == 7.75
    out = [r.x for r in clean.apply_fences(df, fences).collect()]
    assert sorted(v for v in out if v is not None) == [1.0, 2.0, 3.0]
    assert sum(v is None for v in out) == 3  # 10 blanked, NULL kept, NaN turned NULL


def test_lower_median_is_an_observed_value(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    assert lower_medians(df, ["x"])["x"] == (4, 2)


def test_zero_iqr_keeps_only_the_quartile_value(spark):
    df = spark.createDataFrame([(0,)] * 9 + [(1,)], "flag int")
    treated = clean.apply_fences(df, clean.fit_fences(df, ["flag"]))
    assert treated.schema["flag"].dataType.simpleString() == "int"
    assert sorted((r.flag for r in treated.collect()), key=lambda v: (v is None, v)) == [0] * 9 + [None]


def test_empty_column_gives_null_quantiles(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert interpolated_quantiles(df, ["x"], [0.25])["x"] == (0, [None])


@pytest.mark.parametrize("accuracy", [10, 1_000, 200_000])
def test_exact_ranks_match_numpy_whatever_the_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(5)
    values = np.concatenate([np.round(np.exp(rng.normal(size=6000) * 20), 3), rng.normal(size=6000)])
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    ranks = [1, 2, 17, 3000, 6001, 11_999, 12_000]
    got = values_at_ranks(df, {"x": ranks}, accuracy=accuracy)
    assert got == {("x", k): np.sort(values)[k - 1] for k in ranks}


def test_a_column_of_mostly_one_value_is_searched_without_moving_rows(spark, monkeypatch):
    rng = np.random.default_rng(6)
    values = np.where(rng.random(20_000) < 0.9, 0.0, rng.normal(size=20_000))
    df = spark.createDataFrame(pd.DataFrame({"x": values})).repartition(5).persist()
    rows_out = []
    select = type(df).selectExpr

    def watched(frame, *exprs):
        result = select(frame, *exprs)
        rows_out.append(result._jdf.queryExecution().optimizedPlan().toString())
        return result

    monkeypatch.setattr(type(df), "selectExpr", watched)
    got = values_at_ranks(df, {"x": [500, 10_000, 19_500]}, accuracy=100)
    assert got == {("x", k): np.sort(values)[k - 1] for k in (500, 10_000, 19_500)}
    # Every step is one aggregate over the table: no join, no list of values.
    assert rows_out and all(plan.startswith("Aggregate") and "collect" not in plan and "Join" not in plan
                            for plan in rows_out)


def test_quantiles_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    rows = [(float(v), int(v * 10) % 7) for v in rng.normal(size=2000)]
    df = spark.createDataFrame(rows, "a double, b int")
    one = interpolated_quantiles(df.coalesce(1), ["a", "b"], [0.25, 0.5, 0.75])
    seven = interpolated_quantiles(df.repartition(7), ["a", "b"], [0.25, 0.5, 0.75])
    assert one == seven
    expected = np.quantile([r[0] for r in rows], [0.25, 0.5, 0.75])
    assert all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(one["a"][1], expected))


def test_mode_ignores_null_and_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [("a", "y"), ("b", "x"), (None, "x"), (None, "y"), (None, None)], "s string, t string")
    modes = {r.column_name: (r.mode, r.frequency) for r in column_modes(df, ["s", "t"]).collect()}
    assert modes == {"s": ("a", 1), "t": ("x", 2)}


def test_mode_of_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "s string")
    row = column_modes(df, ["s"]).first()
    assert row.mode is None and row.frequency == 0


def test_mean_imputation_widens_integers(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    filled = clean.fill_values(df, clean.fit_means(df, ["x"]), widen=["x"])
    assert sorted(r.x for r in filled.collect()) == [1.0, 1.5, 2.0]


def test_values_missing_where_marks_zero_readings(spark):
    df = spark.createDataFrame([(0,), (5,), (None,)], "plas int")
    out = clean.values_missing_where(df, "plas", [0]).select(F.count("plas")).first()[0]
    assert out == 1
