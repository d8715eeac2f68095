"""Least squares against NumPy, diagnostics, persistence, forests and tests."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import forest, linear
from tessera.plans import housing, screening
from tessera.sources.tables import HOUSING_PREDICTORS


@pytest.fixture(scope="module")
def numpy_fit(spark, sf001):
    rows = housing.complete_numeric_rows(spark, sf001).toPandas()
    x = np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in HOUSING_PREDICTORS])
    y = rows["medv"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    res = y - x @ beta
    xtx_inv = np.linalg.inv(x.T @ x)
    return rows, x, y, beta, res, xtx_inv


def test_coefficients_match_numpy(spark, sf001, numpy_fit):
    rows, x, y, beta, res, xtx_inv = numpy_fit
    n, p = x.shape
    s2 = res @ res / (n - p)
    table = {r.term: r for r in housing.housing_glm_coefficients(spark, sf001).collect()}
    names = ["(Intercept)"] + list(HOUSING_PREDICTORS)
    assert list(table) == names
    for i, name in enumerate(names):
        assert math.isclose(table[name].estimate, beta[i], rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(table[name].std_error, math.sqrt(s2 * xtx_inv[i, i]), rel_tol=1e-6)
        assert 0.0 <= table[name].p_value <= 1.0


def test_goodness_of_fit_matches_numpy(spark, sf001, numpy_fit):
    _, x, y, _, res, _ = numpy_fit
    n, p = x.shape
    g = housing.housing_glm_goodness_of_fit(spark, sf001).first()
    rss, sst = res @ res, ((y - y.mean()) ** 2).sum()
    assert g.n == n and g.rank == p
    assert math.isclose(g.deviance, rss, rel_tol=1e-9)
    assert math.isclose(g.null_deviance, sst, rel_tol=1e-9)
    assert math.isclose(g.r2, 1 - rss / sst, rel_tol=1e-9)
    assert math.isclose(g.aic, n * (math.log(2 * math.pi * rss / n) + 1) + 2 * (p + 1), rel_tol=1e-9)
    assert math.isclose(g.f_statistic, ((sst - rss) / (p - 1)) / (rss / (n - p)), rel_tol=1e-8)


def test_leverage_and_cooks_distance(spark, sf001, numpy_fit):
    rows, x, y, _, res, xtx_inv = numpy_fit
    n, p = x.shape
    h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
    lev = housing.housing_leverage(spark, sf001).toPandas()
    assert math.isclose(lev["leverage"].sum(), p, rel_tol=1e-8)
    assert np.allclose(np.sort(lev["leverage"]), np.sort(h), rtol=1e-7)
    assert (lev["high_leverage"] == (lev["leverage"] > 2 * p / n)).all()
    cooks = housing.housing_cooks_distance(spark, sf001).toPandas()
    s2 = res @ res / (n - p)
    expected = res ** 2 * h / (p * s2 * (1 - h) ** 2)
    assert np.allclose(np.sort(cooks["cooks_distance"]), np.sort(expected), rtol=1e-6)


def test_scored_rows(spark, sf001, numpy_fit):
    _, x, y, beta, _, _ = numpy_fit
    scored = housing.housing_glm_scored_rows(spark, sf001).toPandas()
    assert len(scored) == len(y)
    assert np.allclose(np.sort(scored["prediction"]), np.sort(x @ beta), rtol=1e-9)
    assert np.allclose(scored["y_avg"], y.mean())
    assert np.allclose(scored["sq_tot"], (scored["medv"] - y.mean()) ** 2)


def test_singular_design_gives_unique_predictions_and_null_statistics(spark):
    # Made-up rows: z is a copy of x and c is constant.
    rows = [(float(i), float(i), 1.0, 3.0 + 2.0 * i + (i % 3)) for i in range(20)]
    df = spark.createDataFrame(rows, "x double, z double, c double, y double")
    model = linear.fit(df, linear.numeric_terms(["x", "z", "c"]), "y")
    assert not model.full_rank
    table = linear.coefficient_table(spark, model, linear.residual_sum_of_squares(df, model))
    assert all(r.std_error is None and r.p_value is None for r in table.collect())
    x = np.column_stack([np.ones(20), [r[0] for r in rows]])
    y = np.array([r[3] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = [r.prediction for r in model.transform(df).orderBy("x").collect()]
    assert np.allclose(got, x @ beta, rtol=1e-9)


def test_saved_model_scores_identically(spark, sf001, tmp_path):
    rows = housing.complete_numeric_rows(spark, sf001)
    model = linear.fit(rows, linear.numeric_terms(HOUSING_PREDICTORS), "medv")
    path = str(tmp_path / "model")
    model.save(spark, path)
    again = linear.LinearFit.load(spark, path)
    diff = rows.select((model.prediction() - again.prediction()).alias("d"),
                       (model.leverage() - again.leverage()).alias("h"))
    assert diff.where((F.col("d") != 0) | (F.col("h") != 0)).count() == 0
    rss = linear.residual_sum_of_squares(rows, model)
    a = linear.coefficient_table(spark, model, rss).collect()
    b = linear.coefficient_table(spark, again, rss).collect()
    assert a == b


def least_squares(train: pd.DataFrame, numeric: list[str], score: pd.DataFrame) -> np.ndarray:
    """Predictions of medv by NumPy, with an indicator for each value of var in training."""
    levels = sorted(train["var"].unique())

    known = train[numeric].to_numpy(float)
    spread = np.where(known.std(axis=0) > 0, known.std(axis=0), 1)

    def design(rows: pd.DataFrame) -> np.ndarray:
        scaled = (rows[numeric].to_numpy(float) - known.mean(axis=0)) / spread
        return np.column_stack([scaled, *((rows["var"] == v).to_numpy(float) for v in levels)])

    return design(score) @ np.linalg.lstsq(design(train), train["medv"].to_numpy(float), rcond=1e-10)[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_glm_evaluation_and_mape_match_numpy(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cleaned = housing.cleaned_tracts(spark, tables_dir).toPandas()
    in_training = cleaned["tract_id"].map(_keyed_uniform) < 0.7
    train, test = cleaned[in_training], cleaned[~in_training]
    test = test[test["var"].isin(train["var"])]
    numeric = [c for c in cleaned.columns if c not in ("tract_id", "medv", "var")]
    rest = test["medv"] - least_squares(train, numeric, test)
    got = housing.housing_glm_evaluation(spark, tables_dir).first()
    assert (got.n_train, got.n_test) == (len(train), len(test))
    assert got.mse == pytest.approx((rest ** 2).mean(), rel=1e-6)
    assert got.mae == pytest.approx(rest.abs().mean(), rel=1e-6)
    assert got.r2 == pytest.approx(1 - (rest ** 2).sum() / ((test["medv"] - test["medv"].mean()) ** 2).sum(), rel=1e-6)

    tracts = spark.read.parquet(os.path.join(tables_dir, "housing_tracts.parquet")).toPandas().dropna()
    rest = tracts["medv"] - least_squares(tracts, list(HOUSING_PREDICTORS), tracts)
    mape = housing.housing_glm_mape(spark, tables_dir).first()
    assert mape.n_rows == len(tracts) and mape.n_zero_actuals == 0
    assert mape.mape == pytest.approx((rest / tracts["medv"]).abs().mean(), rel=1e-6)


def test_least_squares_takes_text_columns_of_many_values(spark):
    rng = np.random.default_rng(8)
    effects = rng.normal(size=5000) * 10
    rows = pd.DataFrame({"kind": np.repeat(np.arange(5000), 3), "x": rng.normal(size=15_000)})
    rows["y"] = 2.5 * rows["x"] + effects[rows["kind"]]
    df = spark.createDataFrame(rows.astype({"kind": str}))
    model = linear.fit_with_levels(df, linear.numeric_terms(["x"]), "kind", "y")
    worst = model.transform(df).agg(F.max(F.abs(F.col("y") - F.col("prediction")))).first()[0]
    assert model.slopes.coefficients[0] == pytest.approx(2.5) and worst < 1e-9


def test_forest_importance_laws(spark, sf001):
    imp = {r.variable: r.importance for r in housing.housing_forest_importance(spark, sf001).collect()}
    assert list(imp) == list(HOUSING_PREDICTORS)
    assert all(v >= 0 for v in imp.values())
    assert math.isclose(sum(imp.values()), 1.0, abs_tol=1e-9)
    assert imp["rm"] > 0.1 and imp["lstat"] > 0.1 and imp["chas"] < 0.1 and imp["zn"] < 0.1


def test_forest_regression_laws(spark, sf001):
    train, _ = housing.split_cleaned(spark, sf001)
    lo, hi = train.agg(F.min("medv"), F.max("medv")).first()
    out = housing.housing_forest_regression(spark, sf001).toPandas()
    assert out["prediction"].between(lo, hi).all()
    sst = ((out["medv"] - out["medv"].mean()) ** 2).sum()
    assert 1 - ((out["medv"] - out["prediction"]) ** 2).sum() / sst >= 0.5


def test_forest_classification_laws(spark, sf001):
    m = housing.housing_forest_classification(spark, sf001).first()
    assert m.positive + m.negative == m.total == m.tp + m.tn + m.fp + m.fn
    assert m.accuracy >= 0.8


def test_screening_forest_beats_chance(spark, sf001):
    out = screening.screening_forest_classification(spark, sf001).toPandas()
    assert set(out["prediction"]) <= {0, 1}
    assert (out["prediction"] == out["class"]).mean() >= 0.65


def test_pca_loadings_are_unit_vectors(spark, sf001):
    pcs = housing.housing_pca(spark, sf001).toPandas()
    for _, comp in pcs.groupby("component"):
        v = comp["loading"].to_numpy()
        assert math.isclose((v ** 2).sum(), 1.0, rel_tol=1e-9)
        assert v[np.argmax(np.abs(v))] > 0
    ratios = pcs.groupby("component")["explained_variance_ratio"].first()
    assert ratios[1] >= ratios[2] > 0


def test_welch_and_chi_square_against_direct_formulas(spark, sf001):
    pdf = spark.read.parquet(os.path.join(sf001, "housing_tracts.parquet")).toPandas()
    w = housing.medv_chas_welch_t(spark, sf001).first()
    g = pdf[pdf["chas"].isin([0, 1]) & pdf["medv"].notna()]
    a, b = g[g["chas"] == 1]["medv"], g[g["chas"] == 0]["medv"]
    t = (a.mean() - b.mean()) / math.sqrt(a.var() / len(a) + b.var() / len(b))
    assert w.n1 == len(a) and w.n0 == len(b) and math.isclose(w.t_statistic, t, rel_tol=1e-9)
    c = housing.chas_var_chi_square(spark, sf001).first()
    tab = pdf.dropna(subset=["chas", "var"]).groupby(["chas", "var"]).size().unstack(fill_value=0)
    expected = np.outer(tab.sum(axis=1), tab.sum(axis=0)) / tab.to_numpy().sum()
    stat = ((tab.to_numpy() - expected) ** 2 / expected).sum()
    assert math.isclose(c.statistic, stat, rel_tol=1e-9)
    assert c.degrees_of_freedom == (tab.shape[0] - 1) * (tab.shape[1] - 1)
    assert 0 <= c.p_value <= 1


def test_evaluation_with_training_only_cleaning(spark, sf001):
    full = housing.housing_glm_evaluation(spark, sf001).first()
    held = housing.housing_glm_evaluation_train_cleaning(spark, sf001).first()
    assert held.n_train == full.n_train and held.n_test <= full.n_test
    assert held.mse > 0 and 0 < held.r2 <= 1


def test_formula_features_match_direct_design(spark, sf001):
    out = housing.housing_formula_features(spark, sf001).toPandas()
    cleaned = housing.cleaned_tracts(spark, sf001).toPandas()
    levels = sorted(cleaned["var"].unique(), reverse=True)[:-1]
    numeric = [c for c in cleaned.columns if c not in ("tract_id", "medv", "var")]
    merged = out.merge(cleaned, on="tract_id").drop_duplicates("tract_id")
    for _, row in merged.head(50).iterrows():
        expected = [float(row[c]) for c in numeric] + [float(row["var"] == v) for v in levels]
        assert np.allclose(row["features"].toArray(), expected)
        assert row["label"] == row["medv"]


def test_pca_matches_numpy_eigenvectors(spark, sf001):
    rows = housing.complete_numeric_rows(spark, sf001).toPandas()
    x = rows[list(HOUSING_PREDICTORS)].astype(float).to_numpy()
    corr = np.corrcoef(x, rowvar=False)
    values, vectors = np.linalg.eigh(corr)
    pcs = housing.housing_pca(spark, sf001).toPandas()
    for comp, idx in ((1, -1), (2, -2)):
        v = vectors[:, idx] * np.sign(vectors[np.argmax(np.abs(vectors[:, idx])), idx])
        got = pcs[pcs["component"] == comp].set_index("column_name").loc[list(HOUSING_PREDICTORS)]
        assert np.allclose(got["loading"], v, atol=1e-8)
        assert np.allclose(got["explained_variance_ratio"], values[idx] / 12)


def test_classification_forest_importance_and_ks(spark, sf001):
    imp = {r.variable: r.importance for r in
           housing.housing_forest_classification_importance(spark, sf001).collect()}
    assert len(imp) == 16 and math.isclose(sum(imp.values()), 1.0, abs_tol=1e-9)
    ks = housing.housing_forest_classification_ks(spark, sf001).first()
    assert ks.n0 > 0 and ks.n1 > 0 and 0.5 < ks.ks <= 1.0
    assert 0.0 <= ks.at_probability <= 1.0


def _keyed_uniform(key: int, seed: int = 123) -> float:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_screening_glm_evaluation_matches_numpy(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    s = pd.read_parquet(os.path.join(tables_dir, "screenings.parquet"))
    s = s[s["plas"].notna() & (s["plas"] != 0)]
    train_mask = s["screening_id"].map(_keyed_uniform) < 0.7
    filled = s.copy()
    for c in ("plas", "pres", "skin", "test", "mass"):
        present = np.sort(s.loc[train_mask, c].dropna().to_numpy(float))
        present = present[present != 0]
        if len(present):
            median = present[math.ceil(len(present) / 2) - 1]
            filled[c] = s[c].where(s[c].notna() & (s[c] != 0), median)
    predictors = ["preg", "pres", "skin", "test", "mass", "pedi", "age"]
    filled = filled.dropna(subset=["plas", *predictors])
    train, test = filled[train_mask.loc[filled.index]], filled[~train_mask.loc[filled.index]]
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in predictors])
    beta, *_ = np.linalg.lstsq(x, train["plas"].to_numpy(float), rcond=None)
    xt = np.column_stack([np.ones(len(test))] + [test[c].astype(float) for c in predictors])
    y = test["plas"].to_numpy(float)
    r = y - xt @ beta
    got = screening.screening_glm_evaluation(spark, tables_dir).first()
    assert (got.n_train, got.n_test) == (len(train), len(test))
    assert math.isclose(got.mse, (r ** 2).mean(), rel_tol=1e-7)
    assert math.isclose(got.mae, np.abs(r).mean(), rel_tol=1e-7)
    assert math.isclose(got.r2, 1 - (r ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-7)


def test_forests_take_text_features_of_many_values(spark):
    rows = [(float(i % 7), f"value {i % 300}", "Yes" if i % 300 < 150 else "No") for i in range(3000)]
    df = spark.createDataFrame(rows, "x double, kind string, label string")
    model = forest.fit_classification_forest(df, "label", ["x"], ["kind"], trees=3)
    right = model.transform(df).where("predicted_label = label").count()
    assert right > 0.95 * len(rows)


def test_backward_selection_follows_the_lowest_aic(spark, odd):
    rows = housing.complete_numeric_rows(spark, odd).toPandas()
    y, n = rows["medv"].to_numpy(float), len(rows)

    def aic(names: list[str]) -> float:
        x = np.column_stack([np.ones(n), *(rows[c].to_numpy(float) for c in names)])
        rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        return n * (math.log(2 * math.pi * (rest @ rest) / n) + 1) + 2 * (len(names) + 2)

    kept, want = sorted(HOUSING_PREDICTORS), []
    while True:
        want.append((list(kept), aic(kept)))
        best, gone = min((aic([c for c in kept if c != name]), name) for name in kept)
        if best >= want[-1][1]:
            break
        kept.remove(gone)
    steps = housing.housing_backward_selection(spark, odd).orderBy("step").collect()
    assert [s.kept for s in steps] == [names for names, _ in want]
    assert [s.aic for s in steps] == pytest.approx([value for _, value in want], rel=1e-9)


def test_rows_kept_match_the_missing_value_report(spark, odd):
    kept = {r["rule"]: r["count"] for r in
            housing.housing_drop_missing_rows(spark, odd).groupBy("rule").count().collect()}
    report = housing.housing_missing_value_report(spark, odd).first()
    assert kept == {"any": report.rows_complete, "all": report.rows_not_all_missing, "two": report.rows_two_present}
