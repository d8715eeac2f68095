"""Logistic models, clusters, ranks, price jobs and model comparison against plain computations."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duckdb_compare import assert_matches
from tessera.operators.clusters import fit_clusters, nearest_centre
from tessera.operators.logistic import LogisticFit, fit_logistic, logistic_table
from tessera.operators.ranking import average_ranks, medians, running_totals
from tessera.plans import bidding, flowers, housing, ingest, prices, screening
from tessera.session import new_work_dir
from tessera.sources.tables import HOUSING_NUMERIC, HOUSING_PREDICTORS, SCREENING_MEASURES, bid_log
from tessera.streaming import screening_risks


def newton(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        curvature = (x * (p * (1 - p))[:, None]).T @ x
        b = b + np.linalg.solve(curvature, x.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(curvature)))


# ------------------------------------------------------------ logistic models

def test_logit_coefficients_equal_a_plain_fit(spark, odd):
    rows = screening.screening_zero_as_missing_impute(spark, odd).toPandas()
    estimates, errors = newton(rows[list(SCREENING_MEASURES)].to_numpy(float), rows["class"].to_numpy(float))
    got = screening.screening_logit_coefficients(spark, odd).toPandas()
    assert got["term"].tolist() == ["(Intercept)", *SCREENING_MEASURES]
    assert got["estimate"].to_numpy() == pytest.approx(estimates, rel=1e-7)
    assert got["std_error"].to_numpy() == pytest.approx(errors, rel=1e-6)
    assert got["odds_ratio"].to_numpy() == pytest.approx(np.exp(estimates), rel=1e-7)


@pytest.mark.parametrize("label", [lambda i: 1, lambda i: int(i > 20), lambda i: i % 2])
def test_logistic_fits_without_a_unique_maximum_still_have_every_term(spark, label):
    rows = spark.createDataFrame([(float(i), 2.0 * i, 5.0, None, label(i)) for i in range(40)],
                                 "a double, twice double, constant double, missing double, y int")
    model = fit_logistic(rows, ["a", "twice", "constant", "missing"], "y")
    table = logistic_table(spark, model).toPandas()
    assert len(table) == 5 and np.isfinite(table["estimate"]).all() and table["std_error"].isna().all()
    risks = rows.select(model.probability().alias("p")).toPandas()["p"]
    assert risks.between(0, 1).all()
    empty = fit_logistic(rows.limit(0), ["a"], "y")
    assert not empty.finite and logistic_table(spark, empty).count() == 2


def test_a_saved_logistic_model_scores_the_same(spark, sf0001):
    rows = screening.screening_zero_as_missing_impute(spark, sf0001)
    model = fit_logistic(rows, SCREENING_MEASURES, "class")
    folder = new_work_dir(spark, "logistic")
    model.save(spark, folder)
    again = LogisticFit.load(spark, folder)
    assert rows.where(model.probability() != again.probability()).count() == 0


def test_arriving_screenings_are_scored_once_by_the_saved_model(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/screenings.parquet")
    paths = screening_risks.ScoringPaths(*[str(tmp_path / n) for n in ("model", "checkpoint", "scores")])
    screening_risks.train(rows, paths.model)
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    parts = rows.toPandas()
    order = np.random.default_rng(3).permutation(len(parts))
    for step, part in enumerate([*np.array_split(order, 3), order[:40]]):  # the last ones arrive again
        spark.createDataFrame(parts.iloc[part].astype(object).where(parts.iloc[part].notna(), None), rows.schema
                              ).coalesce(1).write.parquet(str(tmp_path / f"part-{step}"))
        (written,) = (tmp_path / f"part-{step}").glob("*.parquet")
        written.rename(arrivals / f"{step}.parquet")
        if step != 1:  # two files at once after a stop
            screening_risks.start_scoring(spark, str(arrivals), paths, files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(paths.scores).count() == len(parts) + 40
    got = screening_risks.read_scores(spark, paths.scores).toPandas().set_index("screening_id")["risk"]
    filled = screening.zero_as_missing_impute(rows).toPandas()
    b, _ = newton(filled[list(SCREENING_MEASURES)].to_numpy(float), filled["class"].to_numpy(float))
    want = 1 / (1 + np.exp(-b[0] - filled.set_index("screening_id")[list(SCREENING_MEASURES)].astype(float) @ b[1:]))
    want = want.groupby(level=0).first()
    assert got.sort_index().index.tolist() == want.index.tolist()
    assert got.sort_index().to_numpy() == pytest.approx(want.to_numpy(), rel=1e-6)


def test_held_out_screenings_are_scored_from_the_training_ones_alone(spark, odd, tmp_path):
    got = ingest.screening_stream_scoring(spark, odd).toPandas().set_index("screening_id")["risk"].sort_index()
    held_out = F.col("screening_id").isin(got.index.tolist())
    rows = spark.read.parquet(f"{odd}/screenings.parquet")
    assert 0.2 < len(got) / rows.select("screening_id").distinct().count() < 0.4 and got.between(0, 1).all()
    rows.withColumn("class", F.when(held_out, 1 - F.col("class")).otherwise(F.col("class"))).write.parquet(
        str(tmp_path / "screenings.parquet"))
    again = ingest.screening_stream_scoring(spark, str(tmp_path)).toPandas().set_index("screening_id")["risk"]
    assert again.sort_index().to_numpy() == pytest.approx(got.to_numpy(), rel=1e-9)


def test_gains_equal_a_plain_computation(spark, odd):
    rows = screening.screening_zero_as_missing_impute(spark, odd).withColumn(
        "u", F.conv(F.substring(F.md5(F.concat(F.lit("123:"), F.col("screening_id").cast("string"))), 1, 8), 16, 10)
        .cast("long") / 2 ** 32).toPandas()
    train, test = rows[rows["u"] < 0.7], rows[rows["u"] >= 0.7]
    b, _ = newton(train[list(SCREENING_MEASURES)].to_numpy(float), train["class"].to_numpy(float))
    test = test.assign(risk=test[list(SCREENING_MEASURES)].to_numpy(float) @ b[1:]).sort_values(
        ["risk", "screening_id"], ascending=[False, True])
    decile = np.ceil(10 * np.arange(1, len(test) + 1) / len(test)).astype(int)
    want = test.groupby(decile)["class"].agg(["size", "sum"])
    got = screening.screening_gains_table(spark, odd).toPandas().sort_values("decile").set_index("decile")
    assert got["n"].tolist() == want["size"].tolist()
    assert np.abs(got["positives"].to_numpy() - want["sum"].to_numpy()).max() <= 1
    seen, found = got["n"].cumsum(), got["positives"].cumsum()
    total, positives = seen.iloc[-1], found.iloc[-1]
    assert positives == want["sum"].sum()
    assert got["capture"].to_numpy() == pytest.approx(found / positives)
    assert got["ks"].to_numpy() == pytest.approx(np.abs(found / positives - (seen - found) / (total - positives)))
    assert got["lift"].to_numpy() == pytest.approx(got["positives"] / got["n"] / (positives / total))


def test_gains_of_one_class_and_of_few_rows(spark):
    rows = spark.createDataFrame([(i, 0) for i in range(3)], "id int, y int")
    got = screening.gains(rows, ["id"], F.col("y") == 1).orderBy("decile").collect()
    assert [(r.decile, r.n, r.positives, r.capture, r.lift, r.ks) for r in got] == [
        (4, 1, 0, None, None, None), (7, 1, 0, None, None, None), (10, 1, 0, None, None, None)]
    assert screening.gains(rows.limit(0), ["id"], F.col("y") == 1).count() == 0


# ------------------------------------------------------- ranks without one big task

def hot_values(count: int) -> pd.DataFrame:
    rng = np.random.default_rng(4)
    return pd.DataFrame({"g": np.where(rng.random(count) < 0.9, "hot", rng.choice(["a", "b", "c"], count)),
                         "v": np.where(rng.random(count) < 0.4, 1.5, rng.integers(0, 400, count) / 4), "one": 1})


def test_ranks_and_medians_with_a_hot_group_and_many_ties(spark):
    rows = hot_values(5000)
    df = spark.createDataFrame(rows).repartition(7)
    got = medians(df, ["g"], "v").toPandas().set_index("g")["median"]
    want = rows.groupby("g")["v"].apply(lambda v: sorted(v)[(len(v) + 1) // 2 - 1])
    assert got.sort_index().to_dict() == want.to_dict()
    ranks = average_ranks(df, ["g"], "v").toPandas().set_index(["g", "v"])["rank"]
    want = rows.assign(rank=rows.groupby("g")["v"].rank()).groupby(["g", "v"])["rank"].first()
    assert ranks.sort_index().to_dict() == pytest.approx(want.to_dict())
    places = running_totals(df, [], ["v", "g"], {"place": "one"}).toPandas()
    assert sorted(places["place"]) == list(range(1, 5001))
    assert places.sort_values("place")["v"].is_monotonic_increasing


def test_ranges_keep_missing_groups_apart(spark):
    rows = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 2)], "g string, v int").withColumn("n", F.lit(1))
    got = running_totals(rows, ["g"], ["v"], {"up_to": "n"}).toPandas()
    assert sorted(zip(got["g"].fillna(""), got["v"], got["up_to"])) == [("", 1, 1), ("", 3, 2), ("a", 2, 1), ("a", 2, 2)]


def test_gains_have_no_window_over_all_rows(spark, sf0001):
    plan = screening.screening_gains_table(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "Window" in line and "_rank" in line and "sum(" in line:
            assert "_range" in line


# ---------------------------------------------------------------------- clusters

def test_clusters_are_close_to_the_best_possible(spark):
    rng = np.random.default_rng(2)
    for size in (4, 7, 9):
        points = rng.normal(size=(size, 2)).round(1)
        best = min(sum(((points[np.array(own) == c] - points[np.array(own) == c].mean(axis=0)) ** 2).sum()
                       for c in set(own)) for own in itertools.product(range(3), repeat=size))
        rows = spark.createDataFrame(points.tolist() * 3, "x double, y double")
        centres = fit_clusters(rows, ["x", "y"], 3)
        _, distance = nearest_centre(["x", "y"], centres)
        found = rows.agg(F.sum(distance ** 2)).first()[0] / 3
        assert found <= best * 1.01 + 1e-9


def test_flower_clusters_are_settled_and_ignore_species(spark, odd):
    got = flowers.flower_clusters(spark, odd).toPandas()
    rows = spark.read.parquet(f"{odd}/flower_measurements.parquet").dropna(
        subset=["sepal_length", "sepal_width", "petal_length", "petal_width"]).toPandas()
    assert sorted(got["sample_id"]) == sorted(rows["sample_id"]) and set(got["cluster"]) == {1, 2, 3}
    x = rows.set_index("sample_id").drop(columns="species")
    x = ((x - x.mean()) / x.std()).groupby(level=0).first()
    own = got.drop_duplicates("sample_id").set_index("sample_id")["cluster"].reindex(x.index)
    weights = got.groupby("sample_id").size().reindex(x.index)
    means = np.array([np.average(x[own == c], axis=0, weights=weights[own == c]) for c in (1, 2, 3)])
    distances = np.sqrt(((x.to_numpy()[:, None] - means[None]) ** 2).sum(axis=2))
    assert (distances[np.arange(len(x)), own - 1] <= distances.min(axis=1) + 0.001).all()
    few = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, 4.0)], "x double, y double")
    assert len(fit_clusters(few, ["x", "y"], 3)) == 2 and len(fit_clusters(few.limit(0), ["x", "y"], 3)) == 0


# ------------------------------------------------------------------- auction prices

def test_overlaps_equal_comparing_all(spark):
    rng = random.Random(8)
    runs = []
    for i in range(400):
        first = rng.randint(0, 60)
        runs.append((i, "hot" if rng.random() < 0.8 else rng.choice("ab"), first, first + rng.choice([0, 0, 1, 5, 30])))
    got = dict(map(tuple, bidding.overlap_counts(
        spark.createDataFrame(runs, "id int, item string, first int, last int"), "item", "id", "first", "last").collect()))
    assert got == {i: sum(j != i and g == h and a <= d and c <= b for j, h, c, d in runs) for i, g, a, b in runs}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_price_trend_and_length_test_against_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches(prices.item_price_trend(spark, folder), prices.ITEM_PRICE_TREND_SQL, folder)
    assert_matches(prices.auction_length_price_test(spark, folder).drop("p_value"),
                   prices.AUCTION_LENGTH_PRICE_STATISTIC_SQL, folder, rel=1e-6)


def test_forecast_equals_least_squares_and_ignores_later_bids(spark, odd, tmp_path):
    got = prices.auction_price_forecast(spark, odd).toPandas().set_index("auctionid").sort_index()
    bids = bid_log(spark, odd).toPandas().drop_duplicates("bid_id")
    early = bids[bids["bidtime"] <= 1].groupby("auctionid")
    rows = bids.groupby("auctionid").agg(
        price=("price", "max"), openbid=("openbid", "min"), kind=("auction_type", "min"),
        item=("item", lambda s: min(x.strip().lower() for x in s)))
    rows["early_bids"], rows["early_max"] = early.size(), early["bid"].max()
    rows = rows.fillna({"early_bids": 0, "early_max": 0}).dropna()
    x = pd.get_dummies(rows[["openbid", "early_bids", "early_max", "kind", "item"]], dtype=float)
    import hashlib
    train = np.array([int(hashlib.md5(f"123:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.7 for i in rows.index])
    b = np.linalg.lstsq(x[train].to_numpy(), rows["price"][train].to_numpy(), rcond=None)[0]
    assert got.index.tolist() == rows.index[~train].tolist()
    assert got["prediction"].to_numpy() == pytest.approx(x[~train].to_numpy() @ b, rel=1e-6)
    changed = bid_log(spark, odd).withColumn("bid", F.when(F.col("bidtime") > 1, F.col("bid") * 7).otherwise(F.col("bid")))
    changed.write.parquet(str(tmp_path / "bid_log.parquet"))
    again = prices.auction_price_forecast(spark, str(tmp_path)).toPandas().set_index("auctionid").sort_index()
    assert again["prediction"].to_numpy() == pytest.approx(got["prediction"].to_numpy(), rel=1e-9)


def test_one_edit_pairs_equal_comparing_all(spark):
    rng = random.Random(6)
    # Made-up handles.
    names = {"".join(rng.choice("aab1é𝄞") for _ in range(rng.randint(1, 5))) for _ in range(160)} | {"x" * 300, "x" * 299}
    rows = sorted({(rng.randint(1, 3), name) for name in names for _ in range(2)})

    def one_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    by = defaultdict(list)
    for auction, name in rows:
        by[auction].append(name)
    want = Counter((k, *sorted((a, b), key=str.encode)) for k, own in by.items()
                   for a, b in itertools.combinations(own, 2) if one_edit(a, b))
    got = Counter(map(tuple, prices.one_edit_pairs(spark.createDataFrame(rows, "k int, name string"), "k", "name").collect()))
    assert got == want and max(got.values()) == 1


def test_texts_are_taken_apart_once_for_all_their_groups(spark, monkeypatch):
    # Made-up handles, each in 40 auctions and in each of them twice.
    names = ["otter1", "otter12", "heron"]
    rows = spark.createDataFrame([(k, name) for k in range(40) for name in names] * 2, "k int, name string")
    assert prices.texts_less_one_character(rows, "k", "name").count() == sum(len(name) + 1 for name in names)
    want = Counter((k, "otter1", "otter12") for k in range(40))
    assert Counter(map(tuple, prices.one_edit_pairs(rows, "k", "name").collect())) == want
    monkeypatch.setattr(prices, "_GROUPS_IN_A_LIST", 10)  # more lists than one for each text
    assert prices.texts_less_one_character(rows, "k", "name").select("part").distinct().count() > 1
    assert Counter(map(tuple, prices.one_edit_pairs(rows, "k", "name").collect())) == want


# ------------------------------------------------------- comparing and explaining models

def complete(spark, folder) -> pd.DataFrame:
    return housing.complete_numeric_rows(spark, folder).toPandas()


def test_model_comparison_predicts_every_row_once_by_models_that_never_saw_it(spark, odd):
    import hashlib
    rows = complete(spark, odd)
    fold = np.array([int(5 * (int(hashlib.md5(f"123:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32)) for i in rows["tract_id"]])
    x, y = np.column_stack([np.ones(len(rows)), rows[list(HOUSING_PREDICTORS)]]), rows["medv"].to_numpy()
    predicted = np.zeros(len(rows))
    for k in range(5):
        predicted[fold == k] = x[fold == k] @ np.linalg.lstsq(x[fold != k], y[fold != k], rcond=None)[0]
    got = housing.housing_model_comparison(spark, odd).toPandas().set_index("model")
    assert set(got.index) == {"least_squares", "random_forest", "boosted_trees"} and (got["n"] == len(rows)).all()
    assert got.loc["least_squares", "rmse"] == pytest.approx(np.sqrt(((y - predicted) ** 2).mean()), rel=1e-7)
    assert got.loc["least_squares", "mae"] == pytest.approx(np.abs(y - predicted).mean(), rel=1e-7)
    assert (got["r2"] > 0.6).all() and got["best"].sum() == 1 and got["rmse"].idxmin() == got["best"].idxmax()


def test_correlations_by_value_and_rank(spark, odd):
    rows = complete(spark, odd)[list(HOUSING_NUMERIC)]
    pearson, spearman = rows.corr(), rows.rank().corr()
    got = housing.housing_correlations(spark, odd).collect()
    assert len(got) == 78
    for r in got:
        assert r.column_a < r.column_b and r.n == len(rows)
        assert r.pearson == pytest.approx(pearson.loc[r.column_a, r.column_b], abs=1e-9)
        assert r.spearman == pytest.approx(spearman.loc[r.column_a, r.column_b], abs=1e-9)


def test_shuffled_columns_keep_their_values(spark):
    rows = spark.createDataFrame([(i, i * 2, 7) for i in range(100)], "a int, b int, c int")
    got = housing.shuffled_columns(rows, ["a", "b", "c"], 1).toPandas()
    assert sorted(got["_other_a"]) == sorted(got["a"]) and sorted(got["_other_b"]) == sorted(got["b"])
    assert (got["_other_a"] != got["a"]).mean() > 0.9 and (got["_other_a"] * 2 != got["_other_b"]).mean() > 0.9
    assert (got["_other_c"] == 7).all()


def test_permutation_importance_finds_what_the_forest_relies_on(spark, odd):
    got = housing.housing_permutation_importance(spark, odd).toPandas().set_index("variable")
    assert set(got.index) == set(HOUSING_PREDICTORS) and got["mse"].nunique() == 1
    assert set(got["importance"].nlargest(3).index) == {"rm", "lstat", "ptratio"}
    assert got["importance"].to_numpy() == pytest.approx(got["mse_shuffled"] - got["mse"])
