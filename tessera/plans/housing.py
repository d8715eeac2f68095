"""Jobs over the surveyed housing tracts (``housing_tracts``).

The tracts are the modelling table: profile them, treat outliers, fill
missing values, derive columns, sample and split them, fit least-squares
models and random forests for the median home value ``medv``, and evaluate.

Cleaning follows one rule throughout: a numeric value outside its column's
fences of one interquartile range beyond the quartiles is blanked, then
missing values are filled.  Fences and fill values are learned on all rows.
Each job is a function of ``(spark, tables_dir)``; ``*_SQL`` constants state
in DuckDB SQL what a job returns, where SQL can.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keyed import keyed_uniform
from tessera.functions.missing import is_missing, present
from tessera.operators import clean, linear, sampling
from tessera.operators.forest import (class_labels, feature_importances, fit_boosted_trees,
                                      fit_classification_forest, fit_regression_forest)
from tessera.operators.metrics import (confusion_metrics, mean_absolute_percentage_error,
                                       regression_metrics)
from tessera.operators.pca import principal_components
from tessera.operators.profile import equal_width_histogram, summary_stats
from tessera.operators.quantiles import approx_medians, interpolated_quantiles
from tessera.operators.ranking import average_ranks, running_totals
from tessera.operators.stats_tests import (chi_square_independence, two_sample_ks,
                                           welch_t_test)
from tessera.session import checkpoint_root, new_work_dir
from tessera.sources import csv as csv_source
from tessera.sources.views import sql_over_tables
from tessera.sources.tables import HOUSING_NUMERIC, HOUSING_PREDICTORS, housing

SEED = 123
TRAIN_FRACTION = 0.7
DERIVED = ("new_column1", "new_column2", "new_column3")


def _present_sql(c: str) -> str:
    """SQL for a column's value as double, NULL where it is NaN."""
    return f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"


# ------------------------------------------------------------------ profiling

def housing_medians_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of every numeric column (rank error under 0.1%)."""
    return approx_medians(housing(spark, tables_dir), HOUSING_NUMERIC, accuracy=10_000)


def housing_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of every numeric column.

    The profile a first look at the table starts from: one aggregate for the
    moments and extremes, and the exact quantile search for the quartiles
    and median; NULL and NaN are skipped.
    """
    tracts = housing(spark, tables_dir)
    q = interpolated_quantiles(tracts, HOUSING_NUMERIC, [0.25, 0.5, 0.75])
    quartiles = spark.createDataFrame(
        [(c, *qs) for c, (_, qs) in q.items()],
        "column_name string, q1 double, median double, q3 double")
    moments = summary_stats(tracts, HOUSING_NUMERIC)
    return (moments.join(F.broadcast(quartiles), "column_name")
            .select("column_name", "n", "mean", "stddev", "min", "q1", "median", "q3", "max"))


HOUSING_SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, "
    f"quantile_cont(v, 0.75) AS q3, max(v) AS max "
    f"FROM (SELECT {_present_sql(c)} AS v FROM housing_tracts)" for c in HOUSING_NUMERIC)


def housing_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated quartiles and IQR of every numeric column."""
    q = interpolated_quantiles(housing(spark, tables_dir), HOUSING_NUMERIC, [0.25, 0.75])
    rows = [(c, n, q1, q3, None if q1 is None else q3 - q1)
            for c, (n, (q1, q3)) in q.items()]
    return spark.createDataFrame(
        rows, "column_name string, n bigint, q1 double, q3 double, iqr double")


HOUSING_QUARTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, quantile_cont(v, 0.25) AS q1, "
    f"quantile_cont(v, 0.75) AS q3, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr "
    f"FROM (SELECT {_present_sql(c)} AS v FROM housing_tracts)" for c in HOUSING_NUMERIC)


def medv_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five equal-width bins of medv with counts and centres."""
    return equal_width_histogram(housing(spark, tables_dir), "medv", 5)


MEDV_HISTOGRAM_SQL = """
WITH v AS (SELECT medv AS x FROM housing_tracts WHERE medv IS NOT NULL AND NOT isnan(medv)),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 5 AS w FROM v),
binned AS (
  SELECT ((x > lo + 1 * w)::INTEGER + (x > lo + 2 * w)::INTEGER + (x > lo + 3 * w)::INTEGER
          + (x > lo + 4 * w)::INTEGER) AS bin
  FROM v, b)
SELECT g.bin::INTEGER AS bin, b.lo + (g.bin + 0.5) * b.w AS centroid,
       count(binned.bin) AS counts
FROM range(5) g(bin) CROSS JOIN b LEFT JOIN binned ON binned.bin = g.bin
GROUP BY g.bin, b.lo, b.w
"""


# ------------------------------------------------------ filters and projections

def tracts_zn_over_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts with zn above 5 (NULL and NaN zn are dropped), through the SQL API."""
    return sql_over_tables(spark, tables_dir, ("housing_tracts",), """
        SELECT * FROM housing_tracts WHERE zn > 5 AND NOT isnan(zn)""")


TRACTS_ZN_OVER_5_SQL = "SELECT * FROM housing_tracts WHERE zn > 5 AND NOT isnan(zn)"


def housing_without_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracts without the target column medv, every row and other column kept."""
    return housing(spark, tables_dir).drop("medv")


HOUSING_WITHOUT_TARGET_SQL = "SELECT * EXCLUDE (medv) FROM housing_tracts"


def with_ptratio_transforms(df: DataFrame) -> DataFrame:
    """Square, natural log (NULL at or below 0) and exp of the square root of ptratio."""
    p = F.col("ptratio")
    return df.withColumns({
        "new_column1": F.pow(p, 2),
        "new_column2": F.log(p),
        "new_column3": F.exp(F.sqrt(p)),
    })


def ptratio_transforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square, natural log and exp of the square root of ptratio for every tract."""
    tracts = housing(spark, tables_dir).select("tract_id", "ptratio")
    return with_ptratio_transforms(tracts)


PTRATIO_TRANSFORMS_SQL = """
SELECT tract_id, ptratio, pow(ptratio, 2) AS new_column1,
       CASE WHEN ptratio > 0 THEN ln(ptratio) END AS new_column2,
       exp(sqrt(ptratio)) AS new_column3
FROM housing_tracts
"""


# -------------------------------------------------------------- aggregations

def chas_filtered_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For tracts with indus at most 5: sum of crim and mean of zn by chas (SQL API).

    The filter reaches the Parquet scan as a pushed predicate.
    """
    return sql_over_tables(spark, tables_dir, ("housing_tracts",), """
        SELECT chas, sum(crim) AS crim_sum, avg(zn) AS zn_avg
        FROM housing_tracts WHERE indus <= 5 GROUP BY chas""")


CHAS_FILTERED_AGGREGATES_SQL = """
SELECT chas, sum(crim) AS crim_sum, avg(zn) AS zn_avg
FROM housing_tracts WHERE indus <= 5 GROUP BY chas
"""


def chas_left_join_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-chas sum of crim left-joined to per-chas mean of zn on plain equality.

    Both aggregates come from one grouping of the tracts, a few rows that are
    then joined to themselves; the group without chas finds no partner.
    """
    groups = housing(spark, tables_dir).groupBy("chas").agg(
        F.sum("crim").alias("crim_sum"), F.avg("zn").alias("zn_avg"))
    return groups.drop("zn_avg").join(groups.drop("crim_sum"), "chas", "left")


CHAS_LEFT_JOIN_AGGREGATES_SQL = """
SELECT chas, sum(crim) AS crim_sum, CASE WHEN chas IS NOT NULL THEN avg(zn) END AS zn_avg
FROM housing_tracts GROUP BY chas
"""


# ------------------------------------------------------------ outlier treatment

def housing_fences(df: DataFrame) -> dict[str, clean.Fence]:
    return clean.fit_fences(df, HOUSING_NUMERIC, k=1.0)


def outlier_treated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Housing tracts with values outside their fences blanked."""
    tracts = housing(spark, tables_dir)
    return clean.apply_fences(tracts, housing_fences(tracts))


def housing_outliers_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts with numeric values outside one IQR beyond the quartiles blanked."""
    return outlier_treated(spark, tables_dir)


def housing_drop_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlier-treated tracts that each way of dropping incomplete rows keeps.

    ``any`` drops rows with any missing value, ``all`` rows without a value,
    ``two`` rows with fewer than two values; tract_id does not count.
    """
    treated = outlier_treated(spark, tables_dir)
    columns = [c for c in treated.columns if c != "tract_id"]
    values = sum((F.when(is_missing(treated, c), 0).otherwise(1) for c in columns), F.lit(0))
    rules = F.array(F.when(values == len(columns), "any"), F.when(values >= 1, "all"), F.when(values >= 2, "two"))
    return treated.select(F.explode(F.array_compact(rules)).alias("rule"), *treated.columns)


def housing_outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column: quartiles, fences, values missing before and values the rule blanks."""
    tracts = housing(spark, tables_dir)
    return clean.outlier_counts(tracts, housing_fences(tracts))


def _fence_sql(c: str) -> str:
    q1 = f"quantile_cont({_present_sql(c)}, 0.25)"
    q3 = f"quantile_cont({_present_sql(c)}, 0.75)"
    return (f"{q1} AS {c}_q1, {q3} AS {c}_q3, {q1} - ({q3} - {q1}) AS {c}_lo, "
            f"{q3} + ({q3} - {q1}) AS {c}_hi")


_FENCES_CTE = (
    "fences AS (SELECT " + ", ".join(_fence_sql(c) for c in HOUSING_NUMERIC)
    + " FROM housing_tracts)")

_TREATED_CTE = (
    "treated AS (SELECT tract_id, "
    + ", ".join(
        f"CASE WHEN {c} >= {c}_lo AND {c} <= {c}_hi THEN {c} END AS {c}"
        for c in ("crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax",
                  "ptratio", "lstat"))
    + ", var, CASE WHEN medv >= medv_lo AND medv <= medv_hi THEN medv END AS medv"
    + " FROM housing_tracts, fences)")

HOUSING_OUTLIERS_TO_NULL_SQL = f"WITH {_FENCES_CTE}, {_TREATED_CTE} SELECT * FROM treated"

HOUSING_OUTLIER_COUNTS_SQL = f"WITH {_FENCES_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, any_value({c}_q1) AS q1, any_value({c}_q3) AS q3, "
    f"any_value({c}_lo) AS lower_fence, any_value({c}_hi) AS upper_fence, "
    f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}::DOUBLE)) AS missing_before, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE) "
    f"AND ({c} < {c}_lo OR {c} > {c}_hi)) AS blanked "
    f"FROM housing_tracts, fences" for c in HOUSING_NUMERIC)


def housing_missing_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many outlier-treated rows survive each way of dropping missing rows."""
    treated = outlier_treated(spark, tables_dir)
    considered = [c for c in treated.columns if c != "tract_id"]
    present_count = sum((~is_missing(treated, c)).cast("int") for c in considered)
    k = len(considered)
    return treated.agg(
        F.count("*").alias("rows_total"),
        F.count_if(present_count == k).alias("rows_complete"),
        F.count_if(present_count >= 1).alias("rows_not_all_missing"),
        F.count_if(present_count >= 2).alias("rows_two_present"),
        F.count_if(F.col("var").isNull()).alias("var_missing"))


def _present_count_sql(cols) -> str:
    parts = []
    for c in cols:
        if c == "var":
            parts.append("(var IS NOT NULL)::INTEGER")
        else:
            parts.append(f"({c} IS NOT NULL AND NOT isnan({c}::DOUBLE))::INTEGER")
    return " + ".join(parts)


HOUSING_MISSING_VALUE_REPORT_SQL = (
    f"WITH {_FENCES_CTE}, {_TREATED_CTE}, counted AS (SELECT "
    + _present_count_sql([c for c in HOUSING_NUMERIC] + ["var"])
    + " AS k, var FROM treated) "
    "SELECT count(*) AS rows_total, count(*) FILTER (WHERE k = 14) AS rows_complete, "
    "count(*) FILTER (WHERE k >= 1) AS rows_not_all_missing, "
    "count(*) FILTER (WHERE k >= 2) AS rows_two_present, "
    "count(*) FILTER (WHERE var IS NULL) AS var_missing FROM counted")


# ------------------------------------------------------------------ filling

def housing_fill_constants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier-treated tracts with missing numbers as 0 and missing var as 'Unknown'."""
    treated = outlier_treated(spark, tables_dir)
    return clean.fill_constants(treated, 0, {"var": "Unknown"}, skip=("tract_id",))


HOUSING_FILL_CONSTANTS_SQL = (
    f"WITH {_FENCES_CTE}, {_TREATED_CTE} SELECT tract_id, "
    + ", ".join(f"coalesce({c}, 0) AS {c}" if c != "var" else "coalesce(var, 'Unknown') AS var"
                for c in ("crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad",
                          "tax", "ptratio", "lstat", "var", "medv"))
    + " FROM treated")

_VAR_MODE_SQL = ("(SELECT var FROM (SELECT var, count(*) AS c FROM treated "
                 "WHERE var IS NOT NULL GROUP BY var) ORDER BY c DESC, var LIMIT 1)")


def impute_mean_mode(treated: DataFrame) -> DataFrame:
    """Numeric columns (as double) filled with their mean, var with its mode."""
    numeric = [c for c in HOUSING_NUMERIC]
    fills: dict[str, object] = dict(clean.fit_means(treated, numeric))
    fills.update(clean.fit_modes(treated, ["var"]))
    return clean.fill_values(treated, fills, widen=numeric)


def housing_impute_mean_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier-treated tracts with numbers (as double) filled by their mean and var by its mode."""
    return impute_mean_mode(outlier_treated(spark, tables_dir))


HOUSING_IMPUTE_MEAN_MODE_SQL = (
    f"WITH {_FENCES_CTE}, {_TREATED_CTE} SELECT tract_id, "
    + ", ".join(f"coalesce({c}::DOUBLE, (SELECT avg({c}::DOUBLE) FROM treated)) AS {c}"
                if c != "var" else f"coalesce(var, {_VAR_MODE_SQL}) AS var"
                for c in ("crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad",
                          "tax", "ptratio", "lstat", "var", "medv"))
    + " FROM treated")


def impute_median_mode(treated: DataFrame) -> DataFrame:
    """Numeric columns filled with their lower median (types kept), var with its mode."""
    fills: dict[str, object] = dict(clean.fit_lower_medians(treated, HOUSING_NUMERIC))
    fills.update(clean.fit_modes(treated, ["var"]))
    return clean.fill_values(treated, fills)


def housing_impute_median_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier-treated tracts with numbers filled by their lower median and var by its mode."""
    return impute_median_mode(outlier_treated(spark, tables_dir))


HOUSING_IMPUTE_MEDIAN_MODE_SQL = (
    f"WITH {_FENCES_CTE}, {_TREATED_CTE} SELECT tract_id, "
    + ", ".join(f"coalesce({c}, (SELECT quantile_disc({c}, 0.5) FROM treated)) AS {c}"
                if c != "var" else f"coalesce(var, {_VAR_MODE_SQL}) AS var"
                for c in ("crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad",
                          "tax", "ptratio", "lstat", "var", "medv"))
    + " FROM treated")


def cleaned_tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers blanked, median/mode fills, plus the three ptratio transforms."""
    return with_ptratio_transforms(impute_median_mode(outlier_treated(spark, tables_dir)))


# ------------------------------------------------------------------ sampling

def _u_sql(key: str) -> str:
    return f"(('0x' || substr(md5('123:' || {key}::VARCHAR), 1, 8))::UBIGINT / 4294967296.0)"


def housing_keyed_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 70% sample keyed on tract_id, seed 123."""
    return sampling.keyed_sample(housing(spark, tables_dir), "tract_id", TRAIN_FRACTION, SEED)


HOUSING_KEYED_SAMPLE_SQL = f"SELECT * FROM housing_tracts WHERE {_u_sql('tract_id')} < 0.7"


def housing_bernoulli_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 70% Bernoulli sample without replacement (approximate size)."""
    return sampling.bernoulli_sample(housing(spark, tables_dir), TRAIN_FRACTION, SEED)


def housing_stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """70% within each chas stratum ('0', '1'), chas as text; other strata dropped."""
    tracts = housing(spark, tables_dir).withColumn("chas", F.col("chas").cast("string"))
    return sampling.keyed_stratified_sample(tracts, F.col("chas"), {"0": 0.7, "1": 0.7},
                                            "tract_id", SEED)


HOUSING_STRATIFIED_SAMPLE_SQL = (
    "SELECT * REPLACE (chas::VARCHAR AS chas) FROM housing_tracts "
    f"WHERE chas::VARCHAR IN ('0', '1') AND {_u_sql('tract_id')} < 0.7")


def split_label() -> F.Column:
    return sampling.keyed_split_label(F.col("tract_id"), [0.7, 0.3], ["train", "test"], SEED)


def housing_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test label per row, 70/30 by keyed uniform on tract_id, seed 123."""
    return housing(spark, tables_dir).select("tract_id", split_label().alias("split"))


HOUSING_TRAIN_TEST_SPLIT_SQL = (
    f"SELECT tract_id, CASE WHEN {_u_sql('tract_id')} < 0.7 THEN 'train' ELSE 'test' END "
    "AS split FROM housing_tracts")


# ------------------------------------------------------------ CSV round trip

def housing_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export tracts as CSV with a header, load back with inferred types, profile.

    Returns the inferred type and the non-NULL count of every column read back.
    """
    folder = new_work_dir(spark, "housing-csv")
    csv_source.write_csv(housing(spark, tables_dir), folder)
    loaded = csv_source.read_csv(spark, folder)
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.count(F.col(f.name)).alias("non_null"))
               for f in loaded.schema.fields]
    return loaded.agg(F.array(*entries).alias("rows")).select(F.inline("rows"))


HOUSING_CSV_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    + ("count(*) FILTER (WHERE var IS NOT NULL AND var <> '')" if c == "var" else f"count({c})")
    + " AS non_null FROM housing_tracts"
    for c, t in [("tract_id", "bigint"), ("crim", "double"), ("zn", "double"),
                 ("indus", "double"), ("chas", "int"), ("nox", "double"), ("rm", "double"),
                 ("age", "double"), ("dis", "double"), ("rad", "int"), ("tax", "double"),
                 ("ptratio", "double"), ("lstat", "double"), ("var", "string"),
                 ("medv", "double")])


# ------------------------------------------------------------ least squares

def complete_numeric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where medv and the twelve predictors are all present."""
    tracts = housing(spark, tables_dir)
    cond = None
    for c in HOUSING_NUMERIC:
        ok = ~is_missing(tracts, c)
        cond = ok if cond is None else cond & ok
    return tracts.where(cond)


def numeric_fit(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, linear.LinearFit]:
    rows = complete_numeric_rows(spark, tables_dir)
    return rows, linear.fit(rows, linear.numeric_terms(HOUSING_PREDICTORS), "medv")


def housing_glm_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate, standard error, t and p of each term of medv on twelve predictors."""
    rows, model = numeric_fit(spark, tables_dir)
    rss = linear.residual_sum_of_squares(rows, model)
    return linear.coefficient_table(spark, model, rss)


def housing_glm_goodness_of_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deviances, dispersion, AIC, R-squared, adjusted R-squared and F of the medv model."""
    rows, model = numeric_fit(spark, tables_dir)
    rss = linear.residual_sum_of_squares(rows, model)
    return linear.goodness_of_fit(spark, model, rss)


def housing_glm_scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each used row with prediction, residual, its square and squared deviation."""
    rows, model = numeric_fit(spark, tables_dir)
    y = F.col("medv")
    res = y - F.col("prediction")
    y_avg = F.lit(model.y_mean)
    return (rows.select("tract_id", "medv", model.prediction().alias("prediction"))
            .select("tract_id", "medv", "prediction", res.alias("res"),
                    (res * res).alias("sq_res"), y_avg.alias("y_avg"),
                    ((y - y_avg) * (y - y_avg)).alias("sq_tot")))


def housing_leverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each used row's leverage in the medv model, flagged above 2p/n."""
    rows, model = numeric_fit(spark, tables_dir)
    h = model.leverage()
    cut = 2.0 * model.p / model.n if model.n else None
    return rows.select("tract_id", h.alias("leverage")).withColumn(
        "high_leverage", F.col("leverage") > F.lit(cut))


def housing_cooks_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each used row's residual, leverage and Cook's distance in the medv model."""
    rows, model = numeric_fit(spark, tables_dir)
    rss = linear.residual_sum_of_squares(rows, model)
    p, n = model.p, model.n
    s2 = rss / (n - p) if n > p else None
    e = F.col("medv") - model.prediction()
    scored = rows.select("tract_id", e.alias("residual"), model.leverage().alias("leverage"))
    h = F.col("leverage")
    cooks = (F.col("residual") * F.col("residual") * h
             / F.lit(p * s2 if s2 else None))
    # A row that alone decides a coefficient has leverage 1, and no distance.
    return scored.withColumn("cooks_distance", F.try_divide(cooks, (1 - h) * (1 - h)))


def housing_backward_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop predictors of the medv model one at a time as long as the AIC falls.

    One pass gives the covariances of all predictors and medv; every smaller
    model follows from them.
    """
    rows = complete_numeric_rows(spark, tables_dir)
    names = sorted(HOUSING_PREDICTORS)
    moments = linear.moments(rows, linear.numeric_terms(names), "medv")
    steps = linear.backward_selection(moments, names)
    return spark.createDataFrame(steps, "step int, removed string, kept array<string>, aic double, r2 double")


def housing_glm_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares on complete rows with var indicators; MAPE on the same rows."""
    tracts = housing(spark, tables_dir)
    cond = None
    for c in tracts.columns:
        if c == "tract_id":
            continue
        ok = ~is_missing(tracts, c)
        cond = ok if cond is None else cond & ok
    rows = tracts.where(cond)
    model = linear.fit_with_levels(rows, linear.numeric_terms(HOUSING_PREDICTORS), "var", "medv")
    scored = model.transform(rows)
    return mean_absolute_percentage_error(scored, "medv", "prediction")


def split_cleaned(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned tracts split 70/30 by keyed uniform of tract_id (seed 123).

    The cleaned, labelled table feeds several passes (levels, moments,
    scoring, forests), so it is checkpointed once into the shared checkpoint
    folder: later passes read it back instead of recomputing the cleaning,
    and a lost executor costs no recomputation either.
    """
    checkpoint_root(spark)
    tagged = (cleaned_tracts(spark, tables_dir).withColumn("_split", split_label())
              .checkpoint(eager=True))
    train = tagged.where(F.col("_split") == "train").drop("_split")
    test = tagged.where(F.col("_split") == "test").drop("_split")
    return train, test


def housing_glm_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, split, fit least squares on training rows, save and reload the model,
    and report held-out MSE, MAE and R-squared.

    Fences and fill values are learned on all rows.  The reloaded model must
    score the test rows exactly as the fitted one.
    """
    train, test = split_cleaned(spark, tables_dir)
    return _fit_save_evaluate(spark, train, test)


def _fit_save_evaluate(spark: SparkSession, train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit medv on every column but tract_id (var as indicators of training values),
    save and reload the model, check it scores identically, and evaluate on test rows
    whose var was seen in training."""
    numeric = list(HOUSING_PREDICTORS) + list(DERIVED)
    needed = numeric + ["medv", "var"]
    train = train.dropna(subset=needed)
    model = linear.fit_with_levels(train, linear.numeric_terms(numeric), "var", "medv")
    folder = new_work_dir(spark, "housing-glm-model")
    model.save(spark, folder)
    reloaded = linear.LevelFit.load(spark, folder)
    # The check rides along with scoring: a row the reloaded model scores
    # differently fails the job, with no separate pass over the test rows.
    scored = reloaded.transform(model.transform(test.dropna(subset=needed), "fitted"))
    checked = F.when(F.col("prediction").eqNullSafe(F.col("fitted")), F.col("prediction")).otherwise(
        F.raise_error(F.lit("the reloaded model scores a test row differently")))
    scored = scored.select("medv", checked.alias("prediction"))
    metrics = regression_metrics(scored, "medv", "prediction")
    return metrics.select(F.lit(model.slopes.n).cast("bigint").alias("n_train"),
                          F.col("n").alias("n_test"), "mse", "mae", "r2")


def housing_glm_evaluation_train_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The held-out least-squares evaluation with cleaning learned on training rows only.

    Rows are split first (keyed on tract_id, seed 123); outlier fences, then
    median and mode fills, are learned on the training rows and applied to
    both sides, so nothing about the test rows leaks into cleaning.  The
    model, saving and metrics are those of ``housing_glm_evaluation``.
    """
    tagged = housing(spark, tables_dir).withColumn("_split", split_label())
    is_train = F.col("_split") == "train"
    fences = clean.fit_fences(tagged.where(is_train), HOUSING_NUMERIC, k=1.0)
    treated = clean.apply_fences(tagged, fences)
    train_treated = treated.where(is_train)
    fills: dict[str, object] = dict(clean.fit_lower_medians(train_treated, HOUSING_NUMERIC))
    fills.update(clean.fit_modes(train_treated, ["var"]))
    checkpoint_root(spark)
    cleaned = (with_ptratio_transforms(clean.fill_values(treated, fills))
               .checkpoint(eager=True))
    train = cleaned.where(is_train).drop("_split")
    test = cleaned.where(~is_train).drop("_split")
    return _fit_save_evaluate(spark, train, test)


# ------------------------------------------------------------------- forests

def housing_forest_importance(spark: SparkSession, tables_dir: str, seed: int = SEED
                              ) -> DataFrame:
    """Importance of each of the twelve predictors in a 30-tree regression forest."""
    rows = complete_numeric_rows(spark, tables_dir)
    model = fit_regression_forest(rows, "medv", HOUSING_PREDICTORS, seed=seed)
    return feature_importances(spark, model, HOUSING_PREDICTORS)


def housing_forest_regression(spark: SparkSession, tables_dir: str, seed: int = SEED
                              ) -> DataFrame:
    """30-tree regression forest on cleaned training tracts; predictions for test tracts."""
    train, test = split_cleaned(spark, tables_dir)
    numeric = list(HOUSING_PREDICTORS) + list(DERIVED)
    model = fit_regression_forest(train, "medv", numeric, ["var"], seed=seed)
    return model.transform(test).select("tract_id", "medv", "prediction")


def _yes_no_forest(spark: SparkSession, tables_dir: str, seed: int):
    """The Yes/No (medv above 20) forest on cleaned training tracts, and the test rows."""
    train, test = split_cleaned(spark, tables_dir)

    def labelled(df: DataFrame) -> DataFrame:
        return (df.withColumn("Y", F.when(F.col("medv") > 20, "Yes").otherwise("No"))
                .drop("medv"))

    numeric = list(HOUSING_PREDICTORS) + list(DERIVED)
    model = fit_classification_forest(labelled(train), "Y", numeric, ["var"], seed=seed)
    return model, labelled(test), numeric + ["var"]


def housing_forest_classification(spark: SparkSession, tables_dir: str, seed: int = SEED
                                  ) -> DataFrame:
    """Yes/No (medv above 20) forest on cleaned training tracts; held-out confusion."""
    model, test, _ = _yes_no_forest(spark, tables_dir, seed)
    scored = model.transform(test)
    return confusion_metrics(scored, F.col("Y"), F.col("predicted_label"))


def housing_forest_classification_importance(spark: SparkSession, tables_dir: str,
                                             seed: int = SEED) -> DataFrame:
    """Importance of each feature in the Yes/No forest (var as one categorical feature)."""
    model, _, names = _yes_no_forest(spark, tables_dir, seed)
    return feature_importances(spark, model, names)


def housing_forest_classification_ks(spark: SparkSession, tables_dir: str, seed: int = SEED
                                     ) -> DataFrame:
    """Kolmogorov-Smirnov gap between the forest's Yes probabilities of actual Yes
    and actual No test tracts, a measure of how well the scores separate them."""
    from pyspark.ml.functions import vector_to_array

    model, test, _ = _yes_no_forest(spark, tables_dir, seed)
    labels = class_labels(model)
    scored = model.transform(test).select(
        vector_to_array("probability")[labels.index("Yes")].alias("p_yes"),
        F.when(F.col("Y") == "Yes", 1).otherwise(0).alias("actual"))
    return (two_sample_ks(scored, "p_yes", F.col("actual"))
            .withColumnRenamed("at", "at_probability"))


def housing_formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and feature vector of ``medv ~ .`` over the cleaned tracts.

    Every column but tract_id and the label is a feature: numeric columns as
    they are, then a sparse indicator of each value of ``var`` but the first,
    the reference, from the last value to the second.
    """
    cleaned = cleaned_tracts(spark, tables_dir)
    numeric = [c for c in cleaned.columns if c not in ("tract_id", "medv", "var")]
    design = Pipeline(stages=[
        StringIndexer(inputCol="_text", outputCol="_value", stringOrderType="alphabetDesc"),
        OneHotEncoder(inputCol="_value", outputCol="_indicators"),
        VectorAssembler(inputCols=[*numeric, "_indicators"], outputCol="features")])
    cleaned = cleaned.withColumn("_text", F.concat(F.lit("="), "var"))  # indicators need a name
    return design.fit(cleaned).transform(cleaned).select("tract_id", F.col("medv").alias("label"), "features")


def housing_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two principal components of the standardised twelve predictors."""
    rows = complete_numeric_rows(spark, tables_dir)
    return principal_components(spark, rows, HOUSING_PREDICTORS, k=2)


# -------------------------------------------------------------------- tests

def chas_var_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson's chi-square test of independence of chas and var."""
    return chi_square_independence(housing(spark, tables_dir), "chas", "var")


def medv_chas_welch_t(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch's t test of mean medv between river (chas 1) and other tracts."""
    tracts = housing(spark, tables_dir)
    return welch_t_test(tracts, present(tracts, "medv"), F.col("chas"))


# ------------------------------------------------------- comparing and explaining models

def cross_validated(rows: DataFrame, key: str, label: str, columns: Sequence[str], folds: int = 5,
                    seed: int = SEED) -> dict[str, DataFrame]:
    """For each model, every row's prediction by a fit that never saw it: ``label, prediction``.

    Folds are keyed, so copies of a row share one.  A fold is not predicted if
    there are no other rows to learn from.
    """
    folder = new_work_dir(rows.sparkSession, "folds")
    fold = F.floor(folds * keyed_uniform(F.col(key), seed)).cast("int")
    rows.select(F.col(label).cast("double").alias(label), *columns, fold.alias("fold")).write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder)
    held = {r["fold"] for r in rows.select("fold").distinct().collect()}

    def fits(train: DataFrame) -> dict[str, Callable[[DataFrame], DataFrame]]:
        return {"least_squares": linear.fit(train, linear.numeric_terms(columns), label).transform,
                "random_forest": fit_regression_forest(train, label, columns, seed=seed).transform,
                "boosted_trees": fit_boosted_trees(train, label, columns, seed=seed).transform}

    def predicted(number: int) -> dict[str, DataFrame]:
        test, models = rows.where(F.col("fold") == number), fits(rows.where(F.col("fold") != number))
        return {name: transform(test).select(label, "prediction") for name, transform in models.items()}

    if len(held) < 2:
        nothing = rows.limit(0).select(label, F.lit(0.0).alias("prediction"))
        return dict.fromkeys(("least_squares", "random_forest", "boosted_trees"), nothing)
    with ThreadPoolExecutor(len(held)) as pool:  # the folds' jobs share the cluster
        parts = list(pool.map(predicted, sorted(held)))
    return {name: reduce(DataFrame.unionByName, [part[name] for part in parts]) for name in parts[0]}


def housing_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of least squares, a forest and boosted trees for medv on rows that they never saw."""
    scored = cross_validated(complete_numeric_rows(spark, tables_dir), "tract_id", "medv", HOUSING_PREDICTORS)
    models = reduce(DataFrame.unionByName, [
        regression_metrics(rows, "medv", "prediction").withColumn("model", F.lit(name)) for name, rows in scored.items()])
    best = F.row_number().over(Window.orderBy(F.col("mse").asc_nulls_last(), "model")) == 1  # three rows
    return models.select("model", "n", F.sqrt("mse").alias("rmse"), "mae", "r2", best.alias("best"))


def shuffled_columns(rows: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    """Rows with a further column ``_other_<name>`` for each of ``columns``: its values, rearranged among all rows.

    Rows are numbered in a random order, and each passes its values on to rows
    further down, at a different distance for each column, so every value is
    used exactly once and columns are shuffled apart from each other.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "shuffled")
    mixed = rows.withColumns({"_copy": F.monotonically_increasing_id(), "_one": F.lit(1)})
    mixed = mixed.withColumn("_order", F.xxhash64("_copy", F.lit(seed)))
    running_totals(mixed, [], ["_order", "_copy"], {"_row": "_one"}).drop("_copy", "_one", "_order").write.parquet(folder)
    numbered = spark.read.parquet(folder)
    total = max(numbered.count(), 1)
    given = F.explode(F.array(*[F.struct(
        (F.pmod(F.col("_row") + max(total * (i + 1) // (len(columns) + 1), 1), F.lit(total)) + 1).alias("_row"),
        F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)])).alias("given")
    others = numbered.select(given).select("given.*").groupBy("_row").agg(
        *[F.max(F.when(F.col("column") == i, F.col("value"))).alias(f"_other_{c}") for i, c in enumerate(columns)])
    return numbered.join(others, "_row").drop("_row")


def housing_permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much worse a medv forest predicts held-out tracts once a predictor's values are shuffled among them."""
    rows = complete_numeric_rows(spark, tables_dir)
    label = split_label()
    model = fit_regression_forest(rows.where(label == "train"), "medv", HOUSING_PREDICTORS, seed=SEED)
    test = shuffled_columns(rows.where(label == "test").select("medv", *HOUSING_PREDICTORS), HOUSING_PREDICTORS, SEED)
    # Each row is scored as it is and once for each predictor that is replaced.
    kinds = F.explode(F.array(*[F.lit(c) for c in ("", *HOUSING_PREDICTORS)])).alias("variable")
    variants = test.select("*", kinds).select("variable", "medv", *[
        F.when(F.col("variable") == c, F.col(f"_other_{c}")).otherwise(F.col(c)).alias(c) for c in HOUSING_PREDICTORS])
    error = F.col("medv") - F.col("prediction")
    errors = model.transform(variants).groupBy("variable").agg(F.count("*").alias("n"), F.avg(error * error).alias("error"))
    found = {r["variable"]: r for r in errors.collect()}  # one row for each predictor
    n, mse = (found[""]["n"], found[""]["error"]) if found else (0, None)
    return spark.createDataFrame(
        [(c, n, mse, found[c]["error"], found[c]["error"] - mse) if found else (c, 0, None, None, None)
         for c in HOUSING_PREDICTORS], "variable string, n bigint, mse double, mse_shuffled double, importance double")


def housing_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each two numeric columns, by value (Pearson) and by rank (Spearman)."""
    folder = new_work_dir(spark, "complete")
    (complete_numeric_rows(spark, tables_dir).select(*[F.col(c).cast("double").alias(c) for c in HOUSING_NUMERIC])
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    rows = spark.read.parquet(folder)
    cells = rows.unpivot("row", list(HOUSING_NUMERIC), "name", "value")
    ranks = average_ranks(cells, ["name"], "value").select("name", "value", "rank")
    ranked = cells.join(ranks, ["name", "value"]).groupBy("row").agg(
        *[F.max(F.when(F.col("name") == c, F.col("rank"))).alias(c) for c in HOUSING_NUMERIC])
    names = sorted(HOUSING_NUMERIC)
    found = []
    for table in (rows, ranked):
        moments = linear.moments(table, linear.numeric_terms(names[:-1]), names[-1])
        deviations = np.sqrt(np.diag(moments["cov"]))
        found.append((moments["n"], moments["cov"], deviations))

    def correlation(which: int, i: int, j: int) -> float | None:
        _, covariances, deviations = found[which]
        scale = deviations[i] * deviations[j]
        return float(np.clip(covariances[i, j] / scale, -1, 1)) if scale > 0 else None

    return spark.createDataFrame(
        [(a, b, found[0][0], correlation(0, i, j), correlation(1, i, j))
         for i, a in enumerate(names) for j, b in enumerate(names) if i < j],
        "column_a string, column_b string, n bigint, pearson double, spearman double")
