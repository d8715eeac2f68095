"""Jobs over the clinical screenings (``screenings``).

A zero in plasma glucose, diastolic pressure, skin fold, serum insulin or
body-mass index stands for "not measured"; the jobs treat it as missing.
Each job is a function of ``(spark, tables_dir)``; ``*_SQL`` constants state
in DuckDB SQL what a job returns, where SQL can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import clean, linear, sampling
from tessera.operators.forest import fit_classification_forest
from tessera.operators.logistic import fit_logistic, logistic_table
from tessera.operators.metrics import confusion_metrics, regression_metrics
from tessera.operators.ranking import running_totals
from tessera.operators.stats_tests import two_sample_ks
from tessera.sources.tables import SCREENING_MEASURES, SCREENING_ZERO_MISSING, screenings

SEED = 123


def screening_rule_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and ratios of the rule 'plas >= 140 means Yes' against class."""
    s = screenings(spark, tables_dir)
    actual = F.when(F.col("class") == 1, "Yes").otherwise("No")
    predicted = F.when(F.col("plas") >= 140, "Yes").otherwise("No")
    return confusion_metrics(s, actual, predicted)


SCREENING_RULE_CONFUSION_SQL = """
WITH f AS (SELECT class = 1 AS a, coalesce(plas >= 140, false) AS p FROM screenings),
c AS (SELECT count(*) FILTER (WHERE a AND p) AS tp, count(*) FILTER (WHERE NOT a AND NOT p) AS tn,
             count(*) FILTER (WHERE NOT a AND p) AS fp, count(*) FILTER (WHERE a AND NOT p) AS fn
      FROM f)
SELECT tp, tn, fp, fn, tp + fn AS positive, tn + fp AS negative, tp + tn + fp + fn AS total,
       CASE WHEN tp + fp <> 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + tn + fp + fn <> 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy
FROM c
"""


def zero_as_missing(df: DataFrame) -> DataFrame:
    """Readings of zero in the 'not measured' columns become NULL."""
    for c in SCREENING_ZERO_MISSING:
        df = clean.values_missing_where(df, c, [0])
    return df


def fit_zero_fills(df: DataFrame) -> dict[str, float | None]:
    """Lower median of the present (non-zero, non-NULL) readings of each column."""
    return clean.fit_lower_medians(zero_as_missing(df), SCREENING_ZERO_MISSING)


def fill_zero_readings(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Zero or NULL readings replaced by the given medians; a projection."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        m = medians.get(f.name)
        if f.name in SCREENING_ZERO_MISSING and m is not None:
            c = F.when(c.isNull() | (c == 0), F.lit(m).cast(f.dataType)).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def zero_as_missing_impute(df: DataFrame) -> DataFrame:
    """Zero or NULL readings filled with the column's lower median of present values.

    Medians are learned in one exact-quantile pass over all rows; filling is a
    projection.  A column with no present value keeps its readings.
    """
    return fill_zero_readings(df, fit_zero_fills(df))


def screening_zero_as_missing_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screenings with zero or missing readings filled by the column's lower median."""
    return zero_as_missing_impute(screenings(spark, tables_dir))


SCREENING_ZERO_AS_MISSING_IMPUTE_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"quantile_disc({c}, 0.5) FILTER (WHERE {c} <> 0) AS {c}_m"
                for c in SCREENING_ZERO_MISSING)
    + " FROM screenings) SELECT screening_id, preg, "
    + ", ".join(
        f"CASE WHEN ({c} IS NULL OR {c} = 0) AND {c}_m IS NOT NULL THEN {c}_m ELSE {c} END AS {c}"
        for c in ("plas", "pres", "skin", "test", "mass"))
    + ", pedi, age, class FROM screenings, m")


def screening_class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean of each measurement per class, zero readings left out."""
    s = zero_as_missing(screenings(spark, tables_dir))
    return s.groupBy("class").agg(F.count("*").alias("n"),
                                  *[F.avg(c).alias(f"{c}_mean") for c in SCREENING_MEASURES])


SCREENING_CLASS_PROFILE_SQL = (
    "SELECT class, count(*) AS n, "
    + ", ".join(
        (f"avg(CASE WHEN {c} <> 0 THEN {c} END) AS {c}_mean" if c in SCREENING_ZERO_MISSING
         else f"avg({c}) AS {c}_mean") for c in SCREENING_MEASURES)
    + " FROM screenings GROUP BY class")


def screening_ks_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov gap between the glucose distributions of the two classes."""
    s = screenings(spark, tables_dir).where(F.col("plas") > 0)
    return two_sample_ks(s, "plas", F.col("class")).withColumnRenamed("at", "at_plas")


SCREENING_KS_BY_CLASS_SQL = """
WITH v AS (SELECT plas, count(*) FILTER (WHERE class = 1) AS c1,
                  count(*) FILTER (WHERE class = 0) AS c0
           FROM screenings WHERE plas > 0 GROUP BY plas),
t AS (SELECT sum(c1) AS n1, sum(c0) AS n0 FROM v),
cum AS (SELECT plas, sum(c1) OVER (ORDER BY plas) AS s1, sum(c0) OVER (ORDER BY plas) AS s0
        FROM v),
d AS (SELECT plas, abs(s1::DOUBLE / n1 - s0::DOUBLE / n0) AS gap FROM cum, t)
SELECT t.n0::BIGINT AS n0, t.n1::BIGINT AS n1,
       CASE WHEN t.n0 > 0 AND t.n1 > 0 THEN (SELECT max(gap) FROM d) END AS ks,
       CASE WHEN t.n0 > 0 AND t.n1 > 0 THEN
         (SELECT min(plas) FROM d WHERE gap = (SELECT max(gap) FROM d)) END AS at_plas
FROM t
"""


def screening_forest_classification(spark: SparkSession, tables_dir: str,
                                    seed: int = SEED) -> DataFrame:
    """30-tree forest for class on imputed training screenings; test predictions."""
    imputed = screening_zero_as_missing_impute(spark, tables_dir)
    label = sampling.keyed_split_label(F.col("screening_id"), [0.7, 0.3], ["train", "test"], SEED)
    tagged = imputed.withColumn("_split", label)
    train = tagged.where(F.col("_split") == "train").drop("_split")
    test = tagged.where(F.col("_split") == "test").drop("_split")
    model = fit_classification_forest(train, "class", SCREENING_MEASURES, seed=seed)
    return (model.transform(test)
            .select("screening_id", "class",
                    F.col("predicted_label").cast("int").alias("prediction")))


def screening_glm_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of plasma glucose on the other readings, measured on held-out rows.

    Screenings without a glucose reading are left out.  The others are split
    70/30 by a keyed uniform of ``screening_id`` (seed 123), so copies of a screening land on the same side.  Zero readings are
    treated as missing and filled with lower medians learned on the training
    rows only, then applied to both sides, so no test reading shapes the
    fills.  The model is fitted from distributed moments (see
    ``operators.linear``); held-out MSE, MAE and R-squared come from one
    aggregate over the scored test rows.
    """
    label = sampling.keyed_split_label(F.col("screening_id"), [0.7, 0.3], ["train", "test"], SEED)
    tagged = screenings(spark, tables_dir).where("plas <> 0").withColumn("_split", label)
    is_train = F.col("_split") == "train"
    filled = fill_zero_readings(tagged, fit_zero_fills(tagged.where(is_train)))
    predictors = [c for c in SCREENING_MEASURES if c != "plas"]
    train = filled.where(is_train).dropna(subset=["plas", *predictors])
    test = filled.where(~is_train).dropna(subset=["plas", *predictors])
    model = linear.fit(train, linear.numeric_terms(predictors), "plas")
    scored = test.select("plas", model.prediction().alias("prediction"))
    return regression_metrics(scored, "plas", "prediction").select(
        F.lit(model.n).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"), "mse", "mae", "r2")


def screening_logit_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each measurement changes the odds of class 1: logistic regression with standard errors."""
    rows = screening_zero_as_missing_impute(spark, tables_dir)
    return logistic_table(spark, fit_logistic(rows, SCREENING_MEASURES, "class"))


def gains(scored: DataFrame, order: list[str], positive: Column, parts: int = 10) -> DataFrame:
    """Per part of the rows in ascending order: how many positives it has and how many are found up to it.

    Ranks are exact for a table of any size (see ``operators.ranking``).
    """
    rows = running_totals(scored.withColumns({"_one": F.lit(1), "_positive": positive.cast("int")}), [], order,
                          {"_rank": "_one"})
    total = rows.agg(F.count("*").alias("_all"), F.coalesce(F.sum("_positive"), F.lit(0)).alias("_positives"))
    counts = (rows.crossJoin(total)  # a single row
              .groupBy(F.ceil(F.col("_rank") * parts / F.col("_all")).cast("int").alias("decile"), "_all", "_positives")
              .agg(F.count("*").alias("n"), F.sum("_positive").alias("positives")))
    up_to = Window.partitionBy("_all").orderBy("decile")  # at most ``parts`` rows
    found, seen = F.sum("positives").over(up_to), F.sum("n").over(up_to)
    capture = F.try_divide(found, "_positives")
    others = F.try_divide(seen - found, F.col("_all") - F.col("_positives"))
    rate = F.col("positives") / F.col("n")
    return counts.select("decile", "n", "positives", rate.alias("positive_rate"), capture.alias("capture"),
                         F.try_divide(rate, F.col("_positives") / F.col("_all")).alias("lift"),
                         F.abs(capture - others).alias("ks"))


def screening_gains_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives among held-out screenings by tenths of their risk, from a logistic model of the training ones."""
    rows = screening_zero_as_missing_impute(spark, tables_dir)
    label = sampling.keyed_split_label(F.col("screening_id"), [0.7, 0.3], ["train", "test"], SEED)
    model = fit_logistic(rows.where(label == "train"), SCREENING_MEASURES, "class")
    scored = rows.where(label == "test").select((-model.probability()).alias("safety"), "screening_id", "class")
    return gains(scored, ["safety", "screening_id"], F.col("class") == 1)
