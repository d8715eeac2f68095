"""Evaluation metrics as single aggregates.

Each metric table is one pass over scored rows.  Ratios with a zero
denominator are NULL instead of failing or dividing by zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den)


def confusion_metrics(df: DataFrame, actual: Column, predicted: Column,
                      positive: str = "Yes") -> DataFrame:
    """TP, TN, FP, FN, class totals, precision, recall and accuracy.

    ``positive`` names the positive class; any other value (NULL included)
    is negative.
    """
    a = F.coalesce(actual == F.lit(positive), F.lit(False))
    p = F.coalesce(predicted == F.lit(positive), F.lit(False))
    counts = df.agg(
        F.count_if(a & p).alias("tp"),
        F.count_if(~a & ~p).alias("tn"),
        F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"))
    return counts.select(
        "tp", "tn", "fp", "fn",
        (F.col("tp") + F.col("fn")).alias("positive"),
        (F.col("tn") + F.col("fp")).alias("negative"),
        (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("total"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        _ratio(F.col("tp") + F.col("tn"),
               F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("accuracy"))


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, MSE, MAE and R-squared (1 - SSres / SStot with the scored rows' mean).

    One aggregate: SStot is (n - 1) times the sample variance of the label,
    which Spark computes with a stable merge of partial moments.
    """
    y = F.col(label).cast("double")
    r = y - F.col(prediction)
    agg = df.agg(F.count("*").alias("n"),
                 F.avg(r * r).alias("mse"),
                 F.avg(F.abs(r)).alias("mae"),
                 F.sum(r * r).alias("ss_res"),
                 F.var_pop(y).alias("var_y"))
    return agg.select(
        "n", "mse", "mae",
        (F.lit(1.0) - _ratio(F.col("ss_res"), F.col("var_y") * F.col("n"))).alias("r2"))


def mean_absolute_percentage_error(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """MAPE as a fraction over rows with a non-zero actual; zero actuals are counted."""
    y = F.col(label).cast("double")
    nonzero = y != 0
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(y == 0).alias("n_zero_actuals"),
        F.avg(F.when(nonzero, F.abs(y - F.col(prediction)) / F.abs(y))).alias("mape"))
