"""Ordinary least squares on Spark, with diagnostics.

The fit needs only the means and the covariance matrix of the predictors and
the label.  Those come from MLlib's vectorised tree aggregates (``Summarizer``
and ``Correlation``; partial aggregation, so any number of rows and any skew),
and the p x p system is solved on the driver.  Solving uses a
pseudo-inverse of the standardised matrix: a collinear or constant predictor
still gives a least-squares fit whose predictions are unique, and the rank
tells whether standard errors exist.

Predictions, residuals, leverages and Cook's distances are column
expressions with the fitted numbers as literals, so scoring is a projection
inside whole-stage code generation.  A fitted model is saved as a small JSON
table in a new folder and reloads to score identically.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.distributions import student_t_two_sided
from tessera.session import new_work_dir

INTERCEPT = "(Intercept)"


@dataclass(frozen=True)
class Term:
    """A predictor: a numeric column."""

    name: str
    column: str

    def expr(self) -> Column:
        return F.col(self.column).cast("double")


def numeric_terms(columns: Sequence[str]) -> list[Term]:
    return [Term(c, c) for c in columns]


@dataclass
class LinearFit:
    """A fitted least-squares model and the summaries it was fitted from."""

    label: str
    terms: list[Term]
    intercept: float
    coefficients: np.ndarray
    n: int
    rank: int
    x_mean: np.ndarray = field(repr=False)
    y_mean: float = 0.0
    sscp_pinv: np.ndarray = field(default=None, repr=False)  # (X_c' X_c)^+
    sst: float = 0.0

    @property
    def p(self) -> int:
        """Number of terms, the intercept included."""
        return len(self.terms) + 1

    @property
    def full_rank(self) -> bool:
        return self.rank == self.p

    # ------------------------------------------------------------- scoring

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for term, b in zip(self.terms, self.coefficients):
            if b != 0.0:
                expr = expr + F.lit(float(b)) * term.expr()
        return expr

    def leverage(self) -> Column:
        """h = 1/n + (x - mean)' (X_c' X_c)^+ (x - mean), as a column expression."""
        d = [t.expr() - F.lit(float(m)) for t, m in zip(self.terms, self.x_mean)]
        a = self.sscp_pinv
        expr = F.lit(1.0 / self.n)
        k = len(d)
        for i in range(k):
            if a[i, i] != 0.0:
                expr = expr + F.lit(float(a[i, i])) * d[i] * d[i]
            for j in range(i + 1, k):
                if a[i, j] != 0.0:
                    expr = expr + F.lit(float(2.0 * a[i, j])) * d[i] * d[j]
        return expr

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return df.withColumn(name, self.prediction())

    # ------------------------------------------------------------- persistence

    def to_json(self) -> dict:
        return {
            "label": self.label,
            "intercept": self.intercept,
            "terms": [{"name": t.name, "column": t.column,
                       "coefficient": float(b)}
                      for t, b in zip(self.terms, self.coefficients)],
            "n": self.n,
            "rank": self.rank,
            # The fit summary, so diagnostics work on a reloaded model too.
            "x_mean": [float(v) for v in self.x_mean],
            "y_mean": self.y_mean,
            "sst": self.sst,
            "sscp_pinv": None if self.sscp_pinv is None else self.sscp_pinv.tolist(),
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a one-line text table in a new folder ``path``."""
        spark.createDataFrame([(json.dumps(self.to_json()),)], "model string") \
            .coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearFit":
        spec = json.loads(spark.read.text(path).first()[0])
        terms = [Term(t["name"], t["column"]) for t in spec["terms"]]
        coefs = np.array([t["coefficient"] for t in spec["terms"]], dtype=float)
        pinv = spec.get("sscp_pinv")
        return LinearFit(spec["label"], terms, spec["intercept"], coefs, spec["n"],
                         spec["rank"], x_mean=np.array(spec.get("x_mean", [0.0] * len(terms))),
                         y_mean=spec.get("y_mean", 0.0),
                         sscp_pinv=None if pinv is None else np.array(pinv),
                         sst=spec.get("sst", 0.0))


def moments(df: DataFrame, terms: Sequence[Term], label: str) -> dict:
    """Count, means and sample covariances of the terms and the label.

    The terms and label are assembled into one vector per row; MLlib's
    ``Summarizer`` gives count, means and variances, and ``Correlation`` the
    correlation matrix (from a centred Gramian).  Both are tree aggregates
    with one dense buffer per task, so the cost grows with rows times terms
    squared and nothing but the k x k result reaches the driver.
    """
    names = [f"x{i}" for i in range(len(terms))] + ["y"]
    cols = [t.expr().alias(f"x{i}") for i, t in enumerate(terms)]
    data = df.select(*cols, F.col(label).cast("double").alias("y"))
    vectors = VectorAssembler(inputCols=names, outputCol="v").transform(data).select("v")
    summary = (vectors.select(Summarizer.metrics("count", "mean", "variance")
                              .summary(F.col("v")).alias("s")).first()["s"])
    n = int(summary["count"])
    k = len(names)
    if n < 2:
        means = summary["mean"].toArray() if n else np.zeros(k)
        return {"n": n, "means": np.nan_to_num(means), "cov": np.zeros((k, k))}
    means = summary["mean"].toArray()
    sd = np.sqrt(np.maximum(summary["variance"].toArray(), 0.0))
    corr = Correlation.corr(vectors, "v").first()[0].toArray()
    corr = np.nan_to_num(corr)
    cov = corr * np.outer(sd, sd)
    np.fill_diagonal(cov, sd * sd)
    return {"n": n, "means": means, "cov": cov}


def fit(df: DataFrame, terms: Sequence[Term], label: str, rcond: float = 1e-10) -> LinearFit:
    """Least squares with intercept of ``label`` on ``terms`` over all rows of ``df``.

    ``df`` must hold complete rows (no NULL in the terms or the label).
    """
    terms = list(terms)
    m = moments(df, terms, label)
    n, means, cov = m["n"], m["means"], m["cov"]
    k = len(terms)
    sxx = cov[:k, :k] * max(n - 1, 0)
    sxy = cov[:k, k] * max(n - 1, 0)
    sst = float(cov[k, k] * max(n - 1, 0))
    scale = np.sqrt(np.diag(sxx))
    live = scale > 0
    pinv = np.zeros((k, k))
    rank_x = 0
    if live.any():
        s = scale[live]
        corr = sxx[np.ix_(live, live)] / np.outer(s, s)
        u, sv, vt = np.linalg.svd(corr)
        keep = sv > rcond * sv[0]
        rank_x = int(keep.sum())
        inv = (vt[keep].T / sv[keep]) @ u[:, keep].T
        pinv[np.ix_(live, live)] = inv / np.outer(s, s)
    beta = pinv @ sxy
    intercept = float(means[k] - means[:k] @ beta) if n else 0.0
    return LinearFit(label, terms, intercept, beta, n, rank_x + 1 if n else 0,
                     x_mean=means[:k], y_mean=float(means[k]), sscp_pinv=pinv, sst=sst)


@dataclass(frozen=True)
class LevelFit:
    """A least-squares model with an intercept for each value of a text column.

    ``intercepts`` is a table of ``(<text column>, intercept)``, so the column
    may have any number of values.
    """

    slopes: LinearFit
    text: str
    intercepts: DataFrame

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Rows with their prediction; those whose text value was not seen in fitting are left out."""
        scored = df.join(self.intercepts.withColumnRenamed("intercept", "_intercept"), self.text)
        return scored.withColumn(name, F.col("_intercept") + self.slopes.prediction()).drop("_intercept")

    def save(self, spark: SparkSession, folder: str) -> None:
        self.slopes.save(spark, f"{folder}/slopes")
        self.intercepts.write.parquet(f"{folder}/intercepts")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "LevelFit":
        intercepts = spark.read.parquet(f"{folder}/intercepts")
        return LevelFit(LinearFit.load(spark, f"{folder}/slopes"), intercepts.columns[0], intercepts)


def fit_with_levels(df: DataFrame, terms: Sequence[Term], text: str, label: str) -> LevelFit:
    """Least squares of ``label`` on ``terms`` and one indicator for each value of ``text``.

    Taking each text value's means off its rows leaves the slopes as they
    are, so only the numeric terms enter the system that is solved; the
    intercepts follow from the means.  ``df`` must hold complete rows.
    """
    columns = [*(t.column for t in terms), label]
    folder = new_work_dir(df.sparkSession, "level-means")
    df.groupBy(text).agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in columns]).write.parquet(folder)
    means = df.sparkSession.read.parquet(folder)
    centred = df.join(means, text).select(*[(F.col(c) - F.col(f"_mean_{c}")).alias(c) for c in columns])
    slopes = fit(centred, terms, label)
    slopes = replace(slopes, intercept=0.0)
    intercept = F.col(f"_mean_{label}") - sum(
        (F.lit(float(b)) * F.col(f"_mean_{t.column}") for t, b in zip(slopes.terms, slopes.coefficients)), F.lit(0.0))
    return LevelFit(slopes, text, means.select(text, intercept.alias("intercept")))


def backward_selection(moments: dict, names: Sequence[str]
                       ) -> list[tuple[int, str | None, list[str], float | None, float | None]]:
    """Steps ``(step, removed, kept, aic, r2)`` of dropping predictors while the AIC falls.

    ``moments`` are those of the named terms and the label; ties go to the
    first name.
    """
    n, cov = moments["n"], moments["cov"] * max(moments["n"] - 1, 0)
    total = float(cov[-1, -1])
    scale = np.sqrt(np.where(np.diag(cov) > 0, np.diag(cov), 1.0))
    scaled = cov / np.outer(scale, scale)

    def measured(kept: list[int]) -> tuple[float | None, float | None]:
        explained = scaled[-1, kept] @ np.linalg.pinv(scaled[np.ix_(kept, kept)], 1e-10) @ scaled[kept, -1]
        rest = total * max(1 - float(explained), 0.0)
        aic = n * (math.log(2 * math.pi * rest / n) + 1) + 2 * (len(kept) + 2) if n and rest > 0 else None
        return aic, 1 - rest / total if total else None

    kept = list(range(len(names)))
    aic, r2 = measured(kept)
    steps = [(0, None, list(names), aic, r2)]
    while kept and aic is not None:
        choices = [(measured([i for i in kept if i != gone]), gone) for gone in kept]
        (best, best_r2), gone = min(choices, key=lambda c: (math.inf if c[0][0] is None else c[0][0], names[c[1]]))
        if best is None or best >= aic:
            break
        kept.remove(gone)
        aic = best
        steps.append((len(steps), names[gone], [names[i] for i in kept], best, best_r2))
    return steps


def residual_sum_of_squares(df: DataFrame, model: LinearFit) -> float:
    """RSS from a pass over the rows (exact residuals, no cancellation)."""
    res = F.col(model.label).cast("double") - model.prediction()
    value = df.agg(F.sum(res * res).alias("rss")).first()["rss"]
    return float(value or 0.0)


def coefficient_table(spark: SparkSession, model: LinearFit, rss: float) -> DataFrame:
    """Estimate, standard error, t and two-sided p of every term.

    Statistics are NULL when the design is singular or has no residual
    degrees of freedom.
    """
    n, p = model.n, model.p
    dof = n - p
    ok = model.full_rank and dof > 0
    s2 = rss / dof if ok else None
    rows = []
    xm = model.x_mean
    a = model.sscp_pinv
    var_intercept = (1.0 / n + float(xm @ a @ xm)) if ok else None
    entries = [(INTERCEPT, model.intercept, var_intercept)]
    for i, t in enumerate(model.terms):
        entries.append((t.name, float(model.coefficients[i]), float(a[i, i]) if ok else None))
    for name, est, v in entries:
        if ok and v is not None and v > 0:
            se = math.sqrt(s2 * v)
            tv = est / se if se > 0 else None
            pv = student_t_two_sided(tv, dof) if tv is not None else None
        else:
            se = tv = pv = None
        rows.append((name, est, se, tv, pv))
    schema = T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def goodness_of_fit(spark: SparkSession, model: LinearFit, rss: float) -> DataFrame:
    """Deviance, null deviance, dispersion, AIC, R-squared, adjusted R-squared, F."""
    n, p = model.n, model.p
    sst = model.sst

    def div(a, b):
        return a / b if b else None

    r2 = 1.0 - rss / sst if sst else None
    aic = (n * (math.log(2 * math.pi * rss / n) + 1) + 2 * (p + 1)) if n and rss > 0 else None
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - p) if r2 is not None and n - p > 0 else None
    f_stat = div(div(sst - rss, p - 1), div(rss, n - p)) if n - p > 0 and p > 1 else None
    schema = ("n bigint, rank int, deviance double, null_deviance double, dispersion double, "
              "aic double, r2 double, adj_r2 double, f_statistic double")
    return spark.createDataFrame(
        [(n, model.rank, rss, sst, div(rss, n - p) if n - p > 0 else None, aic, r2, adj, f_stat)],
        schema)
