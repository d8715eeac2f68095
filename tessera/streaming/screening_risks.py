"""Score screenings with a saved risk model as they arrive.

``train`` fits the model once and saves it with the values that stand in for
missing readings.  ``start_scoring`` reads both back and scores arriving
Parquet files without keeping anything between triggers: a score depends on
its own row alone.  The table of scores takes in each trigger whole and once,
so a stopped and restarted job neither loses nor repeats one.  Copies of a
screening have equal scores, however far apart they arrive; ``read_scores``
returns them once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.logistic import LogisticFit, fit_logistic
from tessera.plans.screening import fill_zero_readings, fit_zero_fills
from tessera.sources.tables import SCREENING_MEASURES, SCREENINGS_SCHEMA
from tessera.streaming.bid_stream import FILES_PER_TRIGGER, exact_path_glob

SCORE_SCHEMA = "screening_id long, risk double"


@dataclass(frozen=True)
class ScoringPaths:
    """Where the trained model lies, and where the stream keeps its progress and writes scores."""

    model: str
    checkpoint: str
    scores: str


def train(rows: DataFrame, folder: str) -> None:
    """Fit the risk of class 1 on ``rows`` and save the model and its fill values in a new folder.

    Missing readings (zero or NULL) take the lower median of the present ones, or 0 if there is none.
    """
    fills = {name: float(value or 0) for name, value in fit_zero_fills(rows).items()}
    spark = rows.sparkSession
    fit_logistic(fill_zero_readings(rows, fills), SCREENING_MEASURES, "class").save(spark, f"{folder}/fit")
    spark.createDataFrame(list(fills.items()), "reading string, fill double").write.parquet(f"{folder}/fills")


def start_scoring(spark: SparkSession, source: str, paths: ScoringPaths, wanted: Column | None = None,
                  available_now: bool = True, files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Score the arriving screenings (those that are ``wanted``, if given) with the saved model."""
    model = LogisticFit.load(spark, f"{paths.model}/fit")
    fills = {r.reading: r.fill for r in spark.read.parquet(f"{paths.model}/fills").collect()}
    arriving = (spark.readStream.schema(SCREENINGS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
                .parquet(exact_path_glob(source)))
    rows = arriving if wanted is None else arriving.where(wanted)
    writer = (fill_zero_readings(rows, fills).select("screening_id", model.probability().alias("risk"))
              .writeStream.format("parquet").option("checkpointLocation", paths.checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start(paths.scores)


def read_scores(spark: SparkSession, scores: str) -> DataFrame:
    """The risk of every screening scored so far, once each."""
    return spark.read.schema(SCORE_SCHEMA).parquet(scores).groupBy("screening_id").agg(F.max("risk").alias("risk"))
