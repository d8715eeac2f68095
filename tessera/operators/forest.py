"""Random forests with MLlib, with readable feature importances.

Text predictors are indexed (``StringIndexer``) and assembled with the
numeric ones, so trees treat them as categories; labels that are text are
indexed for training and predictions are mapped back to the text labels.
Forests train with MLlib's distributed tree induction: per-node statistics
are aggregated on the executors, and only split decisions reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (IndexToString, StringIndexer, StringIndexerModel,
                                VectorAssembler)
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

DEFAULT_TREES = 30
DEFAULT_DEPTH = 5
# Split candidates of a numeric feature; text features get one for each of their values.
LEAST_BINS = 32


def _fit(stages: list, forest, train: DataFrame) -> PipelineModel:
    """Fit the feature stages, then a forest with room for every value of every text feature."""
    features = Pipeline(stages=stages).fit(train)
    values = [len(s.labels) + 1 for s in features.stages if isinstance(s, StringIndexerModel)]
    forest = forest.setMaxBins(max([LEAST_BINS, *values]))
    return PipelineModel(stages=[*features.stages, forest.fit(features.transform(train))])


def _feature_stages(numeric: Sequence[str], text: Sequence[str]) -> list:
    stages, inputs = [], list(numeric)
    for c in text:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        inputs.append(f"{c}__idx")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return stages


def fit_regression_forest(train: DataFrame, label: str, numeric: Sequence[str],
                          text: Sequence[str] = (), seed: int = 123,
                          trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH
                          ) -> PipelineModel:
    stages = _feature_stages(numeric, text)
    forest = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                                   maxDepth=depth, seed=seed, predictionCol="prediction")
    return _fit(stages, forest, train)


def fit_boosted_trees(train: DataFrame, label: str, numeric: Sequence[str], seed: int = 123,
                      trees: int = 20, depth: int = DEFAULT_DEPTH) -> PipelineModel:
    """Trees that are fitted one after another, each to what the ones before it leave open."""
    boosted = GBTRegressor(featuresCol="features", labelCol=label, maxIter=trees, maxDepth=depth, stepSize=0.2,
                           seed=seed, predictionCol="prediction")
    return _fit(_feature_stages(numeric, ()), boosted, train)


def fit_classification_forest(train: DataFrame, label: str, numeric: Sequence[str],
                              text: Sequence[str] = (), seed: int = 123,
                              trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH
                              ) -> PipelineModel:
    """A forest for a label of any type; ``predicted_label`` holds the label's text."""
    stages = _feature_stages(numeric, text)
    indexer = StringIndexer(inputCol=label, outputCol="label__idx", stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label__idx",
                                    numTrees=trees, maxDepth=depth, seed=seed,
                                    predictionCol="prediction_idx")
    model = _fit([*stages, indexer], forest, train)
    labels = model.stages[-2].labels
    back = IndexToString(inputCol="prediction_idx", outputCol="predicted_label", labels=labels)
    return PipelineModel(stages=model.stages + [back])


def class_labels(model: PipelineModel) -> list[str]:
    """The class labels of a classification forest, in the order of its probabilities."""
    indexer = [s for s in model.stages
               if isinstance(s, StringIndexerModel) and s.getOutputCol() == "label__idx"][-1]
    return list(indexer.labels)


def feature_importances(spark: SparkSession, model: PipelineModel,
                        names: Sequence[str]) -> DataFrame:
    """One row per feature (every one, unused ones at 0) with its importance."""
    forest = [s for s in model.stages if hasattr(s, "featureImportances")][-1]
    values = forest.featureImportances.toArray()
    rows = [(name, float(values[i]) if i < len(values) else 0.0)
            for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "variable string, importance double")
