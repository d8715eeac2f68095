"""Toxicity by a classifier chain: each category's model also sees the categories before it.

Categories are predicted in order by linear (logistic) models over the word
stems of a text and the probabilities of the earlier categories.  While
fitting, those probabilities come from models that did not see the row (out of
fold), so later models learn to trust them only as far as they hold on new
texts.  A penalty on the sum of weights leaves few stems with any weight.

The chain is fitted on a bounded sample of labelled texts and judges all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import saved
from tessera.sources.tables import read_table

# In the order of the chain; the last one decides.
CATEGORIES = ("insult", "contempt", "toxic")
# Labelled texts are only known to be toxic or not.  A toxic text is taken as an example of the
# first two categories if it holds one of these words.
INSULTS = ("clown", "fool", "idiot", "loser", "moron", "scum")
CONTEMPT = ("disgusting", "pathetic", "stupid", "trash", "useless", "worthless")
# The chain is fitted on this many labelled texts at most, drawn by a hash of their ids.
MOST_TRAINING_ROWS = 20_000
FOLDS = 3
WORD = re.compile(r"[^\W\d_]+")
STEM_LETTERS = (4, 6)
# Scripts that are written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
# Stems that tell the labels apart best; each stands in this many labelled texts at least.
MOST_STEMS = 4000
LEAST_TEXTS = 3
PENALTY = 0.001
ITERATIONS = 200
# A text of a category counts as much as this many others while fitting.
POSITIVE_WEIGHT = 4.0
THRESHOLD = 0.5


def stems(text: str | None) -> set[str]:
    """The first letters of a text's words, in lower case; all pairs of letters where no spaces part words."""
    words = set(WORD.findall((text or "").lower()))
    pairs = {word[i:i + 2] for word in words if not word.isascii() and UNSPACED.search(word)
             for i in range(len(word) - 1)}
    return {word[:letters] for word in words for letters in STEM_LETTERS} | pairs


class Sparse(NamedTuple):
    """Rows of 0/1 features: the features of all rows in one array, and the row of each."""
    features: np.ndarray
    rows: np.ndarray
    size: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features], self.size)

    def spread(self, values: np.ndarray, features: int) -> np.ndarray:
        return np.bincount(self.features, values[self.rows], features)

    def where(self, kept: np.ndarray) -> Sparse:
        at = kept[self.rows]
        return Sparse(self.features[at], (np.cumsum(kept) - 1)[self.rows[at]], int(kept.sum()))


class Linear(NamedTuple):
    """Weights of stems and of earlier categories, and an intercept."""
    stems: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probabilities(self, sums: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sums + earlier @ self.earlier + self.intercept, -40, 40)))


def fit_linear(texts: Sparse, earlier: np.ndarray, labels: np.ndarray, features: int,
               penalty: float = PENALTY, iterations: int = ITERATIONS) -> Linear:
    """Logistic regression with a penalty on the sum of weights, by accelerated proximal gradient steps.

    The intercept is at most that of the category's share: a text without any
    telling stems is no likelier to belong to it than others.
    """
    dense = np.column_stack([earlier, np.ones(texts.size)])
    count = features + dense.shape[1]

    def margins(weights: np.ndarray) -> np.ndarray:
        return texts.sums(weights[:features]) + dense @ weights[features:]

    def gradient(values: np.ndarray) -> np.ndarray:
        return np.append(texts.spread(values, features), values @ dense) / max(texts.size, 1)

    probe = np.full(count, 1.0)  # its growth tells the steepest curvature, hence the step
    for _ in range(15):
        probe = gradient(margins(probe / np.linalg.norm(probe)))
    importance = np.where(labels > 0, POSITIVE_WEIGHT, 1.0)
    step = 4 / (1.05 * POSITIVE_WEIGHT * np.linalg.norm(probe) + 1e-12)
    share = (labels.sum() + 0.5) / (texts.size + 1)
    usual, pace = np.log(share / (1 - share)), 1.0
    weights = ahead = np.zeros(count)
    for _ in range(iterations):
        errors = 1 / (1 + np.exp(-np.clip(margins(ahead), -40, 40))) - labels
        moved = ahead - step * gradient(errors * importance)
        moved[:features] = np.sign(moved[:features]) * np.maximum(np.abs(moved[:features]) - step * penalty, 0)
        moved[-1] = min(moved[-1], usual)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weights, pace = moved + (pace - 1) / next_pace * (moved - weights), moved, next_pace
    return Linear(weights[:features], weights[features:-1], float(weights[-1]))


class Chain(NamedTuple):
    """The stems that count, in the order of their weights, and a model for each category."""
    stems: dict[str, int]
    models: dict[str, Linear]

    def judge(self, texts: Sequence[str | None]) -> np.ndarray:
        """A probability for each text (rows) and category (columns)."""
        found = [[self.stems[s] for s in stems(text) if s in self.stems] for text in texts]
        rows = Sparse(np.array([i for one in found for i in one], np.int64),
                      np.repeat(np.arange(len(found)), [len(one) for one in found]), len(found))
        judged = np.zeros((len(found), 0))
        for model in self.models.values():
            own = model.probabilities(rows.sums(model.stems), judged)
            judged = np.column_stack([judged, own])
        return judged


def fit_models(texts: Sparse, labels: pd.DataFrame, folds: np.ndarray, features: int) -> dict[str, Linear]:
    """A model for each label column in order; earlier probabilities are out of fold."""
    models, earlier = {}, np.zeros((texts.size, 0))
    for category in labels:
        truth = labels[category].to_numpy(np.float64)
        models[category] = fit_linear(texts, earlier, truth, features)
        if category == labels.columns[-1]:
            break
        out_of_fold = np.zeros(texts.size)
        for fold in range(FOLDS):
            held_out = folds == fold
            model = fit_linear(texts.where(~held_out), earlier[~held_out], truth[~held_out], features)
            out_of_fold[held_out] = model.probabilities(
                texts.where(held_out).sums(model.stems), earlier[held_out])
        earlier = np.column_stack([earlier, out_of_fold])
    return models


def telling_stems(rows: DataFrame, category: str, most: int = MOST_STEMS) -> dict[str, int]:
    """The stems whose texts differ most from all texts in their share of a category."""
    totals = rows.agg(F.count("*"), F.avg(category)).first()
    share = min(max(totals[1] or 0.0, 1e-6), 1 - 1e-6)
    counts = (rows.select(F.explode("stems").alias("stem"), F.col(category).alias("toxic")).groupBy("stem")
              .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
              .where(F.col("texts") >= LEAST_TEXTS))
    surprise = F.abs(F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * share * (1 - share))
    chosen = counts.orderBy(F.desc(surprise), "stem").limit(most).select("stem").collect()
    return {row["stem"]: i for i, row in enumerate(chosen)}


def fit_chain(labelled: DataFrame, text_column: str = "text", categories: Sequence[str] = CATEGORIES) -> Chain | None:
    """Fit a chain on a bounded number of texts with a 0/1 column for each category; the last one decides.

    Rows with a missing label are left out; missing texts count as empty.
    Equal texts are in the same fold.  A category without examples gets small
    probabilities everywhere.  Without any rows there is no chain.
    """
    def with_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(stems(text)) for text in batch.column(0).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([found, *batch.columns[1:]], ["stems", *batch.schema.names[1:]])

    text = F.col(text_column)
    rows = labelled.dropna(subset=list(categories)).select(
        text, F.pmod(F.xxhash64(text), F.lit(FOLDS)).alias("fold"), *[F.col(c).cast("double") for c in categories])
    kinds = ", ".join(f"`{c}` double" for c in categories)
    rows = saved(rows.mapInArrow(with_stems, f"stems array<string>, fold long, {kinds}"), "toxicity")
    order = telling_stems(rows, categories[-1])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([[order[s] for s in one if s in order] for one in batch.column(0).to_pylist()],
                             pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([found, *batch.columns[1:]], ["stems", *batch.schema.names[1:]])

    sample = rows.mapInArrow(numbered, f"stems array<int>, fold long, {kinds}").toArrow()
    if not sample.num_rows:
        return None
    lists = sample["stems"].combine_chunks()
    texts = Sparse(lists.flatten().to_numpy().astype(np.int64),
                   np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), len(lists))
    labels = sample.select(list(categories)).to_pandas()
    return Chain(order, fit_models(texts, labels, sample["fold"].to_numpy(), len(order)))


def toxicity(text: Column, chain: Chain | None) -> Column:
    """A struct with a probability for each category; missing texts count as empty.

    Without a chain the probabilities are missing.
    """
    if chain is None:
        return F.struct(*[F.lit(None).cast("double").alias(c) for c in CATEGORIES])

    categories = list(chain.models)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in categories))
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(np.concatenate(
            [chain.judge(texts[at:at + 256]) for at in range(0, len(texts), 256)] or [np.zeros((0, len(categories)))]),
            columns=categories)

    return judged(text)


def labelled_documents(docs: DataFrame, labels: DataFrame,
                       most_rows: int = MOST_TRAINING_ROWS) -> DataFrame:
    """Texts with a label for each category, from ``labels`` of ``(doc_id, toxic)``."""
    drawn = (labels.where("doc_id is not null and toxic is not null")
             .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def holds(words: Sequence[str]) -> Column:
        return F.col("toxic") * F.col("text").rlike(rf"(?i)\b(?:{'|'.join(words)})").cast("int")

    return texts.where("text is not null").select(
        "text", holds(INSULTS).alias("insult"), holds(CONTEMPT).alias("contempt"), "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents with a chain fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    chain = fit_chain(labelled_documents(docs, read_table(spark, tables_dir, "labels")))
    judged = docs.select("doc_id", toxicity(F.col("text"), chain).alias("judged"))
    return judged.select("doc_id", *[F.col(f"judged.{c}").alias(f"{c}_probability") for c in CATEGORIES],
                         F.coalesce(F.col("judged.toxic") >= THRESHOLD, F.lit(False)).alias("toxic"))


def without_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents that a chain fitted on labelled texts does not find toxic."""
    judged = toxicity(F.col("text"), fit_chain(labelled)).getField(CATEGORIES[-1])
    return docs.where(F.coalesce(judged < THRESHOLD, F.lit(True)))
