"""From raw documents to training tokens: five stages, each on what the one before has kept.

Toxic documents go, one document of each group of near copies stays, secrets
are blacked out, sources are mixed to their target weights (a document that
the mix takes twice is there twice), and the texts become token ids.  Every
stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import byte_bpe, mixing, secrets, simhash, toxicity
from tessera.llm.steps import saved
from tessera.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity chain rejects; it is fitted on the labelled ones."""
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.without_toxic(docs, toxicity.labelled_documents(docs, labels))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return simhash.keep_one_of_each(docs)


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return secrets.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources does, the better ones first."""
    return mixing.mixed(docs, mixing.fit_quality(docs, read_table(spark, sf_dir, "labels")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.document_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("secrets", black_out_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
