"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of all words, at most a few times its own size.  A
source is first taken whole as often as its target allows; the rest is filled
with documents in the order of exponential keys: an exponential random number
divided by the document's quality weight, smallest first (Efraimidis and
Spirakis), until the running sum of sizes reaches the target.  How good a text
is, a logistic model judges that is fitted on labelled documents.

Keys are spread over buckets of bounded row count, so that the running sum of
a source of any size is a sum over buckets and one within each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import saved
from tessera.operators.logistic import LogisticFit, fit_logistic
from tessera.sources.tables import read_table

SHARES = (5, 2, 1)
MOST_EPOCHS = 3
# A document of the best quality is drawn this many times as readily as one of the worst.
MOST_WEIGHT = 4
SEED = 7
# The model of quality is fitted on this many labelled documents at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
BUCKET_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def traits(text: Column) -> dict[str, Column]:
    """What tells prose from tables, junk, shouting and repetition; NULL for a text without characters."""
    def share(others: str) -> Column:
        return F.try_divide(F.char_length(F.regexp_replace(text, others, "")), F.char_length(text))

    words = F.split(text, r"[\x20\x09-\x0D]+")
    return {"small_letters": share(r"[^\p{Ll}\p{Lo}]+"), "capitals": share(r"[^\p{Lu}]+"),
            "symbols": share(r"[\p{L}\p{M}\p{N}\s]+"),
            "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
            "log_length": F.log(F.nullif(F.char_length(text), F.lit(0)))}


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> LogisticFit:
    """A model of how likely a text is good, from ``labels`` of ``(doc_id, quality)``, 1 for good and 0 for bad.

    Without usable labels every text is as good as any other.
    """
    drawn = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    found = traits(F.col("text"))
    rows = (docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(drawn), "doc_id")
            .select(*[c.alias(name) for name, c in found.items()], "quality"))
    # A few megabytes at most, read once for each step of the fit.
    return fit_logistic(saved(rows.repartition(4), "quality"), list(found), "quality")


def source_targets(sizes: DataFrame, shares: Sequence[float] = SHARES,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add each source's ``target``, in words, to ``(source, source_size)``.

    The shares go to the sources by code point, missing last, repeating.  Each
    target is ``level * share``, or ``most_epochs`` times the source's size if
    that is less; the level makes them add up to the size of all sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fullness = Window.orderBy(F.col("most") / F.col("share"), F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("share", F.get(
        F.array(*[F.lit(float(s)) for s in shares]), (F.row_number().over(by_name) - 1) % len(shares)))
    ranked = ranked.withColumn("most", F.col("source_size") * float(most_epochs))
    full = F.coalesce(F.sum("most").over(by_fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_shares = F.sum("share").over(by_fullness.rowsBetween(0, Window.unboundedFollowing))
    # If the sources before one are full, this is the level of the others; it is highest where that holds.
    level = (F.sum("source_size").over(Window.partitionBy()) - full) / open_shares
    return ranked.withColumn("level", level).select(
        "source", "source_size",
        F.least("most", F.max("level").over(Window.partitionBy()) * F.col("share")).alias("target"))


def mix(docs: DataFrame, model: LogisticFit | None = None, shares: Sequence[float] = SHARES,
        most_epochs: float = MOST_EPOCHS, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, copies, taken`` for every
    row, ``taken`` being ``copies * size`` words.  Where a source is drawn in
    part, texts that ``model`` (see ``fit_quality``) finds good are drawn more
    readily; without a model, texts of many small letters are.  A document is taken whole or
    not at all in each epoch, so a source may miss its target by a part of the
    last document drawn.  Missing texts have no words; a missing source is
    a source of its own.  The draw depends on the seed and the id only; rows
    that repeat an id share its random number.  Other columns are not read.
    An empty table gives no rows.
    """
    buckets = max(1, docs.count() // BUCKET_ROWS)
    text, doc_id = F.col(text_column), F.col(id_column)
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(2 ** 53)
    # Rounded, so that the last digits of a fit, which depend on the order of sums, don't change the draw.
    quality = F.coalesce(F.round(model.probability(), 2) if model else F.col("small_letters"), F.lit(0.0))
    rows = docs.select(doc_id.alias("doc_id"), F.col(source_column).alias("source"), word_count(text).alias("size"),
                       uniform.alias("uniform"), *[c.alias(name) for name, c in traits(text).items()])
    rows = rows.select("doc_id", "source", "size",
                       (-F.log("uniform") / (1 + (MOST_WEIGHT - 1) * quality)).alias("key"))
    # Weights are 1 at least, so no bucket gets more than MOST_WEIGHT times the mean.
    rows = saved(rows.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * buckets)), "mix")

    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                             shares, most_epochs)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"),
                       F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("earlier_buckets"))
    sums = sums.join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")

    rows = rows.join(sums, F.col("source").eqNullSafe(F.col("of_source"))
                     & (F.col("bucket") == F.col("of_bucket")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    # What the whole epochs and the earlier buckets leave open of the target.
    rows = rows.withColumn("open", F.col("target") - epochs * F.col("source_size") - F.col("earlier_buckets"))
    bucket = Window.partitionBy("source", "bucket")
    until = F.sum("size").over(bucket.orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("drawn", (F.col("size") > 0) & (until <= F.col("open")))
    # The last document drawn is the one that comes nearest to what is still open.
    gap = F.col("open") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0)).over(bucket)
    rows = rows.withColumn("gap", gap).withColumn("miss", F.abs(F.col("size") - F.col("gap")))
    nearest = F.row_number().over(bucket.orderBy("drawn", "miss", "key", "doc_id")) == 1
    last = ~F.col("drawn") & nearest & (F.col("miss") < F.col("gap"))
    copies = (epochs + F.when(F.col("drawn") | last, 1).otherwise(0)).cast("int")
    return rows.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source, the better ones first."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def mixed(docs: DataFrame, model: LogisticFit | None = None) -> DataFrame:
    """The documents as the mix takes them: each as often as it has copies."""
    copies = mix(docs, model).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    taken = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
