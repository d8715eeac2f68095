"""Jobs over comma-separated tag lists (``category_lists``).

Splitting keeps every part exactly as stored (spaces, case, empty parts);
the tag count normalises parts to trimmed lower case.  Each job is a function
of ``(spark, tables_dir)``; ``*_SQL`` constants state the result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import case_key, part, split_parts
from tessera.sources.tables import category_lists


def category_split_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each list split at every comma into an array of its parts (a SQL expression).

    The limit -1 keeps trailing empty parts.
    """
    return category_lists(spark, tables_dir).selectExpr(
        "list_id", "split(categories, ',', -1) AS categories")


CATEGORY_SPLIT_ARRAY_SQL = (
    "SELECT list_id, string_split(categories, ',') AS categories FROM category_lists")


def category_split_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three parts of each list as three columns (NULL past the end)."""
    parts = split_parts(F.col("categories"))
    return category_lists(spark, tables_dir).select(
        "list_id", *[part(parts, i).alias(f"cat_{i}") for i in (1, 2, 3)])


CATEGORY_SPLIT_COLUMNS_SQL = (
    "SELECT list_id, "
    + ", ".join(f"string_split(categories, ',')[{i}] AS cat_{i}" for i in (1, 2, 3))
    + " FROM category_lists")


def category_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each normalised tag and the number of lists holding it.

    Tags are exploded into rows (one per occurrence), so a list with hundreds
    of tags spreads over the shuffle like any other rows.
    """
    tags = (category_lists(spark, tables_dir)
            .select("list_id", F.explode(split_parts(F.col("categories"))).alias("raw"))
            .select("list_id", case_key(F.col("raw")).alias("tag"))
            .where(F.col("tag") != ""))
    return tags.groupBy("tag").agg(F.count("*").alias("occurrences"),
                                   F.count_distinct("list_id").alias("lists"))


CATEGORY_TOKEN_COUNTS_SQL = r"""
WITH t AS (
  SELECT list_id, lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS tag
  FROM (SELECT list_id, unnest(string_split(categories, ',')) AS raw FROM category_lists))
SELECT tag, count(*) AS occurrences, count(DISTINCT list_id) AS lists
FROM t WHERE tag <> '' GROUP BY tag
"""


def category_pair_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags that at least 1% of the lists hold together: support, confidence and lift of each rule.

    Only tags that 1% of the lists hold can form such a pair.  They are few (at
    most a hundred times the mean number of tags in a list), so each list is
    cut down to them before its pairs are formed.
    """
    tags = (category_lists(spark, tables_dir)
            .select("list_id", F.explode(split_parts(F.col("categories"))).alias("raw"))
            .select("list_id", case_key(F.col("raw")).alias("tag")).where(F.col("tag") != "").distinct())
    n = tags.select("list_id").distinct().count()
    common = (tags.groupBy("tag").agg(F.count("*").alias("lists")).where(F.col("lists") * 100 >= n))
    held = (tags.join(F.broadcast(common), "tag").groupBy("list_id")
            .agg(F.collect_list(F.struct("tag", "lists")).alias("tags")))
    pairs = (held.select("tags", F.explode("tags").alias("a")).select("a", F.explode("tags").alias("b"))
             .where("a.tag <> b.tag").groupBy("a", "b").agg(F.count("*").alias("both"))
             .where(F.col("both") * 100 >= n))
    confidence = F.col("both") / F.col("a.lists")
    return pairs.select(
        F.col("a.tag").alias("antecedent"), F.col("b.tag").alias("consequent"), F.col("both").alias("lists"),
        (F.col("both") / F.lit(n)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("b.lists") / F.lit(n))).alias("lift"))


CATEGORY_PAIR_RULES_SQL = r"""
WITH t AS (
  SELECT DISTINCT list_id, lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS tag
  FROM (SELECT list_id, unnest(string_split(categories, ',')) AS raw FROM category_lists)),
k AS (SELECT * FROM t WHERE tag <> ''),
n AS (SELECT count(DISTINCT list_id) AS n FROM k),
c AS (SELECT tag, count(*) AS lists FROM k GROUP BY tag),
p AS (SELECT a.tag AS antecedent, b.tag AS consequent, count(*) AS lists
      FROM k a JOIN k b ON a.list_id = b.list_id AND a.tag <> b.tag GROUP BY ALL)
SELECT antecedent, consequent, p.lists, p.lists / n AS support, p.lists / x.lists AS confidence,
       (p.lists / x.lists) / (y.lists / n) AS lift
FROM p JOIN c x ON x.tag = antecedent JOIN c y ON y.tag = consequent, n WHERE p.lists * 100 >= n
"""
