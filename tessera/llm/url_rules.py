"""URL filters: the closest rule for each URL, by a sorted sweep over reversed hosts.

With its labels reversed (``com.example.www./en/1``), a URL starts with the key
of every rule that fits it, so each rule is an interval of keys, and intervals
are nested or apart.  URLs and rule ends are sorted together, in slices of
about equal size.  Going through a slice in order, rules are opened and closed
as on a stack: a running sum tells how many are open, and the last one opened
at that depth is the innermost.

Rules may be as many as URLs: each slice only meets the rules that touch it.
Everything is a column expression, a join or a window, so Spark runs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import saved, shuffle_width
from tessera.sources.tables import read_table

# Host and path of each rule, and its verdict.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
OTHERWISE = "allow"
# URLs looked at for each slice to find where slices begin.
LOOKED_AT = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment; empty if there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rules_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = SITE_RULES) -> DataFrame:
    """A few rules as a table of ``host, path, verdict``."""
    rows = F.array(*[F.struct(*[F.lit(x).alias(name) for x, name in zip(rule, ("host", "path", "verdict"))])
                     for rule in rules])
    return spark.range(1).select(F.inline(rows))


def _labels(host_name: Column) -> Column:
    """The labels of a host from last to first; an empty host has none."""
    return F.when(host_name == "", F.array().cast("array<string>")).otherwise(F.reverse(F.split(host_name, r"\.")))


def _key(labels: Column, path_name: Column) -> Column:
    """Labels, each closed by a dot, then the path; as bytes, so that order is that of UTF-8."""
    closed = F.when(F.size(labels) > 0, F.concat(F.array_join(labels, "."), F.lit("."))).otherwise("")
    return F.concat(closed, path_name).cast("binary")


def _slice(key: Column, bounds: list[bytes]) -> Column:
    """How many of the sorted bounds are at most the key, by halving."""
    steps = len(bounds).bit_length()
    if not steps:
        return F.lit(0)
    padded = F.array(*[F.lit(bound) for bound in bounds],
                     *[F.lit(None).cast("binary")] * (2 ** steps - 1 - len(bounds)))
    halves = F.array(*[F.lit(2 ** i) for i in reversed(range(steps))])
    return F.aggregate(halves, F.lit(0), lambda at, half: F.when(
        F.get(padded, at + half - 1) <= key, at + half).otherwise(at))


def _bounds(urls: DataFrame, slices: int) -> list[bytes]:
    """Keys that cut the URLs into slices of about equal row counts; at most ``slices - 1``."""
    some = urls.orderBy(F.xxhash64("row"), "key").limit(LOOKED_AT * slices).select("key").collect()
    keys = sorted(bytes(row.key) for row in some)
    return sorted({keys[len(keys) * i // slices] for i in range(1, slices)}) if keys else []


def innermost_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``urls`` with the longest rule whose key its own key starts with.

    ``urls`` has ``row``, ``key`` and others; ``rules`` has ``key`` and ``rule``,
    and no key twice.  ``rule`` is missing where none fits.
    """
    bounds = _bounds(urls, shuffle_width(urls))
    others = [c for c in urls.columns if c != "key"]
    points = urls.select(_slice(F.col("key"), bounds).alias("slice"), "key", F.lit(0).alias("opened"),
                         F.lit(None).cast(rules.schema["rule"].dataType).alias("rule"), *others)
    # No text has a byte FF, so it closes a rule behind all that starts with its key.
    end = F.concat("key", F.unhex(F.lit("FF")))
    spans = rules.select("key", end.alias("end"), "rule", _slice(F.col("key"), bounds).alias("from"),
                         _slice(end, bounds).alias("to"))
    nothing = [F.lit(None).cast(urls.schema[c].dataType).alias(c) for c in others]
    # A rule that is open where a slice begins is opened there again: its key sorts before the slice.
    opening = spans.select(F.explode(F.sequence("from", "to")).alias("slice"), "key", F.lit(1).alias("opened"),
                           "rule", *nothing)
    closing = spans.select(F.col("to").alias("slice"), F.col("end").alias("key"), F.lit(-1).alias("opened"),
                           F.lit(None).cast(rules.schema["rule"].dataType).alias("rule"), *nothing)
    in_order = Window.partitionBy("slice").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    at_depth = Window.partitionBy("slice", "depth").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    swept = points.unionByName(opening).unionByName(closing).withColumn("depth", F.sum("opened").over(in_order))
    return swept.withColumn("rule", F.last("rule", ignorenulls=True).over(at_depth)).where("row is not null").select(
        *others, "rule")


def judged_urls(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE, id_column: str = "page_id",
                url_column: str = "url") -> DataFrame:
    """The verdict on every URL: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all hosts below it (an empty host: any) if the URL's path starts with the
    rule's.  The rule of the longest host wins, then that of the longest path;
    of equal rules, the one with the greatest verdict.  Where none fits,
    ``rule`` is missing and the verdict is ``otherwise``.  URLs that are
    missing or have no ``://`` have an empty host and path.  Every row stays,
    with its id as it is; other columns are not read.  No rules are fine, and
    an empty table gives no rows.
    """
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").dropna()
    rules = saved(rules.select(_key(_labels(F.col("host")), F.col("path")).alias("key"),
                               F.size(_labels(F.col("host"))).alias("labels"),
                               F.concat("host", "path").alias("name"), "verdict")
                  .groupBy("key").agg(F.max(F.struct("labels", "name", "verdict")).alias("rule")), "url-rules")
    url = F.col(f"`{url_column}`")
    page = F.struct(F.col(f"`{id_column}`").alias("page_id"), host(url).alias("host"), path(url).alias("path"))
    rows = saved(pages.select(F.monotonically_increasing_id().alias("row"), page.alias("page")), "urls")
    # A URL is looked up once for each length of host that rules have.
    lengths = [row.labels for row in rules.select("rule.labels").distinct().collect()]
    labels = _labels(F.col("page.host"))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.size(labels))
    rows = rows.withColumn("length", F.explode(F.when(F.size(fitting) > 0, fitting).otherwise(F.array(F.lit(0)))))
    # Behind its key and a byte that no text has, the row number spreads equal URLs over several slices.
    spread = F.concat(_key(F.slice(labels, 1, F.col("length")), F.col("page.path")), F.unhex(F.lit("FE")),
                      F.unhex(F.lpad(F.hex(F.xxhash64("row")), 16, "0")))
    found = innermost_rules(rows.select("row", "page", spread.alias("key")), rules)
    best = found.groupBy("row").agg(F.first("page").alias("page"), F.max("rule").alias("rule"))
    return best.select("page.*", F.col("rule.name").alias("rule"),
                       F.coalesce("rule.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URLs of all pages by the site rules."""
    return judged_urls(read_table(spark, tables_dir, "pages"), rules_table(spark))
