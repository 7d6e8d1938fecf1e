"""Filtering pages by URL: written rules first, a learnt verdict for the rest.

The rules name a host and a path prefix.  URLs that no rule decides are judged by
gradient-boosted trees on lexical features of the URL: its length, path depth, share of
digits, character entropy, number of parameters, and how often labelled URLs of its host
suffix are blocked.  The trees learn from labelled URLs; the job uses the URLs that the
rules decide.  Everything runs as Spark expressions and Spark's own tree ensemble.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.runtime import cut_lineage
from nestflow.sources.tables import read_table


class Rule(NamedTuple):
    """``site`` is a host with a path prefix, such as ``example.com/en/``."""

    verdict: str
    site: str


RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)

FEATURES = ("length", "host_length", "depth", "digit_share", "entropy", "parameters", "hyphens", "suffix_blocked")
#: Labelled URLs that the trees learn from, at most; beyond it, those with the smallest hashes.
TRAINING_ROWS = 50_000
#: Host suffixes with their own statistics: those with at least one in ``SUFFIX_SHARE`` labelled URLs.
SUFFIX_SHARE = 1_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def decided_by(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct ``(verdict, site)``; null if none does.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: len(r.site), reverse=True):
        site, _, rest = rule.site.partition("/")
        same_host = (host == site) | F.endswith(host, F.lit("." + site))
        found = F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.site).alias("site"))
        fits.append(F.when(same_host & F.startswith(path, F.lit("/" + rest)), found))
    return F.coalesce(*fits)


def suffix_of(url: Column) -> Column:
    """The last label of the URL's host."""
    return F.substring_index(url_parts(url)[0], ".", -1)


def suffix_statistics(labelled: DataFrame) -> tuple[DataFrame, float]:
    """The blocked share of each common host suffix, ``(suffix, suffix_blocked)``, and of all labelled URLs.

    Shares are smoothed towards the overall one.  At most ``SUFFIX_SHARE`` suffixes are
    common, so the table always suits a broadcast.
    """
    total = labelled.agg(F.count("blocked").alias("n"), F.avg("blocked").alias("share")).first()
    overall = total["share"] or 0.0
    common = (labelled.groupBy(suffix_of(F.col("url")).alias("suffix"))
              .agg(F.sum("blocked").alias("blocked"), F.count("blocked").alias("n"))
              .where(F.col("n") * SUFFIX_SHARE >= total["n"])
              .select("suffix", ((F.col("blocked") + 10 * overall) / (F.col("n") + 10)).alias("suffix_blocked")))
    return cut_lineage(common, "suffixes"), overall


def with_features(urls: DataFrame, suffixes: DataFrame, overall: float) -> DataFrame:
    """``urls`` with a vector column ``features`` of the lexical ``FEATURES`` of its column ``url``."""
    url = F.coalesce("url", F.lit(""))
    host, path = url_parts(url)
    length = F.greatest(F.length(url), F.lit(1))

    def surprise(total: Column, char: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, char, F.lit("")))) / length
        return total - F.when(char == "", 0.0).otherwise(share * F.log2(share))

    features = urls.withColumns({
        "length": F.length(url),
        "host_length": F.length(host),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), surprise),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "hyphens": F.regexp_count(host, F.lit("-")),
        "suffix": F.substring_index(host, ".", -1),
    }).join(F.broadcast(suffixes), "suffix", "left").fillna(overall, ["suffix_blocked"])
    return (VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
            .select(*urls.columns, "features"))


class UrlModel:
    """Gradient-boosted trees over ``FEATURES``, learnt from labelled URLs ``(url, blocked)`` with ``blocked`` 0 or 1.

    Repeats of a URL count once.  At most ``TRAINING_ROWS`` different URLs teach the trees; the
    suffix statistics cover them all.  Null URLs count as empty.  If only one label occurs (or none), every URL
    gets that label (or is allowed).
    """

    def __init__(self, labelled: DataFrame):
        labelled = labelled.select("url", F.col("blocked").cast("double").alias("blocked")).where("blocked IS NOT NULL")
        labelled = cut_lineage(labelled.distinct(), "different-urls")
        self.suffixes = suffix_statistics(labelled)
        chosen = labelled.orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS)
        rows = cut_lineage(with_features(chosen, *self.suffixes), "labelled-urls")
        seen = sorted(r[0] for r in rows.select("blocked").distinct().collect())
        self.constant = None if len(seen) == 2 else int(sum(seen))
        if self.constant is None:
            trees = GBTClassifier(labelCol="blocked", featuresCol="features", predictionCol="predicted",
                                  maxIter=10, maxDepth=4, seed=7)
            self.trees = trees.fit(rows)

    def predict(self, urls: DataFrame) -> DataFrame:
        """``urls`` with the column ``predicted``: 1.0 to block, 0.0 to allow."""
        if self.constant is not None:
            return urls.withColumn("predicted", F.lit(float(self.constant)))
        return self.trees.transform(with_features(urls, *self.suffixes)).select(*urls.columns, "predicted")


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``(id_column, host, path, rule, verdict)`` for every row, judged by the rules or else by the trees.

    The URLs that the rules decide are the trees' labelled examples.  A null URL, or one
    without ``://``, has an empty host and path and is left to the trees.  Repeated rows are
    judged alike; other input columns are not carried along.
    """
    host, path = url_parts(F.col("url"))
    urls = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
            .withColumns({"host": host, "path": path}).withColumn("decided", decided_by(rules, F.col("host"), F.col("path"))))
    examples = urls.where("decided IS NOT NULL").select("url", (F.col("decided.verdict") == "block").cast("int").alias("blocked"))
    learnt = F.when(F.col("predicted") > 0.5, "block").otherwise("allow")
    return UrlModel(examples).predict(urls).select(
        F.col("id").alias(id_column), "host", "path", F.col("decided.site").alias("rule"),
        F.coalesce("decided.verdict", learnt).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every URL of ``pages``."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
