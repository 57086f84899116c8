"""Allow and block rules for URLs, matched by hashed host and path expressions.

Every URL is expanded into the expressions a rule could have (each host suffix
with each path prefix), which meet the rules in an equality join on a short
digest prefix; the full digest then confirms the match and the longest rule
wins. Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
PREFIX_DIGITS = 8

DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def default_rules(spark: SparkSession) -> DataFrame:
    """The standard rules as (host, path, verdict) rows."""
    return spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")


def judge_urls(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """(key, host, path, rule, verdict) of each row of ``urls``.

    ``rules`` has the columns host, path and verdict. A rule fits its host and
    all subdomains if the URL's path starts with the rule's path. The longest
    fitting rule wins; of two equally long ones the longer host, and a rule
    listed with both verdicts blocks. URLs without a rule get ``default``.
    Null URLs and those without ``://`` have empty host and path. Repeated rows
    are judged one by one; other columns of ``urls`` are ignored.
    """
    rules = (rules.where("host is not null and path is not null")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(F.concat("host", "path").alias("rule"), "verdict",
                     F.length("host").alias("host_length"),
                     F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length")))
    # A host has at most 127 labels and a URL a few thousand characters, which bounds the distinct shapes.
    shapes = rules.select("labels", "path_length").distinct().collect()
    rules = rules.select("rule", "verdict", "host_length", F.sha2("rule", 256).alias("digest"))
    rules = rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))

    parts = urls.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    expressions = F.array_compact(F.array(*[
        F.when((F.length(F.substring_index("host", ".", -labels)) > 0)
               & (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length),
               F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))
        for labels, length in shapes])) if shapes else F.array().cast("array<string>")
    asked = (parts.select("*", F.explode_outer(expressions).alias("expression"))
             .withColumn("asked", F.sha2("expression", 256)))
    matched = asked.join(rules, (F.substring("asked", 1, PREFIX_DIGITS) == F.col("prefix"))
                         & (F.col("asked") == F.col("digest")), "left")
    best = F.max(F.when(F.col("rule").isNotNull(),
                        F.struct(F.length("rule"), "host_length", "rule", "verdict"))).alias("best")
    return (matched.groupBy("row", "key", "host", "path").agg(best)
            .select(F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
