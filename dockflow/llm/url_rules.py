"""Allow and block rules for urls, found by hashed expressions.

A rule names a host and the start of a path. Each url is written out as
pairs of a host ending and a path beginning; a pair meets the rules whose
digest begins with the same few bytes, and the whole digest then confirms it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest on which urls and rules are joined.
PREFIX = 8


def _lowered(column: Column) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    return F.coalesce(_lowered(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
           default: str = "allow") -> DataFrame:
    """Judge every url by its longest rule: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the url's path starts with the rule's. The longest host
    and path together win, then the longer host, then ``block``. A url
    without a rule, null urls included, gets a null ``rule`` and ``default``.
    Repeated rows give repeated results, and pages without an id are judged
    like others.

    Urls are written out only in the shapes that rules have (host labels and
    path length), so their number depends on the rules and not on the url.
    """
    known = rules.where("host is not null and path is not null").select(
        _lowered(F.col("host")).alias("rule_host"), "path", F.col("verdict").alias("rule_verdict")).select(
        F.concat("rule_host", "path").alias("rule"), "rule_verdict", F.length("rule_host").alias("host_length"),
        F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("path").alias("path_length"))
    known = known.withColumn("rule_digest", F.sha2("rule", 256)).withColumn("prefix", F.substring("rule_digest", 1, PREFIX))
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.path_length).alias("path_length"))
              for r in known.select("labels", "path_length").distinct().collect()]
    urls = pages.select(F.col(page_id).alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url")).select(
        "page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not shapes:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    fits = (F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.path_length"))
    expressions = urls.withColumn("shape", F.explode(F.array(*shapes))).where(fits).select(
        "page_id", "url",
        F.sha2(F.concat(F.expr("substring_index(host, '.', -shape.labels)"), F.expr("left(path, shape.path_length)")),
               256).alias("digest"))
    matches = expressions.withColumn("prefix", F.substring("digest", 1, PREFIX)).join(known, "prefix").where(
        "digest = rule_digest")
    rank = F.struct(F.length("rule"), "host_length", F.col("rule_verdict") == "block")
    best = matches.groupBy(F.col("page_id").alias("best_id"), F.col("url").alias("best_url")).agg(
        F.max_by(F.struct("rule", "rule_verdict"), rank).alias("best"))
    same = F.col("page_id").eqNullSafe(F.col("best_id")) & (F.col("url") == F.col("best_url"))
    return urls.join(best, same, "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))
