"""URL filters: given rules for hosts and paths, and rules mined from labels.

URLs are split into tokens, and FP-growth over labelled URLs finds combinations of
tokens that come with the label "bad".  Combinations that are frequent and reliable
enough become rules, and a URL that holds all tokens of a rule is blocked.  Rules are
found through an inverted index by the rarest token of each, so a URL is compared
with few of them.  Given rules go first.

Everything is built from Spark's own functions: no Python runs on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.operators.metro import bounded_broadcast

# Share and number of labelled URLs that must hold a combination and be bad, and the
# share of those that hold it which must be.
MIN_SUPPORT = 0.002
MIN_URLS = 20
MIN_CONFIDENCE = 0.8
BAD = "bad"


class HostRule(NamedTuple):
    """Blocks or allows a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash sign,
    with A-Z lower-cased; empty for NULL or without ``://``."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), letters, letters.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash sign."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of a host, and of a path with numbers alike."""
    parts = F.split(F.regexp_replace(path, "[0-9]+", "0"), "[/._-]+")
    return F.array_distinct(F.concat(
        F.transform(F.array_remove(F.split(host, r"\."), ""), lambda p: F.concat(F.lit("host:"), p)),
        F.transform(F.array_remove(parts, ""), lambda p: F.concat(F.lit("path:"), p))))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Rules (``tokens``, ``confidence``, ``support``) from rows with ``tokens`` and
    a boolean ``bad``.  Rows with a NULL label teach nothing."""
    items = F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens"))
    baskets = labelled.where(F.col("bad").isNotNull()).select(items.alias("items"))
    support = min(1.0, max(MIN_SUPPORT, MIN_URLS / max(1, baskets.count())))
    rules = FPGrowth(minSupport=support, minConfidence=MIN_CONFIDENCE).fit(baskets)
    return rules.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.col("antecedent").alias("tokens"), "confidence", "support")


def matching_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` of rows (``url``, ``tokens``) that hold all tokens of a rule."""
    # How many rules a token is in tells how well it narrows them down.
    entries = rules.select(F.col("tokens").alias("rule"), F.explode("tokens").alias("token"))
    common = entries.groupBy("token").count()
    index = entries.join(common, "token").groupBy("rule").agg(
        F.min_by("token", F.struct("count", "token")).alias("token"))
    found = urls.select("url", "tokens", F.explode("tokens").alias("token")).join(
        bounded_broadcast(index), "token")
    return found.where(F.size(F.array_except("rule", "tokens")) == 0).select("url").distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[HostRule],
               url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest given rule that fits,
    else NULL) and ``verdict`` (``allow`` or ``block``).

    ``labelled`` has a ``url`` and whether it is ``bad``.  Without a given rule a URL
    is blocked if a mined one matches.  Repeated URLs are judged alike, NULL ones are
    allowed, and columns of ``pages`` with the new names are replaced.
    """
    def split(urls: DataFrame, column: str) -> DataFrame:
        return urls.withColumn("host", url_host(F.col(column))).withColumn(
            "path", url_path(F.col(column)))

    tokens = url_tokens(F.col("host"), F.col("path"))
    mined = mine_rules(split(labelled, "url").select(tokens.alias("tokens"), "bad"))
    known = split(pages.select(F.col(url_column).alias("url")).where("url is not null").distinct(), "url")
    blocked = matching_urls(known.select("url", tokens.alias("tokens")), mined).select(
        F.col("url").alias("_url"), F.lit(True).alias("_blocked"))

    pages = split(pages, url_column)
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        host, path = F.col("host"), F.col("path")
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    mined_verdict = F.when(F.col("_blocked"), F.lit("block")).otherwise(F.lit("allow"))
    return (pages.withColumn("rule", rule).withColumn("verdict", verdict)
            .join(blocked, pages[url_column] == blocked["_url"], "left")
            .withColumn("verdict", F.coalesce("verdict", mined_verdict)).drop("_url", "_blocked"))
