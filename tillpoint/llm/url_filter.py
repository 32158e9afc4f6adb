"""URL filtering by rules and, where none fits, by character language models.

One smoothed variable-order Markov model is counted from URLs that the rules allow and one
from those that they block. A URL is judged by the difference of its log-likelihoods, divided
by its length and compared with a threshold calibrated on the URLs with a rule. Counts are
tables that grow with the pages, joined rather than broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.storage import stored

ORDER = 5
_PRIOR = 4.0  # weight of the shorter context, in observed characters
_ALPHABET = 128


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains below a path."""

    host: str
    path: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for null or where "://" is missing."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to a query or fragment; empty for null or where "://" is missing."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(rules: tuple[UrlRule, ...], host: Column, path: Column, value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        found = F.when(rule.fits(host, path), F.lit(value(rule))).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """Each character of each URL with the characters before it, ORDER in all."""
    padded = F.concat(F.lit("\n" * (ORDER - 1)), "url", F.lit("\n"))
    places = F.explode(F.sequence(F.lit(1), F.length("url") + 1))
    return urls.select("url", "allowed", "blocked", places.alias("at"), padded.alias("padded")).select(
        "url", "allowed", "blocked", F.substring("padded", F.col("at"), F.lit(ORDER)).alias("gram"))


def _log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log of how much likelier the last character is in allowed URLs.

    A context's counts are mixed with the estimate from the context without its first
    character, so rarely seen contexts lean on shorter ones.
    """
    full = stored(grams.groupBy("gram").agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b")), "url-grams")
    before = None
    for k in range(1, ORDER + 1):
        counts = full.groupBy(F.right("gram", F.lit(k)).alias("gram")).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        counts = counts.withColumn("context", F.substring("gram", 1, k - 1))
        totals = counts.groupBy("context").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
        rows = counts.join(totals, "context")
        if before is None:
            rows = rows.withColumns({"pa": F.lit(1 / _ALPHABET), "pb": F.lit(1 / _ALPHABET)})
        else:
            rows = rows.withColumn("shorter", F.right("gram", F.lit(k - 1))).join(before, "shorter")
        estimate = lambda n, total, p: (F.col(n) + _PRIOR * F.col(p)) / (F.col(total) + _PRIOR)
        before = rows.select(F.col("gram").alias("shorter"), estimate("a", "all_a", "pa").alias("pa"),
                             estimate("b", "all_b", "pb").alias("pb"))
    return before.select(F.col("shorter").alias("gram"), F.log(F.col("pa") / F.col("pb")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], url: str = "url") -> DataFrame:
    """Adds host, path, rule, score and verdict ("allow" or "block") to every page.

    The longest fitting rule decides; else the score does, and ties are allowed. Null and
    empty URLs have no rule and are blocked. Without any URL that a rule allows or blocks
    all scores are equal and pages without a rule are allowed. Input columns named like an
    added one are replaced.
    """
    added = ("host", "path", "rule", "score", "verdict")
    rows = pages.select(F.struct(*[c for c in pages.columns if c not in added]).alias("row"), F.col(url).alias("url"))
    rows = rows.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = rows.withColumns({"rule": _longest_rule(rules, F.col("host"), F.col("path"), lambda r: r.host + r.path),
                             "ruled": _longest_rule(rules, F.col("host"), F.col("path"), lambda r: r.verdict)})
    urls = rows.where("url != ''").groupBy("url").agg(F.first("ruled").alias("ruled"))
    urls = stored(urls.select("url", "ruled", F.when(F.col("ruled") == "allow", 1).otherwise(0).alias("allowed"),
                              F.when(F.col("ruled") == "block", 1).otherwise(0).alias("blocked")), "urls")
    grams = _grams(urls)
    # The files hold URLs compressed and once, so their size says too little about what a broadcast would take.
    scores = stored(grams.join(_log_ratios(grams).hint("merge"), "gram").groupBy("url").agg(F.avg("ratio").alias("score")), "url-scores")
    sides = scores.join(urls.hint("merge"), "url").agg(*[f(F.when(F.col(c) == 1, F.col("score"))).alias(f"{n}_{c}") for c in ("allowed", "blocked")
                                           for n, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    threshold = 0.0
    if sides["mean_allowed"] is not None and sides["mean_blocked"] is not None:
        a, b = sides["spread_allowed"] + 1e-9, sides["spread_blocked"] + 1e-9
        threshold = (sides["mean_allowed"] * b + sides["mean_blocked"] * a) / (a + b)
    judged = rows.join(scores.hint("merge"), "url", "left")
    return judged.select("row.*", "host", "path", "rule", "score", F.coalesce(
        "ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"))
