"""Accepting or blocking URLs by rules and, where none fits, by character models.

Two variable-order Markov models over characters, one of accepted and one of
rejected URLs, learn from the URLs that the rules decide. A URL without a rule is
judged by the difference of its log-likelihoods under both, per character,
against a threshold calibrated on URLs that neither model has seen. Everything is
DataFrame functions: counting, smoothing and scoring run in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeweave.llm.tables import read, stored

ALLOW, BLOCK = "allow", "block"
#: Longest context that a character's probability depends on.
CONTEXT = 4
#: One in so many URLs with a rule calibrates the threshold instead of teaching the models.
CALIBRATION_FOLDS = 5
#: Stands for the characters before a URL's first one.
START = "\u0002"


class Rule(NamedTuple):
    """Decides the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


PAGE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _grams(url: Column, context: int) -> Column:
    """Each character of the URL with the ``context`` characters before it."""
    return F.regexp_extract_all(F.concat(F.lit(START * context), url), F.lit(f"(?s)(?=(.{{{context + 1}}}))"), F.lit(1))


def gram_odds(counts: DataFrame, context: int = CONTEXT) -> DataFrame:
    """Log-likelihood of each gram's last character among accepted URLs less that among rejected ones.

    ``counts`` holds every ``gram`` of ``context`` + 1 characters that will be
    scored, with ``n_allow`` and ``n_block``. A model backs off to shorter
    contexts: after a context seen n times with t different characters, the shorter
    context's estimate has weight t / (n + t). A context that a model never saw thus
    leaves the estimate to the shorter one; the shortest is uniform over the
    characters that occur.
    """
    below = None
    for length in range(1, context + 2):
        gram = F.substring("gram", context + 2 - length, length)
        level = counts.groupBy(gram.alias("gram")).agg(F.sum("n_allow").alias("n_allow"), F.sum("n_block").alias("n_block"))
        # A context has at most one row for each character.
        followers = Window.partitionBy(F.substring("gram", 1, length - 1)) if length > 1 else Window.partitionBy(F.lit(0))
        shorter = F.substring("gram", 2, length - 1)
        sides = {side: F.struct(F.col(f"n_{side}").alias("n"), F.sum(f"n_{side}").over(followers).alias("of"), F.count_if(F.col(f"n_{side}") > 0).over(followers).alias("kinds")) for side in (ALLOW, BLOCK)}
        level = level.select("gram", shorter.alias("shorter"), F.count("*").over(followers).alias("characters"), *(c.alias(s) for s, c in sides.items()))
        if below is not None:
            level = level.join(below, "shorter")
        estimates = []
        for side in (ALLOW, BLOCK):
            back_off = 1 / F.col("characters") if below is None else F.col(f"p_{side}")
            seen = (F.col(f"{side}.n") + F.col(f"{side}.kinds") * back_off) / (F.col(f"{side}.of") + F.col(f"{side}.kinds"))
            estimates.append(F.when(F.col(f"{side}.of") > 0, seen).otherwise(back_off).alias(f"e_{side}"))
        made = stored(level.select("gram", *estimates), "url-grams")
        below = made.select(F.col("gram").alias("shorter"), F.col("e_allow").alias("p_allow"), F.col("e_block").alias("p_block"))
    return made.select("gram", (F.ln("e_allow") - F.ln("e_block")).alias("odds"))


def best_threshold(scored: DataFrame) -> float:
    """The score from which on URLs are best accepted, by the mean share of right verdicts on both sides.

    ``scored`` has ``score`` and ``verdict``. Scores count in steps of 0.01, so that
    the counts to compare are few however many URLs there are. A threshold lies halfway
    between two scores that occur. Of equally good ones the one nearest to zero is
    taken; without both verdicts it is zero.
    """
    steps = scored.groupBy(F.round("score", 2).alias("score")).agg(F.count_if(F.col("verdict") == ALLOW).alias("good"), F.count_if(F.col("verdict") == BLOCK).alias("bad"))
    everything = Window.partitionBy(F.lit(0))
    upward = everything.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    right = F.coalesce(F.sum("bad").over(upward), F.lit(0)) / F.sum("bad").over(everything) - F.coalesce(F.sum("good").over(upward), F.lit(0)) / F.sum("good").over(everything)
    halfway = (F.col("score") + F.coalesce(F.lag("score").over(everything.orderBy("score")), "score")) / 2
    best = steps.select(halfway.alias("at"), right.alias("right")).where("right IS NOT NULL").orderBy(F.desc("right"), F.abs("at"), "at").first()
    return best["at"] if best else 0.0


def judge_urls(rows: DataFrame, url: str, rules: Sequence[Rule], context: int = CONTEXT) -> DataFrame:
    """Verdict on the URL of each row.

    Returns two struct columns: ``row`` with all columns of ``rows``, and ``found``
    with ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``score``
    (null where a rule decides). A null URL counts as an empty one; without any
    character a URL scores 0. Repeated URLs teach the models once and all get the
    same verdict. If the rules decide no URL, or all alike, scores are still given
    and the threshold is 0.
    """
    text = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    parts = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), text.alias("url"))
    parts = parts.select("row", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.withColumn("by_rule", matching_rule(F.col("host"), F.col("path"), rules))

    distinct = parts.groupBy("url").agg(F.first("by_rule.verdict").alias("verdict"))
    held = F.col("verdict").isNull() | (F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0)
    urls = stored(distinct.select("url", "verdict", held.alias("scored"), F.monotonically_increasing_id().alias("id")), "urls")
    grams = urls.select("id", "scored", "verdict", F.explode(_grams(F.col("url"), context)).alias("gram"))
    taught = {side: F.count_if(~F.col("scored") & (F.col("verdict") == side)).alias(f"n_{side}") for side in (ALLOW, BLOCK)}
    odds = gram_odds(stored(grams.groupBy("gram").agg(*taught.values()), "url-grams"), context)
    sums = grams.where("scored").select("id", "gram").join(odds, "gram").groupBy("id").agg(F.avg("odds").alias("score"))
    scores = urls.where("scored").join(sums, "id", "left").select("url", "verdict", F.coalesce("score", F.lit(0.0)).alias("score"))
    scores = stored(scores, "url-scores")
    threshold = best_threshold(scores.where("verdict IS NOT NULL"))

    open_scores = scores.where("verdict IS NULL").select("url", "score")
    judged = parts.join(open_scores, "url", "left")
    by_model = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK)
    found = F.struct("host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce("by_rule.verdict", by_model).alias("verdict"), "score")
    return judged.select("row", found.alias("found"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages a crawl should keep, by their URLs."""
    found = judge_urls(read(spark, tables_dir, "pages"), "url", PAGE_RULES)
    return found.select("row.page_id", "found.*")
