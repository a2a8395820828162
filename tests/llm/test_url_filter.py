"""The URL filter against plain rules and a plain character model."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tradeweave.llm.url_filter import ALLOW, BLOCK, PAGE_RULES, Rule, gram_odds, judge_urls

ODD = [None, "", "no scheme", "://", "http://", "HTTP://A.COM", "http://a.com?x/en/", "http://a.com#/", "x://y://b.net/es/", "http://example.com/en/\n\u00e9",
       "http://notexample.com/en/", "http://WWW.Example.com/en/1", "http://a.www.example.com/en/1", "http://example.com/en", "http://com/", "ftp://a.net/fr/" + "z" * 20000]


def plain_parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return "".join(c.lower() if c.isascii() else c for c in host), path


def plain_rule(host, path, rules):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def frame(spark, urls):
    return spark.createDataFrame([(i, u, 1.0, "x") for i, u in enumerate(urls)], "page_id long, url string, score double, verdict string").repartition(3)


def test_rules_decide_where_they_fit(spark):
    urls = ODD + ODD[3:6]
    found = judge_urls(frame(spark, urls), "url", PAGE_RULES).select("row.page_id", "found.*").collect()
    assert len(found) == len(urls)
    for r in found:
        host, path = plain_parts(urls[r.page_id])
        rule = plain_rule(host, path, PAGE_RULES)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        assert r.verdict == rule.verdict if rule else r.verdict in (ALLOW, BLOCK)


def test_smoothed_odds_equal_a_plain_model(spark):
    counts = {"aab": (3, 0), "aac": (1, 2), "bab": (0, 4), "cab": (0, 0), "abc": (2, 2), "bca": (5, 1)}
    characters = len({g[-1] for g in counts})

    def probability(side, gram):
        if not gram:
            return 1 / characters
        followers = defaultdict(int)
        for g, n in counts.items():
            if g[len(g) - len(gram) : -1] == gram[:-1]:
                followers[g[-1]] += n[side]
        total, kinds = sum(followers.values()), sum(n > 0 for n in followers.values())
        shorter = probability(side, gram[1:])
        return (followers[gram[-1]] + kinds * shorter) / (total + kinds) if total else shorter

    table = spark.createDataFrame([(g, *n) for g, n in counts.items()], "gram string, n_allow long, n_block long")
    found = {r.gram: r.odds for r in gram_odds(table, context=2).collect()}
    assert found == {g: pytest.approx(math.log(probability(0, g) / probability(1, g))) for g in counts}


def test_models_tell_unseen_urls_apart(spark):
    """Made-up shops and news pages: rules name some hosts, the models judge the others."""
    good = [f"https://news{i}.example/article/{i * 37}" for i in range(300)]
    bad = [f"https://win{i}.test/cheap-pills/{i * 41}" for i in range(300)]
    new = [f"https://daily.invalid/article/{i}" for i in range(50)] + [f"https://shop.invalid/cheap-pills/{i}" for i in range(50)]
    found = judge_urls(frame(spark, good + bad + new), "url", [Rule(ALLOW, "example"), Rule(BLOCK, "test")])
    verdicts = Counter((("article" in r.url), r.verdict) for r in found.where("found.rule IS NULL").select("row.url", "found.verdict").collect())
    assert verdicts[True, ALLOW] >= 48 and verdicts[False, BLOCK] >= 48


def test_without_examples_or_rows(spark):
    assert judge_urls(frame(spark, []), "url", PAGE_RULES).collect() == []
    found = judge_urls(frame(spark, ["http://a.org/", "http://a.org/"]), "url", []).select("found.*").collect()
    assert [(r.rule, r.verdict, r.score) for r in found] == [(None, ALLOW, 0.0)] * 2


def test_everything_runs_in_the_jvm(spark, capsys):
    judge_urls(frame(spark, ODD), "url", PAGE_RULES).explain()
    assert not re.search(r"Python|Arrow|Pandas", capsys.readouterr().out)
