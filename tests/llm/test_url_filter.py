"""Address rules and the language models behind them, on made-up and given addresses."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyscan.llm.common import prepare
from skyscan.llm.url_filter import ALLOW, BLOCK, CONTEXT, Rule, address_scores, judge_urls

RULES = [Rule("org", "/", ALLOW), Rule("shop.org", "/en/", BLOCK), Rule("www.shop.org", "/en/", ALLOW)]


def test_rules(spark):
    prepare(spark)
    cases = {  # address: host, path, rule
        "http://A.org/x?y#z": ("a.org", "/x", "org/"), "https://shop.org/en/1": ("shop.org", "/en/1", "shop.org/en/"),
        "https://m.SHOP.org/en/": ("m.shop.org", "/en/", "shop.org/en/"), "ftp://www.shop.org/en/": ("www.shop.org", "/en/", "www.shop.org/en/"),
        "http://workshop.org/en/": ("workshop.org", "/en/", "org/"), "http://a.org": ("a.org", "", None),
        "http://a.org?b=http://c.org/": ("a.org", "", None), "no address": ("", "", None), "": ("", "", None), None: ("", "", None),
        "x://É.com/A\nB": ("É.com", "/A\nB", None)}
    pages = spark.createDataFrame([(u, 1, "clash") for u in [*cases, "http://a.org/same", "http://a.org/same"]], "url string, row int, score string")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(cases) + 2 and {r.row for r in got} == {1}
    for r in got:
        assert (r.host, r.path, r.rule) == cases.get(r.url, ("a.org", "/same", "org/"))
        assert r.verdict == (BLOCK if r.rule == "shop.org/en/" else ALLOW) if r.rule else r.verdict in (ALLOW, BLOCK)
    assert judge_urls(pages.limit(0), RULES).isEmpty()


def _model(addresses, alphabet):
    seen = defaultdict(Counter)
    for a in addresses:
        a = "\x02" * CONTEXT + a + "\x03"
        for i in range(CONTEXT, len(a)):
            for n in range(CONTEXT + 1):
                seen[a[i - n:i]][a[i]] += 1

    def probability(context, character):
        p = probability(context[1:], character) if context else 1 / alphabet
        followers = seen[context]
        return (followers[character] + len(followers) * p) / (followers.total() + len(followers)) if followers else p
    return probability


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr("skyscan.llm.url_filter.FREQUENT", 50)  # so that the small table has frequent and rare runs
    prepare(spark)
    rows = [(i, a, t) for i, (a, t) in enumerate([
        *[(f"news.org/{i * 37}", ALLOW) for i in range(40)], *[(f"bets.org/{i * 41}/win", BLOCK) for i in range(30)],
        ("news.org/win", None), ("", None), ("ünseen", None), ("", BLOCK)])]
    alphabet = len({c for _, a, _ in rows for c in a + "\x03"})
    models = [_model([a for _, a, t in rows if t == of], alphabet) for of in (ALLOW, BLOCK)]
    got = {r.row: r.score for r in address_scores(spark.createDataFrame(rows, "row long, address string, trains string")).collect()}
    for row, address, _ in rows:
        text = "\x02" * CONTEXT + address + "\x03"
        ratios = [math.log(models[0](text[i - CONTEXT:i], text[i]) / models[1](text[i - CONTEXT:i], text[i])) for i in range(CONTEXT, len(text))]
        assert got[row] == pytest.approx(sum(ratios) / len(ratios), abs=2e-6)


def test_models_find_what_rules_would_say(spark):
    """Rules for half of the hosts; the models must tell the other half, which has the same kinds of paths."""
    prepare(spark)
    kind = F.when(F.col("page_id") % 3 == 0, "casino/spin").otherwise("article/read")  # made up for the test
    host = F.concat(F.lit("site"), F.col("page_id") % 20, F.when(F.col("page_id") % 2 == 0, ".ruled").otherwise(".free"))
    pages = spark.range(2000).withColumnRenamed("id", "page_id").withColumn(
        "url", F.concat(F.lit("http://"), host, F.lit("/"), kind, F.lit("/"), "page_id"))
    got = judge_urls(pages, [Rule("ruled", "/", ALLOW), Rule("ruled", "/casino", BLOCK)]).where("rule is null").collect()
    assert len(got) == 1000
    assert sum((r.verdict == BLOCK) == (r.page_id % 3 == 0) for r in got) >= 990
