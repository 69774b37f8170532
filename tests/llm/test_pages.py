"""Main text and URL rules of web pages (pages made up for the tests)."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hearth.llm.main_text import main_text, page_text
from hearth.llm.url_rules import MIN_CONFIDENCE, MIN_URLS, HostRule, judge_urls, mine_rules

LONG = "The quick brown fox is one of the animals that jump over a lazy dog in the garden."


def test_surroundings_go_and_the_article_stays():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
    <nav><a href=/>Home</a></nav><div class="cookie-notice">{LONG}</div><aside>{LONG}</aside>
    <article><h1>Fox &amp; dog</h1><p><b>Short.<p>{LONG}<br>More&nbsp; text<script>var a="</p>"</script>
    <p>xyzzy</p><form><p>{LONG}</p></form><div id=comments><p>{LONG}</p></div></article>
    <div class="ad">{LONG}</div><footer>&copy; {LONG}</footer></body></html>"""
    assert page_text(page) == f"Fox & dog\nShort.\n{LONG} More text\nxyzzy"


def test_open_blocks_follow_their_neighbours():
    page = f"<p>{LONG}</p><p>Yes.</p><p>{LONG}</p><p><a>One</a></p><p><a>Two</a></p><p>Tail</p>"
    assert page_text(page) == f"{LONG}\nYes.\n{LONG}"
    assert page_text("<p>Only this</p>") == "Only this"
    assert page_text("<article><p>a | b</p></article><p>out</p>") == "a | b"


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "a < b & c", "<script>never closed <p>x", "</p></div>text"]
    rows = spark.createDataFrame([(p,) for p in pages], "html string").select(
        main_text(F.col("html")).alias("t")).collect()
    assert [r.t for r in rows][:3] == ["", "", "<"] and rows[4].t == "a < b & c"
    assert rows[5].t == "" and rows[6].t == "text"


def test_list_of_links_in_an_article_goes():
    links = "".join(f"<li><a href=/{x}>{x}</a>" for x in ("Home", "Sign in", "Contact"))
    page = f"<article><ul>{links}</ul><h1>Foxes</h1><p>{LONG}<p>Short.<p>{LONG}</article>"
    assert page_text(page) == f"Foxes\n{LONG}\nShort.\n{LONG}"


def test_bytes_that_are_no_text(spark):
    # Made up for the test, as a page with a wrong character set would hold them.
    page = spark.range(1).select(main_text(F.expr("cast(unhex('3C703E61FF62') as string)")).alias("t"))
    assert page.first().t == "a\ufffdb"


def test_given_and_mined_rules(spark):
    urls = [f"http://{h}.site.com/{p}/{i}" for i in range(30) for h, p in (
        ("spam", "win"), ("spam", "news"), ("good", "win"), ("good", "news"))]
    labelled = spark.createDataFrame([(u, "spam" in u and "win" in u) for u in urls] + [(None, True)],
                                     "url string, bad boolean")
    asked = {"http://spam.site.com/win/99": ("spam.site.com", "/win/99", None, "block"),
             "http://spam.site.com/news/99?win": ("spam.site.com", "/news/99", None, "allow"),
             "x://A.Bad.NET/en/1#t": ("a.bad.net", "/en/1", "bad.net/en/", "allow"),
             "x://bad.net/de": ("bad.net", "/de", "net/", "block"),
             "x://notnet/": ("notnet", "/", None, "allow"), "x://net": ("net", "", None, "allow"),
             "no host": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "x") for u in [*asked, *asked]], "url string, verdict string")
    rules = [HostRule("allow", "bad.net", "/en/"), HostRule("block", "net", "/")]
    rows = judge_urls(pages, labelled, rules).collect()
    assert len(rows) == 2 * len(asked)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == asked[r.url]
    assert judge_urls(pages.limit(0), labelled.limit(0), rules).collect() == []


def test_mined_rules_equal_counting_every_combination(spark):
    rng = random.Random(9)
    parts = ["host:a", "host:b", "path:x", "path:y", "path:z"]
    rows = [(sorted(rng.sample(parts, rng.randrange(1, 5))), None) for _ in range(800)]
    rows = [(t, "host:a" in t and "path:x" in t and rng.random() < 0.9) for t, _ in rows]
    want = {}
    for size in range(1, 5):
        for combination in combinations(parts, size):
            labels = [bad for t, bad in rows if set(combination) <= set(t)]
            if sum(labels) >= MIN_URLS and sum(labels) >= MIN_CONFIDENCE * len(labels):
                want[combination] = sum(labels) / len(labels)
    rules = mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean")).collect()
    assert {tuple(sorted(r.tokens)): r.confidence for r in rules} == pytest.approx(want) and want
