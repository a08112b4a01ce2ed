"""URL rules against trying every rule on every URL."""

from __future__ import annotations

import itertools

import pytest

from tarmac.llm import url_rules
from tarmac.llm.url_rules import UrlRule

URLS = [
    "http://www.Example.com/en/a?x=/fr/", "https://example.com/en", "HTTP://shop.example.com/en/#top", "http://notexample.com/en/",
    "http://a.net/es/1", "http://net/es/", "http://a.net/ES/1", "ftp://a.net", "http://example.com?/en/", "com/", "", None,
    "http://b.org/casino", "http://b.org/casinos", "http://a.com:80/x", "http://b.org/x.zip?y", "http://b.org/search?a=1&q=2",
    "http://b.org/://c.com/en/", "http://my-free-bets.org/", "http://Kom.org/poker", "http://a.fr#://example.com/en/",
]


def test_the_index_misses_no_rule():
    rules = (*url_rules.SITES, *url_rules.PATTERNS, UrlRule("b*g/ca", "block"), UrlRule("s?a", "allow"))
    words = {word for rule in rules for word in rule.words()}
    everywhere = url_rules.RuleIndex({"": url_rules.RuleIndex.build(rules, {}).filed[""]})
    everywhere.filed[""] = [pair for pairs in url_rules.RuleIndex.build(rules, {}).filed.values() for pair in pairs]
    for order in itertools.islice(itertools.permutations(sorted(words)), 0, 2000, 400):
        index = url_rules.RuleIndex.build(rules, {word: i for i, word in enumerate(order)})
        assert [index.judge(url) for url in URLS] == [everywhere.judge(url) for url in URLS]


@pytest.mark.parametrize(
    ("url", "rule", "verdict"),
    [
        (URLS[0], "www.example.com/en/", "allow"), (URLS[1], "com/", "allow"), (URLS[2], "example.com/en/", "block"),
        (URLS[3], "com/", "allow"), (URLS[4], "net/es/", "block"), (URLS[5], "net/es/", "block"), (URLS[6], None, "allow"),
        (URLS[8], None, "allow"), (URLS[9], None, "allow"), (URLS[12], None, "block"), (URLS[13], None, "allow"),
        (URLS[15], None, "block"), (URLS[16], None, "block"), (URLS[18], None, "block"),
    ],
)
def test_the_longest_site_rule_decides(url, rule, verdict):
    found = url_rules.RuleIndex.build((*url_rules.SITES, *url_rules.PATTERNS), {}).judge(url)
    assert (found[2], found[4]) == (rule, verdict)


def test_tables_of_urls(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(URLS)], "page_id long, url string, verdict string")
    rows = url_rules.judge_urls(pages.union(pages)).orderBy("page_id").collect()
    assert len(rows) == 2 * len(URLS) and rows[0].asDict() == rows[1].asDict()
    assert (rows[0].host, rows[0].path, rows[0].verdict) == ("www.example.com", "/en/a", "allow")
    assert [(row.host, row.path) for row in rows if not row.url] == [("", "")] * 4
    assert url_rules.count_words(pages, ["en", "casino", "none"]) == {"en": 7, "casino": 1}
    assert url_rules.judge_urls(pages.limit(0)).isEmpty()
