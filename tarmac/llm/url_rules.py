"""Judges URLs by many rules, of which each URL meets only a few.

Every rule is filed under one word that a URL must hold to fit it: of its words, the one that the fewest URLs hold. The
words of a URL then fetch its candidates, and only these are matched. Rules come in two kinds:

* a site rule names a host, with all its subdomains, and the beginning of a path, as in `example.com/en/`;
* a pattern may occur anywhere in a URL: `*` stands for any characters, `^` for the edge of a word.

The longest site rule that fits decides, else the longest pattern, else the URL is allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A list of rules goes to every task, so its length is checked.
MAX_RULES = 1_000_000
UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
WORD = re.compile("[a-z0-9]+")
VERDICTS = "host string, path string, rule string, pattern string, verdict string"


@dataclass(frozen=True)
class UrlRule:
    """A rule as written, its verdict, and whether it names a site or is a pattern."""

    text: str
    verdict: str
    site: bool = False

    def expression(self) -> str:
        """The regular expression of the rule: over `.host/path` for a site, over the lower-case URL for a pattern."""
        if self.site:
            return rf"[^/]*\.{re.escape(self.text)}"
        special = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
        return "".join(special.get(part, re.escape(part)) for part in re.split(r"([*^])", self.text))

    def words(self) -> list[str]:
        """The words that a URL must hold whole to fit; a word that goes on beyond the rule may be longer in the URL."""
        text = f"^{self.text}" if self.site else self.text
        text = text.translate(UPPER_TO_LOWER)
        whole = WORD.finditer(text)
        return [m[0] for m in whole if m.start() > 0 and text[m.start() - 1] != "*" and text[m.end() : m.end() + 1] not in ("", "*")]


# Sites to keep or leave out whatever else a URL says.
SITES = (
    UrlRule("com/", "allow", site=True),
    UrlRule("example.com/en/", "block", site=True),
    UrlRule("www.example.com/en/", "allow", site=True),
    UrlRule("net/es/", "block", site=True),
    UrlRule("net/fr/", "block", site=True),
)
# Gambling, pills and adult content; files that are no pages; pages that hold forms, carts or search results.
PATTERNS = tuple(
    UrlRule(text, "block")
    for text in (
        "^casino^", "^poker^", "^betting^", "^free-bets^", "^jackpot^", "^cheap-pills^", "^viagra^", "^payday-loans^",
        "^porn^", "^xxx^", "^escort^",
        ".exe^", ".zip^", ".gz^", ".iso^", ".apk^", ".jpg^", ".png^", ".mp4^", ".css^", ".woff2^",
        "/login^", "/signin^", "/cart^", "/checkout^", "/wp-admin/*", "^replytocom=", "/search?*q=",
    )
)


@dataclass
class RuleIndex:
    """Compiled rules under their rarest words; rules without a whole word are tried on every URL."""

    filed: dict[str, list[tuple[UrlRule, re.Pattern[str]]]]

    @classmethod
    def build(cls, rules: Sequence[UrlRule], urls_with: Mapping[str, int]) -> RuleIndex:
        """Files the rules, given the number of URLs that hold each of their words."""
        filed: dict[str, list[tuple[UrlRule, re.Pattern[str]]]] = {"": []}
        for rule in rules:
            rarest = min(rule.words(), key=lambda word: (urls_with.get(word, 0), word), default="")
            filed.setdefault(rarest, []).append((rule, re.compile(rule.expression(), re.DOTALL)))
        return cls(filed)

    def judge(self, url: str | None) -> tuple[str, str, str | None, str | None, str]:
        """Host, path, deciding site rule, deciding pattern and verdict of a URL."""
        host, path = split_url(url)
        lowered = (url or "").translate(UPPER_TO_LOWER)
        best: dict[bool, UrlRule] = {}
        for word in {"", *WORD.findall(lowered)} & self.filed.keys():
            for rule, expression in self.filed[word]:
                longer = rule.site not in best or len(rule.text) > len(best[rule.site].text)
                if longer and (expression.match(f".{host}{path}") if rule.site else expression.search(lowered)):
                    best[rule.site] = rule
        site, pattern = best.get(True), best.get(False)
        verdict = (site or pattern or UrlRule("", "allow")).verdict
        return host, path, site and site.text, None if site else pattern and pattern.text, verdict


def split_url(url: str | None) -> tuple[str, str]:
    """The host, A to Z in lower case, and the path of a URL; both are empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    before_query = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = before_query.partition("/")
    return host.translate(UPPER_TO_LOWER), slash + path


def count_words(urls: DataFrame, words: Sequence[str], url: str = "url") -> dict[str, int]:
    """The number of URLs that hold each of the given words; other words stay on the executors."""
    lowered = F.translate(F.col(url), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = urls.select(F.explode(F.array_distinct(F.split(lowered, "[^a-z0-9]+"))).alias("word"))
    wanted = urls.sparkSession.createDataFrame([(word,) for word in sorted(set(words))], "word string")
    return dict(found.join(wanted, "word").groupBy("word").count().collect())


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = (*SITES, *PATTERNS), url: str = "url") -> DataFrame:
    """Adds host, path, rule, pattern and verdict to every row, by its URL; columns of these names are replaced.

    A null URL has an empty host and path, fits no site rule and is allowed. Of equally long rules that fit, any may be
    named, so give each text one verdict.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are too many to send to every task")
    index = RuleIndex.build(rules, count_words(pages, [word for rule in rules for word in rule.words()], url))

    @F.pandas_udf(VERDICTS)
    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            yield pd.DataFrame([index.judge(one) for one in urls], columns=[part.split()[0] for part in VERDICTS.split(", ")])

    names = [part.split()[0] for part in VERDICTS.split(", ")]
    others = [F.col(f"`{name}`") for name in pages.columns if name not in names]
    return pages.select(*others, verdicts(F.col(url)).alias("_verdict")).select(*others, "_verdict.*")
