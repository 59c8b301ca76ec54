"""Allow and block rules for URLs, found through their rarest literal word.

A rule list can hold very many patterns. Each pattern is filed under one of the words that any matching
URL must contain: the one that fewest URLs of the corpus hold. A URL's own words fetch its candidate
rules, and only those run their regular expression. So the cost per URL does not grow with the list.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import read_corpus

URL_WORD = re.compile(r"[a-z0-9]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
JUDGEMENT = "host string, path string, rule string, verdict string, pattern string"


@dataclass(frozen=True)
class UrlRule:
    """A pattern over host and path, its verdict and the words every match contains whole.

    ``site`` names a rule on a host and its subdomains with a path prefix, such as ``example.org/es/``.
    Site rules decide before pattern rules. Among each kind, the longest wins.
    """

    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: str | None = None


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains, where the URL's path starts with the rule's path."""
    host, slash, path = site.partition("/")
    whole = URL_WORD.findall(host) + [w for w in re.findall(r"(?<![a-z0-9])[a-z0-9]+(?=[^a-z0-9])", (slash + path).translate(LOWER))]
    return UrlRule(verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(whole), site)


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for hosts with a label part that equals ``word``, as in ``cheap-pills.example.com``."""
    return UrlRule(verdict, rf"(?:[^/]*[^a-z0-9/])?{re.escape(word)}(?![a-z0-9])[^/]*(?:/|\Z)", (word,))


SITE_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)
#: Words in host names that mark gambling, pill, adult and piracy sites.
SPAM_WORDS = ("adult", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "slots", "torrent", "viagra", "warez", "xxx")
RULES = SITE_RULES + tuple(word_rule("block", word) for word in SPAM_WORDS)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(LOWER), re.match(r"[^?#]*", rest[len(host) :])[0]


class RuleIndex:
    """Compiled rules, filed under their rarest word."""

    def __init__(self, rules: tuple[UrlRule, ...], counts: dict[str, int]) -> None:
        self.by_word: dict[str, list] = {}
        self.always: list = []  # rules without a word that a match must hold whole
        for rule in rules:
            entry = (rule, re.compile(rule.pattern))
            if rule.words:
                rarest = min(rule.words, key=lambda word: (counts.get(word, 0), -len(word), word))
                self.by_word.setdefault(rarest, []).append(entry)
            else:
                self.always.append(entry)

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, str | None]:
        """Host, path, site rule, verdict and deciding pattern of a URL."""
        host, path = split_url(url)
        address = host + path
        candidates = list(self.always)
        for word in set(URL_WORD.findall(address.translate(LOWER))):
            candidates += self.by_word.get(word, ())
        best = max(
            (rule for rule, pattern in candidates if pattern.match(address)),
            key=lambda rule: (rule.site is not None, len(rule.site or rule.pattern), rule.pattern),
            default=None,
        )
        return host, path, best and best.site, best.verdict if best else "allow", best and best.pattern


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, url_col: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` to every row.

    ``rule`` is the site rule that fits; where none does it is NULL and the pattern rules decide,
    ``allow`` if none of them fits either. Columns of these names in the input are replaced.
    """
    words = sorted({word for rule in rules for word in rule.words})
    held = F.array_distinct(F.regexp_extract_all(F.lower(url_col), F.lit("[a-z0-9]+"), 0))
    counted = pages.select(F.explode(F.array_intersect(held, F.array(*map(F.lit, words)))).alias("word"))
    index = RuleIndex(rules, {row.word: row["count"] for row in counted.groupBy("word").count().collect()})

    @F.pandas_udf(JUDGEMENT)
    def judged(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.judge(url) for url in urls], columns=[x.split()[0] for x in JUDGEMENT.split(", ")])

    added = [x.split()[0] for x in JUDGEMENT.split(", ")]
    kept = [F.col(f"`{name}`") for name in pages.columns if name.lower() not in added]
    return pages.withColumn("judgement of the url", judged(url_col)).select(*kept, "judgement of the url.*")


def url_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(read_corpus(spark, data_dir, "pages").select("page_id", "url")).drop("url")
