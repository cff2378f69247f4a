"""URL filtering: host and path rules first, then a weighted vocabulary of URL terms.

All terms are searched at once with an Aho-Corasick automaton. A term counts only as a whole
word, that is between characters that aren't letters or digits. A strict term is enough to
block a URL; soft terms block it when several different ones occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms of adult, gambling and spam addresses; one is enough.
STRICT_TERMS = ("adult", "casino", "escort", "hentai", "malware", "phishing", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")
#: Terms that are common in such addresses, but also occur elsewhere.
SOFT_TERMS = (
    "ad", "ads", "bet", "bets", "bonus", "cam", "cheap", "click", "crack", "farm", "free", "girls", "hot",
    "jackpot", "loan", "nude", "payday", "pills", "popup", "replica", "slots", "torrent", "track", "win",
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SCHEMA = "id {}, host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>"


class UrlFilter:
    """Judges hosts and paths by rules and terms; small enough to ship to every task."""

    def __init__(self, rules: Mapping[str, str], strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS, min_soft: int = 2):
        """``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``."""
        self.paths: dict[str, list[str]] = {}
        for rule in sorted(rules, key=lambda r: (-len(r), r)):
            self.paths.setdefault(rule.split("/", 1)[0], []).append(rule)
        self.rules, self.min_soft = dict(rules), min_soft
        self.terms = ahocorasick.Automaton()
        for term in soft:
            self.terms.add_word(term, (term, False))
        for term in strict:
            self.terms.add_word(term, (term, True))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> str | None:
        """The longest rule for this host or a parent domain whose path starts the path."""
        best, name = None, host
        while name:
            for rule in self.paths.get(name, ()):
                if path.startswith(rule[len(name) :]) and (best is None or len(rule) > len(best)):
                    best = rule
            name = name.partition(".")[2]
        return best

    def hits(self, text: str) -> tuple[list[str], list[str]]:
        """Distinct strict and soft terms that stand in the text as whole words."""
        found: tuple[set[str], set[str]] = (set(), set())
        if len(self.terms):
            for end, (term, strict) in self.terms.iter(text):
                start = end + 1 - len(term)
                if not (start and text[start - 1].isalnum()) and not text[end + 1 : end + 2].isalnum():
                    found[not strict].add(term)
        return sorted(found[0]), sorted(found[1])


def filter_urls(pages: DataFrame, urls: UrlFilter, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and the terms found.

    The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``, the path after
    it up to ``?`` or ``#``. A null URL or one without ``://`` has an empty host and path, fits no
    rule. Where a rule fits, its verdict holds; else the terms in the whole URL decide. Repeated rows are judged one by one and other columns are ignored.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
        url.alias("url"),
    )

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for page, host, path, url in batch[["id", "host", "path", "url"]].itertuples(index=False):
                rule = urls.rule(host, path)
                strict, soft = urls.hits(url.lower())
                blocked = bool(strict) or len(soft) >= urls.min_soft
                found.append((page, host, path, rule, urls.rules[rule] if rule else "block" if blocked else "allow", strict, soft))
            yield pd.DataFrame(found, columns=["id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    judged = rows.mapInPandas(judge, SCHEMA.format(rows.schema["id"].dataType.simpleString()))
    return judged.withColumnRenamed("id", id_col)
