"""URL filter: host rules first, then a weighted vocabulary found by an Aho-Corasick automaton.

A url is rejected for one strict term or for several different soft terms.  A term counts only
where no letter or digit touches it, so it isn't found inside a longer word.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that reject a url alone.
STRICT_TERMS = tuple(
    """
    bdsm blowjob bukkake camgirl creampie cumshot deepthroat fetish gangbang hardcoresex hentai malware milf
    onlineslot phishing porn porno pornstar sexcam shemale upskirt warez xvideo xxx
    """.split()
)
#: Terms of which several different ones reject a url, by subject: sex, gambling, pills, loans, piracy, lures.
SOFT_TERMS = tuple(
    """
    adult amateur babe cam dating erotic escort fuck girl hookup hot kinky lingerie naked naughty nude sex sexy webcam
    baccarat bet betting bingo blackjack bookie casino gamble gambling jackpot lottery poker roulette slot wager win
    cialis diet pharmacy pill steroid tramadol valium viagra weightloss xanax
    cash forex loan payday
    crack cracked keygen mp3 nulled pirate torrent
    ad banner bonus cheap click free replica spam track unlimited
    """.split()
)


def forms(term: str) -> tuple[str, str]:
    """A term and its regular English plural, so that "bets" counts like "bet"."""
    return term, term + ("es" if term[-1] in "sxh" else "s")


@dataclass(frozen=True)
class Rule:
    """Allow or block the urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class Vocabulary:
    """Counts the different strict and soft terms of a text; a plural is no term of its own."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str]):
        self._terms = ahocorasick.Automaton()
        for kind, terms in (("soft", soft), ("strict", strict)):
            for term in terms:
                for form in forms(term):
                    self._terms.add_word(form, (form, term, kind))
        self._any = len(self._terms) > 0
        if self._any:
            self._terms.make_automaton()

    def count(self, text: str | None) -> tuple[int, int]:
        text, found = (text or "").lower(), set()
        for end, (form, term, kind) in self._terms.iter(text) if self._any else ():
            start = end - len(form) + 1
            if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                found.add((term, kind))
        strict = sum(kind == "strict" for _, kind in found)
        return strict, len(found) - strict


def _ruled(rules: Iterable[Rule], host: F.Column, path: F.Column, value) -> F.Column:
    """``value`` of the longest rule that fits, else null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        on_host = (host == rule.host) | host.endswith("." + rule.host)
        fitting.append(F.when(on_host & path.startswith(rule.path), F.lit(value(rule))))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = 2,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every url: (id, host, path, rule, verdict, strict_terms, soft_terms).

    The longest rule that fits decides; without one, a strict term or ``soft_limit`` different
    soft terms block.  A null url, or one without ``://``, has an empty host and path, fits no
    rule and is judged by its terms.
    """
    rules = tuple(rules)
    vocabulary = Vocabulary(strict, soft)

    @F.pandas_udf("strict_terms int, soft_terms int")
    def terms(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([vocabulary.count(u) for u in urls], columns=["strict_terms", "soft_terms"])

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    read = pages.select(
        F.col(id_col).alias("id"),
        F.translate(F.regexp_extract(url, parts, 1), upper, lower).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
        terms(F.col(url_col)).alias("found"),
    )
    host, path = F.col("host"), F.col("path")
    rejected = (F.col("found.strict_terms") > 0) | (F.col("found.soft_terms") >= soft_limit)
    return read.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        _ruled(rules, host, path, lambda r: r.name).alias("rule"),
        F.coalesce(
            _ruled(rules, host, path, lambda r: r.verdict), F.when(rejected, "block").otherwise("allow")
        ).alias("verdict"),
        "found.strict_terms",
        "found.soft_terms",
    )
