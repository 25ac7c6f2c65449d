"""Judging web addresses by rules for sites and by a weighted vocabulary.

A rule allows or blocks all addresses below a host and path; of several that fit, the
longest wins. An address without a rule is searched for all terms of the vocabulary at once
(Aho-Corasick). It is blocked if it holds one strict term, or several different soft
ones, which are harmless alone. A term counts only where no letter or digit touches it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Terms that are enough to block an address: adult content, gambling and pirated goods.
STRICT_TERMS = """
    adult-cams adult-chat adult-dating adult-movies adult-toys adult-tube adult-videos adult-x adult-xxx bdsm
    camgirl camgirls casino casinos erotic erotica escort escorts fetish hentai keygen milf nude nudes poker
    porn porno pornos roulette sexcam sexcams sexshop slots sportsbook torrent torrents warez xxx
""".split()
#: Terms that block an address only together: advertising, ad servers, and what often goes with the above.
SOFT_TERMS = """
    ads adult affiliate banner bet bets betting bonus cam cams cash cheap cheats click coupon coupons crack
    cracked credit dating deal deals discount download earn free gratis hack hot jackpot loan loans lottery lotto
    meds money offer offers payday pharmacy pills popup prize promo redirect replica sale sex sexy singles spin
    spins sponsored teen teens track tracker tracking viagra win winner wins
""".split()


@dataclass(frozen=True)
class SiteRule:
    """``verdict`` for every address whose host is ``host`` or below it, and whose path begins with ``path``."""

    host: str
    path: str
    verdict: str


#: Rules and terms go to every task, so their number is bounded.
MAX_ENTRIES = 1_000_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class _Rules:
    """The longest rule that fits an address, found among the few that its host names."""

    def __init__(self, rules: Iterable[SiteRule]):
        self.by_host: dict[str, dict[str, str]] = {}
        for rule in rules:
            paths = self.by_host.setdefault(rule.host, {})
            paths[rule.path] = BLOCK if BLOCK in (rule.verdict, paths.get(rule.path)) else rule.verdict
        self.lengths = {host: sorted({len(p) for p in paths}) for host, paths in self.by_host.items()}

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        best, name = (0, 0), (None, None)
        while host:
            for length in self.lengths.get(host, ()):
                verdict = self.by_host[host].get(path[:length])
                if len(path) >= length and verdict and (len(host) + length, len(host)) > best:
                    best, name = (len(host) + length, len(host)), (host + path[:length], verdict)
            host = host.partition(".")[2]
        return name


def _found(automaton: ahocorasick.Automaton, text: str) -> tuple[list[str], list[str]]:
    """Different strict and soft terms in ``text`` that no letter or digit touches."""
    terms: tuple[set[str], set[str]] = set(), set()
    for last, (term, soft) in automaton.iter(text):
        start = last + 1 - len(term)
        if not (start and text[start - 1].isalnum() or text[last + 1 : last + 2].isalnum()):
            terms[soft].add(term)
    return sorted(terms[0]), sorted(terms[1])


def judge_urls(
    pages: DataFrame,
    rules: Iterable[SiteRule] = (),
    strict: Iterable[str] = tuple(STRICT_TERMS),
    soft: Iterable[str] = tuple(SOFT_TERMS),
    min_soft: int = 2,
) -> DataFrame:
    """``pages`` (with a column ``url``) and a struct ``judged``: host, path, rule, verdict, strict_terms, soft_terms.

    The terms are searched in the lower-case address behind its scheme. ``rule`` is the host
    and path of the rule that decided, NULL if the terms did. A missing or blank url is
    allowed. Of two rules with the same host and path, the one that blocks counts. A column
    already called ``judged`` is replaced.
    """
    rules, strict, soft = list(rules), sorted({t.lower() for t in strict}), sorted({t.lower() for t in soft})
    if len(rules) + len(strict) + len(soft) > MAX_ENTRIES:
        raise ValueError(f"more than {MAX_ENTRIES} rules and terms")

    @F.pandas_udf("host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        sites, automaton = _Rules(rules), ahocorasick.Automaton()
        for is_soft, terms in ((1, soft), (0, strict)):
            for term in terms:
                automaton.add_word(term, (term, is_soft))
        automaton.make_automaton()
        for hosts, paths, urls in batches:
            out = []
            for host, path, url in zip(hosts, paths, urls):
                rule, verdict = sites.longest(host, path)
                hits = _found(automaton, (url or "").partition("://")[2].lower() or (url or "").lower()) if len(automaton) else ([], [])
                out.append((host, path, rule, verdict or (BLOCK if hits[0] or len(hits[1]) >= min_soft else ALLOW), *hits))
            yield pd.DataFrame(out, columns=["host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    url = F.col("url").cast("string")
    return pages.withColumn("judged", judge(url_host(url), url_path(url), url))
