"""Repeated stretches and address verdicts against plain-Python versions, with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feeledger.llm.periodic_runs import collapse_runs
from feeledger.llm.recompression import Extensions
from feeledger.llm.url_filter import ALLOW, BLOCK, SiteRule, judge_urls


def test_extensions_equal_element_by_element_comparison():
    rng = np.random.default_rng(3)
    for trial in range(40):
        middle = rng.integers(0, 1 + trial % 4, int(rng.integers(1, 50)))
        if trial % 2:
            middle = np.tile(middle[:7], 6)
        s = np.concatenate([[98], middle, [99]])
        a, b = (x.ravel() for x in np.meshgrid(np.arange(1, len(s)), np.arange(1, len(s))))
        a, b = a[a != b], b[a != b]
        found = Extensions(s)
        for i, j, ahead, behind in zip(a, b, found.forward(a, b), found.backward(a, b)):
            right = next(d for d in range(len(s)) if max(i, j) + d == len(s) or s[i + d] != s[j + d])
            left = next(d for d in range(len(s)) if s[i - d - 1] != s[j - d - 1])
            assert (ahead, behind) == (right, left)


def _runs(words, min_words, repeats):
    """All runs, found by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, repeats * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("min_words,repeats", [(6, 4), (2, 2)])
def test_runs_equal_brute_force(spark, min_words, repeats):
    random.seed(5)
    texts = [None, "", " \n\t", "one", "a a a a a a", "A a a a a a a b", "x " * 3000, "é é é é " * 5]
    for k in range(60):
        words = random.choices("abcd"[: 1 + k % 4], k=random.randrange(40))
        texts.append(" ".join(words + words[-3:] * (k % 7)))
    rows = [(k, t, "other") for k, t in enumerate(texts)] + [(4, texts[4], None), (None, texts[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs, min_words, repeats).collect()]
    expected = []
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _runs(words, min_words, repeats)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert collapse_runs(docs.limit(0)).collect() == []


def test_addresses_are_judged_by_the_longest_rule_and_else_by_terms(spark):
    rules = [
        SiteRule("org", "/", ALLOW),
        SiteRule("shop.org", "/poker/", BLOCK),
        SiteRule("shop.org", "/poker/rules", ALLOW),
        SiteRule("x.net", "/", ALLOW),
        SiteRule("x.net", "/", BLOCK),
    ]
    cases = {
        "https://A.Shop.org/poker/1?q": ("a.shop.org", "/poker/1", "shop.org/poker/", BLOCK),
        "https://shop.org/poker/rules#top": ("shop.org", "/poker/rules", "shop.org/poker/rules", ALLOW),
        "https://workshop.org/poker/": ("workshop.org", "/poker/", "org/", ALLOW),
        "https://shop.org?poker": ("shop.org", "", None, BLOCK),
        "http://x.net/": ("x.net", "/", "x.net/", BLOCK),
        "http://a.com/poker-night": ("a.com", "/poker-night", None, BLOCK),
        "http://a.com/spokery": ("a.com", "/spokery", None, ALLOW),
        "http://a.com/free-parking": ("a.com", "/free-parking", None, ALLOW),
        "http://a.com/free/free": ("a.com", "/free/free", None, ALLOW),
        "http://a.com/FREE/bonus": ("a.com", "/FREE/bonus", None, BLOCK),
        "http://a.com/é-free-éwin": ("a.com", "/é-free-éwin", None, ALLOW),
        "poker.org/": ("", "", None, BLOCK),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://a.com/" + "x" * 100_000: ("a.com", "/" + "x" * 100_000, None, ALLOW),
    }
    pages = spark.createDataFrame([(url, "other") for url in [*cases, None]], "url string, host string")
    judged = judge_urls(pages, rules)
    assert judged.columns == ["url", "host", "judged"]
    rows = judged.select("url", "judged.*").collect()
    assert len(rows) == len(cases) + 1
    assert {r["url"]: tuple(r)[1:5] for r in rows} == cases
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert judge_urls(pages, strict=[], soft=[]).where("judged.verdict = 'block'").count() == 0
