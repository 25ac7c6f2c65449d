"""Near-duplicates, shared lines and fingerprints against plain-Python versions, with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feeledger.llm import near_duplicates
from feeledger.llm.line_dedup import FAN_IN, LineStore, without_shared_lines
from feeledger.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from feeledger.llm.winnowing import RUN_WORDS, WINDOW, chosen_hashes, edited_fingerprints, with_fingerprint

SCHEMA = "doc_id long, text string, component long, bucket string, line string, copied int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: families of edited copies, exact copies, short, blank, null and very long ones, and repeated rows."""
    random.seed(1)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for family in range(12):
        base = random.choices(words, k=60)
        for copy in range(6):
            edited = list(base)
            for _ in range(copy):
                edited[random.randrange(60)] = random.choice(words)
            texts.append(" ".join(edited) + ("\nSame foot line " if copy % 2 else "\n\tSAME foot line"))
    texts += ["", None, "  \n ", "one", "ONE", "one two", "x " * 50_000, "é É", "a\n\nb"]
    found = [(k, text) for k, text in enumerate(texts)]
    return [*found, found[3], found[3], (None, texts[0]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", "y", 2) for row in rows], SCHEMA)


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_classes_equal_all_pairs(docs, rows, size):
    sets = [(doc_id, _shingles(text, size)) for doc_id, text in rows if doc_id is not None]
    component = {doc_id: doc_id for doc_id, _ in sets}
    for _ in sets:
        before = dict(component)
        for a, one in sets:
            for b, two in sets:
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    component[a] = component[b] = min(component[a], component[b])
        if before == component:
            break
    found = near_duplicate_classes(docs, size, 80).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == component
    assert Counter((r.doc_id, r.n_shingles) for r in found) == Counter((i, len(_shingles(t, size))) for i, t in rows)
    stay = without_near_duplicates(docs, size, 80).collect()
    assert sorted(r.doc_id for r in stay if r.doc_id is not None) == sorted({i for i, c in component.items() if i == c})
    assert sum(r.doc_id is None for r in stay) == 2


def test_shared_lines_go_everywhere_and_others_stay(docs, rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({k: k + 32 for k in range(65, 91)})

    seen = Counter(x for _, text in rows for x in {key(line) for line in (text or "").split("\n")} if x)
    expected = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if seen[key(line)] < 10]
        expected[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = without_shared_lines(docs, 10)
    assert Counter((r.doc_id, r.kept_text, r.n_lines, r.n_dropped) for r in found.collect()) == expected
    assert found.columns[:6] == docs.columns


def test_fingerprints_of_texts_and_edited_texts(docs, rows):
    found = edited_fingerprints(docs).collect()
    known = sorted((i, t or "") for i, t in rows if i is not None)
    expected = Counter()
    for k, (doc_id, text) in enumerate(known):
        half, after = len(text) // 2, known[(k + 1) % len(known)][1]
        expected[doc_id, hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.edited_sha256) for r in found if r.doc_id is not None) == expected
    assert len(found) == len(rows)
    prints = {}
    texts = {i: t or "" for i, t in known}
    for r in found:
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if r.doc_id is not None:
            assert prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint


def test_copied_passages_without_spaces_share_a_fingerprint(spark):
    # made-up strings of characters in any order
    random.seed(4)
    rows = []
    for first, last in ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x20000, 0x2A000), (0x61, 0x7A)):
        made = lambda n, first=first, last=last: "".join(chr(random.randint(first, last)) for _ in range(n))
        for before in range(1, 12):
            passage = made(RUN_WORDS + WINDOW - 1)
            rows.append((made(40) + passage + made(40), made(40 + before) + passage + made(50)))
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "one string, two string"), "one", "a"), "two", "b")
    found = df.select(chosen_hashes(F.col("a")).alias("a"), chosen_hashes(F.col("b")).alias("b")).collect()
    assert len(found) == len(rows) and all(set(r.a) & set(r.b) for r in found)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert near_duplicate_classes(none).count() == without_shared_lines(none).count() == edited_fingerprints(none).count() == 0


def test_later_batches_are_checked_against_merged_runs(spark):
    """A line that earlier runs made frequent is known when the next batch comes, and is not counted again."""
    store = LineStore(min_documents=2)
    for k in range(FAN_IN):
        store.add(spark.createDataFrame([([1, 100 + k],)], "hashes array<long>"))
    assert [r.line for r in store.frequent_lines().collect()] == [1] and not store.levels[0]
    store.add(spark.createDataFrame([([1, 100],)], "hashes array<long>"))
    assert [r.line for r in store.levels[0][0].collect()] == [100]
    assert sorted(r.line for r in store.finish().collect()) == [1, 100]


def test_documents_may_have_columns_of_any_name(spark):
    # made-up documents
    names = ["shared", "marked", "kept", "kept_text", "n_lines", "n_dropped", "row", "a.b", "line"]
    docs = spark.createDataFrame([(k, f"same\nown {k}", *names) for k in range(12)], ["doc_id", "text", *names])
    found = without_shared_lines(docs)
    assert sorted(r["kept_text"] for r in found.collect()) == sorted(f"own {k}" for k in range(12))
    assert set(found.columns) == set(docs.columns)
    assert found.first()["a.b"] == "a.b"


def _filled_in_forms(number):
    """Made-up texts of 100 words: 84 of a form in common and 16 of their own; every 50th is a close copy of the one before."""
    random.seed(6)
    form = [f"f{k}" for k in range(84)]
    texts = []
    for k in range(number):
        if k % 50 == 49:
            texts.append(texts[-1].rsplit(" ", 3)[0] + f" new{k} words{k} here{k}")
        else:
            texts.append(" ".join(form + [f"own{k}x{n}" for n in range(16)]))
    return texts


@pytest.mark.parametrize("apart", [0, 100])
def test_close_copies_among_many_filled_in_forms(spark, monkeypatch, apart):
    monkeypatch.setattr(near_duplicates, "APART", apart)
    pairs = []
    by_rare_shingles = near_duplicates._pairs_by_rare_shingles
    monkeypatch.setattr(near_duplicates, "_pairs_by_rare_shingles", lambda *given: pairs.append(by_rare_shingles(*given)) or pairs[-1])
    docs = spark.createDataFrame(list(enumerate(_filled_in_forms(1_000))), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_classes(docs, 2).collect()}
    assert found == {k: k - (k % 50 == 49) for k in range(1_000)}
    assert pairs[0].count() <= 1_000


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_share_a_rare_shingle(spark, percent):
    random.seed(percent)
    sets = []
    for k in range(150):
        base = sets[random.randrange(k)] if k % 3 else set()
        kept = {x for x in base if random.random() < 0.93}
        sets.append(kept | {random.randrange(-5_000, 300) for _ in range(random.randrange(1, 12))})
    rows = [(k, k % 70, sorted(x)) for k, x in enumerate(sets)]
    found = near_duplicates._pairs_by_rare_shingles(spark.createDataFrame(rows, "doc_id long, component long, shingles array<long>"), percent)
    found = {tuple(r) for r in found.collect()}
    similar = {(a, b) for b in range(150) for a in range(b) if a % 70 != b % 70 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    assert similar <= found and (similar or percent == 100)


def test_counting_shingles_makes_no_row_for_each_of_them(spark):
    # made-up sets of one group of alike documents: 50 shingles that all have, and 2 of their own
    sets = spark.range(0, 2000, 1, 4).selectExpr("concat(sequence(0L, 49L), array(1000 + 2 * id, 1001 + 2 * id)) AS shingles")
    found = sets.mapInArrow(near_duplicates._slot_counts, "slot long, count long").toPandas()
    assert len(found) == 4 * 50 + 2 * 2000
    totals = found.groupby("slot")["count"].sum()
    assert (totals[:50] == 2000).all() and (totals[50:] == 1).all() and totals.sum() == 52 * 2000
