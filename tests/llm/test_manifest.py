"""The Merkle manifest against a plain recursive version, with odd rows and tampered copies."""

from __future__ import annotations

import hashlib

import pytest

from feeledger.llm.manifest import prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(nodes, fanout):
    """The top node, and for every node the siblings before and after it on each level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
    top, above = _tree([_digest(*g) for g in groups], fanout)
    return top, [[("".join(g[:k]), "".join(g[k + 1 :])), *above[i]] for i, g in enumerate(groups) for k in range(len(g))]


def _rows():
    """Made-up documents: groups of one to thirty rows, a missing source, nulls everywhere and a very long text."""
    rows = []
    for source, size in (("b", 1), (None, 4), ("", 3), ("é", 10), ("Z", 30), ("z", 2)):
        for k in range(size):
            rows.append((len(rows) * 7 % 50, source, None if k % 3 else "en", k, f"text {k}\nnext" if k % 4 else None, "t", "d"))
    rows.append((1000, None, None, None, "long " * 100_000, None, None))
    return rows


@pytest.mark.parametrize("fanout", [3, 2])
def test_proofs_equal_a_plain_tree(spark, fanout):
    rows = _rows()
    received = [(*r[:4], None if r[4] is None else r[4].replace("\n", ""), *r[5:]) for r in rows if r[0] % 5]
    got = prove_rows(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(received, SCHEMA), fanout=fanout).collect()
    late = {r[0]: _leaf(r) for r in received}
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([_leaf(r) for r in groups[s]], fanout) for s in order]
    root, above = _tree([top for top, _ in trees], fanout)
    expected = {}
    for source, (top, proofs), rest in zip(order, trees, above):
        for row, steps in zip(groups[source], proofs):
            leaf = _leaf(row)
            expected[row[0]] = (leaf, top, root, [*steps, *rest], late.get(row[0], leaf) == leaf)
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["steps"]], r["verified"]) for r in got} == expected


def test_repeated_and_missing_keys_single_rows_and_empty_tables(spark):
    one = (1, "a", None, None, "text", None, None)
    docs = spark.createDataFrame([one], SCHEMA)
    only = prove_rows(docs).collect()
    assert [(r["leaf"], r["root"], r["steps"], r["verified"]) for r in only] == [(_leaf(one), _leaf(one), [], True)]
    odd = [one, one, (None, "a", None, None, "x", None, None), (None, None, None, None, None, None, None)]
    proved = prove_rows(spark.createDataFrame(odd, SCHEMA), spark.createDataFrame(odd[:3], SCHEMA)).collect()
    assert len(proved) == 4 and len({r["root"] for r in proved}) == 1
    assert sorted(r["verified"] for r in proved) == [False, True, True, True]
    assert prove_rows(docs.limit(0)).collect() == []
