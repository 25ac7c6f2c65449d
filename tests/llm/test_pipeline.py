"""The stages of the corpus pipeline: what goes, what stays, odd rows and foreign columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from feeledger.llm.storage import table

STAGES = dict(corpus_pipeline.STAGES)
FILTERS = [name for name in STAGES if name != "packing"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def docs(spark, folder):
    """The odd documents, with rows made up for this test: nulls in every column, repeated rows, and columns named like inner ones."""
    odd = table(spark, folder, "documents")
    extra = [(None, None, None, None, None), (-1, None, None, None, None), (-2, "", "en", "s", 0), (-2, "", "en", "s", 0)]
    rows = odd.unionByName(spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, n_chars long"))
    return rows.selectExpr("*", "1 AS score", "2 AS marked", "3 AS kept_text", "4 AS n_dropped", "5 AS line", "6 AS component_id")


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns_and_most_documents(spark, folder, docs, name):
    kept = STAGES[name](spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.where("doc_id < 0 OR doc_id IS NULL").collect()} == {None, -1, -2}
    assert docs.count() >= kept.count() > 0.5 * docs.count()
    assert kept.where("score <> 1 OR marked <> 2 OR kept_text <> 3 OR n_dropped <> 4").count() == 0


@pytest.mark.parametrize("name", list(STAGES))
def test_an_empty_table_stays_empty(spark, folder, docs, name):
    assert STAGES[name](spark, docs.limit(0), folder).collect() == []


def test_toxic_documents_go_and_copies_are_reduced_to_one(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    left = STAGES["toxicity"](spark, docs, folder).join(labels, "doc_id").groupBy("toxic").count().collect()
    all_labels = {r["toxic"]: r["count"] for r in labels.join(docs, "doc_id").groupBy("toxic").count().collect()}
    left = {r["toxic"]: r["count"] for r in left}
    assert left.get(1, 0) <= 0.2 * all_labels[1] and left[0] >= 0.99 * all_labels[0]
    twice = docs.limit(50).unionByName(docs.limit(50).selectExpr("doc_id + 1000000 AS doc_id", *[c for c in docs.columns if c != "doc_id"]))
    kept = STAGES["near duplicates"](spark, twice, folder)
    assert kept.where("doc_id >= 1000000").count() == 0
    packed = STAGES["packing"](spark, kept, folder)
    assert packed.select("doc_id").distinct().count() == kept.count()
