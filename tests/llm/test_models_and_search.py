"""Held-out accuracy of the classifiers, page texts, and vector search against brute force."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from feeledger.llm import jobs
from feeledger.llm.html_text import main_texts
from feeledger.llm.language import fitted_language, predict_language
from feeledger.llm.nearest import nearest_vectors
from feeledger.llm.page_tree import main_blocks, read_page
from feeledger.llm.quality import fitted_quality, score_quality
from feeledger.llm.samples import fit_in_task, labelled_sample
from feeledger.llm.toxicity import fitted_toxicity, score_toxicity


def _labelled(spark, found, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return found.join(labels, "doc_id").where("held_out").toPandas()


def test_toxicity_on_held_out_labels(spark, data_dir):
    rows = _labelled(spark, jobs.toxicity_scores(spark, f"{data_dir}/sf0.1"), f"{data_dir}/sf0.1")
    assert ((rows.predicted == 1) & (rows.toxic == 0)).sum() <= 0.01 * len(rows)
    assert ((rows.predicted == 1) & (rows.toxic == 1)).sum() >= 0.7 * (rows.toxic == 1).sum()


def test_quality_on_held_out_labels(spark, data_dir):
    rows = _labelled(spark, jobs.quality_scores(spark, f"{data_dir}/sf0.1"), f"{data_dir}/sf0.1")
    assert (rows.kept == (rows.quality == 1)).mean() >= 0.98


def test_language_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.predicted_languages(spark, folder).where("held_out").join(docs, "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() >= 0.97


def test_rare_languages_are_learned_from_large_tables(spark):
    # made-up languages: two common ones, and one with few and only long documents
    rows = [(k, f"the thing with that other {k}" if k % 2 else f"der Hund und die Katze {k}", "en" if k % 2 else "de") for k in range(20_000)]
    rows += [(20_000 + k, "kaksi yötä järvellä hyvää päivää " * 700, "fi") for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fitted_language(docs, rows=300)
    assert model.languages == ["de", "en", "fi"]
    found = predict_language(docs, model).join(docs, "doc_id")
    assert found.where("lang_pred <> lang").count() == 0


def test_scores_of_odd_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    total = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (jobs.toxicity_scores, jobs.quality_scores, jobs.predicted_languages):
        rows = job(spark, folder).toPandas()
        assert len(rows) == total and rows.score.between(0, 1).all()


def test_long_texts_are_not_toxic_for_their_length(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = fitted_toxicity(docs, labels)
    clean = docs.join(labels.where("toxic = 0"), "doc_id").where("lang = 'en'").orderBy("doc_id").limit(300)
    joined = clean.groupBy(F.expr("doc_id % 3").alias("doc_id")).agg(F.array_join(F.collect_list("text"), "\n").alias("text"))
    assert joined.agg(F.min(F.length("text"))).first()[0] > 50_000
    assert score_toxicity(joined, model).where("score >= 0.5").count() == 0


def test_without_labels_every_document_scores_alike(spark):
    # made-up texts
    rows = [(1, "One harmless sentence. " * 500, "en", "a"), (2, "Short one.", None, None), (3, "", "en", "b"), (4, None, "xx", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(1, None, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    toxic = score_toxicity(docs, fitted_toxicity(docs, labels)).toPandas().score
    assert toxic.max() < 0.01 and toxic.max() - toxic.min() < 1e-6
    assert score_quality(docs, fitted_quality(docs, labels)).where("score < 0.9").count() == 0
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in predict_language(unknown, fitted_language(unknown)).collect()} == {"und"}
    for empty in (score_toxicity(docs, fitted_toxicity(docs.limit(0), labels)), score_quality(docs, fitted_quality(docs.limit(0), labels))):
        assert empty.count() == 4
    assert predict_language(docs.limit(0), fitted_language(docs.limit(0))).collect() == []


def test_metadata_decides_where_content_tells_nothing(spark):
    # made-up texts of random words; only the source tells good from poor
    random = np.random.default_rng(4)
    for _ in range(3):
        rows = [(k, " ".join(random.choice(["ab", "cd", "ef", "gh"], 30)), "en", "good" if k % 2 else "poor") for k in range(900)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        labels = docs.selectExpr("doc_id", "int(source = 'good') AS quality")
        scored = score_quality(docs, fitted_quality(docs, labels)).join(labels, "doc_id")
        assert scored.where("int(score >= 0.5) = quality").count() >= 890


def test_samples_hold_long_texts_and_are_never_empty(spark):
    # made-up documents, all of them long
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('long text ', 200000) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    sample = labelled_sample(docs, labels, "toxic").selectExpr("label", "length(text) AS size").toPandas()
    assert set(sample.label) == {0, 1} and set(sample["size"]) == {2_000_000} and 12 <= len(sample) <= 13


def test_fitting_leaves_only_the_model_to_the_driver(spark, monkeypatch):
    # made-up documents
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('some words ', id % 7, if(id % 2 = 0, ' gladly given', ' badly taken')) AS text", "'en' AS lang", "'s' AS source")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic", "int(doc_id % 2) AS quality")
    process = fit_in_task(lambda one, two: (os.getpid(), len(one), len(two)), docs.limit(3), docs.limit(5))
    assert process[0] != os.getpid() and process[1:] == (3, 5)

    def refused(rows):
        raise AssertionError("a sample was sent to the driver")

    monkeypatch.setattr(type(docs), "toArrow", refused)
    assert fitted_language(docs).languages == ["en"]
    assert fitted_toxicity(docs, labels).weights.any()
    assert fitted_quality(docs, labels).content.weights.any()


def test_page_text_without_furniture(spark):
    # made-up pages of one site: a box without telling names recurs on all of them
    page = (
        "<html><head><title>t</title><script>x='<p>'</script></head><body class='with-sidebar'><nav>menu</nav><article><h1>T &amp; {0}</h1>"
        "<div class='k7'><p>Read us daily</p></div><p>One <b>bo</b>ld\n  text {0}<p>Repeated passage.</p><div class='post-comments'>bad</div>"
        "</article><aside>more</aside><footer>foot</footer></body></html>"
    )
    rows = [(k, f"https://a.example/{k}", page.format(k)) for k in range(8)] + [(8, None, None), (9, "u", ""), (None, "u", "<p>a<br>b")]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"T & {k}\nOne bold text {k}\nRepeated passage." for k in range(8)} | {8: "", 9: "", None: "a b"}


def _page_text(source: str) -> str:
    return "\n".join(text for _, text in main_blocks(*read_page(source))[1])


def test_skipped_elements_end_where_they_close():
    # made-up pages
    for tag in ("<svg width='1'/>", "<svg/>", "<video src=a>", "<button>", "<video-player>", "<svg-icon name='x'>", "<script src='a.js'/>", "<title-bar>"):
        assert _page_text(f"<p>one</p>{tag}<p>two</p><svg><text>no</text></svg><p>three</p>") == "one\ntwo\nthree", tag
    assert _page_text("<p>Let <math><mi>x</mi><annotation>x</annotation></math> be 2") == "Let x be 2"
    assert _page_text("<div>text " * 10_000).count("text") == 10_000
    assert _page_text("<p>a <svg><svg>no</svg>no</svg><iframe src=/x/>no</iframe>b</p><script>'<p>no") == "a b"


def test_marks_on_wrappers_do_not_remove_the_page():
    # made-up pages
    text = "<h1>Title</h1><p>First part of the text.</p><p>Second part of the text.</p>"
    rest = "<nav>A menu that is much longer than the text of this very short page, with many entries in it</nav><div class='sidebar'>beside</div>"
    for start, end in (("<form>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<div class='promo-page'>", "</div>"), ("<body style='display:none'>", ""), ("<div id='pageHeader'>", "</div>")):
        for page in (f"{start}{text}{rest}{end}", f"<article>{start}{text}{rest}{end}</article>"):
            assert _page_text(page) == "Title\nFirst part of the text.\nSecond part of the text.", page
    assert _page_text(f"<article><div class='content no-sidebar'>short</div>{text}<form>Name</form></article>").split("\n")[0::3] == ["short", "Second part of the text."]


def test_boxes_on_few_pages_of_a_large_site_go_and_copies_of_a_page_stay(spark):
    # made-up site: ten boxes without telling names take turns, and one page has many copies
    rows = [(k, f"https://a.example/{k}", f"<article><p>Text of page {k} and more of it.</p><div><p>Box {k % 10}</p></div></article>") for k in range(150)]
    copied = "<article><div>First part</div><div>Second part</div><div>Third part</div></article>"
    rows += [(1000 + k, f"https://a.example/copy/{k}", copied) for k in range(40)]
    # another large site, where ten of a thousand articles share a list
    shared = "<ul><li>Flour</li><li>Milk</li></ul>"
    rows += [(2000 + k, f"https://b.example/{k}", f"<article><p>Recipe {k} and how it is made.</p>{shared if k < 10 else ''}</article>") for k in range(1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_texts(pages).collect()}
    for k in range(1000):
        assert found.pop(2000 + k) == f"Recipe {k} and how it is made." + "\nFlour\nMilk" * (k < 10)
    assert main_texts(pages.limit(0)).collect() == []
    assert found == {k: f"Text of page {k} and more of it." for k in range(150)} | {1000 + k: "First part\nSecond part\nThird part" for k in range(40)}


def test_nearest_vectors_equal_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = np.round(random.normal(size=(600, 8)), 1)
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None] + [1.0] * 7), (None, [1.0] * 8), (605, [9.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = np.einsum("qd,vd->qv", vectors, vectors)
    np.fill_diagonal(scores, -np.inf)
    assert found == {q: np.lexsort((np.arange(600), -scores[q]))[:20].tolist() for q in range(0, 600, 20)}
