"""One query per operator: (spark, folder of tables) to its full result."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.byte_bpe import added_tokens
from feeledger.llm.html_text import main_texts
from feeledger.llm.language import fitted_language, predict_language
from feeledger.llm.line_dedup import without_shared_lines
from feeledger.llm.near_duplicates import near_duplicate_classes
from feeledger.llm.nearest import nearest_vectors
from feeledger.llm.packing import pack_documents
from feeledger.llm.pieces import encode_pieces
from feeledger.llm.quality import KEEP, fitted_quality, score_quality
from feeledger.llm.samples import held_out
from feeledger.llm.storage import table, tokenizer_file
from feeledger.llm.toxicity import THRESHOLD, fitted_toxicity, score_toxicity
from feeledger.llm.url_filter import ALLOW, BLOCK, SiteRule, judge_urls
from feeledger.llm.winnowing import edited_fingerprints


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents, by two-word shingles and a similarity of 0.8."""
    return near_duplicate_classes(table(spark, folder, "documents"), shingle_words=2, percent=80)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' token pieces in sequences of 2048 tokens."""
    ranks = Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes()
    added = added_tokens(Path(tokenizer_file("byte_bpe_50k.json")).read_bytes())
    return pack_documents(table(spark, folder, "documents"), ranks, capacity=2048, end_id=0, with_ids=False, added=added)


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses when lines of at least 10 documents go, and a digest of the rest."""
    kept = without_shared_lines(table(spark, folder, "documents").select("doc_id", "text"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labels that are not held out."""
    docs = table(spark, folder, "documents")
    scored = score_toxicity(docs, fitted_toxicity(docs, table(spark, folder, "labels")))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), "toxic_sentences")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on languages that are not held out."""
    docs = table(spark, folder, "documents")
    found = predict_language(docs, fitted_language(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of texts half replaced by the next document, with their likeness."""
    return edited_fingerprints(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its content and its metadata, and whether it is good enough to keep."""
    docs = table(spark, folder, "documents")
    scored = score_quality(docs, fitted_quality(docs, table(spark, folder, "labels")))
    return scored.withColumns({"held_out": held_out(F.col("doc_id")), "kept": F.col("score") >= KEEP})


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again."""
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    return encode_pieces(table(spark, folder, "documents"), model, check=True)


#: Sites whose addresses are judged as a whole, whatever terms they hold.
SITE_RULES = [
    SiteRule("org", "/", ALLOW),
    SiteRule("example.org", "/es/", BLOCK),
    SiteRule("example.org", "/en/1", BLOCK),
    SiteRule("com", "/fr/", ALLOW),
    SiteRule("com", "/de/", BLOCK),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked, and by which rule or terms."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "judged.*")
