"""Document toxicity by multiple-instance learning over sentences.

Only whole documents are labelled. Each sentence gets a probability from its byte
n-grams, and a document is toxic unless all its sentences are clean (noisy-or). The
gradient of the document's loss therefore goes to the sentences that explain its
label, and the fitted model can point them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.samples import SAMPLE_ROWS, fit_in_task, labelled_sample
from feeledger.llm.text_arrays import LETTERS, gram_slots, segment_sums, text_blocks

GRAM_BYTES = (4, 6)
SLOTS = 1 << 18
#: An n-gram counts as evidence if at least so many toxic documents have it, and if it is so many deviations more common there.
LEAST_DOCUMENTS, LEAST_DEVIATIONS = 3, 6.0
THRESHOLD = 0.7
#: Sentences below this probability count together as one, so that a long text is not toxic for its length.
WEAK = 0.1

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


@dataclass
class ToxicityModel:
    """Weights of n-gram slots, and the log-odds of a sentence without any of them."""

    weights: np.ndarray
    bias: float


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of all sentences and a last end; and how many sentences start before each text's offset."""
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(_ENDS[data]) + 1]))
    return cuts, np.searchsorted(cuts, offsets)


def _slots(data: np.ndarray) -> list[np.ndarray]:
    letters = LETTERS[data]
    return [gram_slots(letters, size, SLOTS) + k * SLOTS for k, size in enumerate(GRAM_BYTES)]


def _evidence(sample: pa.Table) -> np.ndarray:
    """Slots that are clearly more common in toxic documents."""
    counts = np.zeros((2, len(GRAM_BYTES) * SLOTS))
    totals = np.zeros(2)
    for batch in sample.to_batches():
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for first, data, offsets in text_blocks(batch.column("text")):
            slots = np.stack(_slots(data)) if len(data) else np.zeros((2, 0), np.int64)
            for k in range(len(offsets) - 1):
                y = int(labels[first + k] > 0)
                counts[y, np.unique(slots[:, offsets[k] : offsets[k + 1]])] += 1
                totals[y] += 1
    clean, toxic = (counts[y] / max(1, totals[y]) for y in (0, 1))
    both = counts.sum(axis=0) / max(1, totals.sum())
    spread = np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / max(1, totals[0]) + 1 / max(1, totals[1])))
    return (counts[1] >= LEAST_DOCUMENTS) & (toxic - clean > LEAST_DEVIATIONS * spread)


def fit_toxicity(sample: pa.Table, steps: int = 800, rate: float = 0.1, decay: float = 1e-6) -> ToxicityModel:
    """Fit sentence weights to document labels; ``sample`` has text and label (over 0: toxic)."""
    evidence = _evidence(sample)
    index = np.cumsum(evidence) - 1
    found, sentence_of, document_of, labels = [], [], [], []
    sentences = 0
    for batch in sample.to_batches():
        for _, data, offsets in text_blocks(batch.column("text")):
            cuts, first = _sentences(data, offsets)
            for slots in _slots(data):
                at = np.flatnonzero(evidence[slots])
                found.append(index[slots[at]])
                sentence_of.append(sentences + np.searchsorted(cuts, at, "right") - 1)
            document_of.append(len(labels) + np.repeat(np.arange(len(offsets) - 1), np.diff(first)))
            labels += [0.0] * (len(offsets) - 1)
            sentences += len(cuts) - 1
        labels[-batch.num_rows :] = (batch.column("label").to_numpy(zero_copy_only=False) > 0).astype(float)
    weights = np.concatenate([np.ones(int(evidence.sum())), [-6.0]])
    if sentences and evidence.any():
        found, sentence_of, document_of, y = (np.concatenate(x) if isinstance(x[0], np.ndarray) else np.array(x) for x in (found, sentence_of, document_of, labels))
        # sentences without evidence are alike, so each document only needs their number
        telling, sentence_of = np.unique(sentence_of, return_inverse=True)
        quiet = np.bincount(document_of, minlength=len(y)) - np.bincount(document_of[telling], minlength=len(y))
        document_of = document_of[telling]
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            logit = np.bincount(sentence_of, weights[found], len(telling)) + weights[-1]
            toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            at_rest = 1 / (1 + np.exp(-np.clip(weights[-1], -30, 30)))
            clean_log = np.bincount(document_of, np.log1p(-np.minimum(toxic, 1 - 1e-12)), len(y)) + quiet * np.log1p(-at_rest)
            p = np.maximum(-np.expm1(clean_log), 1e-9)
            blame = ((1 - y) - y * (1 - p) / p) / len(y)
            pull = blame[document_of] * toxic
            slope = np.concatenate([np.bincount(found, pull[sentence_of], len(weights) - 1) + decay * weights[:-1], [pull.sum() + at_rest * (blame @ quiet)]])
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    dense = np.zeros(len(GRAM_BYTES) * SLOTS, np.float32)
    dense[evidence] = weights[:-1]
    return ToxicityModel(dense, float(weights[-1]))


def _scores(model: ToxicityModel, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                cuts, starts = _sentences(data, offsets)
                logit = segment_sums(sum((model.weights[x] for x in _slots(data)), np.zeros(len(data), np.float32)), cuts)
                toxic = 1 / (1 + np.exp(-np.clip(logit.astype(float) + model.bias, -30, 30)))
                clean = np.log1p(-np.minimum(toxic, 1 - 1e-12))
                weak = toxic < WEAK
                at_rest = -np.log1p(np.exp(np.clip(model.bias, -30, 30)))
                quiet = segment_sums(np.stack([clean * weak, weak], 1).astype(float), starts)
                quiet = np.where(quiet[:, 1] > 0, quiet[:, 0] / np.maximum(1, quiet[:, 1]), at_rest)
                score = -np.expm1(segment_sums(clean * ~weak, starts) + quiet)
                worst = [[] for _ in score]
                for k in np.flatnonzero(toxic >= threshold):
                    worst[np.searchsorted(starts, k, "right") - 1].append(data[cuts[k] : cuts[k + 1]].tobytes().decode(errors="replace").strip())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(score)), pa.array(score), pa.array(worst, pa.list_(pa.string()))],
                    ["doc_id", "score", "toxic_sentences"],
                )

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score from 0 to 1, and the sentences that are toxic by themselves, for every row of ``docs``.

    Sentences that are hardly toxic count with their mean only. A null or empty text scores
    like a sentence without any sign, and so does every text if there were no labels. Only ``doc_id`` and ``text``
    are read, and the id is passed through unused. Repeated rows score alike.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scores(model, threshold), "doc_id long, score double, toxic_sentences array<string>")


def fitted_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model fitted on a sample of at most about ``rows`` labelled documents that are not held out."""
    return fit_in_task(fit_toxicity, labelled_sample(docs.select("doc_id", "text"), labels, "toxic", rows))
