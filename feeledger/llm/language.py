"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over byte
n-grams tells the languages with a 1 from those with a 0; a text gets the language
whose codeword agrees best with all classifiers, each weighted by its loss. A text
whose two best codewords are close is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.samples import SAMPLE_ROWS, fit_in_task, sample_of_every_label
from feeledger.llm.text_arrays import LETTERS, gram_slots, segment_sums, text_blocks

GRAM_BYTES = (2, 3)
SLOTS = 1 << 14
UNDETERMINED = "und"
#: Below this difference of probability between the two best languages a text is ambiguous.
AMBIGUOUS = 0.2


@dataclass
class LanguageModel:
    """Languages, their codewords (-1 or 1), and each bit's n-gram weights and loss weight."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language: every possible split for up to five, else random splits with well parted rows."""
    if languages <= 5:
        splits = [[1 if k == 0 or bits >> (k - 1) & 1 else -1 for k in range(languages)] for bits in range(2 ** max(0, languages - 1) - 1)]
        return np.array(splits, np.int8).reshape(-1, languages).T
    bits, random = 12 * int(np.ceil(np.log2(languages))), np.random.default_rng(5)
    draws = [random.permuted(np.tile(np.resize([1, -1], languages), (bits, 1)), axis=1).T for _ in range(20)]
    return max(draws, key=lambda code: (bits - (code @ code.T - bits * np.eye(languages) * 2).max()) / 2).astype(np.int8)


def _slots(data: np.ndarray) -> np.ndarray:
    letters = LETTERS[data]
    return np.stack([gram_slots(letters, size, SLOTS) + k * SLOTS for k, size in enumerate(GRAM_BYTES)])


def _margins(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean evidence for each bit in each text."""
    sums = sum(segment_sums(model.weights[slots], offsets) for slots in _slots(data))
    return sums / np.maximum(1, np.diff(offsets))[:, None] * 20


def _losses(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Loss of each text against each codeword."""
    return np.log1p(np.exp(-np.clip(margins[:, None, :] * model.codes[None], -30, 30))) @ model.trust


def fit_language(sample: pa.Table) -> LanguageModel:
    """Fit on text and label, the language of each text."""
    labels = np.array(sample["label"].to_pylist(), object)
    languages = sorted(set(labels.tolist()))
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.int8), np.zeros((len(GRAM_BYTES) * SLOTS, 0), np.float32), np.ones(0))
    codes = codewords(len(languages))
    counts = np.full((len(languages), len(GRAM_BYTES) * SLOTS), 0.5)
    blocks = [(first, data, offsets) for first, data, offsets in text_blocks(sample["text"].combine_chunks())]
    of = {language: k for k, language in enumerate(languages)}
    for first, data, offsets in blocks:
        slots = _slots(data)
        for k in range(len(offsets) - 1):
            np.add.at(counts[of[labels[first + k]]], slots[:, offsets[k] : offsets[k + 1]].reshape(-1), 1)
    shares = counts / counts.sum(axis=1, keepdims=True)
    weights = np.stack([np.log(shares[bit > 0].mean(axis=0)) - np.log(shares[bit < 0].mean(axis=0)) for bit in codes.T], axis=1) if codes.shape[1] else np.zeros((counts.shape[1], 0))
    model = LanguageModel(languages, codes, weights.astype(np.float32), np.ones(codes.shape[1]))
    if blocks and codes.shape[1]:
        margins = np.concatenate([_margins(model, data, offsets) for _, data, offsets in blocks])
        loss = np.log1p(np.exp(-np.clip(margins * codes[[of[x] for x in labels]], -30, 30))).mean(axis=0)
        model.trust = 1 / (0.05 + loss)
        model.trust /= model.trust.mean()
    return model


def _languages(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            spoken = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_blocks(batch.column("text")):
                n = len(offsets) - 1
                known = spoken[first : first + n] & bool(model.languages)
                best, score, close = np.full(n, len(model.languages)), np.zeros(n), np.ones(n, bool)
                if known.any():
                    loss = _losses(model, _margins(model, data, offsets))
                    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
                    chance /= chance.sum(axis=1, keepdims=True)
                    second = np.sort(chance, axis=1)[:, -2] if chance.shape[1] > 1 else np.zeros(n)
                    best = np.where(known, chance.argmax(axis=1), best)
                    score = np.where(known, chance.max(axis=1), 0.0)
                    close = ~known | (chance.max(axis=1) - second < AMBIGUOUS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(names[best], pa.string()), pa.array(score), pa.array(close)],
                    ["doc_id", "lang_pred", "score", "ambiguous"],
                )

    return run


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score from 0 to 1, and ambiguous, for every row of ``docs``.

    A null text or one without any letter is ``und`` with score 0, and so is every text if no language was learned. Only ``doc_id`` and
    ``text`` are read, and the id is passed through unused. Repeated rows get equal results.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_languages(model), "doc_id long, lang_pred string, score double, ambiguous boolean")


def fitted_language(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of every language that a document which is not held out has, fitted on about ``rows`` documents."""
    return fit_in_task(fit_language, sample_of_every_label(docs, "lang", rows))
