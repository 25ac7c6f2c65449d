"""Document quality by co-training two classifiers that see different things.

One classifier sees the text's content (its characters and words), the other its
metadata (source, language, size and layout). In each round both are fitted on the
labelled documents and on those unlabelled ones that the other is sure about. At the
end each is calibrated on labelled documents it was not fitted on, and the two
calibrated log-odds are combined into one score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.samples import SAMPLE_ROWS, affordable, by_hash, fit_in_task, labelled_sample
from feeledger.llm.text_arrays import segment_sums, text_blocks, word_hashes

ROUNDS = 3
#: Probability from which a classifier's opinion becomes a label for the other one.
SURE = 0.97
#: Documents that score lower are rejected.
KEEP = 0.5
NAME_SLOTS = 32
#: Shares of a text's words that are counted, each for many words that share a hash.
WORD_SLOTS = 128
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\n", b".,;:'\"-()?", b"!", b"|", b"#$%&*@^~=+_\\/<>[]{}`"]
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _k


def _features(texts: pa.Array, sources: list, langs: list) -> tuple[np.ndarray, np.ndarray]:
    """Content and metadata features of each text."""
    content, meta = [], []
    for first, data, offsets in text_blocks(texts):
        n, size = len(offsets) - 1, np.maximum(1, np.diff(offsets))
        kinds = _CLASS_OF[data]
        shares = np.stack([segment_sums((kinds == k).astype(np.int64), offsets) for k in range(len(_CLASSES) + 1)], axis=1) / size[:, None]
        words, _, counts = word_hashes(data, offsets)
        ends = np.cumsum(counts)
        again = np.concatenate([[0], words[1:] == words[:-1]]) if len(words) else np.zeros(0)
        again = segment_sums(again.astype(float), np.concatenate([[0], ends])) / np.maximum(1, counts)
        distinct = np.array([len(np.unique(words[end - count : end])) / max(1, count) for end, count in zip(ends, counts, strict=True)])
        text = np.repeat(np.arange(n), counts)
        slots = np.bincount(text * WORD_SLOTS + (words % np.uint64(WORD_SLOTS)).astype(np.int64), minlength=n * WORD_SLOTS)
        used = np.sqrt(slots.reshape(n, WORD_SLOTS) / np.maximum(1, counts)[:, None])
        length = size / np.maximum(1, counts)
        content.append(np.column_stack([np.sqrt(shares), again, distinct, np.minimum(length, 50) / 10, used]))
        lines = segment_sums((data == 10).astype(np.int64), offsets) + 1
        names = np.zeros((n, 2 * NAME_SLOTS))
        for k in range(n):
            names[k, zlib.crc32(str(sources[first + k]).encode()) % NAME_SLOTS] = 1
            names[k, NAME_SLOTS + zlib.crc32(str(langs[first + k]).encode()) % NAME_SLOTS] = 1
        meta.append(np.column_stack([np.log(size), np.log(lines), np.log(size / lines), names]))
    return np.concatenate(content), np.concatenate(meta)


@dataclass
class View:
    """A logistic classifier on standardised features, and its calibration (slope, intercept)."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        raw = np.clip((features - self.centre) / self.spread, -8, 8) @ self.weights[:-1] + self.weights[-1]
        return self.calibration[0] * raw + self.calibration[1]


@dataclass
class QualityModel:
    """Both calibrated views, and the log-odds of a good document before anything is known of it."""

    content: View
    metadata: View
    prior: float


def _logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights and intercept by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), decay * len(y) + 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return w


def _fit_view(x: np.ndarray, y: np.ndarray) -> View:
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    return View(centre, spread, _logistic(np.clip((x - centre) / spread, -8, 8), y))


def fit_quality(labelled: pa.Table, unlabelled: pa.Table) -> QualityModel:
    """Fit on text, source, lang and label (1: good); ``unlabelled`` has the same columns but for the label."""
    views = [_features(t["text"].combine_chunks(), t["source"].to_pylist(), t["lang"].to_pylist()) if len(t) else None for t in (labelled, unlabelled)]
    if views[0] is None:
        flat = View(np.zeros(1), np.ones(1), np.zeros(2), (0.0, 0.0))
        return QualityModel(flat, flat, -10.0)
    known, more = views[0], views[1] or tuple(x[:0] for x in views[0])
    y = (labelled["label"].to_numpy() > 0).astype(float)
    fitted = np.arange(len(y)) % 4 != 0
    prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    extra = [(np.zeros(0, np.int64), np.zeros(0))] * 2
    found = []
    for _ in range(ROUNDS):
        found = [_fit_view(np.concatenate([known[k][fitted], more[k][rows]]), np.concatenate([y[fitted], guess])) for k, (rows, guess) in enumerate(extra)]
        odds = [view.log_odds(more[k]) for k, view in enumerate(found)]
        sure = np.log(SURE / (1 - SURE))
        taught = [(np.flatnonzero(np.abs(x) > sure), (x[np.abs(x) > sure] > 0).astype(float)) for x in odds]
        extra = taught[::-1]
    for k, view in enumerate(found):
        apart = known[k][~fitted]
        if len(apart):
            slope, intercept = _logistic(view.log_odds(apart)[:, None], y[~fitted])
            view.calibration = (float(max(slope, 0)), float(intercept))
    return QualityModel(*found, prior)


def _scores(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            features = _features(batch.column("text"), batch.column("source").to_pylist(), batch.column("lang").to_pylist())
            if len(model.content.centre) == 1:
                features = tuple(x[:, :1] for x in features)
            odds = [view.log_odds(x) for view, x in zip((model.content, model.metadata), features, strict=True)]
            chance = [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (sum(odds) - model.prior, *odds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, chance)], ["doc_id", "score", "content_score", "metadata_score"])

    return run


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(k).cast("string").alias(k) for k in ("text", "source", "lang")))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher: better), content_score and metadata_score for every row of ``docs``.

    ``docs`` needs doc_id, text, source and lang. Nulls in source or lang are values
    of their own, a null text is an empty one, and repeated rows score alike. A view that
    tells nothing leaves the decision to the other; without any labels every document is kept.
    """
    return _columns(docs).mapInArrow(_scores(model), "doc_id long, score double, content_score double, metadata_score double")


def fitted_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model fitted on samples of at most about ``rows`` labelled and as many other documents."""
    sample = labelled_sample(_columns(docs), labels, "quality", rows)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    others = by_hash(ids.join(labels.select("doc_id"), "doc_id", "left_anti"), rows, seed=8)
    unlabelled = affordable(_columns(docs).join(F.broadcast(others), "doc_id").limit(2 * rows).withColumn("label", F.lit(0)))
    return fit_in_task(fit_quality, sample, unlabelled)
