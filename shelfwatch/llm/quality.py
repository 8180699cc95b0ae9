"""Text quality by a support vector machine on naive Bayes features.

Features are n-grams that a text holds or not: of its tokens, and of the tokens'
shapes (punctuation, capitals, repeats).  Each is scaled by the log ratio of its
counts in the two classes; a linear hinge-loss model over them is fitted by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import tokens
from shelfwatch.llm.samples import labelled_sample

# Labelled documents of each class that a fit uses at most.
SAMPLE_ROWS = 3000
FEATURES = 1 << 18
SMOOTHING, PENALTY, EPOCHS = 1.0, 1.0, 12


class QualityModel(NamedTuple):
    """Weight of each feature, bias, and the line that turns a margin into log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of the distinct n-grams of each row."""
    found = tokens.words(data, offsets, tokens.LEXICAL, quick=True)
    n = len(found.hash)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    upper = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    capitals, length = upper[found.end] - upper[found.start], found.end - found.start
    again = np.zeros(n, bool)
    for back in (1, 2):
        again[back:] |= (found.hash[back:] == found.hash[:-back]) & (found.row[back:] == found.row[:-back])
    shape = ((tokens.LEXICAL[data[found.start]] == 2) + 2 * ((capitals == length) & (length > 1))
             + 4 * again + 8 * (length > 20)).astype(np.uint64)
    shaped = found._replace(hash=tokens.mix(shape + np.uint64(77)))
    grams = [(found.row, found.hash), tokens.shingles(found, 2), tokens.shingles(shaped, 4)]
    keys = np.concatenate([row * FEATURES + (h >> np.uint64(46)).astype(np.int64) for row, h in grams])
    keys = np.unique(keys)
    return keys // FEATURES, keys % FEATURES


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in tokens.pieces(batch.column(1)):
            rows = len(offsets) - 1
            row, feature = _features(data, offsets)
            cuts = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, rows),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(feature.astype(np.int32)))],
                names=["label", "features"])


def fit_hinge(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for a linear model with hinge loss; rows have unit length."""
    w, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    values = [ratio[r] / max(np.linalg.norm(ratio[r]), 1e-9) for r in rows]
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            gradient = y[i] * (w[rows[i]] @ values[i] + bias) - 1
            step = min(max(alpha[i] - gradient / 2, 0.0), PENALTY) - alpha[i]
            if step:
                alpha[i] += step
                w[rows[i]] += step * y[i] * values[i]
                bias += step * y[i]
    return w, bias


def fit_line(margin: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds of label 1, by Newton's method with a mild prior."""
    x, theta = np.stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        slope = x @ (weight * (label - p)) - 0.01 * theta
        theta = theta + np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 0.01 * np.eye(2), slope)
    return float(theta[0]), float(theta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents of each class.

    ``labels`` has doc_id and label; label 1 is good quality.  Every fifth sampled
    row only calibrates.  With a class missing, the model gives every text the share
    of label 1 (a half without any labels).
    """
    counts = {r.label: r["count"] for r in labels.where("label IN (0, 1)").groupBy("label").count().collect()}
    sample = (labelled_sample(docs, labels, sample_rows, text).select("label", text)
              .mapInArrow(_labelled_features, "label int, features array<int>").toArrow())
    label = np.array(sample["label"].to_pylist(), float)
    prior = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    if len(set(label)) < 2 or min(np.bincount(label.astype(int))) < 10:
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(prior / (1 - prior))))
    rows = [np.asarray(f.values.to_numpy(), np.int64) for f in sample["features"]]
    # The order in which tasks deliver rows must not matter.
    by_content = sorted(range(len(rows)), key=lambda i: (label[i], rows[i].tobytes()))
    rows, label = [rows[i] for i in by_content], label[by_content]
    held = np.arange(len(rows)) % 5 == 0
    held_in = [r for r, out in zip(rows, held) if not out]
    y = np.where(label[~held] > 0, 1.0, -1.0)
    seen = [np.bincount(np.concatenate([r for r, s in zip(held_in, y) if s == side] or [np.zeros(0, int)]),
                        minlength=FEATURES) + SMOOTHING for side in (1.0, -1.0)]
    n = [(y == side).sum() + 2 * SMOOTHING for side in (1.0, -1.0)]
    ratio = np.log(seen[0] / n[0]) - np.log(seen[1] / n[1])
    w, bias = fit_hinge(held_in, y, ratio)
    model = QualityModel(w * ratio, bias, 1.0, 0.0)
    norms = ratio ** 2
    margin = np.array([model.weights[r].sum() / max(np.sqrt(norms[r].sum()), 1e-9) + bias
                       for r, out in zip(rows, held) if out])
    calibrating = label[held]
    weight = np.where(calibrating > 0, prior, 1 - prior) / np.maximum(
        np.where(calibrating > 0, (calibrating > 0).mean(), (calibrating == 0).mean()), 1e-9)
    slope, offset = fit_line(margin, calibrating, weight)
    return QualityModel(np.stack([model.weights, norms]).astype(np.float32), bias, slope, offset)


def _scores(column: pa.Array, model: QualityModel) -> np.ndarray:
    parts = []
    for _, data, offsets in tokens.pieces(column):
        row, feature = _features(data, offsets)
        rows = len(offsets) - 1
        if model.slope:
            total, norm = (np.bincount(row, model.weights[k][feature], rows) for k in (0, 1))
            margin = total / np.maximum(np.sqrt(norm), 1e-9) + model.bias
        else:
            margin = np.zeros(rows)
        parts.append(1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -30, 30))))
    return np.concatenate(parts) if parts else np.zeros(0)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is of good quality.

    Whole texts are scored; null counts as empty.  A column named ``score`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_scores(texts, QualityModel(*held.value)))

    return docs.withColumn("score", score(F.col(text)))
