"""Document quality: a regularised quadratic discriminant over document statistics.

Every text becomes a short vector of transformed statistics (lengths, character classes,
repetition).  Each class is a Gaussian whose covariance is shrunk towards its diagonal and
the pooled covariance; a text's evidence is the difference of the two log densities, read
from Mahalanobis distances with Cholesky factors computed once.  Evidence becomes a score
from 0 to 1 by a logistic fit over the labelled rows.

The model is fitted on a bounded sample of labelled rows; every text is read whole.  Null
and empty texts are scored like any other text, from their statistics.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.labelled import held_out, training_texts
from lodestar.llm.shingles import values

STATISTICS = (
    "log_bytes",
    "log_words",
    "word_length",
    "long_word_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "accent_share",
    "letter_entropy",
    "distinct_word_share",
    "top_word_share",
    "repeated_neighbour_share",
    "repeated_pair_share",
    "distinct_line_share",
    "log_line_words",
    "log_sentence_words",
    "bare_symbol_word_share",
    "symbol_ending_share",
    "capital_word_share",
)

_LOWER, _UPPER, _DIGIT, _PROSE, _SYMBOL, _SPACE, _FOREIGN = range(1, 8)
_CLASS = np.zeros(256, np.uint8)
_CLASS[ord("a") : ord("z") + 1] = _LOWER
_CLASS[ord("A") : ord("Z") + 1] = _UPPER
_CLASS[ord("0") : ord("9") + 1] = _DIGIT
_CLASS[list(b".,;:!?'\"()-")] = _PROSE
_CLASS[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = _SYMBOL
_CLASS[list(b" \t\n\r\x0b\x0c")] = _SPACE
_CLASS[128:] = _FOREIGN
_FOLD = np.arange(256)
_FOLD[ord("A") : ord("Z") + 1] += 32


def _share(part: float, whole: float) -> float:
    """A share on the log-odds scale, with half a count added on both sides."""
    return float(np.log((part + 0.5) / (max(whole - part, 0.0) + 0.5)))


def document_statistics(text: bytes | None) -> np.ndarray:
    """The vector of ``STATISTICS`` for one UTF-8 text; null counts as empty."""
    raw = text or b""
    data = np.frombuffer(raw, np.uint8)
    counts = np.bincount(data, minlength=256)
    kind = np.bincount(_CLASS, weights=counts, minlength=8)
    visible = len(raw) - kind[_SPACE]
    classes = _CLASS[data]
    filled = np.concatenate([[False], classes != _SPACE, [False]])
    edges = np.flatnonzero(filled[1:] != filled[:-1])
    first, last = classes[edges[::2]], classes[edges[1::2] - 1]
    lengths = edges[1::2] - edges[::2]
    n = len(lengths)
    words = raw.split()
    tally = Counter(words)
    lines = [line for line in raw.split(b"\n") if line]
    letters = np.bincount(_FOLD, weights=counts, minlength=256)[(_CLASS == _LOWER) | (_CLASS == _FOREIGN)]
    spread = letters[letters > 0] / max(letters.sum(), 1)
    marks = (first == _PROSE) | (first == _SYMBOL)
    sentences = counts[ord(".")] + counts[ord("!")] + counts[ord("?")]
    return np.array(
        [
            np.log1p(len(raw)),
            np.log1p(n),
            np.log1p(visible / max(n, 1)),
            _share((lengths > 20).sum(), n),
            _share(kind[_UPPER], kind[_LOWER] + kind[_UPPER]),
            _share(kind[_DIGIT], visible),
            _share(kind[_PROSE], visible),
            _share(kind[_SYMBOL], visible),
            _share(kind[_FOREIGN], visible),
            float(-(spread * np.log(spread)).sum()),
            _share(len(tally), n),
            _share(max(tally.values(), default=0), n),
            _share(sum(map(bytes.__eq__, words, words[1:])), n),
            _share(max(n - 1, 0) - len(set(zip(words, words[1:], strict=False))), n),
            _share(len(set(lines)), len(lines)),
            np.log1p(n / max(len(lines), 1)),
            np.log1p(n / (sentences + 1)),
            _share((marks & (lengths < 4)).sum(), n),
            _share((last == _SYMBOL).sum(), n),
            _share((first == _UPPER).sum(), n),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Class means, Cholesky factors of the inverse covariances, and the score's fit."""

    means: np.ndarray
    whiteners: np.ndarray
    log_volumes: np.ndarray
    slope: float
    offset: float

    def evidence(self, x: np.ndarray) -> np.ndarray:
        """Log density under class 1 less that under class 0, damped to a log scale."""
        density = [
            -0.5 * np.square((x - m) @ w.T).sum(1) - v
            for m, w, v in zip(self.means, self.whiteners, self.log_volumes, strict=True)
        ]
        gap = density[1] - density[0]
        return np.sign(gap) * np.log1p(np.abs(gap))

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-(self.slope * self.evidence(x) + self.offset)))


def _gaussians(x: np.ndarray, y: np.ndarray, shrinkage: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, whitening factors and log volumes of both classes."""
    size = x.shape[1]
    pooled = np.cov(x, rowvar=False) if len(x) > 1 else np.eye(size)
    means, whiteners, volumes = [], [], []
    for label in (0, 1):
        own = x[y == label]
        weight = len(own) / (len(own) + 2.0 * size)  # few rows of a class lean on the pooled covariance
        blend = (1 - weight) * pooled + (weight * np.cov(own, rowvar=False) if len(own) > 1 else 0)
        blend = (1 - shrinkage) * blend + shrinkage * np.diag(np.diag(blend)) + 1e-3 * np.eye(size)
        lower = np.linalg.cholesky(blend)
        means.append(own.mean(0) if len(own) else x.mean(0) if len(x) else np.zeros(size))
        whiteners.append(np.linalg.inv(lower))
        volumes.append(np.log(np.diag(lower)).sum())
    return np.array(means), np.array(whiteners), np.array(volumes)


def logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised one-variable logistic fit (Newton steps)."""
    design = np.column_stack([x, np.ones_like(x)])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 1e-3 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def fit_quality_model(x: np.ndarray, y: np.ndarray, shrinkage: float = 0.05) -> QualityModel:
    """Fit the two Gaussians, then the logistic curve from evidence to score.

    Without rows of both classes the evidence says nothing and the score is the share of
    good rows, or one half without any rows.
    """
    gaussians = _gaussians(x, y, shrinkage)
    slope, offset = 0.0, 0.0
    if len(y):
        plain = QualityModel(*gaussians, 1.0, 0.0)
        slope, offset = logistic_fit(plain.evidence(x), y)
    return QualityModel(*gaussians, slope, offset)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on labelled documents (``labels``: doc_id, quality); held-out ids are not used."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [document_statistics(t) for t in values(batch["text"].cast(pa.binary()))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["label"]], ["x", "label"])

    table = training_texts(docs, labels, "quality").mapInArrow(measured, "x array<double>, label int").toArrow()
    x = np.array(table["x"].to_pylist(), float).reshape(-1, len(STATISTICS))
    return fit_quality_model(x, table["label"].to_numpy().astype(float))


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    rows = [document_statistics(t) for t in values(texts.cast(pa.binary()))]
    return model.score(np.array(rows).reshape(-1, len(STATISTICS)))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1: good)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _scores(model, batch["text"])
            columns = [batch["doc_id"], batch["held_out"], pa.array(score), pa.array((score >= threshold).astype("i4"))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double, predicted int")


def keep_good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that the model does not reject, with all their columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch["text"]) >= threshold))

    return docs.mapInArrow(kept, docs.schema)
