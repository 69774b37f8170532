"""Document quality from labelled lines.

A linear-chain conditional random field labels every line of a text good or bad.
A line's features are plain measures of the line itself and of its neighbours,
and the chain makes neighbouring labels agree where the text gives no reason for
a change.  The probability that a line is good comes from the forward-backward
algorithm; their average, weighted by line length, is the quality of the document.

Only the fit sees labels, on a bounded sample of labelled documents whose line
measures (not texts) reach the driver.  Scoring covers every line of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents the model is fitted on, and the most lines one may have
# there; a longer one is left out of the fit, never out of the scores.
FIT_DOCUMENTS = 4000
FIT_LINES = 400
STEPS = 150
STEP_SIZE = 0.5
PENALTY = 1e-4

SYMBOLS = b"#*$%&|<>!@^~=_{}[]\\"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
MEASURES = 6


def line_measures(line: bytes) -> tuple[float, ...]:
    """Measures of one line, each about 0 to 1: symbols, capitals, digits, repeated
    words, word length and line length."""
    words = line.split()
    count, size = max(len(words), 1), max(len(line), 1)
    return (min(len(line) - len(line.translate(None, SYMBOLS)), 3 * count) / (3 * count),
            (size - len(line.translate(None, UPPER))) / size if line else 0.0,
            (size - len(line.translate(None, DIGITS))) / size if line else 0.0,
            1 - len(set(words)) / count if words else 0.0,
            min(size / count, 20) / 20,
            min(count, 50) / 50)


def text_lines(text: bytes) -> list[bytes]:
    """The lines of a text that hold a word."""
    return [line for line in text.split(b"\n") if not line.isspace() and line]


def chain_features(measures: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Features of lines that stand document after document: a constant, the
    line's own measures and those of the lines before and after it."""
    before, after = np.zeros_like(measures), np.zeros_like(measures)
    before[1:], after[:-1] = measures[:-1], measures[1:]
    ends = np.cumsum(lengths)
    before[ends - lengths], after[ends - 1] = 0, 0
    return np.hstack([np.ones((len(measures), 1)), measures, before, after])


@dataclass
class LineChain:
    """Weights of the features and of keeping or changing the label, and the
    share of good documents, which is the score of a text without words."""

    weights: np.ndarray
    change: np.ndarray
    prior: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each line is good, and the expected number of
        each pair of adjacent labels.  ``lengths`` (all positive) has the lines of
        each document; documents advance together, the longest first."""
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        good = np.exp(np.clip(features @ self.weights, -30, 30))
        emit = np.column_stack([np.ones_like(good), good])
        emit /= emit.sum(axis=1, keepdims=True)
        move = np.exp(self.change)
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        # How many documents have more than t lines.
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        state = np.ones((len(sizes), 2))
        for t, n in enumerate(active):
            state = (state[:n] @ move if t else state[:n]) * emit[starts[:n] + t]
            state /= state.sum(axis=1, keepdims=True)
            forward[starts[:n] + t] = state
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            ahead = emit[at] * backward[at]
            joint = forward[at - 1][:, :, None] * move * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = ahead @ move.T
            backward[at - 1] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Quality of each text, 0 to 1."""
        lines = [text_lines(t) for t in texts]
        counts = np.array([len(x) for x in lines], np.int64)
        scores = np.full(len(texts), self.prior)
        filled = counts > 0
        if filled.any():
            flat = [line for x in lines for line in x]
            measures = np.array([line_measures(line) for line in flat])
            good, _ = self.marginals(chain_features(measures, counts[filled]), counts[filled])
            size = np.array([len(line) for line in flat], float)
            starts = (np.cumsum(counts) - counts)[filled]
            scores[filled] = np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts)
        return scores


def fit_chain(measures: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> LineChain:
    """Fit by gradient steps on the likelihood of the labels; the lines of a
    document carry its label.  Good and bad documents weigh as they occur."""
    model = LineChain(np.zeros(1 + 3 * MEASURES), np.zeros((2, 2)),
                      float(labels.mean()) if len(labels) else 0.5)
    if not len(labels) or labels.min() == labels.max():
        model.weights[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        return model
    features, truth = chain_features(measures, lengths), np.repeat(labels, lengths).astype(float)
    seen = np.diag([((lengths - 1) * (labels == y)).sum() for y in (0, 1)]).astype(float)
    first, second = np.zeros(len(model.weights) + 4), np.zeros(len(model.weights) + 4)
    for step in range(1, STEPS + 1):
        good, pairs = model.marginals(features, lengths)
        slope = np.concatenate([features.T @ (truth - good), (seen - pairs).ravel()]) / len(truth)
        slope -= PENALTY * np.concatenate([model.weights, model.change.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = STEP_SIZE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        model.weights += move[:-4]
        model.change += move[-4:].reshape(2, 2)
    return model


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", column: str = "text",
          label_column: str = "quality") -> LineChain:
    """Fit on up to ``FIT_DOCUMENTS`` documents that ``labels`` (1 good, 0 bad)
    covers, chosen by a hash of their ids.  Ids or labels that are NULL teach
    nothing; an id labelled more than once takes its lowest label."""

    @F.arrow_udf("array<array<double>>")
    def measured(texts: pa.Array) -> pa.Array:
        lines = (text_lines(t.as_buffer().to_pybytes()) if t.is_valid else []
                 for t in texts.cast(pa.large_binary()))
        return pa.array([[line_measures(x) for x in y] if len(y) <= FIT_LINES else None
                         for y in lines], pa.list_(pa.list_(pa.float64())))

    chosen = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("_id")).agg(F.min(label_column).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(FIT_DOCUMENTS))
    # At most FIT_DOCUMENTS ids, so the documents stay where they are.
    sample = docs.select(F.col(id_column).alias("_id"), F.col(column).alias("_text")).join(
        F.broadcast(chosen), "_id")
    rows = (sample.select("_id", "_label", measured(F.col("_text").cast("string")).alias("lines"))
            .groupBy("_id").agg(F.min("_label").alias("label"), F.first("lines").alias("lines"))
            .orderBy("_id").collect())
    rows = [r for r in rows if r["lines"]]
    return fit_chain(np.array([m for r in rows for m in r["lines"]]).reshape(-1, MEASURES),
                     np.array([len(r["lines"]) for r in rows], np.int64),
                     np.array([r["label"] for r in rows], np.int64))


def score_documents(docs: DataFrame, model: LineChain, column: str = "text",
                    score_column: str = "score") -> DataFrame:
    """``docs`` with the quality of each text, 0 to 1, as ``score_column``.

    A NULL text or one without words scores the share of good documents in the
    fit.  Equal texts score alike, whatever their other columns hold.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        texts = texts.cast(pa.large_binary())
        for start in range(0, len(texts), 500):
            out.append(model.score([t.as_buffer().to_pybytes() if t.is_valid else b""
                                    for t in texts[start:start + 500]]))
        return pa.array(np.concatenate(out) if out else np.empty(0), pa.float64())

    return docs.withColumn(score_column, score(F.col(column).cast("string")))
