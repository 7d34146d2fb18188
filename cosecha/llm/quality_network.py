"""Quality classifier: a byte-level convolutional network over whole documents.

Each byte becomes a fixed random code. Learned filters of eight bytes slide over the text in
steps of four. Their largest response in every 256-byte chunk (chunks overlap by half) is
kept, and the mean and the maximum over all chunks are combined into one probability. The
network is trained in NumPy on a bounded sample and applied by a vectorised UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosecha.llm.text import labelled_texts, prior_shift
from cosecha.session import ship_package

CODE = 8  # numbers per byte
STEP = 4  # bytes between filter positions; a filter spans two steps
HALF = 128  # bytes of half a chunk
BLOCK = 1 << 19  # bytes convolved at once, which bounds memory for any text length


@dataclass
class QualityNetwork:
    """Byte codes, filters (``STEP * CODE`` x ``2 * filters``), biases and output weights."""

    codes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each whole text."""
        out, start = np.zeros(len(texts)), 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop]) < BLOCK):
                size += len(texts[stop])
                stop += 1
            data, first = _laid_out(texts[start:stop])
            pooled = np.concatenate([self._halves(data[i:i + BLOCK + STEP])[0]
                                     for i in range(0, len(data) - STEP, BLOCK)])
            out[start:stop] = _features(pooled, first)[0] @ self.output + self.offset
            start = stop
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))

    def _halves(self, data: np.ndarray, winners: bool = False):
        """Largest filter response in each half chunk of ``data`` (its last step is lookahead)."""
        steps = self.codes[data].reshape(-1, STEP * CODE)
        both, n = steps @ self.filters, len(self.bias)
        response = (both[:-1, :n] + both[1:, n:]).reshape(-1, HALF // STEP, n)
        best = np.maximum(response.max(1) + self.bias, 0)
        return best, steps, response.argmax(1) if winners else None


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one array, each padded to whole half chunks, and the half chunk each starts at."""
    halves = np.array([(len(t) + STEP - 1) // HALF + 1 for t in texts])
    first = np.concatenate([[0], np.cumsum(halves)])
    data = np.zeros(first[-1] * HALF + STEP, np.uint8)
    for at, text in zip(first * HALF, texts):
        data[at:at + len(text)] = np.frombuffer(text, np.uint8)
    return data, first[:-1]


def _features(pooled: np.ndarray, first: np.ndarray):
    """Mean and maximum over each text's overlapping chunks; also the chunks themselves."""
    after = np.zeros_like(pooled)
    after[:-1] = pooled[1:]
    after[first[1:] - 1] = 0  # a text's last chunk has no second half
    chunks = np.maximum(pooled, after)
    sizes = np.diff(np.append(first, len(pooled)))[:, None]
    top = np.maximum.reduceat(chunks, first)
    return np.hstack([np.add.reduceat(chunks, first) / sizes, top]), chunks, pooled >= after, sizes


def train(sample: list[tuple[bytes, int]], shift: float = 0.0, filters: int = 24,
          updates: int = 1200, rate: float = 0.01, seed: int = 7) -> QualityNetwork:
    """Fit the network by Adam on log loss. A sample with one label only gives that label."""
    rng = np.random.default_rng(seed)
    codes = rng.normal(size=(256, CODE)).astype(np.float32) / 4
    codes[0] = 0  # padding
    net = QualityNetwork(codes, rng.normal(0, 0.3, (STEP * CODE, 2 * filters)).astype(np.float32),
                         np.zeros(filters, np.float32), np.zeros(2 * filters, np.float32), 0.0)
    ones = sum(y for _, y in sample)
    if ones in (0, len(sample)):
        net.offset = -50.0 if sample and not ones else 50.0
        return net
    offset = np.zeros(1, np.float32)
    weights = [net.filters, net.bias, net.output, offset]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    turn = 0
    while turn < updates:
        for batch in np.array_split(rng.permutation(len(sample)), max(1, len(sample) // 16)):
            data, first = _laid_out([sample[i][0] for i in batch])
            pooled, steps, winners = net._halves(data, winners=True)
            features, chunks, from_own, sizes = _features(pooled, first)
            labels = np.array([sample[i][1] for i in batch])
            logits = features @ net.output + offset
            error = ((1 / (1 + np.exp(-logits)) - labels) / len(batch)).astype(np.float32)
            # Back through the mean and maximum, then to the half chunk each response came from.
            per_text = np.repeat(np.arange(len(batch)), sizes[:, 0])
            back = error[:, None] * net.output
            chunk_error = (back[:, :filters] / sizes)[per_text]
            chunk_error += back[per_text, filters:] * (chunks == features[per_text, filters:])
            half_error = chunk_error * from_own
            half_error[1:] += (chunk_error * ~from_own)[:-1]
            half_error *= pooled > 0
            spread = np.zeros((len(pooled), HALF // STEP, filters), np.float32)
            np.put_along_axis(spread, winners[:, None], half_error[:, None], 1)
            spread = spread.reshape(-1, filters)
            slopes = [np.hstack([steps[:-1].T @ spread, steps[1:].T @ spread]), half_error.sum(0),
                      features.T @ error, error.sum(keepdims=True)]
            turn += 1
            pace = rate * max(0, 1 - turn / updates) * np.sqrt(1 - 0.999**turn) / (1 - 0.9**turn)
            for w, slope, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= pace * m / (np.sqrt(v) + 1e-8)
    net.offset = float(offset[0]) + shift
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1200) -> QualityNetwork:
    """Train on at most ``per_class`` labelled texts of either quality (see ``labelled_texts``)."""
    sample, counts = labelled_texts(docs, labels, "quality", per_class)
    return train(sample, prior_shift(sample, counts))


def quality_score(docs: DataFrame, net: QualityNetwork) -> Callable[[Column], Column]:
    """A function from a text column to its quality, 0 to 1; null counts as an empty text."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score([t or b"" for t in texts]))

    return lambda text: score(text.cast("binary"))
