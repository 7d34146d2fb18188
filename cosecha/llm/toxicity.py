"""Toxicity: subword-bag embeddings averaged into a linear softmax, trained jointly.

A word is a bag of character n-grams. The average of their embeddings goes through a linear
softmax, so a misspelling never seen before shares most of its vector with the word it
imitates. A text is as toxic as its most toxic word: one insult in a very long text counts
as much as in a short one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosecha.llm.text import WordFeatures, in_blocks, labelled_texts, prior_shift
from cosecha.session import ship_package

BUCKETS = 1 << 16
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word's 3- to 5-byte n-grams and of the word itself.

    Case and outer punctuation are ignored. Returns all buckets and where each word's begin;
    every word has at least one.
    """
    cores = [b"<%s>" % _EDGES.sub("", w.decode("utf-8", "replace").lower()).encode() for w in words]
    sizes = np.array([len(c) for c in cores], np.int64)
    data = np.frombuffer(b"".join(cores) + bytes(5), np.uint8).astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
    left = np.repeat(sizes, sizes) - place
    key, kept, buckets = np.zeros(starts[-1], np.uint64), [], []
    for n in range(1, 6):
        key = key * np.uint64(0x100000001B3) + data[n - 1:n - 1 + starts[-1]] + np.uint64(n)
        if n >= 3:
            kept.append(left >= n)
            buckets.append(_bucket(key))
    whole = np.array([zlib.crc32(c) for c in cores], np.uint64)
    kept.append(place == 0)
    buckets.append(np.repeat(_bucket(whole), sizes))
    kept, buckets = np.stack(kept, 1), np.stack(buckets, 1)
    counts = np.add.reduceat(kept.sum(1), starts[:-1]) if len(words) else np.zeros(0, int)
    return buckets[kept], np.concatenate([[0], np.cumsum(counts)])


def _bucket(key: np.ndarray) -> np.ndarray:
    return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Per n-gram bucket, what its embedding adds to the toxic logit; and the softmax's bias."""

    weights: np.ndarray
    bias: float

    def word_logits(self, words: list[bytes]) -> np.ndarray:
        grams, starts = subwords(words)
        return np.add.reduceat(self.weights[grams], starts[:-1]) / np.diff(starts) if words else np.zeros(0)

    def text_logits(self, texts: list[bytes], known: WordFeatures | None = None) -> np.ndarray:
        """Logit of each whole text's most toxic word; ``known`` remembers words' logits."""
        known, out = known or WordFeatures(self.word_logits), []
        for block in in_blocks(texts):
            words = [t.split() for t in block]
            lengths = np.array([len(w) for w in words])
            tops = np.full(len(block), -np.inf)
            if lengths.any():
                logits = known.rows(list(chain.from_iterable(words)))
                first = np.concatenate([[0], np.cumsum(lengths[lengths > 0])])
                tops[lengths > 0] = np.maximum.reduceat(logits, first[:-1])
            out.append(tops + self.bias)
        return np.clip(np.concatenate([*out, np.zeros(0)]), -50, 50)

    def score(self, texts: list[bytes], known: WordFeatures | None = None) -> np.ndarray:
        """Probability of toxicity for each whole text."""
        return 1 / (1 + np.exp(-self.text_logits(texts, known)))


def train(sample: list[tuple[bytes, int]], shift: float = 0.0, dims: int = 8, rounds: int = 8,
          steps: int = 25, rate: float = 0.3, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together by Adagrad on log loss.

    Labels belong to texts, not words. Each round picks the words that speak for the label:
    of a toxic text those at least half as toxic as its most toxic word, of a clean text its
    most toxic word and a random one. In the first round, toxic means over-represented
    in toxic texts. Every fourth text is set aside to turn the most toxic word's logit into
    the text's probability. Without both labels nothing is toxic.
    """
    aside, sample = sample[::4], [(t.split(), y) for i, (t, y) in enumerate(sample) if i % 4 and t.split()]
    toxic = np.array([y for _, y in sample], bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -50.0)
    rng = np.random.default_rng(seed)
    ids: dict[bytes, int] = {}
    words = np.array([ids.setdefault(w, len(ids)) for t, _ in sample for w in t])
    lengths = np.array([len(t) for t, _ in sample])
    first = np.concatenate([[0], np.cumsum(lengths)])
    text_of = np.repeat(np.arange(len(sample)), lengths)
    grams, starts = subwords(list(ids))
    sizes = np.diff(starts)

    seen = np.unique(text_of * len(ids) + words)
    in_toxic = np.bincount(seen % len(ids), toxic[seen // len(ids)], len(ids))
    chance = np.bincount(seen % len(ids), minlength=len(ids)) * toxic.mean()
    guess = np.maximum((in_toxic - chance) / np.sqrt(chance + 1), 0)

    embed = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dims, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = [np.full_like(w, 1e-6) for w in (embed, softmax, bias)]
    clean = np.flatnonzero(~toxic)
    for _ in range(rounds):
        value = guess[words]
        best = np.maximum.reduceat(value, first[:-1])[text_of]
        chosen = np.concatenate([
            np.flatnonzero(np.where(toxic[text_of], value >= np.minimum(best, best / 2 + 1e-9), value == best)),
            first[clean] + (rng.random(len(clean)) * lengths[clean]).astype(int)])
        pairs, times = np.unique(words[chosen] * 2 + toxic[text_of[chosen]], return_counts=True)
        member, truth = pairs // 2, pairs % 2
        weight = times / np.bincount(truth, times)[truth]
        # The n-grams of every chosen word, and the share each has in the word's average.
        count = sizes[member]
        begins = np.cumsum(count) - count
        gram = grams[np.repeat(starts[member] - begins, count) + np.arange(count.sum())]
        share = np.repeat(1 / count, count).astype(np.float32)[:, None]
        order = np.argsort(gram, kind="stable")
        touched, runs = np.unique(gram[order], return_index=True)
        owner = np.repeat(np.arange(len(pairs)), count)
        for _ in range(steps):
            bags = np.add.reduceat(embed[gram] * share, begins)
            logits = bags @ softmax + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(pairs)), truth] -= 1
            error *= weight[:, None]
            slope = np.add.reduceat(((error @ softmax.T)[owner] * share)[order], runs)
            squares[0][touched] += slope**2
            embed[touched] -= rate * slope / np.sqrt(squares[0][touched])
            for w, g, s in ((softmax, bags.T @ error, squares[1]), (bias, error.sum(0), squares[2])):
                s += g * g
                w -= rate * g / np.sqrt(s)
        weights = embed @ (softmax[:, 1] - softmax[:, 0])
        guess = np.add.reduceat(weights[grams], starts[:-1]) / sizes
    scale, offset = _calibrated(ToxicityModel(weights, 0.0).text_logits([t for t, _ in aside]),
                                np.array([y for _, y in aside]))
    return ToxicityModel(weights * scale, offset + shift)


def _calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best turns ``logits`` into ``labels``.

    A slight pull towards a flat curve keeps both finite if the labels part cleanly.
    """
    centre, spread = logits.mean(), logits.std() + 1e-6
    x = np.stack([(logits - centre) / spread, np.ones(len(logits))], 1)
    curve = np.zeros(2)
    for _ in range(2000):
        p = 1 / (1 + np.exp(-x @ curve))
        curve -= x.T @ (p - labels) / len(x) + [1e-3 * curve[0], 0]
    slope = max(float(curve[0] / spread), 1e-3)
    return slope, float(curve[1] - slope * centre)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000,
                 caution: float = 0.5) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and as many clean texts (see ``labelled_texts``).

    ``caution`` is how far scores move from an even prior (0: as many toxic as clean texts)
    to the labels' true shares (1), where fewer clean texts but also fewer toxic ones go.
    """
    sample, counts = labelled_texts(docs, labels, "toxic", per_class)
    return train(sample, caution * prior_shift(sample, counts))


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Callable[[Column], Column]:
    """A function from a text column to its toxicity, 0 to 1; null and empty texts give 0."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordFeatures(shared.value.word_logits)
        for texts in batches:
            yield pd.Series(shared.value.score([t or b"" for t in texts], known))

    return lambda text: score(text.cast("binary"))
