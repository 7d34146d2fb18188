"""Shared text helpers: words, memoised word features and training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct words one Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that models never learn from, by a hash of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                   max_bytes: int = 200_000) -> tuple[list[tuple[bytes, int]], dict[int, int]]:
    """A bounded training sample: up to ``per_class`` whole texts of either label.

    The texts are those with the smallest id hashes among labelled, not held-out documents
    of at most ``max_bytes`` bytes, so at most ``2 * per_class * max_bytes`` bytes reach the
    Spark driver at any input size. Null texts and null labels take no part. Also returns
    the number of such labels per class, from which a model corrects its prior.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = known.where("label = 0").orderBy(*order).limit(per_class).unionByName(
        known.where("label = 1").orderBy(*order).limit(per_class))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .where(F.octet_length("text") <= max_bytes)
            .join(F.broadcast(picked), "doc_id").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["label"]))
    return [(bytes(r["text"]), r["label"]) for r in rows], counts


def prior_shift(sample: list[tuple[bytes, int]], counts: dict[int, int]) -> float:
    """Log-odds that a score learned on the sample needs to match the labels' true shares."""
    ones = sum(y for _, y in sample)
    return float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
                 - np.log((ones + 1) / (len(sample) - ones + 1)))


class WordFeatures:
    """Rows of numbers for words, each distinct word worked out once per Python worker.

    Natural text repeats its words, so a costly ``compute`` (a list of distinct words to an
    array with one row each) runs for few of them. The table forgets everything once it
    holds ``limit`` words, which bounds a worker's memory.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = REMEMBERED_WORDS):
        self.compute, self.limit = compute, limit
        self.row_of: dict[bytes, int] = {}
        self.table = None

    def rows(self, words: list[bytes]) -> np.ndarray:
        """One row of features for each word, in order."""
        if len(self.row_of) > self.limit:
            self.row_of, self.table = {}, None
        new = list(set(words).difference(self.row_of))
        if new or self.table is None:
            found = self.compute(new)
            used = len(self.row_of)
            if self.table is None or used + len(new) > len(self.table):
                room = np.zeros((2 * (used + len(new)) + 1024, *found.shape[1:]), found.dtype)
                if used:
                    room[:used] = self.table[:used]
                self.table = room
            self.table[used:used + len(new)] = found
            self.row_of.update(zip(new, range(used, used + len(new))))
        return self.table[np.fromiter(map(self.row_of.__getitem__, words), np.int64, len(words))]


def in_blocks(texts: list[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``size`` bytes, a longer text alone in its list."""
    block, held = [], 0
    for text in texts:
        if block and held + len(text) > size:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block
