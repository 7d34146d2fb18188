"""Best-fit packing of documents into training sequences, without conflicts.

A sequence never holds two documents of one source, nor two of one duplicate cluster, so
that attention across its documents learns neither a source's boilerplate nor a repeated
text. Open sequences are found by the room they have left and know the sources and clusters
they hold. A document goes to the tightest one that has room and no conflict.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosecha.session import ship_package

LATE = 1 << 62  # sequences that late documents open are numbered from here


class OpenSequences:
    """Sequences with room left, by that room. New ones are numbered from ``next`` on.

    ``barred`` has a bitmap for each source or cluster: the rooms at which every open sequence
    holds it. They are passed over, so a source with very many documents needs no long search.
    """

    def __init__(self, capacity: int, first: int = 0):
        self.capacity, self.next = capacity, first
        self.rooms = 0  # bitmap of the rooms that occur
        self.at: dict[int, list[tuple[int, tuple]]] = {}
        self.barred: dict[str, int] = {}
        self.barring: dict[int, set[str]] = {}

    def place(self, length: int, source: str | None, cluster: str | None) -> tuple[int, int]:
        """Put a piece into the tightest sequence without conflict: its number and the offset."""
        room, sequence, held = self._take(length, source, cluster)
        left = room - length
        if left:
            held += tuple(m for m in (source, cluster) if m is not None)
            self.at.setdefault(left, []).append((sequence, held))
            self.rooms |= 1 << left
            for mark in [m for m in self.barring.get(left, ()) if m not in held]:
                self.barring[left].remove(mark)
                self.barred[mark] ^= 1 << left
        return sequence, self.capacity - room

    def _take(self, length: int, source: str | None, cluster: str | None) -> tuple[int, int, tuple]:
        fits = (self.rooms & ~(self.barred.get(source, 0) | self.barred.get(cluster, 0))) >> length
        while fits:
            room = length + (fits & -fits).bit_length() - 1
            level = self.at[room]
            for i in range(len(level) - 1, -1, -1):
                sequence, held = level[i]
                if source not in held and cluster not in held:
                    del level[i]
                    if not level:
                        self.rooms ^= 1 << room
                    return room, sequence, held
            for mark in (source, cluster):
                if mark is not None and all(mark in held for _, held in level):
                    self.barred[mark] = self.barred.get(mark, 0) | 1 << room
                    self.barring.setdefault(room, set()).add(mark)
            fits &= fits - 1
        self.next += 1
        return self.capacity, self.next - 1, ()


def best_fit(pieces: list[tuple[int, object, object]], capacity: int, into: OpenSequences | None = None) -> list[tuple[int, int]]:
    """A ``(sequence, offset)`` for each ``(length, source, cluster)``, longest placed first.

    None as a source or cluster conflicts with nothing. No length may exceed ``capacity``.
    ``into`` holds the sequences that earlier pieces left open.
    """
    into = OpenSequences(capacity) if into is None else into
    out = [(0, 0)] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], i)):
        length, source, cluster = pieces[i]
        out[i] = into.place(length, None if source is None else f"s{source}", None if cluster is None else f"c{cluster}")
    return out


def pack(docs: DataFrame, capacity: int, length: Column | None = None, cluster: Column | None = None,
         group: int = 8192, order: Column | None = None, late: Column | None = None) -> DataFrame:
    """Where each piece of each document goes: ``doc_id``, ``piece``, ``start`` (in the
    document), ``length``, ``sequence`` and ``offset`` (in the sequence).

    ``length`` (default: bytes of text) plus one separator is what a document takes. Longer
    ones are cut into full sequences and a rest, and only the rest is packed with others.
    Null and empty texts take their separator alone. ``cluster`` (default: a hash of the text
    without case and white space) names duplicates; null sources and texts never conflict.

    Documents are dealt to tasks by ranges of ``order``, and sequences are numbered in that
    order. The default, a hash, spreads every source over all tasks, however the table is
    stored. A task sorts ``group`` documents at a time by length, and sequences stay open
    until its end. Documents marked ``late`` come last in their task: they fill room that the
    others left, and sequences that they open are numbered after all others.
    """
    ship_package(docs.sparkSession)
    length = F.octet_length("text") if length is None else length
    cluster = F.when(F.col("text").isNotNull(), F.xxhash64(F.regexp_replace(F.lower("text"), r"\s+", ""))) if cluster is None else cluster
    late = F.lit(False) if late is None else F.coalesce(late, F.lit(False))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        into, filling = OpenSequences(capacity, first), False
        for batch in _grouped(batches, group):
            for last in (False, True):
                cut = [(doc, piece, start, min(capacity, size - start), source, mark)
                       for doc, size, source, mark, behind in batch if behind == last
                       for piece, start in enumerate(range(0, size, capacity))]
                if last and cut and not filling:
                    into.next, filling = LATE + first, True
                where = best_fit([(c[3], c[4] if c[3] < capacity else None, c[5] if c[3] < capacity else None) for c in cut], capacity, into)
                rows = [(*c[:4], s, o) for c, (s, o) in zip(cut, where)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "sequence", "offset"]).astype({"doc_id": "Int64"})

    rows = docs.select("doc_id", (F.coalesce(length, F.lit(0)) + 1).cast("long").alias("size"), F.col("source").cast("string"),
                       cluster.cast("string").alias("cluster"), late.alias("late"), (F.lit(None) if order is None else order).alias("order"))
    if order is None:
        rows = rows.withColumn("order", F.xxhash64("doc_id", "size", "source", "cluster"))
    return rows.repartitionByRange("order").sortWithinPartitions("late", "order").drop("order").mapInPandas(
        place, "doc_id long, piece int, start long, length long, sequence long, offset long")


def _grouped(batches: Iterator[pd.DataFrame], size: int) -> Iterator[list[tuple]]:
    """Rows of consecutive batches, ``size`` at a time, with None for missing values."""
    rows: list[tuple] = []
    for batch in batches:
        columns = [[None if pd.isna(v) else v for v in batch[c]] for c in ("doc_id", "size", "source", "cluster", "late")]
        rows += zip(*columns)
        while len(rows) >= size:
            yield rows[:size]
            rows = rows[size:]
    if rows:
        yield rows
