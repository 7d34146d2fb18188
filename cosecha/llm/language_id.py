"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language finds, from any place in a text, the
longest stretch that also occurs in that language. Cutting a text greedily into such
stretches takes few phrases in its own language and many in others. Texts are parsed as they
run, across words, and many at once: each step takes one more byte of all of them, in all
languages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cosecha.llm.text import held_out, in_blocks
from cosecha.session import ship_package

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
PIECE = 2048  # bytes after which a text is parsed on from a new phrase


def suffix_automaton(text: bytes) -> dict[int, int]:
    """Transitions ``state * 256 + byte -> state`` that spell exactly the substrings of ``text``."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = new
            state = link[state]
        if state >= 0:
            target = edges[state][byte]
            if length[target] > length[state] + 1:  # only part of the target's strings end here
                twin = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = twin
                while state >= 0 and edges[state].get(byte) == target:
                    edges[state][byte] = twin
                    state = link[state]
                target = twin
            link[new] = target
        last = new
    return {s * 256 + b: t for s, row in enumerate(edges) for b, t in row.items()}


def running_text(text: bytes) -> bytes:
    """A text as it is learned and parsed: its letters in lower case, and a blank for all between."""
    return f" {' '.join(LETTERS.findall(text.decode('utf-8', 'replace').lower()))} ".encode()


class LanguageModel:
    """A suffix automaton for each language, in alphabetical order of their names.

    The automata are numbered through: 0 is no state, and each language has a root. Only their
    edges are kept and sent to the executors, where they are laid out as one table.
    """

    def __init__(self, samples: dict[str, list[bytes]]):
        self.languages = sorted(samples)
        keys, targets, self.roots, states = [], [], [], 1
        for language in self.languages:
            edges = suffix_automaton(b"".join(running_text(t) for t in samples[language]))
            found = np.array([list(edges), list(edges.values())], np.int64).reshape(2, -1)
            keys.append(found[0] + states * 256)
            targets.append(found[1] + states)
            self.roots.append(states)
            states += 1 + int(found[1].max(initial=0))
        self.keys, self.targets = (np.concatenate([*parts, np.zeros(0, np.int64)]) for parts in (keys, targets))
        self.states = states

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The column of each byte, and the next state per state and column (0: none)."""
        held = np.unique(self.keys % 256)
        column = np.zeros(256, np.int64)
        column[held] = np.arange(1, len(held) + 1)
        after = np.zeros((self.states, len(held) + 1), np.int32)
        after[self.keys // 256, column[self.keys % 256]] = self.targets
        return column, after

    def phrases(self, texts: list[bytes], table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Texts x languages: how many longest matches it takes to spell each running text.

        A byte unknown to a language is one phrase, and every ``PIECE`` bytes a new one begins.
        """
        column, after = table
        width, after = after.shape[1], after.ravel()
        sizes = np.array([len(t) for t in texts], np.int64)
        pieces = -(-sizes // PIECE)
        of = np.repeat(np.arange(len(texts)), pieces)
        place = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        lengths = np.minimum(sizes[of] - place * PIECE, PIECE)
        starts = (np.cumsum(sizes) - sizes)[of] + place * PIECE
        order = np.argsort(-lengths, kind="stable")  # so that those still running come first
        lengths, starts = lengths[order], starts[order]
        data = column[np.frombuffer(b"".join(texts), np.uint8)]
        roots = np.array(self.roots, np.int64)[:, None]
        counts = np.zeros((len(roots), len(order)), np.int64)
        state = np.repeat(roots, len(order), 1)
        running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        for step, still in enumerate(running):
            byte = data[starts[:still] + step]
            now = state[:, :still]
            following = after[now * width + byte]
            row, piece = np.nonzero(following == 0)
            if len(row):
                root = roots[row, 0]
                counts[row, piece] += now[row, piece] != root
                again = after[root * width + byte[piece]]
                counts[row, piece] += again == 0
                following[row, piece] = np.where(again == 0, root, again)
            state[:, :still] = following
        counts += state != roots
        total = np.zeros((len(texts), len(roots)), np.int64)
        np.add.at(total, of[order], counts.T)
        return total

    def predict(self, texts: list[bytes], table: tuple[np.ndarray, np.ndarray] | None = None) -> list[tuple[str, float]]:
        """Language and certainty of each whole text; ties go to the earlier name.

        The certainty is the share of phrases that the best language saves against the next.
        """
        table, out = table or self.table(), []
        for block in in_blocks(texts, 4 << 20):
            counts = self.phrases([running_text(t) for t in block], table)
            for text, row in zip(block, counts):
                if not self.languages or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
                    out.append((UNDETERMINED, 0.0))
                    continue
                best = int(row.argmin())
                other = np.delete(row, best).min(initial=np.iinfo(np.int64).max)
                out.append((self.languages[best], float(1 - row[best] / other)))
        return out


def fit_languages(docs: DataFrame, per_language: int = 40, max_bytes: int = 20_000) -> LanguageModel:
    """Learn every language from up to ``per_language`` labelled whole texts.

    They are those with the smallest id hashes among texts of at most ``max_bytes`` bytes that
    are not held out and have a language. A language with longer texts only is learned from its
    shortest one. Both numbers bound the memory that a language takes, about 400 bytes a byte.
    """
    size = F.octet_length("text")
    long = size > max_bytes
    first = Window.partitionBy("lang").orderBy(long, F.when(long, size), F.xxhash64("doc_id"), "doc_id")
    picked = (docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull() & ~held_out())
              .select("doc_id", "lang", long.alias("long"), F.row_number().over(first).alias("place"))
              .where((F.col("place") <= per_language) & (~F.col("long") | (F.col("place") == 1))).select("doc_id", "lang"))
    rows = (docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(picked), ["doc_id", "lang"]).collect())
    samples: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["text"] or b"")):
        samples.setdefault(row["lang"], []).append(bytes(row["text"] or b""))
    return LanguageModel(samples)


def language(docs: DataFrame, model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter are undetermined (``und``) with score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = shared.value.table()
        for texts in batches:
            yield pd.DataFrame(shared.value.predict([t or b"" for t in texts], table),
                               columns=["lang_pred", "score"])

    return lambda text: predict(text.cast("binary"))
