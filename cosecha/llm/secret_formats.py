"""Secrets in texts, found by rules and by credential formats that are inferred from them.

Rules find credentials by their surroundings or a fixed prefix. From these labelled examples a
probabilistic automaton is inferred for each kind: all examples form a prefix tree, and states
are merged as long as a statistical test finds no difference between what follows them (the
ALERGIA method). The automata then score every other credential-like string of the texts. One
that fits a format as well as known credentials do, and better than ordinary strings, is a
secret too, wherever it stands.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cosecha.session import materialize, ship_package

# The kinds of secrets in order, each with its rule and the fewest characters of its last group.
RULES = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
KINDS = list(RULES)
OTHER = len(KINDS)  # stands for strings that no rule finds
LIKE_A_CREDENTIAL = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
SYMBOLS = 67  # characters in such strings


def find_strings(text: str) -> list[tuple[int, int, int, str]]:
    """``(kind, start, end, value)`` of what the rules find and of all other credential-like
    strings that overlap none of it; ``value`` is the credential without its surroundings."""
    found = [(kind, m.start(), m.end(), m[1]) for kind, (rule, least) in enumerate(RULES.values())
             for m in rule.finditer(text) if len(m[1]) >= least]
    known = sorted(f[1:3] for f in found)
    starts, reach = [k[0] for k in known], list(accumulate((k[1] for k in known), max))
    for m in LIKE_A_CREDENTIAL.finditer(text):
        before = bisect_left(starts, m.end())
        if not before or reach[before - 1] <= m.start():
            found.append((OTHER, m.start(), m.end(), m[0]))
    return found


class FormatAutomaton:
    """A probabilistic automaton inferred from examples of one format.

    Two states are merged unless, there or after any common continuation, the shares of an end
    or a character differ by more than a Hoeffding bound allows at the level ``alpha``.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.margin = math.sqrt(0.5 * math.log(2 / alpha))
        self.visits, self.ends = [0], [0]
        self.edges: list[dict[str, list[int]]] = [{}]  # character -> [next state, times taken]
        for example in sorted(examples):
            state = 0
            for character in example:
                self.visits[state] += 1
                edge = self.edges[state].setdefault(character, [len(self.visits), 0])
                edge[1] += 1
                if edge[0] == len(self.visits):
                    self.visits.append(0)
                    self.ends.append(0)
                    self.edges.append({})
                state = edge[0]
            self.visits[state] += 1
            self.ends[state] += 1
        self.states = [0]
        waiting = list(self.edges[0].values())
        while waiting:
            edge = waiting.pop(0)
            if edge[0] in self.states:
                continue
            same = next((s for s in self.states if self._compatible(s, edge[0])), None)
            if same is None:
                self.states.append(edge[0])
            else:
                merged, edge[0] = edge[0], same
                self._fold(same, merged)
            waiting = [e for s in self.states for e in self.edges[s].values() if e[0] not in self.states]
        self.log = {s: {c: (math.log2((times + 1 / SYMBOLS) / (self.visits[s] + 1)), after)
                        for c, (after, times) in self.edges[s].items()} for s in self.states}
        self.end = {s: math.log2((self.ends[s] + 1 / SYMBOLS) / (self.visits[s] + 1)) for s in self.states}
        self.unseen = {s: math.log2(1 / SYMBOLS / (self.visits[s] + 1)) for s in self.states}

    def _compatible(self, state: int, other: int) -> bool:
        pairs = [(state, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            allowed = self.margin * (n**-0.5 + m**-0.5)
            if self.margin * m**-0.5 >= 1:  # too few visits to tell, and fewer still further on
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > allowed:
                return False
            for character in self.edges[a].keys() | self.edges[b].keys():
                one, two = self.edges[a].get(character), self.edges[b].get(character)
                if abs((one[1] if one else 0) / n - (two[1] if two else 0) / m) > allowed:
                    return False
                if one and two:
                    pairs.append((one[0], two[0]))
        return True

    def _fold(self, state: int, other: int) -> None:
        """Add the subtree of ``other`` to what follows ``state``."""
        pairs = [(state, other)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for character, (after, times) in self.edges[b].items():
                edge = self.edges[a].setdefault(character, [after, 0])
                edge[1] += times
                if edge[0] != after:
                    pairs.append((edge[0], after))

    def likelihood(self, text: str) -> float:
        """Bits per character (0 at best, else negative) that ``text`` has in this format.

        A character never seen in a state costs as if seen 1/67 times, and leads to the start.
        """
        state = total = 0
        for character in text:
            step = self.log[state].get(character)
            bits, state = step if step else (self.unseen[state], 0)
            total += bits
        return (total + self.end[state]) / (len(text) + 1)


class SecretFormats:
    """An automaton for each kind of secret with enough examples, and one for other strings.

    Half of the examples are held back from a kind's automaton. ``least`` is the likelihood
    that all but the share ``missed`` of them reach.
    """

    def __init__(self, examples: dict[int, list[str]], fewest: int = 20, missed: float = 0.02):
        self.other = FormatAutomaton(examples.get(OTHER, []))
        self.kinds: dict[int, tuple[FormatAutomaton, float]] = {}
        for kind in range(OTHER):
            known = examples.get(kind, [])
            if len(known) >= fewest:
                automaton = FormatAutomaton(known[::2])
                self.kinds[kind] = automaton, float(np.quantile([automaton.likelihood(k) for k in known[1::2]], missed))

    def kind(self, text: str) -> int:
        """The kind whose format ``text`` fits best, or ``OTHER`` if it is no secret."""
        best, at_least = OTHER, None
        for kind, (automaton, least) in self.kinds.items():
            fit = automaton.likelihood(text)
            if fit >= least:
                at_least = self.other.likelihood(text) if at_least is None else at_least
                if fit > at_least:
                    best, at_least = kind, fit
        return best


def find_secrets(docs: DataFrame, per_kind: int = 2000, longest: int = 200) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row of ``docs`` (``doc_id``, ``text``).

    ``secrets`` are structs of ``start``, ``kind`` (an index into ``KINDS``), ``end`` (both in
    code points, ``end`` exclusive) and ``by_rule``, in this order. Null and empty texts have
    none. Formats are learned from at most ``per_kind`` different strings of each kind, of at
    most ``longest`` characters, and every string of every text is scored.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf("kinds array<int>, starts array<int>, ends array<int>, strings array<string>")
    def strings(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [list(zip(*find_strings(t))) or [()] * 4 if t else [()] * 4 for t in texts]
            yield pd.DataFrame(found, columns=["kinds", "starts", "ends", "strings"])

    found = materialize(docs.select("doc_id", strings("text").alias("s")).select("doc_id", "s.*"), spark, "credential-like")
    each = found.select(F.explode(F.arrays_zip("kinds", "strings")).alias("s")).select("s.*").where(F.length("strings") <= longest)
    first = Window.partitionBy("kinds").orderBy(F.xxhash64("strings"), "strings")
    sample = each.distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_kind)
    examples: dict[int, list[str]] = {}
    for row in sample.orderBy("kinds", "place").collect():
        examples.setdefault(row["kinds"], []).append(row["strings"])
    shared = spark.sparkContext.broadcast(SecretFormats(examples))

    @F.pandas_udf("array<int>")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for kinds, texts in batches:
            yield pd.Series([[k if k < OTHER else shared.value.kind(t) for k, t in zip(ks, ts)] for ks, ts in zip(kinds, texts)])

    spans = F.arrays_zip("starts", judged("kinds", "strings").alias("kind"), "ends", "kinds")
    secrets = F.filter(F.transform(spans, lambda s: F.struct(
        s["starts"].alias("start"), s["kind"].alias("kind"), s["ends"].alias("end"), (s["kinds"] < OTHER).alias("by_rule"))),
        lambda s: s["kind"] < OTHER)
    return found.select("doc_id", F.array_sort(secrets).alias("secrets"))
