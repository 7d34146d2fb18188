"""SimHash near-duplicates: pivot distance tables over 64-bit fingerprints.

Fingerprints that share some blocks of bits are candidates (enough blocks that any two
within the distance share some). Each fingerprint's Hamming distances to reference
fingerprints are worked out once; by the triangle inequality a pair whose distances to any
reference differ by more than the limit can't be close, and only survivors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosecha.llm.text import in_blocks
from cosecha.session import materialize, ship_package

SEED = 42
NO_ID = (1 << 63) - 1  # stands for a null doc_id, so that it comes after all others
PIVOTS = np.random.default_rng(11).integers(0, 1 << 63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprints(texts: list[bytes], words: int) -> np.ndarray:
    """64-bit SimHash of each whole text's word shingles, repeats included.

    A bit is set if it is in over half of the shingles' XXH64 hashes. A text of fewer words
    is one shingle; one without words gives 0.
    """
    out = []
    for block in in_blocks(texts, 1 << 18):
        hashes, sizes = [], []
        for text in block:
            split = text.lower().split()
            ends = np.cumsum([len(w) + 1 for w in split]).tolist()
            joined = b" ".join(split)
            last = len(split) - words
            starts = [0, *ends[:max(last, 0)]] if split else []
            hashes.append([xxhash.xxh64_intdigest(joined[a:b - 1], SEED)
                           for a, b in zip(starts, ends[min(words, len(ends)) - 1:] if split else [])])
            sizes.append(len(hashes[-1]))
        sizes = np.array(sizes)
        found = np.zeros(len(block), np.uint64)
        if sizes.any():
            flat = np.fromiter(chain.from_iterable(hashes), np.uint64, sizes.sum())
            bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            full = sizes > 0
            set_in = np.add.reduceat(bits, np.cumsum(sizes[full]) - sizes[full], dtype=np.int32)
            found[full] = np.packbits(2 * set_in > sizes[full][:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
        out.append(found)
    return np.concatenate([*out, np.zeros(0, np.uint64)])


def close_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected by pairs with equal ``keys`` whose ``prints``
    differ in at most ``distance`` bits: a star for each connected group, so no more links
    than rows. Returns positions."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], table[order]
    root = np.arange(len(keys))
    bucket = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])) if len(keys) else keys
    left, step = root, 1
    while True:
        left = left[left + step < len(keys)]
        # Rows are ordered by the first reference distance: once too far apart, later rows are too.
        left = left[(keys[left] == keys[left + step]) & (table[left + step, 0] - table[left, 0] <= distance)]
        if not len(left):
            break
        a = left[root[left] != root[left + step]]
        for pivot in range(1, len(PIVOTS)):
            a = a[np.abs(table[a, pivot] - table[a + step, pivot]) <= distance]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
        b = a + step
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        if step & (step - 1) == 0:  # buckets that are all one group need no more comparisons
            begins = np.flatnonzero(np.diff(bucket, prepend=-1))
            whole = np.minimum.reduceat(root, begins) == np.maximum.reduceat(root, begins)
            left = left[~whole[bucket[left]]]
        step += 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    return order[linked], order[root[linked]]


def _candidates(nodes: DataFrame, distance: int, blocks: int) -> DataFrame:
    """A row per fingerprint and choice of ``blocks - distance`` blocks of bits: two prints
    that differ in at most ``distance`` bits agree in one of the choices."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in pick)
             for pick in combinations(list(zip(edges, edges[1:])), blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)))
    return nodes.select(F.explode(keys).alias("key"), "print", "node")


def _search(distance: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches are sorted by key; the last key of each waits for the next batch."""
        waiting = None
        for batch in chain(batches, [None]):
            whole = pd.concat([x for x in (waiting, batch) if x is not None]) if waiting is not None or batch is not None else None
            if whole is None or whole.empty:
                continue
            keys = whole["key"].to_numpy()
            cut = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            waiting, whole = whole.iloc[cut:], whole.iloc[:cut]
            node = whole["node"].to_numpy()
            a, b = close_links(keys[:cut], whole["print"].to_numpy().view(np.uint64), distance)
            prints = whole["print"].to_numpy()
            yield pd.DataFrame({"a": node[a], "a_print": prints[a], "b": node[b], "b_print": prints[b]})
    return links


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``root`` (the smallest connected node) for every linked node but roots.

    Each round hangs larger neighbours, then smaller ones, under the smallest neighbour. The
    number of rounds grows with the logarithm of the longest chain. Every round is written
    to the shared folder, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    pairs, before = materialize(pairs, spark, name), None
    while True:
        state = pairs.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            return pairs
        before = state
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root")
        pairs = materialize(small.unionByName(least.withColumnRenamed("least", "root")).distinct(), spark, name)


def duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4, blocks: int = 6, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``print``, ``component`` and the columns ``keep`` of every row.

    Rows are linked if their fingerprints differ in at most ``distance`` bits. ``component``
    is the linked ``(id, print)`` with the smallest ``doc_id`` (``NO_ID`` if all are null), so
    neither repeated nor missing ids join or part texts. Null texts count as empty, and texts
    without words share the fingerprint 0. Copies are searched once, by their distinct
    fingerprint. More ``blocks`` make smaller candidate buckets and more keys; 6 suit up to
    about a hundred million distinct fingerprints, 8 more.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprints([t or b"" for t in texts], words).view(np.int64))

    printed = materialize(docs.select("doc_id", *keep, simhash(F.col("text").cast("binary")).alias("print")), spark, "fingerprints")
    nodes = printed.groupBy("print").agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("node"))
    links = (_candidates(nodes, distance, blocks).repartition("key").sortWithinPartitions("key")
             .mapInPandas(_search(distance), "a long, a_print long, b long, b_print long"))
    named = lambda node, mark: F.struct(F.col(node).alias("id"), F.col(mark).alias("print"))
    linked = connected_components(links.select(named("a", "a_print").alias("a"), named("b", "b_print").alias("b")))
    groups = nodes.select("print", named("node", "print").alias("node")).join(linked, "node", "left").select(
        "print", F.coalesce("root", "node").alias("component"))
    return printed.join(groups, "print").select("doc_id", "print", "component", *keep)


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, blocks: int = 6) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links; see ``duplicate_groups``.
    """
    return duplicate_groups(docs, words, distance, blocks).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.nullif(F.col("component.id"), F.lit(NO_ID)).alias("component_id"))
