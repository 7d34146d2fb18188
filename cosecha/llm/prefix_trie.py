"""The prefix trie of conversations, built from sorted shards and a skeleton of splitters.

Conversations that begin alike lie next to each other when sorted by their turns. Spark sorts
them into range partitions, so that a node of the trie (a sequence of first turns) lies whole
in one shard unless a splitter between two shards begins with it. The few such nodes form the
skeleton, which every task knows. A task finishes all other nodes of its shard by itself, and
what the shards add to skeleton nodes is summed up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cosecha.session import materialize, ship_package

DIGEST = 16  # bytes that stand for a turn
COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
           "n_leaves long, saved_tokens long, ends_sha256 string")


def gather_turns(rows: DataFrame, *keys: str) -> DataFrame:
    """``conv_id`` and ``turns`` (role and text in the order of ``turn``) from a row per turn.

    Missing turn numbers come first, and equal ones are ordered by role and text. A missing
    role or text is empty. ``keys`` are columns that every turn of a conversation agrees in.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turns = F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text"))))
    return rows.groupBy(*keys, "conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    if a[:high * DIGEST] == b[:high * DIGEST]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * DIGEST:middle * DIGEST] == b[low * DIGEST:middle * DIGEST]:
            low = middle
        else:
            high = middle
    return low


@dataclass
class Skeleton:
    """Nodes that lie in several shards, numbered from the root (0) on, parents first.

    ``splitters`` holds for each border between shards the path that both sides share, and
    ``nodes`` the numbers of the nodes on it.
    """

    splitters: list[bytes] = field(default_factory=list)
    nodes: list[list[int]] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [-1])

    def add(self, splitter: bytes) -> None:
        """Add the next border's shared path; borders come in the order of the shards."""
        known = common_turns(self.splitters[-1], splitter) if self.splitters else 0
        path = self.nodes[-1][:known + 1] if self.nodes else [0]
        for _ in range(len(splitter) // DIGEST - known):
            self.parents.append(path[-1])
            path.append(len(self.parents) - 1)
        self.splitters.append(splitter)
        self.nodes.append(path)


class Node:
    """An open node of the trie: what its members seen so far add up to."""

    __slots__ = ("number", "first", "chars", "members", "children", "leaves", "saved", "ends", "below")

    def __init__(self, number: int, chars: int):
        self.number, self.chars, self.first = number, int(chars), None  # number: in the skeleton, or -1
        self.members = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []  # members that end here, in order
        self.below: list[tuple] = []  # finished children, which still lack this node's conv_id


def finish_shard(rows: Iterator[tuple[int, bytes, list[int]]], before: tuple[bytes, list[int]],
                 after: tuple[bytes, list[int]]) -> Iterator[tuple]:
    """Nodes of one shard from its sorted ``(conv_id, path, characters of each turn)``.

    ``before`` and ``after`` are the skeleton's paths at the shard's two borders. Yields
    ``(node, under, values)``: for a finished node, ``node`` is -1, ``values`` are those of
    ``COLUMNS``, and ``under`` is its parent's number if that is in the skeleton, else -1. For
    a skeleton node, ``values`` are this shard's part: members, the smallest, finished
    children, leaves and savings below them, characters, and the ids that end at the node.
    """
    open_nodes, last = [Node(0, 0)], b""

    def close() -> Iterator[tuple]:
        node = open_nodes.pop()
        parent = open_nodes[-1] if open_nodes else None
        if parent:
            parent.members += node.members
            parent.first = node.first if parent.first is None else min(parent.first, node.first)
        if node.number >= 0:
            yield node.number, -1, (node.members, node.first, node.children, node.leaves, node.saved, node.chars,
                                    ",".join(map(str, node.ends)))
            return
        saved = node.saved + (node.members - 1) * node.chars
        for child in node.below:
            yield -1, -1, (*child[:2], node.first, *child[3:])
        ends = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
        values = (node.first, len(open_nodes), None, node.members, node.children, node.leaves or 1, saved, ends)
        parent.children += 1
        parent.leaves += values[5]
        parent.saved += saved
        if parent.number >= 0:
            yield -1, parent.number, values
        else:
            parent.below.append(values)

    for conv_id, path, chars in rows:
        shared = common_turns(last, path)
        while len(open_nodes) > shared + 1:
            yield from close()
        if len(chars) > shared:
            split = max(((common_turns(path, p), n) for p, n in (before, after)), key=lambda s: s[0])
            for depth in range(shared + 1, len(chars) + 1):
                open_nodes.append(Node(split[1][depth] if depth <= split[0] else -1, chars[depth - 1]))
        node = open_nodes[-1]
        node.members += 1
        node.ends.append(conv_id)
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        last = path
    while open_nodes:
        yield from close()


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns in ``conversations``.

    They have ``conv_id`` and ``turns`` (structs of ``role`` and ``text``; see
    ``gather_turns``), which may be empty. Members of a node are the conversations that begin
    with it; all belong to the root at depth 0. Returns ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id`` (that of the parent, null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree, which includes the
    node), ``saved_tokens`` (characters that needn't be processed again if the subtree's common
    beginnings are shared) and ``ends_sha256`` (SHA-256 of the ids of members without further
    turns, in order and comma-joined). Rows without ``conv_id`` are left out, and without any
    others there is no root. A repeated ``conv_id`` counts as often as it occurs.

    Shards are ``shards`` range partitions, or as many as the session's setting. Texts stay
    behind: a turn is held as a digest and a length, so a conversation takes 20 bytes a turn.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    given = lambda value: F.coalesce(value, F.lit(""))
    turn = lambda t: F.concat_ws(":", F.length(given(t["role"])).cast("string"), given(t["role"]), given(t["text"]))
    digests = F.transform("turns", lambda t: F.md5(turn(t).cast("binary")))
    rows = materialize(conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.unhex(given(F.array_join(digests, ""))).alias("path"),
        F.coalesce(F.transform("turns", lambda t: F.length(given(t["text"]))), F.array().cast("array<int>")).alias("chars")),
        spark, "conversation-paths")
    order = ("path", "conv_id")
    ranged = rows.repartitionByRange(shards, *order) if shards else rows.repartitionByRange(*order)
    ranged = materialize(ranged.withColumn("shard", F.spark_partition_id()), spark, "sorted-conversations")

    borders = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard")
    skeleton, number, ended = Skeleton(), {}, None
    for row in borders.collect():
        number[row["shard"]] = len(number)
        if ended is not None:
            skeleton.add(ended[:DIGEST * common_turns(ended, bytes(row["first"]))])
        ended = bytes(row["last"])
    if not number:
        return spark.createDataFrame([], COLUMNS)
    shared = spark.sparkContext.broadcast((skeleton, number))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        skeleton, number = shared.value
        edges = [(b"", [0]), *zip(skeleton.splitters, skeleton.nodes), (b"", [0])]
        row, out = _Rows(batches), []
        while (shard := row.shard()) is not None:
            place = number[shard]
            for node, under, values in finish_shard(row.of(shard), edges[place], edges[place + 1]):
                out.append((node, under, shard, *(values + (None,) * 7 if node < 0 else (None,) * 8 + values)))
                if len(out) == 20_000:
                    yield pd.DataFrame(out, columns=names).astype(kinds)
                    out = []
        yield pd.DataFrame(out, columns=names).astype(kinds)

    parts = "members long, first long, children long, leaves long, saved long, chars long, ends string"
    schema = f"node long, under long, shard int, {COLUMNS}, {parts}"
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = {column.split()[0]: "Int64" for column in schema.split(", ") if column.endswith("long")}
    found = materialize(ranged.repartition("shard").sortWithinPartitions("shard", *order).mapInPandas(finish, schema),
                        spark, "trie-nodes")

    # What the shards know of skeleton nodes is summed up; then each adds to its parent.
    pieces = found.where("node >= 0")
    totals = pieces.groupBy("node").agg(F.sum("members").alias("members"), F.min("first").alias("first"),
                                        *(F.sum(c).alias(c) for c in ("children", "leaves", "saved")), F.max("chars").alias("chars"))
    nodes = {r["node"]: r.asDict() for r in totals.collect()}
    depth = [0] * len(skeleton.parents)
    for n, parent in enumerate(skeleton.parents[1:], 1):
        depth[n] = depth[parent] + 1
        nodes[parent]["children"] += 1
    for n in range(len(skeleton.parents) - 1, -1, -1):
        node, parent = nodes[n], nodes.get(skeleton.parents[n])
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["members"] - 1) * node["chars"]
        if parent:
            parent["leaves"] += node["leaves"]
            parent["saved"] += node["saved"]
    summed = spark.createDataFrame(
        [(n, v["first"], depth[n], nodes[skeleton.parents[n]]["first"] if n else None, v["members"], v["children"], v["leaves"], v["saved"])
         for n, v in sorted(nodes.items())], f"node long, {COLUMNS.rsplit(', ', 1)[0]}")
    summed = summed.join(_hashed_ends(pieces), "node").drop("node")
    parents = spark.createDataFrame([(n, v["first"]) for n, v in nodes.items()], "under long, parent long")
    finished = found.where("node < 0").join(F.broadcast(parents), "under", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    return finished.select(summed.columns).unionByName(summed)


def _hashed_ends(pieces: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of skeleton nodes from the shards' lists of ids, in order.

    A list is hashed as it is read, so a node with very many copies needs no more memory.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest, filled = None, None, False
        for batch in batches:
            done = []
            for n, ends in zip(batch["node"], batch["ends"]):
                if n != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest, filled = n, hashlib.sha256(), False
                if ends:
                    digest.update((("," if filled else "") + ends).encode())
                    filled = True
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return (pieces.select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
            .mapInPandas(run, "node long, ends_sha256 string"))


class _Rows:
    """Rows of consecutive batches, read shard by shard."""

    def __init__(self, batches: Iterator[pd.DataFrame]):
        self.rows = (row for batch in batches for row in zip(batch["shard"], batch["conv_id"], batch["path"], batch["chars"]))
        self.next = next(self.rows, None)

    def shard(self) -> int | None:
        return None if self.next is None else self.next[0]

    def of(self, shard: int) -> Iterator[tuple[int, bytes, list[int]]]:
        while self.next is not None and self.next[0] == shard:
            yield self.next[1], bytes(self.next[2]), self.next[3]
            self.next = next(self.rows, None)
