"""Groups and chains in tables of links: connected components and mappings followed to their ends.

Both work in rounds whose number grows with the logarithm of the longest chain. Every round's
result is written to the shared folder, so neither the query plan nor the work to repeat after
a lost executor grows with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosecha.session import bounded_join, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) from links ``a``, ``b``.

    Each round points the greater neighbours of every node, and then the node itself, to its
    smallest neighbour, until all nodes of a component point to its smallest one. A node with
    very many links is only ever aggregated and joined, never gathered. Links with a null end
    or to the node itself connect nothing; nodes without other links don't appear.
    """
    spark, state = links.sparkSession, None
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    links = materialize(links.where("a <> b").select(high, low).distinct(), spark, "links")
    while True:
        total = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")).alias("hash")).first()
        if total == state:
            # Nodes that no one is linked to but the root stand for themselves.
            return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())
        state = total
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("first")).select("node", F.least("node", "first").alias("first"))
        pointed = bounded_join(both, smallest, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("first").alias("root")).distinct()
        pointed = materialize(pointed, spark, "links")
        smallest = pointed.groupBy("node").agg(F.min("root").alias("first"))
        moved = bounded_join(pointed, smallest, "node").select(
            F.explode(F.array(F.struct("node", F.col("first").alias("root")), F.struct(F.col("root").alias("node"), F.col("first").alias("root")))).alias("l"))
        links = materialize(moved.select("l.*").where("node <> root").distinct(), spark, "links")


def _ends(steps: DataFrame, rounds: int) -> DataFrame:
    """``code``, ``at``, ``hops``, ``smallest`` and ``open`` after up to ``2 ** rounds`` steps.

    ``steps`` has ``code`` and ``next`` (null at an end). ``smallest`` is the least code passed.
    Every round doubles how far each pointer reaches, until none is open.
    """
    spark = steps.sparkSession
    more = F.col("next").isNotNull()
    state = steps.select("code", F.coalesce("next", "code").alias("at"), more.cast("long").alias("hops"),
                         F.col("code").alias("smallest"), more.alias("open"))
    state = materialize(state, spark, "pointers")
    for _ in range(rounds):
        if state.where("open").isEmpty():
            break
        ahead = state.select(F.col("code").alias("at"), F.col("at").alias("further"), F.col("hops").alias("more"),
                             F.col("smallest").alias("other"), F.col("open").alias("still"))
        state = materialize(bounded_join(state, ahead, "at").select(
            "code", F.when(F.col("open"), F.col("further")).otherwise(F.col("at")).alias("at"),
            (F.col("hops") + F.when(F.col("open"), F.col("more")).otherwise(F.lit(0))).alias("hops"),
            F.when(F.col("open"), F.least("smallest", "other")).otherwise(F.col("smallest")).alias("smallest"),
            (F.col("open") & F.col("still")).alias("open")), spark, "pointers")
    return state


def follow_mappings(dimension: DataFrame) -> DataFrame:
    """Where each ``heading`` ends up when ``mapped_to`` is followed from code to code.

    ``target`` is the last code and ``hops`` the mappings followed. A path ends at a code
    without a mapping, or with one to a code that ``dimension`` lacks (``missing``). A path into
    a cycle has ``in_cycle``, and ends at the cycle's smallest code. ``heading`` is unique.
    """
    codes = materialize(dimension.select(F.col("heading").alias("code"), "mapped_to"), dimension.sparkSession, "mappings")
    held = codes.select(F.col("code").alias("mapped_to"), F.lit(True).alias("held"))
    steps = bounded_join(codes, held, "mapped_to", "left").select(
        "code", F.when(F.col("held"), F.col("mapped_to")).alias("next"),
        F.when(F.col("held").isNull(), F.col("mapped_to")).alias("missing"))
    steps = materialize(steps, dimension.sparkSession, "mappings")
    # After as many steps as there are codes, an open pointer stands on a cycle and has been all round it.
    rounds = steps.count().bit_length() + 1
    reached = _ends(steps, rounds)
    on_cycle = reached.where("open").select(F.col("at").alias("code")).distinct()
    first = bounded_join(reached, on_cycle, "code", "left_semi").select(F.col("smallest").alias("code"), F.lit(True).alias("in_cycle")).distinct()
    opened = bounded_join(steps, first, "code", "left").withColumn("next", F.when(F.col("in_cycle").isNull(), F.col("next")))
    opened = materialize(opened, dimension.sparkSession, "mappings")
    last = opened.select(F.col("code").alias("at"), F.coalesce("in_cycle", F.lit(False)).alias("in_cycle"), "missing")
    return bounded_join(_ends(opened, rounds), last, "at").select(
        F.col("code").alias("heading"), F.col("at").alias("target"), "hops", "in_cycle", "missing")
