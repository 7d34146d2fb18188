"""Mixing sources to target weights by proportionate-fair scheduling.

Every source's documents form blocks of equal size. A source that is due the share ``w`` of
the mix has its block ``j`` released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Filling each slot with the released block that is due earliest keeps
every source within less than one block of its target at any point of the mix. The schedule
repeats, so only one period is worked out, and every document finds its slot in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024  # parts in which a source's documents are counted and ordered


def text_size() -> Column:
    """What a document takes of the mix: the bytes of its text and one separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 1


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Target weights ``source, weight``: each source's bytes to the power of ``exponent``,
    which lifts small sources and holds back the largest."""
    return docs.groupBy("source").agg(F.pow(F.sum(text_size()), F.lit(exponent)).alias("weight"))


def schedule(weights: DataFrame, period: int) -> DataFrame:
    """Slots of one period per source: ``source``, ``share`` (its blocks in a period),
    ``length`` (slots in the period) and ``slots`` (one for each of its blocks, in order).

    Shares are whole numbers of at least 1, so targets are met to within ``1 / period``.
    """
    total = Window.partitionBy()
    shares = weights.select("source", F.greatest(F.lit(1), F.round(
        period * F.col("weight") / F.greatest(F.sum("weight").over(total), F.lit(1e-300)))).cast("int").alias("share"))
    plan = shares.agg(F.sort_array(F.collect_list(F.struct("source", "share"))).alias("sources"), F.sum("share").cast("int").alias("length"))
    plan = plan.where("length > 0").withColumn("order", F.expr("""
        aggregate(
            sequence(0, length - 1),
            named_struct('done', transform(sources, s -> 0), 'order', cast(array() AS array<int>)),
            (state, slot) -> transform(
                array(array_min(transform(sources, (s, i) -> named_struct(
                    'due', if(floor(state.done[i] * length / s.share) <= slot,
                              ceil((state.done[i] + 1) * length / s.share), 9223372036854775807),
                    'source', i)))),
                next -> named_struct(
                    'done', transform(state.done, (n, i) -> if(i = next.source, n + 1, n)),
                    'order', concat(state.order, array(next.source))))[0],
            state -> state.order)"""))
    slots = plan.select("sources", "length", F.posexplode("order").alias("slot", "index"))
    return (slots.groupBy("index").agg(F.first(F.expr("sources[index]")).alias("s"), F.first("length").alias("length"),
                                       F.sort_array(F.collect_list("slot")).alias("slots"))
            .select("s.source", "s.share", "length", "slots"))


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column | None = None,
                block: int = 65_536, period: int = 1000) -> DataFrame:
    """All rows and columns of ``docs``, plus a struct ``mix``: ``block`` (number of the
    source's block in which the document begins), ``release``, ``due`` and ``slot``.

    Sorting by ``mix.slot`` gives the mix. ``size`` (default: ``text_size()``) measures
    a document against ``block``. Within a source, documents come in the order of a hash of
    their id. No document is left out: sources without a weight get the smallest share, and
    once a source has run out, the others go on in their proportions. A null source is a
    source like others. ``weights`` has a row for each source, and there are at most some
    thousands of them.
    """
    size = text_size() if size is None else size
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    order = F.xxhash64("doc_id")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("source"),
                       F.pmod(order, F.lit(BUCKETS)).alias("bucket"), order.alias("place"), size.cast("long").alias("size"))
    totals = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("source", "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    known = weights.groupBy(key.alias("source")).agg(F.sum("weight").alias("weight"))
    targets = totals.select("source").distinct().join(known, "source", "left").select(
        "source", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    inside = Window.partitionBy("source", "bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(before, ["source", "bucket"]).join(schedule(targets, period), "source")
              .withColumn("block", F.floor((F.col("before") + F.col("inside")) / block)))
    return placed.select("row.*", F.struct(
        "block",
        F.floor(F.col("block") * F.col("length") / F.col("share")).alias("release"),
        F.ceil((F.col("block") + 1) * F.col("length") / F.col("share")).alias("due"),
        (F.floor(F.col("block") / F.col("share")) * F.col("length")
         + F.expr("slots[cast(block % share AS int)]")).alias("slot")).alias("mix"))
