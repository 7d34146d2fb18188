"""Companies behind exporter ids: names are compared by edit distance, and alike ones linked.

Comparing all names with each other would grow with their square. Names that a few edits
apart still share most three-letter parts, and always one of the rarest: an edit changes at
most three parts, so of two names within ``k`` edits, the ``3k + 1`` parts that are rarest over
all names have one in common. Only names that share such a part are compared. Common words
such as "EXPORTADORA" or "S.A.C." thus hardly ever bring two names together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cosecha.functions import codes
from cosecha.operators.links import connected_components
from cosecha.session import bounded_join, materialize, spread_groups

PART = 3  # letters in a part
EDIT_EVERY = 10  # full characters of the longer name that allow one edit
BLOCK = 1000  # names that share a part and are compared in one task


def plain_name(name: str):
    """A name in upper case with its letters and digits only; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def alike_names(names: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs ``a``, ``b`` (``a`` first by code point) of different names that match.

    ``names`` has one row per ``plain`` name. Two match if edits of single characters turn one
    into the other, at most one for every full ten characters of the longer. Where more than
    ``block`` names share a part, they are dealt over more tasks. The names take little room but
    long to compare, so they are spread over all cores whatever their size.
    """
    length = F.length("plain")
    edits = F.floor(length / (EDIT_EVERY - 1))  # the most that any longer name allows
    parts = F.transform(F.sequence(F.lit(1), length - PART + 1), lambda i: F.substring(F.col("plain"), i, F.lit(PART)))
    # Shorter names match only themselves. The number tells repeated parts of a name apart.
    each = names.where(length >= EDIT_EVERY - 1).select("plain", edits.alias("edits"), F.explode(parts).alias("part"))
    each = each.groupBy("plain", "edits", "part").agg(F.count("*").alias("times")).select(
        "plain", "edits", "part", F.explode(F.sequence(F.lit(1), "times")).alias("number"))
    common = each.groupBy("part").agg(F.count("*").alias("names"))
    rarest = Window.partitionBy("plain").orderBy("names", "part", "number")
    keys = bounded_join(each, common, "part").withColumn("place", F.row_number().over(rarest)).where(
        F.col("place") <= PART * F.col("edits") + 1).select("plain", "part", "number")
    keys = materialize(keys, names.sparkSession, "name-parts")
    sizes = keys.groupBy("part", "number").agg(F.ceil(F.count("*") / block).cast("int").alias("pieces"))
    dealt = bounded_join(keys, sizes.where("pieces > 1"), ["part", "number"], "left").fillna(1, ["pieces"])
    # Every piece of a part's names meets every other piece, each two of them apart from the others.
    own, every = F.pmod(F.xxhash64("plain"), "pieces").cast("int"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    left = dealt.select(F.col("plain").alias("a"), "part", "number", own.alias("piece"), every.alias("other"))
    right = dealt.select(F.col("plain").alias("b"), "part", "number", every.alias("piece"), own.alias("other"))
    meeting = ["part", "number", "piece", "other"]
    longest = F.greatest(F.length("a"), F.length("b"))
    pairs = spread_groups(left, meeting).join(right, meeting).where(F.col("a") < F.col("b")).select(
        "a", "b", F.floor(longest / EDIT_EVERY).cast("int").alias("most"))
    near = pairs.where(F.abs(F.length("a") - F.length("b")) <= F.col("most"))
    # Given the most edits allowed, the distance is -1 as soon as it must be more.
    return near.where(F.expr("levenshtein(a, b, most) >= 0")).select("a", "b").distinct()


def link_exporters(raw: DataFrame) -> DataFrame:
    """Each exporter id and name of ``raw``, with its shipments and the company it belongs to.

    Ids with matching names are one company, also through a third id; ``company`` is its
    smallest id. Undisclosed and missing ids are left out. Rows without a name have a null name
    and link nothing. Names are reduced to one row each before any are compared.
    """
    missing = [codes.UNDISCLOSED_EXPORTER, "NaN"]
    name = F.when(~F.col("dnombre").isin("NaN", "No Disponible"), F.col("dnombre"))
    counted = raw.where(~F.col("ndoc").isin(missing)).groupBy(F.col("ndoc").alias("exporter_id"), name.alias("name")).agg(
        F.count("*").alias("shipments"))
    counted = materialize(counted, raw.sparkSession, "exporter-names")
    named = counted.select("exporter_id", plain_name("name").alias("plain")).where("plain IS NOT NULL").distinct()
    # One id stands for all that have the same name, so no name links all its ids in pairs.
    first = materialize(named.groupBy("plain").agg(F.min("exporter_id").alias("first")), raw.sparkSession, "names")
    same = bounded_join(named, first, "plain").select(F.col("exporter_id").alias("a"), F.col("first").alias("b"))
    of = lambda side: first.select(F.col("plain").alias(side), F.col("first").alias(f"id_{side}"))
    alike = bounded_join(bounded_join(alike_names(first), of("a"), "a"), of("b"), "b").select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    companies = connected_components(same.unionByName(alike)).select(F.col("node").alias("exporter_id"), F.col("root").alias("company"))
    return bounded_join(counted, companies, "exporter_id", "left").select(
        "exporter_id", "name", F.coalesce("company", "exporter_id").alias("company"), "shipments")
