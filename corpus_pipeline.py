"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, base_dir)`` and all documents that the stage before kept.
``run`` writes each stage's result as Parquet to the shared work folder and reads it again,
so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.llm import mixing, packing, quality_network, simhash, toxicity
from cosecha.llm.queries import SEQUENCE_BYTES
from cosecha.session import free_name, in_written_order, materialize


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/labels.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality network scores under 0.3."""
    score = quality_network.quality_score(docs, quality_network.fit_quality(docs, _labels(spark, base_dir)))
    return docs.where(score(F.col("text")) >= 0.3)


def keep_harmless(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose toxicity is 0.5 or more."""
    score = toxicity.toxicity_score(docs, toxicity.fit_toxicity(docs, _labels(spark, base_dir)))
    return docs.where(score(F.col("text")) < 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the first with the smallest id.

    Rows are told apart by their place in the table, as ids may be missing or repeated.
    """
    place = free_name(docs, "place")  # documents may have any other columns
    placed = in_written_order(docs, place)
    rows = simhash.duplicate_groups(placed.select("doc_id", "text", F.col(place).alias("place")), words=4, distance=4, keep=("place",))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")).alias("first")
    kept = rows.groupBy("component").agg(first).select("first.place")
    copies = rows.join(kept, "place", "left_anti").select(F.col("place").alias(place))
    return placed.join(copies, place, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put all documents in the order of a mix that lifts small sources."""
    own = free_name(docs, "own_mix")  # documents may have a column of the schedule's name
    mixed = mixing.mix_sources(docs.withColumnRenamed("mix", own), mixing.tempered_weights(docs))
    return mixed.orderBy("mix.slot", "doc_id").drop("mix").toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack documents, in the order of the mix, into sequences of 8,192 bytes.

    The mix ends with documents of the largest source alone, which can't share sequences.
    They are dealt over the whole mix and fill what room its sequences have left; the rest
    of them still comes last.
    """
    place = free_name(docs, "place")
    docs = in_written_order(docs, place).select("doc_id", "text", "source", F.col(place).alias("place"))
    ends = [r["end"] for r in docs.groupBy("source").agg(F.max("place").alias("end")).orderBy(F.desc("end")).limit(2).collect()]
    mixed = ends[1] + 1 if len(ends) > 1 else 0  # rows before only one source is left
    late = (F.col("place") >= mixed) & F.lit(mixed > 0)
    dealt = F.when(late, F.pmod(F.xxhash64("place"), F.lit(max(mixed, 1)))).otherwise(F.col("place"))
    return packing.pack(docs, SEQUENCE_BYTES, order=dealt, late=late)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_harmless),
    ("SimHash near-dedup", keep_distinct),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), spark, name.replace(" ", "-"))
    return docs
