"""The operators applied to whole tables: functions of ``(spark, base_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.llm import language_id, mixing, packing, quality_network, quality_rules, secret_formats, simhash, token_planes, toxicity, vector_codes, vector_search, warc
from cosecha.llm.text import held_out
from cosecha.session import bounded_join, work_path

SEQUENCE_BYTES = 8192  # a training sequence of a byte-level model


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector, by inner product."""
    vectors = _table(spark, base_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by the byte-level network."""
    docs = _table(spark, base_dir, "documents")
    score = quality_network.quality_score(docs, quality_network.fit_quality(docs, _table(spark, base_dir, "labels")))
    return docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by its subword embeddings."""
    docs = _table(spark, base_dir, "documents")
    score = toxicity.toxicity_score(docs, toxicity.fit_toxicity(docs, _table(spark, base_dir, "labels")))
    return docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 8,192 bytes."""
    return packing.pack(_table(spark, base_dir, "documents"), SEQUENCE_BYTES)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each record."""
    path = work_path(spark, "warc")
    warc.write_warc(_table(spark, base_dir, "pages"), path, "2024-01-01T00:00:00Z")
    records = warc.read_warc(spark, path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    digest = F.when(F.col("record_type") == "response", warc.sha1_base32(F.col("payload"))).otherwise(
        F.regexp_replace("payload_digest", "^sha1:", ""))
    return records.select(page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
                          digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"), words=4, distance=4)


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and describe each document."""
    path = work_path(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_planes.write_tokens(_table(spark, base_dir, "documents"), path, vocabulary, end_id=2)
    return token_planes.read_tokens(spark, path)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and line statistics of every document and whether the rules keep it."""
    return quality_rules.apply_quality_rules(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document by cross-parsing."""
    docs = _table(spark, base_dir, "documents")
    found = language_id.language(docs, language_id.fit_languages(docs))
    return docs.select("doc_id", held_out().alias("held_out"), found(F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")


def mixing_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's slot in a mix of sources that lifts small sources."""
    docs = _table(spark, base_dir, "documents")
    sizes = docs.select("doc_id", "source", mixing.text_size().alias("size"))  # texts needn't move
    return mixing.mix_sources(sizes, mixing.tempered_weights(docs), F.col("size")).select("doc_id", "source", "mix.*")


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every vector in 16 parts, its error, and that of all vectors of its label."""
    codes, books = vector_codes.compress(_table(spark, base_dir, "embeddings"), keep=("label",))
    entries = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return bounded_join(codes, errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(entries).alias("codebooks_sha256"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: how many each rule finds, a hash of their places, and all places."""
    found = secret_formats.find_secrets(_table(spark, base_dir, "documents"))
    names = F.array(*map(F.lit, secret_formats.KINDS))
    known = F.filter("secrets", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.array_remove(F.transform(known, lambda s: s["kind"] == F.lit(kind)), F.lit(False))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(secret_formats.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
