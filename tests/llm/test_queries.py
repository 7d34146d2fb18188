"""Whole-table jobs on a small folder of tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from cosecha.llm import queries

WORDS = "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which one".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(11)
    text = lambda n: " ".join(draw.choices(WORDS, k=n))
    docs = [(i, text(80 + i % 50) + (" vile" * (i % 9 == 0)), ["en", "xx"][i % 2], f"s{i % 3}") for i in range(240)]
    docs += [(300, None, None, None), (301, "", "en", "s1"), (302, "123 456", "en", "s1"), (303, "short", "en", None), (304, docs[0][1], "en", "s2"),
             (305, "é🙂 " * 5000, "xx", "s0")]
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1 - (i % 7 == 0), int(i % 9 == 0)) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    vectors = [(i, [draw.gauss(0, 1) for _ in range(32)], i % 3) for i in range(120)] + [(500, None, 1), (501, [0.0] * 32, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{base}/embeddings.parquet")
    pages = [(1, "u", "<p>same"), (2, "v", "<p>same"), (3, None, None), (4, "w", ""), (5, "x", "ñ" * 9000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    return base, {d[0]: d for d in docs}


@pytest.mark.parametrize("job, cut", [(queries.document_quality, 0.3), (queries.document_toxicity, 0.5)])
def test_scores_of_all_documents(spark, folder, job, cut):
    got = job(spark, folder[0])
    assert got.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = {r["doc_id"]: r for r in got.collect()}
    assert rows.keys() == folder[1].keys()
    for i, r in rows.items():
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= cut) and r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)


def test_languages_of_all_documents(spark, folder):
    got = queries.document_languages(spark, folder[0])
    assert got.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    rows = {r["doc_id"]: r["lang_pred"] for r in got.collect()}
    assert rows.keys() == folder[1].keys() and {i for i, p in rows.items() if p == "und"} == {300, 301, 302}
    assert set(rows.values()) == {"en", "xx", "und"}


def test_rules_of_all_documents(spark, folder):
    got = queries.quality_verdicts(spark, folder[0])
    kinds = dict(got.dtypes)
    assert [kinds[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == ["bigint"] * 5
    for r in got.collect():
        words = (folder[1][r["doc_id"]][1] or "").split()
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["base_failed"] == (len(words) < 50 or 100 * r["n_repeat_words"] > 50 * len(words)) and not (r["kept"] and r["base_failed"])


def test_near_duplicates_and_packing_of_all_documents(spark, folder):
    groups = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_groups(spark, folder[0]).collect()}
    assert groups.keys() == folder[1].keys() and groups[0] == groups[304] and groups[300] == groups[301] == ("0" * 16, 300)
    packed = queries.packed_sequences(spark, folder[0])
    sizes = {r["doc_id"]: r["size"] for r in packed.groupBy("doc_id").agg(F.sum("length").alias("size")).collect()}
    assert sizes == {i: len((d[1] or "").encode()) + 1 for i, d in folder[1].items()}
    assert packed.groupBy("sequence").agg(F.sum("length").alias("n")).where(F.col("n") > queries.SEQUENCE_BYTES).isEmpty()
    mixed = queries.mixing_schedule(spark, folder[0])
    assert mixed.count() == len(folder[1]) and mixed.where("slot < release OR slot >= due").isEmpty()


def test_archived_pages_and_vectors(spark, folder):
    got = {r["page_id"]: tuple(r)[1:] for r in queries.archived_pages(spark, folder[0]).select(
        "page_id", "payload_bytes", "record_type", "refers_to").collect()}
    assert got == {1: (7, "revisit", 2), 2: (7, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (18000, "response", None)}
    near = queries.nearest_vectors(spark, folder[0])
    assert near.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    assert {tuple(r) for r in near.groupBy("query_id").count().collect()} == {(i, 20) for i in range(0, 120, 20)}


def test_token_files_of_all_documents(spark, folder):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    rows = {r["doc_id"]: r for r in queries.tokenized_documents(spark, folder[0]).collect()}
    for i in sorted(folder[1]):
        ids = [*tokenizer.encode(folder[1][i][1] or "", add_special_tokens=False).ids, 2]
        data = b"".join(t.to_bytes(4, "little") for t in ids)
        assert (rows[i]["start"], rows[i]["n_tokens"], rows[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(data)), i
        start += len(ids)


def test_secrets_of_all_documents(spark, folder):
    rows = queries.document_secrets(spark, folder[0]).collect()
    assert {r["doc_id"] for r in rows} == folder[1].keys()
    assert {(r["n_assign"], r["base_sha256"], r["spans"]) for r in rows} == {(0, hashlib.sha256(b"").hexdigest(), "")}
