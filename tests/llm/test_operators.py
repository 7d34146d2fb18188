"""Search, near-duplicates, files, rules, mixing and packing against plain versions.

All rows here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cosecha.llm import mixing, packing, quality_rules, simhash, token_planes, vector_search, warc
from cosecha.session import in_written_order, materialize, work_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 12)).astype(np.float32)
    vectors[100:400] = vectors[100]  # a third and more are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    found: dict = {}
    for r in vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 600, 20))
    exact, hits = vectors.astype(float), 0
    for q, got in found.items():
        score = exact @ exact[q]
        true = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        assert [g[0] for g in got] == [1, 2, 3, 4, 5] and q not in [g[1] for g in got]
        assert np.allclose([g[2] for g in got], score[[g[1] for g in got]])
        hits += len(set(true) & {g[1] for g in got})
    assert hits >= 0.9 * 5 * len(found)
    assert vector_search.nearest(table.limit(0), table.limit(0), k=5).count() == 0
    few = vector_search.nearest(table.where("vec_id < 3"), table.where("vec_id = 0"), k=5)
    assert few.count() == 2


def test_scan_drops_candidates_early_and_keeps_the_nearest():
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(30, 64))
    base = centres[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 64)) * 0.7
    index = vector_search.fit_index(base[:2000], np.sqrt((base**2).sum(1)).max(), 40, 10)
    alive, hits = [], 0
    for i, found, score in vector_search.scan(index, base, base[:100], np.full(100, np.inf), 10, alive=alive):
        exact = base @ base[i]
        assert np.allclose(score, exact[found]) and len(found) <= 10
        hits += len(set(found) & set(np.argsort(-exact)[:10]))
    assert hits >= 0.98 * 1000
    assert alive == sorted(alive, reverse=True) and alive[2] < 0.15 * 600_000 and sum(alive) < 0.5 * 5 * 600_000, alive


def test_tied_neighbours_come_by_id(spark):
    rows = [(i, [1.0, float(i % 3 == 0), 0.0]) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest(table, table.where("vec_id IN (0, 1)"), k=5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in got] == [(0, i, 2.0) for i in (3, 6, 9, 12, 15)] + [(1, i, 1.0) for i in (0, 2, 3, 4, 5)]


def test_close_links_connect_like_all_pairs():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 30).astype(np.uint64)) for _ in range(20)]))
    keys = rng.integers(0, 3, len(prints))
    a, b = simhash.close_links(keys, prints, 4)

    def groups(links):
        root = list(range(len(prints)))
        for _ in range(len(prints)):
            changed = False
            for x, y in links:
                low = min(root[x], root[y])
                changed |= root[x] != low or root[y] != low
                root[x] = root[y] = low
            if not changed:
                return root

    pairs = [(i, j) for i in range(len(prints)) for j in range(i)
             if keys[i] == keys[j] and int(prints[i] ^ prints[j]).bit_count() <= 4]
    assert len(a) < len(prints) and groups(list(zip(a, b))) == groups(pairs)


def test_near_duplicates_match_a_plain_version(spark):
    base = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()
    texts = {1: " ".join(base), 2: " ".join(base).upper(), 3: " ".join(reversed(base)), 4: None, 5: "", 6: " ", 7: "two words",
             8: "two  WORDS\n", 9: " ".join(base * 40), 10: " ".join(base * 40 + ["more"])}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()] + [(1, texts[1])], "doc_id long, text string").withColumn("node", F.lit(0))
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for i, text in texts.items():
        words = [w.decode() for w in (text or "").encode().lower().split()]
        shingles = [" ".join(words[j:j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {i: g[0] for i, g in got.items()} == prints
    for i in texts:
        reach = {i}
        while more := {k for k in texts for r in reach if (prints[k] ^ prints[r]).bit_count() <= 4} - reach:
            reach |= more
        assert got[i][1] == min(reach)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = simhash.connected_components(chain.unionByName(spark.createDataFrame([(500, 400)], "a long, b long"))).collect()
    assert {(r["node"], r["root"]) for r in found} == {(i, 0) for i in range(1, 200)} | {(500, 400)}


def test_warc_round_trip_and_pushed_filters(spark):
    pages = [(1, "http://a/x y", "same\r\n\r\nWARC/1.1\r\n"), (2, None, "same\r\n\r\nWARC/1.1\r\n"), (3, "http://b", "ñ" * 5000),
             (4, "http://c", None), (5, "http://d\n", ""), (6, "http://e", "alone")]
    path = work_path(spark, "warc-test")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(0)), path, "2024-01-01T00:00:00Z")
    rows = {r["record_id"]: r for r in warc.read_warc(spark, path).collect()}
    assert len(rows) == 6
    for i, _, html in pages:
        row, data = rows[f"<urn:page:{i}>"], (html or "").encode()
        assert row["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["payload_length"] == len(data)
        if i in (1, 4):
            assert row["record_type"] == "revisit" and row["refers_to"] == f"<urn:page:{i + 1}>" and row["payload"] is None
        else:
            assert row["record_type"] == "response" and bytes(row["payload"]) == data
    revisits = warc.read_warc(spark, path).where("record_type = 'revisit' AND payload_length > 0")
    left = [line for line in revisits._jdf.queryExecution().executedPlan().toString().split("\n") if " Filter " in line]
    assert revisits.count() == 1 and len(left) == 1 and "record_type" not in left[0]
    assert warc.read_warc(spark, path, payloads=False).where("payload IS NOT NULL").count() == 0


def test_every_kind_of_record_has_its_payload(tmp_path):
    record = lambda kind, text: b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, len(text), text)
    kinds = [b"warcinfo", b"resource", b"conversion", b"metadata", b"response", b"revisit"]
    (tmp_path / "a.warc").write_bytes(b"".join(record(k, b"text of " + k) for k in kinds))
    reader = warc.WarcReader(f"file://{tmp_path}", True)
    got = [(r[1], r[-1]) for part in reader.partitions() for r in reader.read(part)]
    assert got == [(k.decode(), None if k == b"revisit" else b"text of " + k) for k in kinds]


def test_warc_reader_takes_plain_and_packed_archives(tmp_path):
    record = lambda i, body: (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\n"
                              f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
    bodies = [b"", b"<p>\r\n\r\n" * 9000, np.random.default_rng(1).bytes(50_000), b"last"]
    records = [record(i, body) for i, body in enumerate(bodies)]
    packed = b"".join(warc.gzip_member(r) + warc.EMPTY_MEMBER for r in records)
    assert gzip.decompress(packed) == b"".join(records)
    for name, data in (("plain", b"".join(records)), ("lengths", packed), ("members", b"".join(map(gzip.compress, records)))):
        (tmp_path / name).write_bytes(data)
        reader = warc.WarcReader(f"file://{tmp_path}", True)
        assert [r[-1] for r in reader.read(warc.WarcFile(f"file://{tmp_path / name}"))] == bodies, name
        reader.wanted = [("warc-record-id", frozenset(["<3>"]))]
        assert [r[-1] for r in reader.read(warc.WarcFile(f"file://{tmp_path / name}"))] == [b"last"], name


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {7: "It's the end.", 3: None, 4: "", 1: "Ünïcode  don't\x0bstop <|endoftext|> 12345", 9: "word " * 30_000 + "Σας ΣΑΣ", 2: "é\n\nthe"}
    path = work_path(spark, "tokens-test")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    token_planes.write_tokens(docs, path, file, end_id=2)
    got = {r["doc_id"]: r for r in token_planes.read_tokens(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for i in sorted(texts):
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), token_planes.zlib.crc32(ids.tobytes())), i
        start += len(ids)


def test_token_file_blocks():
    rng = np.random.default_rng(5)
    docs = [(i, rng.integers(0, 1 << 32, n, dtype=np.uint32)) for i, n in enumerate([0, 5, token_planes.BLOCK, 200_000, 0, 1])]
    data = b"".join(p + b"\n" for p in token_planes.file_parts((i, ids.tobytes()) for i, ids in docs))
    back = list(token_planes.read_file(data))
    assert [b[0] for b in back] == list(range(6)) and all((b[2] == ids).all() for b, (_, ids) in zip(back, docs))
    with pytest.raises(ValueError):
        list(token_planes.read_file(data[:-9]))


def test_text_counts_match_a_plain_version():
    for text in ("a b c a b c d", "a a a a", "x\n\nx\n y\nx", "#a | b<>", "", "one two three", "a b a b a\nñandú a b a"):
        words = text.split()
        runs = Counter(zip(words, words[1:], words[2:]))
        marked = {i + k for i, r in enumerate(zip(words, words[1:], words[2:])) if runs[r] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.split()]
        assert quality_rules.text_counts(text.encode()) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(marked))


def test_rules_follow_each_source(spark):
    rng = np.random.default_rng(6)
    text = lambda mark: " ".join("".join(rng.choice(list("abcdefgh"), 5)) + mark for _ in range(60))
    rows = [(i, text("#" if i % 2 else ""), "en", "code" if i % 2 else "news", 0) for i in range(400)]
    rows += [(1000, text("##"), "en", "news", 0), (1001, text("#"), "en", "code", 0), (1002, None, None, None, 0), (1003, "short", "en", None, 0)]
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows) and all(got[i]["kept"] for i in range(400))
    assert not got[1000]["kept"] and not got[1000]["base_failed"] and got[1001]["kept"]
    assert got[1002]["base_failed"] and got[1003]["base_failed"]
    assert quality_rules.apply_quality_rules(spark.createDataFrame([], DOCS)).count() == 0


def test_fences_equal_exact_quantiles(spark):
    rng = np.random.default_rng(7)
    word = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    rows = [(i, " ".join(word(4 + i % 5 + (i % 2) * 3) for _ in range(60 + i)), ["en", None][i % 2], ["a", "b"][i % 4 // 2], 0) for i in range(160)]
    long = " ".join(word(15) for _ in range(60))
    rows += [(1000 + i, long, ["en", None][i % 2], ["a", "b"][i // 2], 0) for i in range(4)]
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, DOCS), width=1.5, own_docs=50).collect()}
    mean = {i: r["word_chars"] / r["n_words"] for i, r in got.items()}

    def fence(chosen):
        values = sorted(mean[r[0]] for r in chosen)
        at = lambda share: values[max(int(np.ceil(share * len(values))) - 1, 0)]
        return at(0.9) + 1.5 * (at(0.9) - at(0.5)), len(values)

    for i, _, lang, source, _ in rows:
        own, docs = fence([r for r in rows if r[2:4] == (lang, source)])
        wider = max(fence([r for r in rows if r[2] == lang])[0], fence([r for r in rows if r[3] == source])[0])
        assert got[i]["kept"] == (mean[i] <= (docs * own + 50 * wider) / (docs + 50)), i
    assert 100 < sum(r["kept"] for r in got.values()) < len(rows)


def test_mix_keeps_every_source_within_a_block(spark):
    rows = [(i, "x" * (i % 37), "en", "big" if i % 3 else ("small" if i % 2 else None), 0) for i in range(3000)] + [(1, "a", "en", "big", 0), (None, None, None, "rare", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("bucket", F.lit("clash"))
    weights = spark.createDataFrame([("big", 5.0), ("small", 3.0), (None, 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, block=100, period=50)
    got = mixed.collect()
    assert mixed.columns == [*docs.columns, "mix"] and len(got) == len(rows)
    slots = {(r["source"], r["mix"]["block"]): r["mix"]["slot"] for r in got}
    assert len(set(slots.values())) == len(slots)
    assert all(r["mix"]["release"] <= r["mix"]["slot"] < r["mix"]["due"] for r in got)
    plan = mixing.schedule(weights, 50).collect()
    assert {r["source"]: (r["share"], r["length"]) for r in plan} == {"big": (25, 50), "small": (15, 50), None: (10, 50)}
    for r in plan:  # after any number of slots, each source is less than a block from its due
        for slot in range(51):
            assert abs(sum(s < slot for s in r["slots"]) - slot * r["share"] / 50) < 1
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_best_fit_takes_the_tightest_compatible_sequence():
    pieces = [(6, "a", 1), (5, "b", 2), (4, "a", 3), (4, "c", 2), (3, None, None), (1, "d", 1)]
    where = packing.best_fit(pieces, 10)
    # The 4 of source a can't join the 6 of a, so it joins the 5; the 4 of c then fills up the 6.
    assert where == [(0, 0), (1, 0), (1, 5), (0, 6), (2, 0), (1, 9)]


def test_packing_holds_every_byte_once_without_conflicts(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "w" * int(rng.integers(0, 90)) + str(i % 50), "en", f"s{i % 7}" if i % 5 else None, 0) for i in range(500)]
    rows += [(900, "long" * 100, "en", "s1", 0), (901, None, None, None, 0), (902, "", "en", "s1", 0), (902, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("sequence", F.lit(1))
    got = packing.pack(docs, 100).toPandas()
    assert (got["offset"] + got["length"] <= 100).all()
    assert got["length"].sum() == sum(len(r[1] or "") + 1 for r in rows)
    source = {r[0]: r[3] for r in rows}
    text = {r[0]: r[1] for r in rows}
    for _, held in got[got["length"] < 100].groupby("sequence"):
        names = [source[i] for i in held["doc_id"] if source[i]]
        copies = [text[i] for i in held["doc_id"] if text[i] is not None]
        assert len(names) == len(set(names)) and len(copies) == len(set(copies))
        ordered = held.sort_values("offset")
        assert (ordered["offset"].iloc[1:].to_numpy() == (ordered["offset"] + ordered["length"]).iloc[:-1].to_numpy()).all()
    assert packing.pack(docs.limit(0), 100).count() == 0


def test_packing_fills_sequences_of_a_table_stored_by_source(spark):
    rows = [(i, f"{i:09d}", "en", f"s{i // 100}", 0) for i in range(1000)]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    assert packing.pack(docs, 100, group=100).select("sequence").distinct().count() <= 110  # 100 at best


def test_late_documents_fill_room_and_open_the_last_sequences(spark):
    rows = [(i, "x" * 49 + str(i), "en", "small" if i < 50 else "large", 0) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    got = packing.pack(docs, 120, group=20, order=F.col("doc_id"), late=F.col("doc_id") >= 50).toPandas()
    first = got[got["doc_id"] < 50]["sequence"]
    large = got[got["doc_id"] >= 50]["sequence"]
    assert got["sequence"].nunique() == 150 and first.nunique() == 50 and large.isin(first).sum() == 50
    assert large[~large.isin(first)].min() > first.max()


def test_packing_follows_the_written_order(spark):
    # The second file is the larger one, so Spark reads it first.
    text = F.when(F.col("id") < 9000, F.lit("x" * 200)).otherwise(F.concat(*(F.sha2(F.concat("id", F.lit(i)), 512) for i in range(2))))
    docs = spark.range(18_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit(None).cast("string").alias("source"))
    written = materialize(docs.repartitionByRange(2, "doc_id").sortWithinPartitions("doc_id"), spark, "ordered")
    assert in_written_order(written).where("place != doc_id").count() == 0
    packed = corpus_pipeline.pack(spark, written, "")
    mean = {r["later"]: r["s"] for r in packed.groupBy((F.col("doc_id") >= 9000).alias("later")).agg(F.avg("sequence").alias("s")).collect()}
    assert mean[False] < mean[True]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert docs.count() >= kept.count() > 0.5 * before, name
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0.5 * before < packed.select("doc_id").distinct().count() <= before
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf0001).count() == 0


def test_stages_keep_columns_of_any_name(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60)
    extra = {name: F.col("doc_id") for name in ("mix", "place", "place_", "late", "node", "component", "row", "size", "slot", "fingerprint")}
    docs = docs.withColumns(extra)
    for name, stage in corpus_pipeline.STAGES[2:]:
        out = materialize(stage(spark, docs, sf0001), spark, "stage")
        if name != "best-fit packing":
            assert out.columns == docs.columns and out.where("mix <> doc_id OR place <> doc_id OR slot <> doc_id").count() == 0
        assert out.count() > 50, name


def test_one_row_of_each_duplicate_group_stays(spark):
    words = "one two three four five six seven eight nine ten".split()
    first, second, third = " ".join(words), " ".join(reversed(words)), " ".join(words[::2] + words[1::2])
    rows = [(1, first), (1, first), (5, first), (5, second), (None, third), (None, third), (None, first)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(1, first), (5, second), (None, third)])


def test_small_sources_have_rules_of_their_own(spark):
    rng = np.random.default_rng(9)
    text = lambda mark: " ".join("".join(rng.choice(list("abcdefgh"), 5)) + mark for _ in range(60))
    rows = [(i, text("#" if i < 10 else ""), "en", "code" if i < 10 else "news", 0) for i in range(300)]
    rows += [(1000, text("####"), "en", "code", 0), (1001, text("#"), "en", "news", 0)]
    got = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i] for i in range(300)) and not got[1000] and not got[1001]


def test_a_cut_off_vector_leaves_the_others_in(spark):
    rng = np.random.default_rng(10)
    rows = [(0, [1.0, 2.0])] + [(i, rng.normal(size=8).tolist()) for i in range(1, 60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    assert vector_search.nearest(table, table.where("vec_id = 20"), k=5).count() == 5
