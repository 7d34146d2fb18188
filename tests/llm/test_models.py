"""The learned operators: separable toy texts, held-out texts, and odd input.

All texts here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cosecha.llm import language_id, quality_network, toxicity
from cosecha.llm.text import held_out, labelled_texts

RNG = np.random.default_rng(1)
PARTS = "ba de fo gu hi ka lo mu ne pi ro su ta vo".split()


def prose(n: int = 60) -> str:
    return " ".join("".join(RNG.choice(PARTS, RNG.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents of which every third is junk and every fourth holds an invented insult."""
    rows, labels = [], []
    for i in range(240):
        text = prose()
        if i % 3 == 0:
            text = " ".join(w + "###" for w in text.split())
        if i % 4 == 0:
            words = text.split()
            words.insert(int(RNG.integers(len(words))), "zzgrumblex")
            text = " ".join(words)
        rows.append((i, text, "xx", "s"))
        labels.append((i, int(i % 3 != 0), int(i % 4 == 0)))
    rows += [(None, None, None, None), (9001, None, "xx", "s"), (9002, "", "xx", "s"), (9003, " \n ", None, "s"),
             (9004, "a" * 300_000, "xx", "s"), (5, prose(), "xx", "s")]
    labels += [(9001, None, None), (9002, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("score", F.lit("other"))
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def judged(docs, labels, score, label):
    rows = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("p")).join(labels, "doc_id").collect()
    rows = [r for r in rows if r["held_out"] and r["doc_id"] < 240]
    assert len(rows) > 20
    return np.mean([(r["p"] >= 0.5) == bool(r[label]) for r in rows])


def test_quality_network_learns_held_out_junk(corpus):
    docs, labels = corpus
    score = quality_network.quality_score(docs, quality_network.fit_quality(docs, labels))
    assert judged(docs, labels, score, "quality") > 0.9
    found = docs.select(score(F.col("text")).alias("p")).collect()
    assert len(found) == docs.count() and all(0 <= r["p"] <= 1 for r in found)


def test_quality_score_covers_the_whole_text():
    net = quality_network.train([(prose().encode(), 1) for _ in range(20)]
                                + [(prose().replace(" ", "### ").encode(), 0) for _ in range(20)], updates=200)
    good = prose(120_000).encode()
    bad = prose(120_000).replace(" ", "### ").encode()
    one, half = net.score([good]), net.score([good[:len(good) // 2] + bad[len(bad) // 2:]])
    assert len(good) > quality_network.BLOCK and half[0] < one[0]
    assert np.allclose(net.score([b"", good, b"ab", bad]), [*net.score([b""]), *one, *net.score([b"ab"]), *net.score([bad])], atol=1e-5)


def test_toxicity_finds_one_word_and_its_misspelling(corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels)
    assert judged(docs, labels, toxicity.toxicity_score(docs, model), "toxic") > 0.9
    clean, long = prose(), prose(5000)
    scores = model.score([t.encode() for t in (clean, f"{long} zzgrumblex", f"{clean} zzgrumblexx", "", " ")])
    assert scores[0] < 0.5 < scores[1] and scores[2] > scores[0] and scores[3] == scores[4] < 0.01


def test_models_without_both_labels_reject_nothing(corpus, spark):
    docs, labels = corpus
    empty = labels.limit(0)
    assert labelled_texts(docs, empty, "toxic", 10) == ([], {})
    assert (quality_network.fit_quality(docs, empty).score([b"x", b""]) > 0.99).all()
    assert (toxicity.fit_toxicity(docs, empty).score([b"x", b""]) < 0.01).all()


def test_suffix_automaton_spells_exactly_the_substrings():
    text = b"abcbcabcaab"
    edges = language_id.suffix_automaton(text)
    spelled, todo = set(), [(0, b"")]
    while todo:
        state, word = todo.pop()
        for byte in set(text):
            if (after := edges.get(state * 256 + byte)) is not None:
                spelled.add(word + bytes([byte]))
                todo.append((after, word + bytes([byte])))
    assert spelled == {text[i:j] for i in range(len(text)) for j in range(i + 1, len(text) + 1)}


def plain_phrases(text: bytes, sample: bytes) -> int:
    count = 0
    while text:
        size = max((n for n in range(1, len(text) + 1) if text[:n] in sample), default=1)
        count, text = count + 1, text[size:]
    return count


@pytest.mark.parametrize("piece", [7, 2048])
def test_predictions_equal_a_search_by_hand(monkeypatch, piece):
    monkeypatch.setattr(language_id, "PIECE", piece)
    samples = {"en": [b"The cat sat on the mat", b"a dog eats"], "es": ["el gato comió ñame y el perro".encode()], "zz": [b"qqq"]}
    model = language_id.LanguageModel(samples)
    texts = [b"the mat sat on a  dog\nand ate", "El perro comió".encode(), b"", b"xx", b"qqqq qqq", "日本".encode(), b"123", b"the cat " * 30]
    plain = []
    for text in texts:
        running = language_id.running_text(text)
        counts = [sum(plain_phrases(running[i:i + piece], b"".join(map(language_id.running_text, samples[language])))
                      for i in range(0, len(running), piece)) for language in sorted(samples)]
        best = counts.index(min(counts))
        letters = any(map(str.isalpha, text.decode()))
        plain.append((sorted(samples)[best], 1 - counts[best] / sorted(counts)[1]) if letters else ("und", 0.0))
    assert model.predict(texts) == plain and [p[0] for p in plain[:2]] == ["en", "es"]


def test_every_labelled_language_is_learned(spark):
    rows = [(i, "short text here", "en") for i in range(30)] + [(100 + i, f"solo textos largos {i} " * (2000 + i), "es") for i in range(30)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [p[0] for p in model.predict([b"textos largos", b"here"])] == ["es", "en"]


def test_language_of_odd_texts(spark):
    rows = [(i, "el perro come la comida del gato" if i % 2 else "the dog eats the food of the cat", "es" if i % 2 else "en") for i in range(40)]
    rows += [(100, None, "es"), (101, "123 456", "en"), (102, "", None), (103, "the dog", None), (None, "el gato", "es")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    find = language_id.language(docs, language_id.fit_languages(docs))
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", find(F.col("text")).alias("f")).collect()}
    assert [found[i]["lang_pred"] for i in (0, 1, 100, 101, 102, 103, None)] == ["en", "es", "und", "und", "und", "en", "es"]
    assert all(0 <= f["score"] <= 1 for f in found.values())
    nothing = language_id.fit_languages(docs.limit(0))
    assert nothing.predict([b"abc"]) == [("und", 0.0)]
