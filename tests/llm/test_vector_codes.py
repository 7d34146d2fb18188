"""Compressed vectors against a plain version that searches every part in every round.

All vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cosecha.llm import queries, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_codes(vectors, parts, entries, rounds, scale=256):
    points = np.floor(np.array(vectors, float) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()

    def search():
        far = ((points[:, :, None] - books[None])**2).sum(3)
        return far.argmin(2), far.min(2)

    for _ in range(rounds):
        codes, _ = search()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = points[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    codes, errors = search()
    return codes, errors.sum(1), books


def made_up(n: int, width: int) -> np.ndarray:
    rng = np.random.default_rng(9)
    vectors = (rng.integers(0, 5, (n, 1)) + rng.normal(size=(n, width)) / 3).astype(np.float32)
    vectors[n // 2:3 * n // 4] = vectors[0]  # many copies
    vectors[5] = np.round(vectors[5])  # ties
    return vectors


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_codes_equal_a_full_search(spark, rounds):
    vectors = made_up(400, 12)
    odd = [(900, None, 1), (901, [float("nan")] * 12, 1), (902, [None] * 12, 1), (903, [float("inf")] * 12, 1), (904, [], 1), (905, [1.0], 1)]
    table = spark.createDataFrame([(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)] + odd, VECTORS)
    got, books = vector_codes.compress(table.repartition(5), parts=4, entries=8, rounds=rounds, keep=("label",))
    codes, errors, wanted = plain_codes(vectors, 4, 8, rounds)
    assert (books == wanted).all()
    rows = sorted(got.collect())
    assert [r["vec_id"] for r in rows] == list(range(400)) and rows[3]["label"] is None
    assert (np.array([r["codes"] for r in rows]) == codes).all() and [r["error"] for r in rows] == errors.tolist()


def test_bounds_save_searches():
    points = np.floor(made_up(4000, 8).astype(float) * 256).reshape(4000, 2, 4)
    history = [points[:16].swapaxes(0, 1)]
    codes, bounds, stamps = np.zeros((4000, 2), np.int32), np.zeros((4000, 2), np.float32), np.full((4000, 2), -1, np.int32)
    searched = []
    for _ in range(6):
        searched.append(vector_codes.assign(points, history, codes, bounds, stamps)[1])
        sums = vector_codes._sums(points, codes, 16).reshape(2, 16, 5)
        history.append(np.where(sums[..., 4:] > 0, sums[..., :4] // np.maximum(sums[..., 4:], 1), history[-1]).astype(float))
    assert searched[0] == 8000 and searched[-1] < 4000 and min(searched) < 2500, searched


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1)], VECTORS)
    got, books = vector_codes.compress(none)
    assert got.count() == 0 and books.size == 0 and got.columns == ["vec_id", "codes", "error"]
    one = spark.createDataFrame([(1, [0.5] * 16, 1), (1, [0.5] * 16, 1)], VECTORS)
    got, books = vector_codes.compress(one)
    assert [(r["codes"], r["error"]) for r in got.collect()] == [([0] * 16, 0)] * 2 and books.shape == (16, 2, 1)
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0], 1)], VECTORS))


def test_compressed_vectors_of_a_folder(spark, tmp_dir):
    vectors = made_up(300, 32)
    labels = [i % 4 or None for i in range(300)]
    spark.createDataFrame([(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))], VECTORS).write.parquet(
        f"{tmp_dir}/embeddings.parquet")
    codes, errors, books = plain_codes(vectors, 16, 64, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    summed = {label: sum(int(e) for e, other in zip(errors, labels) if other == label) for label in set(labels)}
    got = queries.compressed_vectors(spark, tmp_dir)
    assert got.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"), ("codebooks_sha256", "string")]
    assert sorted(map(tuple, got.collect())) == [
        (i, "".join(f"{c:02x}" for c in codes[i]), errors[i], summed[labels[i]], digest) for i in range(300)]
