"""Nearest neighbours by an adaptive scan over blocks of rotated dimensions.

Vectors are rotated at random, so the distance over the first dimensions estimates the whole.
Within each list that a query probes, the scan goes block by block of columns, and a
hypothesis test drops a candidate as soon as its partial distance makes a place among the
nearest implausible. Inner products become distances by one added dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cosecha.session import materialize, ship_package

COLUMNS = 16  # dimensions in a block
PART = 8192  # members of a list that one task scans


@dataclass
class VectorIndex:
    """A rotation, list centres in rotated space, the largest norm, and lists to probe."""

    rotation: np.ndarray
    centres: np.ndarray
    norm: float
    probes: int

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the dimension that turns inner products into distances, rotated."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def nearest_lists(self, rotated: np.ndarray, count: int) -> np.ndarray:
        far = (self.centres**2).sum(1) - 2 * rotated @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]


def fit_index(sample: np.ndarray, norm: float, lists: int, k: int, recall: float = 0.97, seed: int = 5) -> VectorIndex:
    """Cluster a sample into lists and choose how many a query must probe.

    The number of probes is the smallest that finds ``recall`` of the sample's own true
    nearest neighbours; neighbours in a sample lie farther apart than in all rows, so the
    whole search finds at least about as many.
    """
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = VectorIndex(rotation, np.zeros((0, 0)), norm, 1)
    points = index.rotated(sample)
    index.centres = points[rng.permutation(len(points))[:lists]]
    for _ in range(6):
        own = index.nearest_lists(points, 1)[:, 0]
        sums = np.zeros_like(index.centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(sums))
        index.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], index.centres)
    own = index.nearest_lists(points, 1)[:, 0]
    tried = rng.permutation(len(sample))[:200]
    true = np.argsort(-(sample[tried] @ sample.T), axis=1)[:, :k]
    order = index.nearest_lists(index.rotated(sample[tried], query=True), len(index.centres))
    place = np.argsort(order, axis=1)
    needed = np.sort(np.take_along_axis(place, own[true], 1).ravel())
    index.probes = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
    return index


def scan(index: VectorIndex, base: np.ndarray, queries: np.ndarray, limits: np.ndarray, k: int,
         doubt: float = 1.6, alive: list[int] | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, positions and inner products of up to ``k`` nearest of ``base``.

    ``limits`` holds the squared distance that a candidate has to beat. In a long list it is
    tightened while scanning: after each block of dimensions, the ``4 * k`` candidates that seem
    nearest are measured in full. After
    ``d`` of ``D`` dimensions a candidate is dropped if its partial distance, scaled by ``D / d``,
    exceeds the limit by the factor ``(1 + doubt * sqrt((1 - d / D) / d)) ** 2``, which allows for
    what the dimensions to come may still change. ``alive``, if given, is extended by the number
    of pairs left after each block.
    """
    points = index.rotated(base)
    dims = points.shape[1]
    for begin in range(0, len(queries), 256):
        asked = index.rotated(queries[begin:begin + 256], query=True)
        bound = limits[begin:begin + 256].copy()
        far, rows, columns = np.zeros((len(asked), len(points))), None, None
        for at in range(0, dims, COLUMNS):
            q, p = asked[:, at:at + COLUMNS], points[:, at:at + COLUMNS]
            done = min(at + COLUMNS, dims)
            allowed = (done / dims) * (1 + doubt * np.sqrt((1 - done / dims) / done))**2
            if rows is None:
                far += (q**2).sum(1)[:, None] + (p**2).sum(1) - 2 * q @ p.T
                if done < dims and len(points) > 40 * k:
                    likely = np.argpartition(far, 4 * k, axis=1)[:, :4 * k]
                    whole = ((asked[:, None] - points[likely])**2).sum(2)
                    bound = np.minimum(bound, np.partition(whole, k - 1, axis=1)[:, k - 1])
                left = far <= (bound * allowed + 1e-9)[:, None]
                count = np.count_nonzero(left)
                if count < 0.1 * left.size or done == dims:  # few are left: go on with these pairs alone
                    rows, columns = np.nonzero(left)
                    far = far[rows, columns]
            else:
                far += ((q[rows] - p[columns])**2).sum(1)
                left = far <= bound[rows] * allowed + 1e-9
                rows, columns, far = rows[left], columns[left], far[left]
                count = len(rows)
            if alive is not None:
                alive.append(count)
        cuts = np.searchsorted(rows, np.arange(len(asked) + 1))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            found = columns[a:b]
            score = base[found] @ queries[begin + i]
            if len(found) > k:
                least = np.partition(score, len(score) - k)[len(score) - k]
                found, score = found[score >= least - 1e-12], score[score >= least - 1e-12]
            yield begin + i, found, score


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def nearest(table: DataFrame, queries: DataFrame, k: int, sample_size: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of ``table`` to each row of ``queries`` by inner product.

    Both have ``vec_id`` and ``embedding``; queries are rows of the table, and a query's own
    row is not among its results. Returns ``query_id, rank, vec_id, score``, nearest first,
    ties to the smaller ``vec_id``. Vectors that are null, zero, of another length than
    most, or hold null or non-finite values take no part. The index learns from at most
    ``sample_size`` vectors and holds all.

    Equal vectors are searched once. As they tie everywhere, only the ``k + 1`` smallest ids
    of a vector can be in any result, and only these are carried along.
    """
    spark = table.sparkSession
    ship_package(spark)
    finite = lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))
    sound = F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0)
    rows = table.where(F.coalesce(sound, F.lit(False))).select("vec_id", "embedding")
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == usual["n"])
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    base = (rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
            .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    base = materialize(base.select(F.col("ids")[0].alias("rep"), "ids", "embedding"), spark, "vectors")

    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    size = base.agg(F.count("*").alias("n"), F.max(norm).alias("norm")).first()
    sample = base.orderBy(F.xxhash64("rep"), "rep").limit(sample_size).select("embedding").toPandas()
    lists = max(1, min(round(size["n"]**0.5), len(sample) // 16))
    index = fit_index(_matrix(sample["embedding"]), size["norm"], lists, k)
    shared = spark.sparkContext.broadcast(index)

    def assign(probes: int | None):
        def lists_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    index = shared.value
                    near = index.nearest_lists(index.rotated(_matrix(batch["embedding"]), query=probes is not None), probes or 1)
                    yield batch.assign(list=list(near.astype(np.int32)))
        return lists_of

    # Members of a list are dealt to parts of bounded size, each scanned by one task.
    members = base.mapInPandas(assign(None), "rep long, ids array<long>, embedding array<float>, list array<int>")
    members = materialize(members.withColumn("list", F.col("list")[0]), spark, "vector-lists")
    parts = members.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    dealt = members.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("rep"), "parts").cast("int")).drop("parts")

    chosen = queries.join(rows.select("vec_id", F.col("embedding").alias("vector")), "vec_id", "left_semi").select("vec_id", "embedding")
    asked = chosen.groupBy("embedding").agg(F.min("vec_id").alias("asked"))
    asked = asked.mapInPandas(assign(index.probes), "embedding array<float>, asked long, list array<int>")
    asked = materialize(asked, spark, "vector-queries")

    def search(last: bool):
        def run(queries: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(queries) and len(base):
                limits = queries["limit"].to_numpy(float) if last else np.full(len(queries), np.inf)
                names, ids = queries["asked"].to_numpy(), base["ids"].to_numpy()
                for i, found, score in scan(shared.value, _matrix(base["embedding"]), _matrix(queries["embedding"]), limits, k + 1):
                    best = sorted(((-s, v) for s, c in zip(score, found) for v in ids[c]))[:k + 1]
                    out += [(names[i], v, -s) for s, v in best]
            return pd.DataFrame(out, columns=["asked", "vec_id", "score"])
        return run

    def probe(asked: DataFrame, last: bool) -> DataFrame:
        asked = asked.join(F.broadcast(parts), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        return asked.groupBy("list", "part").cogroup(dealt.groupBy("list", "part")).applyInPandas(
            search(last), "asked long, vec_id long, score double")

    # The nearest lists come first; their results set the distance that others must beat.
    first = 1 + index.probes // 32
    near = materialize(probe(asked.withColumn("list", F.explode(F.slice("list", 1, first))), False), spark, "vector-nearest")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    limits = (near.withColumn("place", F.row_number().over(best)).where(F.col("place") == k + 1)
              .join(asked.select("asked", norm.alias("norm")), "asked")
              .select("asked", (F.col("norm")**2 + size["norm"]**2 - 2 * F.col("score")).alias("limit")))
    others = (asked.join(limits, "asked", "left").withColumn("limit", F.coalesce("limit", F.lit(float("inf"))))
              .withColumn("list", F.explode(F.slice("list", first + 1, index.probes))))
    found = near.unionByName(probe(others, True)).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    found = found.groupBy("asked").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))).alias("found"))
    results = (chosen.join(asked.select("asked", "embedding"), "embedding").join(found, "asked")
               .select(F.col("vec_id").alias("query_id"), F.filter("found", lambda f: f["vec_id"] != F.col("vec_id")).alias("found")))
    return results.select("query_id", F.posexplode(F.slice("found", 1, k)).alias("rank", "f")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "f.vec_id", (-F.col("f.less")).alias("score"))
