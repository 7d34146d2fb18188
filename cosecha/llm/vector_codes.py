"""Compression of vectors to short codes, with codebooks learned under norm-of-sum bounds.

Vectors are cut into parts, and each part is replaced by the index of the nearest entry in the
codebook of its position. After entries have moved, most parts keep their entry, and a bound
proves it without a new search: a part remembers how far its second nearest entry was, and in
which round that was measured. All earlier codebooks are kept, so the bound shrinks only by
what entries have really moved since that round, not by the sum of their steps, which is
longer whenever an entry turns or comes back. Only parts whose bound fails are searched again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosecha.session import materialize, ship_package

LARGEST = 1 << 22  # scaled components beyond this count as this, so that distances stay exact


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components as ``floor(scale * x)``, which is exact for single-precision ``x``."""
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST)


def assign(points: np.ndarray, history: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray,
           stamps: np.ndarray) -> tuple[np.ndarray, int]:
    """Bring ``codes``, ``bounds`` and ``stamps`` (rows x parts, changed in place) up to date.

    ``points`` is rows x parts x width, and ``history`` holds the codebooks of every round
    (parts x entries x width), the newest last. A stamp of -1 means that a part has never been
    searched. Equal distances go to the lower index. Returns the squared distances (rows x
    parts) and how many parts had to be searched.
    """
    now, errors, searched = len(history) - 1, np.empty(codes.shape), 0
    for part in range(codes.shape[1]):
        x, book = points[:, part], history[now][part]
        code, bound, stamp = codes[:, part], bounds[:, part], stamps[:, part]
        error = ((x - book[code])**2).sum(1)
        # Per earlier round: the entry that is farthest from where it was then, and the runner-up.
        moved = np.sqrt(np.stack([((old[part] - book)**2).sum(1) for old in history]))
        farthest = moved.argmax(1)
        most = moved.max(1)
        moved[np.arange(now + 1), farthest] = 0
        others = np.where(farthest[stamp] == code, moved.max(1)[stamp], most[stamp])
        # The margin covers rounding, so that a tie is always searched.
        unsure = np.flatnonzero((stamp < 0) | (np.sqrt(error) * (1 + 1e-9) >= bound - others * (1 + 1e-9)))
        if len(unsure):
            far = (x[unsure]**2).sum(1)[:, None] + (book**2).sum(1) - 2 * x[unsure] @ book.T
            code[unsure] = best = far.argmin(1)
            rows = np.arange(len(unsure))
            error[unsure] = far[rows, best]
            far[rows, best] = np.inf
            bound[unsure] = np.nextafter(np.sqrt(far.min(1)).astype(np.float32), np.float32(0))
            stamp[unsure] = now
            searched += len(unsure)
        errors[:, part] = error
    return errors, searched


def _sums(points: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Per part and entry: the sum of the points it holds, then their number."""
    rows, parts, width = points.shape
    cell = (codes + np.arange(parts) * entries).ravel()
    out = [np.bincount(cell, points[:, :, i].ravel(), parts * entries) for i in range(width)]
    return np.stack([*out, np.bincount(cell, minlength=parts * entries)], 1).astype(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, rows * width + 1, width, dtype=np.int32), values.ravel())


def compress(table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of ``table`` (``vec_id``, ``embedding``), and the codebooks.

    The table returned has ``vec_id``, the columns ``keep``, ``codes`` (an index for each part)
    and ``error`` (the squared distance to what the codes stand for). Codebooks are an array
    parts x entries x width of whole numbers, in units of ``1 / scale``. They start as the
    vectors with the smallest ids (missing ids last, repeated ids by their vectors) and are
    moved to the mean of their parts, rounded down, in each of ``rounds`` rounds. Entries that
    hold nothing stay; a table of fewer vectors has fewer entries.

    Vectors that are null or empty, or hold null or non-finite components, are left out, as
    are those of another length than most. That length must be a multiple of ``parts``.
    """
    spark = table.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = table.select("vec_id", F.struct(F.lit(0).alias("_"), *keep).alias("kept"), "embedding").where(
        F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if usual is None:
        empty = rows.select("vec_id", "kept.*", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty.drop("_"), np.zeros((parts, 0, 0), np.int64)
    if usual["n"] % parts:
        raise ValueError(f"vectors of {usual['n']} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("embedding") == usual["n"])
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    start = whole_numbers(np.array([r["embedding"] for r in first]), scale)
    history = [start.reshape(len(start), parts, -1).swapaxes(0, 1)]
    state = rows.withColumnRenamed("embedding", "vector")
    passed = ", ".join(f"{name} {state.schema[name].dataType.simpleString()}" for name in ("vec_id", "kept", "vector"))
    schema = f"{passed}, codes array<int>, bounds array<float>, stamps array<int>, error long, sums array<long>"

    def pass_over(books: list[np.ndarray], last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                size, column = batch.num_rows, lambda name: batch.column(batch.schema.get_field_index(name))
                if not size:
                    continue
                flat = lambda name: column(name).flatten().to_numpy(zero_copy_only=False).reshape(size, -1)
                points = whole_numbers(flat("vector"), scale).reshape(size, parts, -1)
                if len(books) == 1:
                    codes, stamps = np.zeros((size, parts), np.int32), np.full((size, parts), -1, np.int32)
                    bounds = np.zeros((size, parts), np.float32)
                else:
                    codes, bounds, stamps = (flat(name).copy() for name in ("codes", "bounds", "stamps"))
                errors, _ = assign(points, books, codes, bounds, stamps)
                if not last:
                    found = _sums(points, codes, books[0].shape[1])
                    total = found if total is None else total + found
                yield pa.RecordBatch.from_arrays(
                    [column("vec_id"), column("kept"), column("vector"), _lists(codes), _lists(bounds), _lists(stamps),
                     pa.array(errors.sum(1).astype(np.int64)), pa.nulls(size, pa.list_(pa.int64()))], names)
                kinds = [column(name).type for name in ("vec_id", "kept", "vector")]
            if total is not None:  # one more row holds what this task adds to the next codebooks
                yield pa.RecordBatch.from_arrays(
                    [*(pa.nulls(1, kind) for kind in kinds), pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.float32())),
                     pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.int64()), _lists(total.reshape(1, -1))], names)
        names = ["vec_id", "kept", "vector", "codes", "bounds", "stamps", "error", "sums"]
        return run

    for turn in range(rounds + 1):
        written = materialize(state.mapInArrow(pass_over(history, turn == rounds), schema), spark, "vector-codes")
        state = written.where("sums IS NULL")
        if turn < rounds:
            sums = (written.where("sums IS NOT NULL").select(F.posexplode("sums").alias("cell", "value"))
                    .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas()["value"])
            sums = sums.to_numpy(np.int64).reshape(*history[-1].shape[:2], -1)
            held, number = sums[..., :-1], sums[..., -1:]
            history.append(np.where(number > 0, held // np.maximum(number, 1), history[-1]).astype(np.float64))
    return state.select("vec_id", "kept.*", "codes", "error").drop("_"), history[-1].astype(np.int64)
