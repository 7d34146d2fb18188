"""Operators on the raw zone: current loads, parsed dates and per-batch profiles."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cosecha.functions import dates
from cosecha.session import bounded_join


def current_loads(raw: DataFrame) -> DataFrame:
    """The latest ``load_date`` of every ``batch_week``: one row per weekly batch.

    The rows are hashed down to their few different loads, which are then ranked: for the maximum
    of a text column Spark would sort all rows.
    """
    latest = F.row_number().over(Window.partitionBy("batch_week").orderBy(F.desc("load_date")))
    loads = raw.select("batch_week", "load_date").distinct().withColumn("place", latest)
    return loads.where("place = 1").drop("place")


def current_rows(raw: DataFrame, keep: Column | None = None) -> DataFrame:
    """Rows of the latest load of each batch; a re-loaded batch replaces its earlier load.

    The per-batch maximum is a partial aggregate (one row per batch) that is semi-joined
    back, so the raw rows are never shuffled by batch, however large one batch is. An
    optional ``keep`` predicate filters the returned rows (and reaches the scan); the
    latest load is still decided over all rows.
    """
    rows = raw if keep is None else raw.where(keep)
    return bounded_join(rows, current_loads(raw), ["batch_week", "load_date"], "left_semi")


def with_parsed_dates(raw: DataFrame) -> DataFrame:
    """Add ``batch_end`` (decoded batch code) and ``boarding`` (parsed ``femb``)."""
    return raw.withColumns({
        "batch_end": dates.batch_end("batch_week"),
        "boarding": dates.parse_yyyymmdd("femb"),
    })


def load_report(raw: DataFrame) -> DataFrame:
    """One row per landed load ``(batch_week, load_date)``: its rows, rows with an unreadable
    boarding date, and whether it is the batch's current (latest) load."""
    per_load = raw.groupBy("batch_week", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(dates.parse_yyyymmdd("femb").isNull()).alias("bad_dates"),
    )
    latest = F.max("load_date").over(Window.partitionBy("batch_week"))
    return per_load.select(
        "batch_week", "load_date", dates.batch_end("batch_week").alias("batch_end"),
        "rows", "bad_dates", (F.col("load_date") == latest).alias("current"),
    )



def union_batches(frames) -> DataFrame:
    """Stack batches (or metric tables) by column name; columns missing from a batch are
    null."""
    frames = list(frames)
    if not frames:
        raise ValueError("no batches to stack")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def stack_batches(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """One table in ``schema`` from stored batches whose columns changed over time.

    Columns are matched by name, whatever their case and order, and cast to the declared types;
    those a batch lacks are null. Batches with the same columns are read in one scan, so the plan
    grows with the kinds of batches and not with their number.
    """
    def stored_schema(path: str) -> tuple:
        return tuple((f.name, f.dataType.simpleString()) for f in spark.read.parquet(path).schema)

    kinds: dict[tuple, list[str]] = {}
    with ThreadPoolExecutor(16) as pool:  # a look at one file's footer each
        for path, kind in zip(paths, pool.map(stored_schema, paths)):
            kinds.setdefault(kind, []).append(path)
    frames = []
    for kind, same in kinds.items():
        held = {name.lower(): name for name, _ in kind}
        rows = spark.read.schema(", ".join(f"`{name}` {of}" for name, of in kind)).parquet(*same)
        frames.append(rows.select(*(F.col(f"`{held[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema if f.name.lower() in held)))
    empty = spark.createDataFrame([], schema)
    return union_batches([empty, *frames])
