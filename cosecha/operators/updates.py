"""Fact table and daily series updated together, by commits that readers see whole or not at all.

An update writes its tables to folders of its own and then appends one small file to the list of
commits. Readers follow the last commit, so a run that stops at any point leaves both tables as
they were, and the next run makes up for it. Shipments written by a stopped run are used again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.operators import formatting, sandbox, series
from cosecha.operators.raw import current_loads
from cosecha.session import bounded_join, materialize, path_exists

SERIES_SCHEMA = "heading string, measure string, ds date, y double"
COMMIT_SCHEMA = "version long, batch_week string, load_date string, facts string, series string"


@dataclass
class Snapshot:
    """Tables as of one commit: ``loads`` has the load held of each batch, and its folder."""

    version: int
    loads: DataFrame
    facts: DataFrame
    series: DataFrame


def read_snapshot(spark: SparkSession, state_dir: str) -> Snapshot:
    """The tables under ``state_dir`` as of its last commit (version 0: empty)."""
    empty = spark.createDataFrame([], COMMIT_SCHEMA)
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{state_dir}/commits") if path_exists(spark, f"{state_dir}/commits") else empty
    version = commits.agg(F.max("version")).first()[0]
    if version is None:
        return Snapshot(0, empty, spark.createDataFrame([], formatting.FACT_SCHEMA), spark.createDataFrame([], SERIES_SCHEMA))
    loads = commits.where(F.col("version") == version)
    folders = loads.select("facts", "series").distinct().collect()
    written = sorted(f"{state_dir}/facts/{r['facts']}/status=fact" for r in folders)
    written = [path for path in written if path_exists(spark, path)]  # none: its batches had no rows in scope
    facts = spark.createDataFrame([], formatting.FACT_SCHEMA)
    if written:
        # A batch that was loaded again counts in its last folder only.
        folder = F.regexp_extract("_metadata.file_path", r"/([^/]+)/status=fact/[^/]*$", 1)
        rows = spark.read.schema(formatting.FACT_SCHEMA).parquet(*written).select("*", folder.alias("facts"))
        facts = bounded_join(rows, loads.select("batch_week", "facts"), ["batch_week", "facts"], "left_semi").drop("facts")
    return Snapshot(version, loads, facts, spark.read.schema(SERIES_SCHEMA).parquet(f"{state_dir}/series/{folders[0]['series']}"))


def _write_facts(spark: SparkSession, rows: DataFrame, pending: DataFrame, state_dir: str, write: Callable) -> str:
    """Write the rows of the pending loads unless a stopped run did so; returns the folder."""
    listed = sorted(map(tuple, pending.select("batch_week", "load_date").collect()))
    name, attempt = hashlib.sha256(repr(listed).encode()).hexdigest()[:16], 0
    while path_exists(spark, f"{state_dir}/facts/{name}-{attempt}"):
        if path_exists(spark, f"{state_dir}/facts/{name}-{attempt}/_SUCCESS"):
            return f"{name}-{attempt}"
        attempt += 1
    new = bounded_join(rows, pending, ["batch_week", "load_date"], "left_semi")
    write(lambda: formatting.write_fact(new, f"{state_dir}/facts/{name}-{attempt}", mode="errorifexists"))
    return f"{name}-{attempt}"


def update_exports(raw: DataFrame, dimension: DataFrame, state_dir: str,
                   write: Callable[[Callable[[], object]], object] = lambda step: step(), **bounds) -> tuple[Snapshot, Snapshot]:
    """Bring both tables under ``state_dir`` up to date with the latest loads in ``raw``.

    Only batches that are new or were loaded again are formatted. As a week of shipments touches
    nearly every product, the series are then aggregated anew. Returns the snapshots before and
    after; without new loads nothing is written and both are the same. ``write`` runs each of the
    three writes, and may retry or time it. Two updates must not run at once.
    """
    spark = raw.sparkSession
    before = read_snapshot(spark, state_dir)
    loads = materialize(current_loads(raw), spark, "loads")
    pending = materialize(loads.join(before.loads, ["batch_week", "load_date"], "left_anti"), spark, "pending-loads")
    if pending.isEmpty():
        return before, before
    folder = _write_facts(spark, raw, pending, state_dir, write)
    kept = before.loads.join(pending, "batch_week", "left_anti").select("batch_week", "load_date", "facts")
    held = materialize(kept.unionByName(pending.select("batch_week", "load_date", F.lit(folder).alias("facts"))), spark, "held-loads")
    old = bounded_join(before.facts, pending.select("batch_week"), "batch_week", "left_anti")
    facts = old.unionByName(formatting.read_fact(spark, f"{state_dir}/facts/{folder}"))
    name = uuid.uuid4().hex
    days = series.daily_series(sandbox.build_sandbox(facts, dimension, columns=series.SHIPMENT_COLUMNS, **bounds))
    write(lambda: days.write.parquet(f"{state_dir}/series/{name}"))
    commit = held.select(F.lit(before.version + 1).cast("long").alias("version"), "*", F.lit(name).alias("series"))
    # One file, which appears at once when it is complete.
    write(lambda: commit.coalesce(1).write.mode("append").parquet(f"{state_dir}/commits"))
    return before, read_snapshot(spark, state_dir)


def series_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per series its days, the days added, those whose value was revised, and the last day."""
    old = before.select(*series.KEY, "ds", F.col("y").alias("old"), F.lit(True).alias("known"))
    days = after.join(old, [*series.KEY, "ds"], "left")
    revised = F.col("known") & ~F.round("y", 3).eqNullSafe(F.round("old", 3))
    return days.groupBy(*series.KEY).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("known").isNull()).alias("days_added"),
        F.count_if(revised).alias("days_revised"), F.max("ds").alias("last_ds"))


def stored_totals(snapshot: Snapshot) -> DataFrame:
    """Rows and kilograms per heading in both tables of a snapshot."""
    facts = snapshot.facts.groupBy(F.lit("facts").alias("stored"), "heading").agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("net_weight").cast("double"), F.lit(0.0)).alias("net_weight"))
    kilograms = F.sum(F.when(F.col("measure") == "net_weight", F.col("y")))
    return facts.unionByName(snapshot.series.groupBy(F.lit("series").alias("stored"), "heading").agg(
        F.count("*").alias("rows"), F.coalesce(kilograms, F.lit(0.0)).alias("net_weight")))
