"""Incremental formatting: append to the fact table only batches it does not hold yet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosecha.functions import dates
from cosecha.operators import formatting
from cosecha.session import bounded_join, materialize, path_exists

log = logging.getLogger(__name__)


def high_water_mark(fact: DataFrame) -> DataFrame:
    """One row: the latest decoded batch end date in a fact table (null when empty)."""
    return fact.agg(F.max(dates.batch_end("batch_week")).alias("high_water_mark"))


def pending_rows(current: DataFrame, fact: DataFrame | None, backfill: bool = True,
                 processed: DataFrame | None = None) -> DataFrame:
    """Current raw rows of batches the fact table should receive.

    Batches ending after the fact table's high-water mark are pending; with ``backfill``
    so is any other batch absent from the fact table (an older batch that arrived late).
    An empty or missing fact table makes every batch pending. Batches in ``processed`` are
    never pending: some left no row in the fact table.
    """
    if processed is not None:
        current = bounded_join(current, processed.select("batch_week"), "batch_week", "left_anti")
    if fact is None:
        return current
    hwm = high_water_mark(fact).scalar()
    end = dates.batch_end("batch_week")
    newer = hwm.isNull() | (end > hwm)
    if not backfill:
        return current.where(newer)
    # Batches newer than the mark are absent from the table too, so one anti join against
    # the table's batch list finds both the newer and the late older batches.
    held = fact.select("batch_week").distinct()
    return bounded_join(current, held, "batch_week", "left_anti")


def incremental_append(current: DataFrame, fact_dir: str, fact: DataFrame | None,
                       backfill: bool = True) -> dict:
    """Format and append the pending batches to the fact table at ``fact_dir``.

    The batches are then listed under ``fact_dir/batches``, also those without a row in
    scope, so a second run writes nothing. Nothing is written when no batch is pending.
    Write errors propagate. Returns the numbers of fact and quarantined rows appended.
    """
    spark, listed = current.sparkSession, f"{fact_dir}/batches"
    processed = spark.read.schema("batch_week string").parquet(listed) if path_exists(spark, listed) else None
    pending = pending_rows(current, fact, backfill, processed)
    batches = materialize(pending.select("batch_week").distinct(), spark, "pending-batches")
    if batches.isEmpty():
        log.info("no pending batches; fact table unchanged")
        return {"fact_rows": 0, "quarantined_rows": 0}
    report = formatting.write_fact(pending, fact_dir, mode="append")
    batches.write.mode("append").parquet(listed)
    log.info("appended to %s: %s", fact_dir, report)
    return report
