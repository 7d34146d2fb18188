"""Restartable Structured Streaming jobs over landed weekly batch files.

Batch files arrive in a landing folder; each holds rows of one or more loads
``(batch_week, load_date)``. A stream with a declared schema picks up new files and every
micro-batch is applied with ``foreachBatch``:

* only the latest load of each batch is used, and only if it is not older than the load
  the output already holds for that batch (read from a small manifest of loads), so a load
  may arrive in several files and micro-batches;
* output rows are written partitioned by load and micro-batch with dynamic partition
  overwrite, so a replayed micro-batch rewrites its own partitions and no others;
* the loads are then appended to the manifest.

Readers keep, per batch, the rows of the latest load in the manifest, so a re-loaded batch
replaces its earlier load (even when the new load has no output rows) and a restart from
the checkpoint neither loses nor duplicates rows. There is no event-time watermark: late
shipments are normal and update their own past days.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cosecha.functions import dates
from cosecha.operators import formatting, raw
from cosecha.session import bounded_join, path_exists
from cosecha.sources.tables import EXPORT_RECORDS

LOAD_KEYS = ["batch_week", "load_date"]
MANIFEST_SCHEMA = "batch_week string, load_date string"


def latest_loads(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest processed load of each batch, from the output's manifest."""
    path = os.path.join(out_dir, "loads")
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return raw.current_loads(spark.read.schema(MANIFEST_SCHEMA).parquet(path))


def read_output(spark: SparkSession, out_dir: str, schema: StructType,
                part: str = "data") -> DataFrame:
    """Rows of the latest load of every batch in a load-keyed output folder."""
    path = os.path.join(out_dir, part)
    full = StructType([f for f in schema.fields if f.name not in LOAD_KEYS]
                      + [StructField("batch_week", StringType()),
                         StructField("load_date", StringType()),
                         StructField("micro_batch", LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full).drop("load_date", "micro_batch")
    data = spark.read.schema(full).option("basePath", path).parquet(path)
    kept = bounded_join(data, latest_loads(spark, out_dir), LOAD_KEYS, "left_semi")
    return kept.select(*[f.name for f in schema.fields])


def apply_loads(batch: DataFrame, micro_batch: int, out_dir: str,
                outputs: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
    """Apply one micro-batch of raw rows to a load-keyed output folder.

    ``outputs`` maps the rows of loads not replaced yet to named DataFrames, each with
    ``batch_week`` and ``load_date`` columns; each is written under ``out_dir/<name>``.
    """
    spark = batch.sparkSession
    incoming = raw.current_loads(batch)
    held = latest_loads(spark, out_dir).withColumnRenamed("load_date", "held")
    newer = (incoming.join(held, "batch_week", "left")
             .where(F.col("held").isNull() | (F.col("load_date") >= F.col("held")))
             .select(*LOAD_KEYS)).persist()
    if newer.isEmpty():
        newer.unpersist()
        return
    rows = bounded_join(batch, newer, LOAD_KEYS, "left_semi").persist()  # read once for all outputs
    for name, df in outputs(rows).items():
        (df.withColumn("micro_batch", F.lit(micro_batch).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*LOAD_KEYS, "micro_batch").parquet(os.path.join(out_dir, name)))
    newer.write.mode("append").parquet(os.path.join(out_dir, "loads"))
    rows.unpersist()
    newer.unpersist()


def run_load_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    outputs: Callable[[DataFrame], dict[str, DataFrame]],
                    max_files_per_trigger: int | None = None) -> None:
    """Process every file available in ``landing_dir`` and stop (``availableNow``).

    The stream reads Parquet with the declared raw schema from all sub-folders and keeps
    its progress in ``checkpoint_dir``; calling again later processes only new files.
    """
    reader = (spark.readStream.schema(EXPORT_RECORDS)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(landing_dir)
    query = (stream.writeStream
             .foreachBatch(lambda df, number: apply_loads(df, number, out_dir, outputs))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# --- the two streaming jobs -----------------------------------------------------------------

FACT_SCHEMA = formatting.FACT_SCHEMA
TOTALS_SCHEMA = StructType([
    StructField("heading", StringType()), StructField("boarding", DateType()),
    StructField("shipments", LongType()), StructField("net_weight", DecimalType(24, 3)),
    StructField("batch_week", StringType()),
])


def _fact_outputs(rows: DataFrame) -> dict[str, DataFrame]:
    checked = formatting.violation_reasons(formatting.in_scope(rows))
    good = checked.where(F.size("reasons") == 0)
    bad = checked.where(F.size("reasons") > 0)
    return {
        "data": formatting.format_rows(good, keep=["load_date"]),
        "quarantine": bad.select("part_nandi", "vpesnet", "vpesbru", "vfobserdol", "cpaides",
                                 "reasons", *LOAD_KEYS),
    }


def _totals_outputs(rows: DataFrame) -> dict[str, DataFrame]:
    fact = formatting.format_exports(rows, keep=["load_date"])
    boarding = dates.parse_yyyymmdd("boarding_date")
    partial = fact.where(boarding.isNotNull()).groupBy(
        *LOAD_KEYS, "heading", boarding.alias("boarding")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.coalesce(F.sum("net_weight"), F.lit(0)).cast("decimal(24,3)").alias("net_weight"))
    return {"data": partial}


def stream_format_exports(spark: SparkSession, landing_dir: str, out_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land, format and append batch files as they arrive; returns the fact rows held.

    Rows breaking a fact type or length go to ``out_dir/quarantine``.
    """
    run_load_stream(spark, landing_dir, out_dir, checkpoint_dir, _fact_outputs,
                    max_files_per_trigger)
    return read_output(spark, out_dir, FACT_SCHEMA)


def stream_daily_totals(spark: SparkSession, landing_dir: str, out_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily shipments and net weight per product up to date as batch files arrive.

    Each load contributes partial totals per (heading, boarding day); a re-loaded batch
    replaces its earlier load's partials and late rows update their own past day. The
    result sums the partials of every batch's latest load.
    """
    run_load_stream(spark, landing_dir, out_dir, checkpoint_dir, _totals_outputs,
                    max_files_per_trigger)
    partial = read_output(spark, out_dir, TOTALS_SCHEMA)
    return partial.groupBy("heading", "boarding").agg(
        F.sum("shipments").cast("long").alias("shipments"),
        F.coalesce(F.sum("net_weight"), F.lit(0)).cast("decimal(24,3)").alias("net_weight"))
