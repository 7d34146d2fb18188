"""The raw zone: weekly batches landed as Parquet partitioned by batch end date.

A batch is identified by its code ``batch_week`` and its ``load_date``. Landing keeps, per
batch, only the latest load; a later load replaces the batch's partition through dynamic
partition overwrite, and loads older than what the zone holds are skipped. Re-running a
landing, or landing batches in any order, gives the same zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cosecha.operators import raw as raw_ops
from cosecha.session import bounded_join, materialize, path_exists
from cosecha.sources.tables import EXPORT_RECORDS, LOAD_LOG, RAW_COLUMN_NAMES

ZONE_SCHEMA = StructType(list(EXPORT_RECORDS.fields) + [
    StructField("batch_end", DateType(), True),
    StructField("boarding", DateType(), True),
])
ZONE_COLUMNS = [f.name for f in ZONE_SCHEMA.fields]
PARTITIONS = ("batch_end", "batch_week")


def read_zone(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Read the raw zone with its declared schema (codes stay text)."""
    return (spark.read.schema(ZONE_SCHEMA).option("basePath", zone_dir)
            .parquet(zone_dir).select(*ZONE_COLUMNS))


def zone_loads(spark: SparkSession, zone_dir: str) -> DataFrame:
    """The load held for each batch in the zone: ``(batch_week, load_date)``."""
    if not path_exists(spark, zone_dir):
        return spark.createDataFrame([], "batch_week string, load_date string")
    return raw_ops.current_loads(read_zone(spark, zone_dir).select("batch_week", "load_date"))


def land_batches(raw: DataFrame, zone_dir: str, load_log_dir: str | None = None,
                 context: str = "historical", rows_per_file: int = 2_000_000) -> DataFrame:
    """Land raw batch rows in the zone and return a per-batch report.

    Only the latest load of each batch in ``raw`` is landed, and only when it is newer
    than the load the zone already holds for that batch. Rows are clustered by boarding
    date within each batch so date filters can skip row groups. Each batch is split over
    ``ceil(rows / rows_per_file)`` write tasks, so a batch holding a large share of all
    rows is spread accordingly instead of landing on one task. One load-log row per
    batch held is appended under
    ``load_log_dir`` unless the log has it, so a landing that broke off is logged by the
    next one. The report is stored before the zone changes. It has ``(batch_week, load_date, batch_end, rows,
    bad_dates)`` for every landed batch.
    """
    spark = raw.sparkSession
    incoming = raw_ops.current_loads(raw)
    held = zone_loads(spark, zone_dir).withColumnRenamed("load_date", "held")
    newer = incoming.join(held, "batch_week", "left").where(
        F.col("held").isNull() | (F.col("load_date") > F.col("held"))).select(
        "batch_week", "load_date")
    newer = materialize(newer, spark, "newer-loads")  # the zone it is compared with changes below
    rows = bounded_join(raw, newer, ["batch_week", "load_date"], "left_semi")
    staged = raw_ops.with_parsed_dates(rows).select(*ZONE_COLUMNS)
    report = staged.groupBy("batch_week", "load_date", "batch_end").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("boarding").isNull()).alias("bad_dates"))
    report = materialize(report, spark, "landing-report")
    if report.isEmpty():
        _log_loads(spark, zone_dir, load_log_dir, context)
        return report
    files = report.select("batch_week", F.ceil(F.col("rows") / F.lit(rows_per_file))
                          .cast("long").alias("files"))
    sized = bounded_join(staged, files, "batch_week", "inner")
    salt = F.pmod(F.xxhash64(*RAW_COLUMN_NAMES), F.col("files"))
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    (sized.repartition(n_parts, *PARTITIONS, salt).drop("files")
     .sortWithinPartitions(*PARTITIONS, "femb")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(zone_dir))
    _log_loads(spark, zone_dir, load_log_dir, context)
    return report


def _log_loads(spark: SparkSession, zone_dir: str, load_log_dir: str | None, context: str) -> None:
    """Append a load-log row for every load in the zone that the log lacks."""
    if not load_log_dir:
        return
    entries = zone_loads(spark, zone_dir).select(
        F.concat(F.lit("x"), "batch_week", F.lit(".parquet")).alias("filename"),
        F.lit(context).alias("context"),
        F.to_date("load_date", "yyyyMMdd").alias("date"),
        F.lit(zone_dir).alias("folder"))
    if path_exists(spark, load_log_dir):
        logged = spark.read.schema(LOAD_LOG).parquet(load_log_dir).select("filename", "date")
        entries = entries.join(logged, ["filename", "date"], "left_anti")
    entries = materialize(entries.select([f.name for f in LOAD_LOG.fields]), spark, "load-log")
    if not entries.isEmpty():
        entries.write.mode("append").parquet(load_log_dir)
