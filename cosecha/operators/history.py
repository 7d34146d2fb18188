"""The fact table with the time during which each row was valid.

A batch that is loaded again replaces its earlier load, but past analyses rest on the earlier
one. The history keeps the rows of every load. New loads are only ever added: until when a row
was valid follows from the list of loads, so nothing that is stored needs to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosecha.operators import formatting
from cosecha.operators.raw import current_loads
from cosecha.session import bounded_join, materialize, path_exists

LOADS_SCHEMA = "batch_week string, load_date string"
ROWS_SCHEMA = formatting.FACT_SCHEMA_DDL + ", known_from string"


def _loads(spark: SparkSession, history_dir: str) -> DataFrame:
    if not path_exists(spark, f"{history_dir}/loads"):
        return spark.createDataFrame([], LOADS_SCHEMA)
    return spark.read.schema(LOADS_SCHEMA).parquet(f"{history_dir}/loads")


def append_history(raw: DataFrame, history_dir: str) -> int:
    """Add the loads in ``raw`` that the history lacks, in any order; returns their number.

    Rows lie in a folder per load date and batch, which a repeated run replaces. A load is listed
    after its rows are written, so a run that stops is made up for by the next.
    """
    spark = raw.sparkSession
    new = materialize(raw.select("batch_week", "load_date").distinct().join(
        _loads(spark, history_dir), ["batch_week", "load_date"], "left_anti"), spark, "new-loads")
    if new.isEmpty():
        return 0
    rows = formatting.format_exports(bounded_join(raw, new, ["batch_week", "load_date"], "left_semi"), keep=("load_date",))
    (rows.withColumnRenamed("load_date", "known_from").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("known_from", "batch_week").parquet(f"{history_dir}/rows"))
    new.coalesce(1).write.mode("append").parquet(f"{history_dir}/loads")
    return new.count()


def _rows(spark: SparkSession, history_dir: str) -> DataFrame:
    if not path_exists(spark, f"{history_dir}/rows"):
        return spark.createDataFrame([], ROWS_SCHEMA)
    return spark.read.schema(ROWS_SCHEMA).parquet(f"{history_dir}/rows").select(*formatting.FACT_SCHEMA.names, "known_from")


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """All rows of all loads with ``known_from`` and ``known_until`` (null: still valid).

    A row is valid from the day its batch was loaded until the day before the next load of it.
    """
    after = F.lead("load_date").over(Window.partitionBy("batch_week").orderBy("load_date"))
    valid = _loads(spark, history_dir).distinct().select("batch_week", F.col("load_date").alias("known_from"), after.alias("known_until"))
    rows = _rows(spark, history_dir)
    return bounded_join(rows, valid, ["batch_week", "known_from"]).select(*rows.columns, "known_until")


def facts_on(spark: SparkSession, history_dir: str, day: str) -> DataFrame:
    """The fact table as it was known on ``day`` (``yyyyMMdd``); later loads aren't read."""
    known = current_loads(_loads(spark, history_dir).where(F.col("load_date") <= day)).withColumnRenamed("load_date", "known_from")
    rows = _rows(spark, history_dir).where(F.col("known_from") <= day)
    return bounded_join(rows, known, ["batch_week", "known_from"], "left_semi").select(*formatting.FACT_SCHEMA.names)
