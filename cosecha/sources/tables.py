"""Declared schemas of the landed tables and readers that apply them.

Reading with a declared schema skips inference, keeps codes as text and lets Parquet
prune columns and push filters to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 16 columns of a weekly customs batch, then the two columns added when it is landed.
RAW_EXPORT_COLUMNS = [
    ("part_nandi", LongType()),
    ("ndoc", StringType()),
    ("dnombre", StringType()),
    ("vpesnet", DoubleType()),
    ("vpesbru", DoubleType()),
    ("vfobserdol", DoubleType()),
    ("cpaides", StringType()),
    ("femb", LongType()),
    ("dcom", StringType()),
    ("dmer2", StringType()),
    ("dmer3", StringType()),
    ("dmer4", StringType()),
    ("dmer5", StringType()),
    ("tunifis", StringType()),
    ("qunifis", DoubleType()),
    ("ddircon", StringType()),
    ("batch_week", StringType()),
    ("load_date", StringType()),
]

EXPORT_RECORDS = StructType([StructField(n, t, True) for n, t in RAW_EXPORT_COLUMNS])
RAW_COLUMN_NAMES = [n for n, _ in RAW_EXPORT_COLUMNS]

TARIFF_LINES = StructType([
    StructField("line_no", LongType(), True),
    StructField("line", StringType(), True),
])

CURATION_SHEET = StructType([
    StructField("heading", StringType(), True),
    StructField("merged_description", StringType(), True),
    StructField("curated_description", StringType(), True),
    StructField("mapped_to", StringType(), True),
])

DOWNLOAD_LOG = StructType([
    StructField("code", StringType(), True),
    StructField("response", IntegerType(), True),
    StructField("type", StringType(), True),
    StructField("date", DateType(), True),
])

LOAD_LOG = StructType([
    StructField("filename", StringType(), True),
    StructField("context", StringType(), True),
    StructField("date", DateType(), True),
    StructField("folder", StringType(), True),
])

SCHEMAS = {
    "export_records": EXPORT_RECORDS,
    "tariff_lines": TARIFF_LINES,
    "curation_sheet": CURATION_SHEET,
    "download_log": DOWNLOAD_LOG,
    "load_log": LOAD_LOG,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of one Parquet file (or folder) per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def export_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_records")


def tariff_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tariff_lines")


def curation_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "curation_sheet")


def download_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "download_log")


def load_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_log")
