"""CSV sheets exchanged with people: the product-code curation sheet and metric files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cosecha.sources.tables import CURATION_SHEET

# CSV dialect of the sheets: header line, double quotes around text, quotes doubled
# inside text, and quoted fields may span lines.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "encoding": "UTF-8",
               # Outer spaces belong to the text.
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_sheet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV sheet folder (replacing an earlier one at ``path``)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_sheet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV sheet with a declared schema, so codes stay text with leading zeros."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_curation_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated product-code sheet (multi-line CSV)."""
    return read_sheet(spark, path, CURATION_SHEET)
