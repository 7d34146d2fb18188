"""The tariff nomenclature as delivered: a tab-separated text file with one header line."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

LINES_SCHEMA = StructType([StructField("line_no", LongType()), StructField("line", StringType())])


def _split_lines(batches: Iterator[pd.DataFrame], encoding: str) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for content in pdf["content"]:
            text = bytes(content).decode(encoding).replace("\r\n", "\n")
            lines = text.split("\n")
            if lines and lines[-1] == "":
                lines = lines[:-1]
            yield pd.DataFrame({"line_no": range(1, len(lines) + 1), "line": lines})


def read_nomenclature_file(spark: SparkSession, path: str,
                           encoding: str = "latin-1") -> DataFrame:
    """Read a nomenclature text file into ``(line_no, line)``, line 1 being the header.

    The file is read as bytes and decoded with its own encoding (Spark's text reader
    assumes UTF-8, and its CSV reader drops blank lines, which must stay as rows). Each
    file is decoded by one task on the executors; a nomenclature is a single reference
    file of a few megabytes.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(lambda it: _split_lines(it, encoding), LINES_SCHEMA)
