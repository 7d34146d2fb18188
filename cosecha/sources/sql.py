"""Running SQL text or SQL files with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.session import materialize


def run_sql(spark: SparkSession, query: str | None = None, path: str | None = None,
            params: Mapping[str, object] | None = None, **views: DataFrame) -> DataFrame:
    """Run a SQL statement given as text or as a file, with ``:name`` parameters bound as
    values (never pasted into the text). Exactly one of ``query`` and ``path`` is needed.
    ``views`` are DataFrames the statement refers to as ``{name}``.
    """
    if (query is None) == (path is None):
        raise ValueError("give exactly one of query and path")
    if path is not None:
        text = "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    else:
        text = query
    return spark.sql(text, args=dict(params or {}), **views)


def run_sql_files(spark: SparkSession, directory: str, params: Mapping[str, object] | None = None,
                  **tables: DataFrame) -> DataFrame:
    """Run every ``.sql`` file of a folder and stack what they return.

    Files name the ``tables`` as any other and use ``params`` as ``:name``. Each returns two
    columns, a name and a number. The result has ``file``, ``name``, ``shipments`` and
    ``error``: a file that fails gives one row with its message and costs the others nothing.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.sql").select(
        F.col("_metadata.file_name").alias("file"), "value").orderBy("file").collect()
    done = spark.createDataFrame([], "file string, name string, shipments long, error string")
    failed = []
    for file, text in files:
        try:
            found = run_sql(spark, query=text, params=params).toDF("name", "shipments").select(
                F.lit(file).alias("file"), F.col("name").cast("string"), F.col("shipments").cast("long"), F.lit(None).cast("string").alias("error"))
            done = done.unionByName(materialize(found, spark, "sql-result"))
        except (PySparkException, Py4JJavaError) as error:
            failed.append((file, None, None, str(error)))
    for name in tables:
        spark.catalog.dropTempView(name)
    return done.unionByName(spark.createDataFrame(failed, done.schema))
