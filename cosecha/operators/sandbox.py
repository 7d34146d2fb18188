"""The analysis sandbox: remapped, bounded and frequency-filtered shipments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosecha.functions import dates
from cosecha.session import bounded_join, materialize

# Default sandbox bounds: boarding year, FOB value (USD), net weight (kg) and the fewest
# shipments a heading needs to be analysed.
DEFAULT_YEAR = 2017
DEFAULT_USD = 200
DEFAULT_KG = 100
DEFAULT_MIN_COUNT = 1000

SANDBOX_COLUMNS = [
    "heading", "description", "details", "exporter_id", "net_weight", "gross_weight",
    "value_usd", "country", "boarding_date", "batch_week",
]


def resolve_dimension(dimension: DataFrame) -> DataFrame:
    """Follow each dimension row's ``mapped_to`` one hop.

    Returns ``(source_heading, heading, description)``: the target heading when the
    target exists in the dimension, else the row's own; the row's own description, else
    the target's. The dimension's heading is its key, so every lookup is unique.
    """
    d1 = dimension.alias("d1")
    d2 = dimension.alias("d2")
    return d1.join(d2, F.col("d1.mapped_to") == F.col("d2.heading"), "left").select(
        F.col("d1.heading").alias("source_heading"),
        F.coalesce(F.col("d2.heading"), F.col("d1.heading")).alias("heading"),
        F.coalesce(F.col("d1.description"), F.col("d2.description")).alias("description"),
    )


def remap_headings(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Give every fact row its remapped heading and curated description, unfiltered.

    Codes missing from the dimension get a null heading. The boarding date text is parsed
    into a date (null if not a real date). Row count and repeats are preserved.
    """
    resolved = resolve_dimension(dimension)
    joined = bounded_join(fact.withColumnRenamed("heading", "source_heading")
                          .withColumnRenamed("description", "details"),
                          resolved, "source_heading", "left")
    return joined.select(
        "heading", "description", "details",
        F.col("exp_id").alias("exporter_id"),
        "net_weight", "gross_weight", "value_usd", "country",
        dates.parse_yyyymmdd("boarding_date").alias("boarding_date"),
        "batch_week",
    )


def threshold_filter(df: DataFrame, year: int = DEFAULT_YEAR, usd: float = DEFAULT_USD,
                     kg: float = DEFAULT_KG) -> DataFrame:
    """Inclusive lower bounds on boarding year, value and weight; a null fails a bound.

    The year bound is written as a date comparison so it can reach the scan.
    """
    return df.where(
        (F.col("boarding_date") >= F.lit(dt.date(year, 1, 1)))
        & (F.col("value_usd") >= F.lit(usd))
        & (F.col("net_weight") >= F.lit(kg))
    )


def raw_bounds(year: int = DEFAULT_YEAR, usd: float = DEFAULT_USD,
               kg: float = DEFAULT_KG) -> Column:
    """The sandbox bounds restated on raw columns, loose enough to keep every row that
    can pass them after formatting (decimals round half up to thousandths).

    It is only a pre-filter: the exact bounds still apply to the formatted rows. Written
    on plain numeric raw columns, it reaches the Parquet scan and skips row groups.
    """
    return ((F.col("femb") >= year * 10000 + 101)
            & (F.col("vfobserdol") >= usd - 0.001)
            & (F.col("vpesnet") >= kg - 0.001))


def heading_counts(df: DataFrame) -> DataFrame:
    """Rows per non-null heading: a partial aggregate, one row per product."""
    return df.where(F.col("heading").isNotNull()).groupBy("heading").agg(
        F.count(F.lit(1)).alias("rows"))


def frequent_headings(df: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Rows whose (non-null) heading has at least ``min_count`` rows.

    Counts are aggregated per heading and semi-joined back, so a heading holding a large
    share of all rows is never gathered into one task.
    """
    keep = heading_counts(df).where(F.col("rows") >= min_count).select("heading")
    return bounded_join(df, keep, "heading", "left_semi")


def build_sandbox(fact: DataFrame, dimension: DataFrame, year: int = DEFAULT_YEAR,
                  usd: float = DEFAULT_USD, kg: float = DEFAULT_KG,
                  min_count: int = DEFAULT_MIN_COUNT,
                  columns: Sequence[str] = SANDBOX_COLUMNS) -> DataFrame:
    """Remap, bound, then keep frequent headings, in that order: frequencies are counted
    after remapping and bounding. The bounded rows are written once, as they are both counted
    and filtered. Texts left out of ``columns`` are neither read nor put together."""
    bounded = threshold_filter(remap_headings(fact, dimension), year, usd, kg).select(*columns)
    return frequent_headings(materialize(bounded, fact.sparkSession, "bounded-shipments"), min_count)
