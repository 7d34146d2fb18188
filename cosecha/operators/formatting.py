"""Formatting raw shipment lines into the typed fact table, with quarantine of bad rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from cosecha.functions import codes
from cosecha.session import path_exists

# Declared types of the fact table's numeric columns and the longest country code it holds.
NET_WEIGHT_TYPE = "decimal(14,3)"
GROSS_WEIGHT_TYPE = "decimal(14,3)"
VALUE_USD_TYPE = "decimal(11,3)"
COUNTRY_MAX_LENGTH = 3

FACT_SCHEMA = StructType([
    StructField("heading", StringType()), StructField("exp_id", StringType()),
    StructField("net_weight", DecimalType(14, 3)), StructField("gross_weight", DecimalType(14, 3)),
    StructField("value_usd", DecimalType(11, 3)), StructField("country", StringType()),
    StructField("boarding_date", StringType()), StructField("description", StringType()),
    StructField("batch_week", StringType()),
])

FACT_SCHEMA_DDL = (
    "heading string, exp_id string, net_weight decimal(14,3), gross_weight decimal(14,3), "
    "value_usd decimal(11,3), country string, boarding_date string, description string, "
    "batch_week string"
)

FACT_COLUMNS = [
    "heading", "exp_id", "net_weight", "gross_weight", "value_usd", "country",
    "boarding_date", "description", "batch_week",
]

# Each rule names the raw column it checks and the condition that breaks it.
_RULES = [
    ("net_weight_overflow", "vpesnet", NET_WEIGHT_TYPE),
    ("gross_weight_overflow", "vpesbru", GROSS_WEIGHT_TYPE),
    ("value_usd_overflow", "vfobserdol", VALUE_USD_TYPE),
]


def in_scope(raw: DataFrame, prefixes: Sequence[str] = codes.IN_SCOPE_CHAPTERS) -> DataFrame:
    """Raw rows whose zero-padded tariff code starts with one of ``prefixes``."""
    return raw.where(codes.chapter_predicate("part_nandi", prefixes))


def _broken_rules() -> dict[str, Column]:
    """By reason, whether the row breaks its rule (never null)."""
    broken = {reason: F.col(src).isNotNull() & F.col(src).try_cast(dtype).isNull() for reason, src, dtype in _RULES}
    return broken | {"country_too_long": F.coalesce(F.length("cpaides") > COUNTRY_MAX_LENGTH, F.lit(False))}


def violation_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the array of fact rules the raw row breaks (empty when none)."""
    reasons = [F.when(broken, F.lit(reason)) for reason, broken in _broken_rules().items()]
    return raw.withColumn("reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull()))


def _fact_expressions():
    return [
        codes.normalize_code("part_nandi").alias("heading"),
        codes.replace_sentinel("ndoc").alias("exp_id"),
        F.col("vpesnet").try_cast(NET_WEIGHT_TYPE).alias("net_weight"),
        F.col("vpesbru").try_cast(GROSS_WEIGHT_TYPE).alias("gross_weight"),
        F.col("vfobserdol").try_cast(VALUE_USD_TYPE).alias("value_usd"),
        F.col("cpaides").alias("country"),
        F.col("femb").cast("string").alias("boarding_date"),
        codes.merge_description("dcom", "dmer2", "dmer3", "dmer4", "dmer5").alias("description"),
        F.col("batch_week"),
    ]


def format_rows(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project raw rows to the nine fact columns (no filtering), plus ``keep`` columns."""
    return raw.select(*_fact_expressions(), *keep)


def format_exports(current: DataFrame, prefixes: Sequence[str] = codes.IN_SCOPE_CHAPTERS,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Fact rows from current raw rows: in-scope chapters only, typed, and without the rows
    that break a declared type or length (those go to :func:`fact_violations`)."""
    # Plain conditions, as Spark compiles no filter of an array and would take far longer per row.
    valid = ~reduce(or_, _broken_rules().values())
    return format_rows(in_scope(current, prefixes).where(valid), keep)


def fact_violations(current: DataFrame,
                    prefixes: Sequence[str] = codes.IN_SCOPE_CHAPTERS) -> DataFrame:
    """One row per in-scope raw row and fact rule it breaks, with the offending values."""
    checked = violation_reasons(in_scope(current, prefixes))
    return checked.select(
        codes.normalize_code("part_nandi").alias("heading"),
        "batch_week", "vpesnet", "vpesbru", "vfobserdol", "cpaides",
        F.explode("reasons").alias("reason"),
    )



def write_fact(current: DataFrame, out_dir: str,
               prefixes: Sequence[str] = codes.IN_SCOPE_CHAPTERS, mode: str = "overwrite") -> dict:
    """Write the fact table and its quarantine in one pass over the raw rows.

    Rows land under ``out_dir/status=fact`` or ``out_dir/status=quarantine``; with the
    default ``mode`` a re-run replaces both, with ``"append"`` rows are added.
    Quarantined rows also keep their raw values and broken rules. The rows
    written to each side are counted by an observation during the same pass, with no
    extra scan, and returned as ``{"fact_rows": n, "quarantined_rows": m}``.
    """
    from pyspark.sql import Observation

    checked = violation_reasons(in_scope(current, prefixes))
    bad = F.size("reasons") > 0
    staged = checked.select(
        *_fact_expressions(),
        *[F.when(bad, F.col(c)).alias(f"raw_{c}")
          for c in ("vpesnet", "vpesbru", "vfobserdol", "cpaides")],
        "reasons",
        F.when(bad, "quarantine").otherwise("fact").alias("status"),
    )
    obs = Observation("fact_write")
    observed = staged.observe(
        obs,
        F.count_if(F.col("status") == "fact").alias("fact_rows"),
        F.count_if(F.col("status") == "quarantine").alias("quarantined_rows"),
    )
    observed.write.mode(mode).partitionBy("status").parquet(out_dir)
    return {k: int(v or 0) for k, v in obs.get.items()}


def read_fact(spark, out_dir: str) -> DataFrame:
    """Read the fact table written by :func:`write_fact`; empty if it holds no fact row."""
    path = f"{out_dir}/status=fact"
    if not path_exists(spark, path):
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).parquet(path)
