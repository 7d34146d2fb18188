"""Batch collection bookkeeping: expected weekly batches, gaps, retries and load logs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.functions import dates

# First and (exclusive) last day of the collected history.
DEFAULT_START = dt.date(2016, 1, 4)
DEFAULT_END = dt.date(2023, 6, 5)
DEFAULT_PREFIXES = ("x",)


def expected_batches(spark: SparkSession, start: dt.date = DEFAULT_START,
                     end: dt.date = DEFAULT_END) -> DataFrame:
    """One row per Monday-to-Sunday week from the week holding ``start`` up to, but
    excluding, the week holding ``end``: ``(code, batch_start, batch_end)``.

    The calendar spine is generated by Spark from the two parameters; it has one row per
    week and is tiny next to the shipment tables.
    """
    first = start - dt.timedelta(days=start.weekday())
    stop = end - dt.timedelta(days=end.weekday())
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(stop), F.expr("INTERVAL 7 DAYS"))).alias("m"))
    return spine.where(F.col("m") < F.lit(stop)).select(
        dates.batch_code("m").alias("code"),
        F.col("m").alias("batch_start"),
        F.date_add("m", 6).alias("batch_end"),
    )


def landed_batches(raw: DataFrame) -> DataFrame:
    """Distinct landed batch codes and how many distinct loads each had."""
    return raw.groupBy(F.col("batch_week").alias("code")).agg(
        F.count_distinct("load_date").alias("loads"))


def collection_audit(expected: DataFrame, raw: DataFrame, downloads: DataFrame) -> DataFrame:
    """Expected batches with whether they landed, their loads, download attempts and the
    latest attempt's response (200 wins a tie on the latest date)."""
    attempts = downloads.where(F.col("code").startswith("x")).groupBy(
        F.substring("code", 2, 1 << 20).alias("code")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("response", F.struct("date", (F.col("response") == 200).alias("ok")))
        .alias("last_response"))
    out = (expected.join(landed_batches(raw), "code", "left")
           .join(attempts, "code", "left"))
    return out.select(
        "code", "batch_start", "batch_end",
        F.col("loads").isNotNull().alias("landed"),
        F.coalesce("loads", F.lit(0)).cast("long").alias("loads"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("last_response").cast("int").alias("last_response"),
    )


def pending_batches(expected: DataFrame, raw: DataFrame,
                    prefixes: Sequence[str] = DEFAULT_PREFIXES) -> DataFrame:
    """Expected ``(prefix, code)`` files whose batch has not landed."""
    landed = raw.select(F.col("batch_week").alias("code")).distinct()
    missing = expected.join(landed, "code", "left_anti")
    per_prefix = missing.withColumn("prefix", F.explode(F.array(*[F.lit(p) for p in prefixes])))
    return per_prefix.select("prefix", "code", F.concat("prefix", "code").alias("file_name"),
                             "batch_end")


def load_log_reconciliation(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Batch codes in the load log or the raw zone, with logged and landed load counts."""
    m = F.regexp_extract("filename", r"^x(.*)\.parquet$", 1)
    logged = (loads.where(F.col("filename").rlike(r"^x.*\.parquet$"))
              .groupBy(m.alias("code")).agg(F.count(F.lit(1)).alias("logged_loads"),
                                            F.min("date").alias("first_logged")))
    landed = raw.groupBy(F.col("batch_week").alias("code")).agg(
        F.count_distinct("load_date").alias("landed_loads"))
    both = logged.join(landed, "code", "full_outer")
    ll = F.coalesce("logged_loads", F.lit(0)).cast("long")
    la = F.coalesce("landed_loads", F.lit(0)).cast("long")
    return both.select("code", ll.alias("logged_loads"), la.alias("landed_loads"),
                       "first_logged", (ll == la).alias("consistent"))


def high_water_mark(fact: DataFrame) -> DataFrame:
    """Latest batch end date in a fact table and the day collection resumes from."""
    hwm = fact.agg(F.max(dates.batch_end("batch_week")).alias("high_water_mark"))
    return hwm.select("high_water_mark", F.date_add("high_water_mark", 1).alias("resume_from"))


def boarding_batch_codes(fact: DataFrame) -> DataFrame:
    """For every real boarding date of the fact table: its weekly batch code and how many
    fact rows with that date arrived in exactly that batch."""
    d = dates.parse_yyyymmdd("boarding_date")
    rows = fact.select(d.alias("boarding"), "batch_week").where(F.col("boarding").isNotNull())
    per_day = rows.groupBy("boarding").agg(
        F.count_if(F.col("batch_week") == dates.batch_code("boarding")).alias("matches_batch"))
    return per_day.select("boarding", dates.batch_code("boarding").alias("code"), "matches_batch")
