"""Jobs that audit batch collection: expected weeks, gaps, retries and load logs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cosecha.operators import collection
from cosecha.plans import common
from cosecha.sources import tables


def collection_audit(spark: SparkSession, base_dir: str,
                     start: dt.date = collection.DEFAULT_START,
                     end: dt.date = collection.DEFAULT_END) -> DataFrame:
    """Every expected weekly batch with landing, load and download-attempt details."""
    return collection.collection_audit(
        collection.expected_batches(spark, start, end),
        tables.export_records(spark, base_dir), tables.download_log(spark, base_dir))


def pending_batches(spark: SparkSession, base_dir: str,
                    start: dt.date = collection.DEFAULT_START,
                    end: dt.date = collection.DEFAULT_END,
                    prefixes: Sequence[str] = collection.DEFAULT_PREFIXES) -> DataFrame:
    """Expected batch files, per prefix, that have not landed and should be retried."""
    return collection.pending_batches(collection.expected_batches(spark, start, end),
                                      tables.export_records(spark, base_dir), prefixes)


def load_log_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches logged but absent from the raw zone, or present but not logged."""
    return collection.load_log_reconciliation(tables.export_records(spark, base_dir),
                                              tables.load_log(spark, base_dir))


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest batch end already in the fact table and the day to resume from."""
    return collection.high_water_mark(common.fact(spark, base_dir))


def batch_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly batch code of every real boarding date in the fact table."""
    return collection.boarding_batch_codes(common.fact(spark, base_dir))


# --- expected-result SQL ------------------------------------------------------------------------

_EXPECTED_CTE = """
expected AS (
    SELECT CAST(m AS DATE) AS batch_start, CAST(m + INTERVAL 6 DAY AS DATE) AS batch_end,
           strftime(m, '%d') || strftime(m + INTERVAL 6 DAY, '%d%m%y') AS code
    FROM (SELECT unnest(generate_series(DATE '2016-01-04', DATE '2023-05-29', INTERVAL 7 DAY)) AS m)
)"""

COLLECTION_AUDIT_SQL = "WITH " + _EXPECTED_CTE + """,
landed AS (SELECT batch_week AS code, count(DISTINCT load_date) AS loads
           FROM export_records GROUP BY batch_week),
attempts AS (
    SELECT substr(code, 2) AS code, count(*) AS attempts,
           arg_max(response, (date, response = 200)) AS last_response
    FROM download_log WHERE code LIKE 'x%' GROUP BY 1
)
SELECT e.code, e.batch_start, e.batch_end, l.loads IS NOT NULL AS landed,
       coalesce(l.loads, 0) AS loads, coalesce(a.attempts, 0) AS attempts,
       CAST(a.last_response AS INTEGER) AS last_response
FROM expected e LEFT JOIN landed l ON e.code = l.code LEFT JOIN attempts a ON e.code = a.code"""

PENDING_BATCHES_SQL = "WITH " + _EXPECTED_CTE + """
SELECT 'x' AS prefix, code, 'x' || code AS file_name, batch_end FROM expected
WHERE code NOT IN (SELECT DISTINCT batch_week FROM export_records)"""

LOAD_LOG_RECONCILIATION_SQL = """
WITH logged AS (
    SELECT regexp_extract(filename, '^x(.*)\\.parquet$', 1) AS code, count(*) AS logged_loads,
           min(date) AS first_logged
    FROM load_log WHERE regexp_matches(filename, '^x.*\\.parquet$') GROUP BY 1
),
landed AS (SELECT batch_week AS code, count(DISTINCT load_date) AS landed_loads
           FROM export_records GROUP BY 1)
SELECT coalesce(g.code, l.code) AS code, coalesce(g.logged_loads, 0) AS logged_loads,
       coalesce(l.landed_loads, 0) AS landed_loads, g.first_logged,
       coalesce(g.logged_loads, 0) = coalesce(l.landed_loads, 0) AS consistent
FROM logged g FULL OUTER JOIN landed l ON g.code = l.code"""

HIGH_WATER_MARK_SQL = "WITH " + common.FACT_CTE + """,
m AS (SELECT max(""" + common.BATCH_END_SQL.format(c="batch_week") + """) AS hwm FROM fact)
SELECT hwm AS high_water_mark, CAST(hwm + INTERVAL 1 DAY AS DATE) AS resume_from FROM m"""

BATCH_CODE_SQL = "WITH " + common.FACT_CTE + """,
d AS (SELECT """ + common.DATE8_SQL.format(c="boarding_date") + """ AS boarding, batch_week FROM fact),
c AS (SELECT boarding, batch_week,
             strftime(boarding - (isodow(boarding) - 1) * INTERVAL 1 DAY, '%d')
             || strftime(boarding + (7 - isodow(boarding)) * INTERVAL 1 DAY, '%d%m%y') AS code
      FROM d WHERE boarding IS NOT NULL)
SELECT boarding, any_value(code) AS code, count(*) FILTER (WHERE batch_week = code) AS matches_batch
FROM c GROUP BY boarding"""
