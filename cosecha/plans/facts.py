"""Jobs on the fact table: formatting, violations, remapping, the sandbox and retention."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.operators import formatting, history, profiling
from cosecha.plans import common
from cosecha.session import work_path
from cosecha.sources import tables

log = logging.getLogger(__name__)


def format_exports_historical(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Format every current raw row of chapters 07 and 08 into the typed fact table.

    The table is written (replacing an earlier run at ``out_dir``), rows breaking a
    declared type or length are quarantined beside it, and the written fact table is
    returned. The number of rows written is logged.
    """
    out_dir = out_dir or work_path(spark, "fact")
    report = formatting.write_fact(common.current_raw(spark, base_dir), out_dir)
    log.info("fact table written to %s: %s", out_dir, report)
    return formatting.read_fact(spark, out_dir)


def fact_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-scope current raw rows that cannot enter the fact table, one row per broken rule."""
    return formatting.fact_violations(common.current_raw(spark, base_dir))


def fact_history(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    """Fact rows of all loads, replaced ones too, with the time during which each was valid.

    Adds the loads that ``history_dir`` lacks; ``operators.history.facts_on`` reads the fact
    table as of any past day from there.
    """
    history_dir = history_dir or work_path(spark, "fact_history")
    log.info("loads added to the history: %d", history.append_history(tables.export_records(spark, base_dir), history_dir))
    return history.read_history(spark, history_dir)


def corrected_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact row with its remapped heading, curated description and parsed date."""
    return common.corrected(spark, base_dir)


def build_sandbox(spark: SparkSession, base_dir: str, view_name: str = "exports_sandbox",
                  **bounds) -> DataFrame:
    """The analysis sandbox, also registered as a temporary view named ``view_name``."""
    df = common.analysis_sandbox(spark, base_dir, **bounds)
    df.createOrReplaceTempView(view_name)
    return df


def year_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remapped fact rows per boarding year and their percentage of all rows."""
    return profiling.year_distribution(common.corrected(spark, base_dir))


def threshold_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of remapped fact rows each sandbox bound keeps on its own."""
    return profiling.threshold_retention(common.corrected(spark, base_dir))


def frequency_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rows and headings kept at several minimum rows per heading."""
    return profiling.frequency_retention(common.corrected(spark, base_dir))


def combined_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all fact rows that survive into the default sandbox."""
    return profiling.combined_retention(common.fact(spark, base_dir),
                                        common.analysis_sandbox(spark, base_dir))


FORMAT_EXPORTS_HISTORICAL_SQL = "WITH " + common.FACT_CTE + "\nSELECT * FROM fact"

FACT_HISTORY_SQL = """WITH loads AS (
    SELECT batch_week, load_date, lead(load_date) OVER (PARTITION BY batch_week ORDER BY load_date) AS known_until
    FROM (SELECT DISTINCT batch_week, load_date FROM export_records)
), """ + common.FACT_CTE.replace(common.CURRENT_ROWS_CTE, "current_rows AS (FROM export_records)").replace(
    "           batch_week\n", "           batch_week, load_date\n") + """
SELECT fact.* EXCLUDE (load_date), load_date AS known_from, known_until
FROM fact JOIN loads USING (batch_week, load_date)"""

FACT_VIOLATIONS_SQL = "WITH " + common.CURRENT_ROWS_CTE + """,
in_scope AS (
    SELECT *, """ + common.PAD_SQL.format(c="part_nandi") + """ AS heading FROM current_rows
),
scoped AS (SELECT * FROM in_scope WHERE heading LIKE '07%' OR heading LIKE '08%'),
reasons AS (
    SELECT heading, batch_week, vpesnet, vpesbru, vfobserdol, cpaides, 'net_weight_overflow' AS reason
    FROM scoped WHERE abs(round(vpesnet, 3)) >= 1e11
    UNION ALL
    SELECT heading, batch_week, vpesnet, vpesbru, vfobserdol, cpaides, 'gross_weight_overflow'
    FROM scoped WHERE abs(round(vpesbru, 3)) >= 1e11
    UNION ALL
    SELECT heading, batch_week, vpesnet, vpesbru, vfobserdol, cpaides, 'value_usd_overflow'
    FROM scoped WHERE abs(round(vfobserdol, 3)) >= 1e8
    UNION ALL
    SELECT heading, batch_week, vpesnet, vpesbru, vfobserdol, cpaides, 'country_too_long'
    FROM scoped WHERE length(cpaides) > 3
)
SELECT * FROM reasons"""

CORRECTED_EXPORTS_SQL = "WITH " + common.CORRECTED_CTE + "\nSELECT * FROM corrected"

BUILD_SANDBOX_SQL = "WITH " + common.SANDBOX_CTE + "\nSELECT * FROM sandbox"

YEAR_DISTRIBUTION_SQL = "WITH " + common.CORRECTED_CTE + """
SELECT CAST(year(boarding_date) AS INTEGER) AS year, count(*) AS rows,
       round(count(*) * 100.0 / (SELECT count(*) FROM corrected), 4) AS percent
FROM corrected GROUP BY 1"""

THRESHOLD_RETENTION_SQL = "WITH " + common.CORRECTED_CTE + """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE net_weight >= 100) / count(*) AS net_weight_fraction,
       count(*) FILTER (WHERE value_usd >= 200) / count(*) AS value_usd_fraction,
       count(*) FILTER (WHERE year(boarding_date) >= 2017) / count(*) AS year_fraction
FROM corrected"""

FREQUENCY_RETENTION_SQL = "WITH " + common.CORRECTED_CTE + """,
counts AS (SELECT heading, count(*) AS n FROM corrected WHERE heading IS NOT NULL GROUP BY heading),
grid AS (SELECT heading, n, unnest([10, 100, 1000, 10000]) AS min_count FROM counts)
SELECT CAST(min_count AS BIGINT) AS min_count,
       coalesce(sum(n) FILTER (WHERE n >= min_count), 0) / (SELECT count(*) FROM corrected)
           AS fraction,
       count(*) FILTER (WHERE n >= min_count) AS headings_kept,
       count(heading) AS headings_total
FROM grid GROUP BY min_count"""

COMBINED_RETENTION_SQL = "WITH " + common.SANDBOX_CTE + """
SELECT (SELECT count(*) FROM fact) AS fact_rows, (SELECT count(*) FROM sandbox) AS sandbox_rows,
       (SELECT count(*) FROM sandbox) / nullif((SELECT count(*) FROM fact), 0) AS fraction"""
