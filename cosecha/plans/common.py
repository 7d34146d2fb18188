"""Shared inputs of the jobs: current raw rows, the fact table, the dimension, the sandbox
and the daily series, each built from the landed tables under one folder.

Each ``*_SQL`` constant here is an expected-result statement over the same tables (registered as
views under their table names) that states what the matching job returns; the tests run
it in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cosecha.operators import curation, formatting, raw, sandbox, series
from cosecha.session import ship_package, source_version, stored
from cosecha.sources import tables


def current_raw(spark: SparkSession, base_dir: str, keep: Column | None = None) -> DataFrame:
    """Rows of the latest load of every weekly batch (optionally pre-filtered)."""
    return raw.current_rows(tables.export_records(spark, base_dir), keep)


def fact(spark: SparkSession, base_dir: str, keep: Column | None = None) -> DataFrame:
    """The formatted fact table (chapters 07 and 08, typed, violations left out)."""
    return formatting.format_exports(current_raw(spark, base_dir, keep))


def dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The heading dimension conformed from the curation sheet."""
    dim, _ = curation.conform_dimension(tables.curation_sheet(spark, base_dir))
    return dim


def corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with remapped headings and parsed dates, unfiltered."""
    return sandbox.remap_headings(fact(spark, base_dir), dimension(spark, base_dir))


def analysis_sandbox(spark: SparkSession, base_dir: str, **bounds) -> DataFrame:
    """The sandbox with default (or given) bounds, written once per input version and
    bounds within an application; every sandbox job reads the written table. While it is
    built, the bounds are also pushed to the raw scan as a loose pre-filter."""
    key = (base_dir, input_version(spark, base_dir), tuple(sorted(bounds.items())))
    return stored(spark, "sandbox", key, lambda: _sandbox(spark, base_dir, **bounds))


def _sandbox(spark: SparkSession, base_dir: str, columns: Sequence[str] = sandbox.SANDBOX_COLUMNS,
             **bounds) -> DataFrame:
    pre = sandbox.raw_bounds(**{k: v for k, v in bounds.items() if k != "min_count"})
    return sandbox.build_sandbox(fact(spark, base_dir, pre), dimension(spark, base_dir), columns=columns, **bounds)


def daily(spark: SparkSession, base_dir: str, **bounds) -> DataFrame:
    """Dense daily ``usd_kg`` and ``net_weight`` series of every sandbox heading.

    Only the sandbox columns that series need are built, as most of a shipment is text. Series
    jobs run pandas stages on executors, so the package is shipped first.
    """
    ship_package(spark)
    return series.daily_series(_sandbox(spark, base_dir, series.SHIPMENT_COLUMNS, **bounds))


def input_version(spark: SparkSession, base_dir: str) -> tuple:
    """Version stamp of the tables the series are built from."""
    return source_version(spark, [tables.table_path(base_dir, t)
                                  for t in ("export_records", "curation_sheet")])


def stored_daily(spark: SparkSession, base_dir: str, **bounds) -> DataFrame:
    """The daily series, written once per input version and bounds within an application;
    every series, seasonality, decomposition and model job starts from this table."""
    key = (base_dir, input_version(spark, base_dir), tuple(sorted(bounds.items())))
    return stored(spark, "daily_series", key, lambda: daily(spark, base_dir, **bounds))


# --- expected-result SQL fragments (DuckDB dialect), composed by the query modules ------------

CURRENT_ROWS_CTE = """
current_rows AS (
    SELECT r.* FROM export_records r
    JOIN (SELECT batch_week, max(load_date) AS load_date
          FROM export_records GROUP BY batch_week) m
      ON r.batch_week = m.batch_week AND r.load_date = m.load_date
)"""

# Parsing helpers written as SQL macros-by-substitution.
PAD_SQL = ("CASE WHEN length(CAST({c} AS VARCHAR)) >= 10 THEN CAST({c} AS VARCHAR) "
           "ELSE lpad(CAST({c} AS VARCHAR), 10, '0') END")
DATE8_SQL = ("CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{8}}') "
             "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")
BATCH_END_SQL = ("CASE WHEN regexp_full_match(substr({c}, 3, 6), '[0-9]{{6}}') "
                 "THEN CAST(try_strptime('20' || substr({c}, 7, 2) || substr({c}, 5, 2) "
                 "|| substr({c}, 3, 2), '%Y%m%d') AS DATE) END")

FACT_CTE = CURRENT_ROWS_CTE + """,
in_scope AS (
    SELECT *, """ + PAD_SQL.format(c="part_nandi") + """ AS heading FROM current_rows
),
fact AS (
    SELECT heading,
           replace(ndoc, 'No Disponib', 'unknown') AS exp_id,
           CAST(vpesnet AS DECIMAL(14,3)) AS net_weight,
           CAST(vpesbru AS DECIMAL(14,3)) AS gross_weight,
           CAST(vfobserdol AS DECIMAL(11,3)) AS value_usd,
           cpaides AS country,
           CAST(femb AS VARCHAR) AS boarding_date,
           trim(replace(concat_ws(' ', dcom, dmer2, dmer3, dmer4, dmer5), 'NaN', '')) AS description,
           batch_week
    FROM in_scope
    WHERE (heading LIKE '07%' OR heading LIKE '08%')
      AND coalesce(abs(round(vpesnet, 3)) < 1e11, true)
      AND coalesce(abs(round(vpesbru, 3)) < 1e11, true)
      AND coalesce(abs(round(vfobserdol, 3)) < 1e8, true)
      AND coalesce(length(cpaides) <= 3, true)
)"""

DIMENSION_CTE = """
sheet AS (
    SELECT """ + PAD_SQL.format(c="trim(heading)") + """ AS heading,
           curated_description AS description,
           CASE WHEN mapped_to IS NOT NULL THEN """ + PAD_SQL.format(c="trim(mapped_to)") + """ END
               AS mapped_to
    FROM curation_sheet
),
dimension AS (
    SELECT * FROM sheet
    WHERE heading IN (SELECT heading FROM sheet GROUP BY heading HAVING count(*) = 1)
      AND coalesce(length(description) <= 150, true)
)"""

CORRECTED_CTE = FACT_CTE + "," + DIMENSION_CTE + """,
resolved AS (
    SELECT d1.heading AS source_heading,
           coalesce(d2.heading, d1.heading) AS heading,
           coalesce(d1.description, d2.description) AS description
    FROM dimension d1 LEFT JOIN dimension d2 ON d1.mapped_to = d2.heading
),
corrected AS (
    SELECT r.heading, r.description, f.description AS details, f.exp_id AS exporter_id,
           f.net_weight, f.gross_weight, f.value_usd, f.country,
           """ + DATE8_SQL.format(c="f.boarding_date") + """ AS boarding_date,
           f.batch_week
    FROM fact f LEFT JOIN resolved r ON f.heading = r.source_heading
)"""

SANDBOX_CTE = CORRECTED_CTE + """,
bounded AS (
    SELECT * FROM corrected
    WHERE year(boarding_date) >= 2017 AND value_usd >= 200 AND net_weight >= 100
),
sandbox AS (
    SELECT * FROM bounded
    WHERE heading IN (SELECT heading FROM bounded WHERE heading IS NOT NULL
                      GROUP BY heading HAVING count(*) >= 1000)
)"""

SERIES_CTE = SANDBOX_CTE + """,
daily AS (
    SELECT heading, boarding_date AS ds, count(*) AS n,
           CAST(sum(net_weight) AS DOUBLE) AS kg,
           sum(round_even(CAST(value_usd AS DOUBLE) / CAST(net_weight AS DOUBLE) * 1000, 0)) AS milli
    FROM sandbox GROUP BY heading, boarding_date
),
spans AS (SELECT heading, min(ds) AS lo, max(ds) AS hi FROM daily GROUP BY heading),
days AS (
    SELECT heading, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM spans
),
filled AS (
    SELECT d.heading, d.ds, coalesce(x.kg, 0) AS kg,
           last_value(round_even(x.milli / x.n, 0) / 1000 IGNORE NULLS) OVER (
               PARTITION BY d.heading ORDER BY d.ds
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
    FROM days d LEFT JOIN daily x ON d.heading = x.heading AND d.ds = x.ds
),
series AS (
    SELECT heading, 'net_weight' AS measure, ds, CAST(kg AS DOUBLE) AS y FROM filled
    UNION ALL
    SELECT heading, 'usd_kg' AS measure, ds, CAST(price AS DOUBLE) AS y FROM filled
)"""
