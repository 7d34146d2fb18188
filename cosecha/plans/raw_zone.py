"""Jobs on the raw zone: batch decoding, per-batch counts and data-quality profiles.

Every job works on the current rows (latest load of each weekly batch) unless it says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.functions import codes, dates
from cosecha.operators import profiling, raw
from cosecha.plans import common
from cosecha.plans.common import BATCH_END_SQL, CURRENT_ROWS_CTE, DATE8_SQL, PAD_SQL
from cosecha.sources import tables


def rows_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each current weekly batch, keyed by its decoded end date."""
    cur = common.current_raw(spark, base_dir)
    return cur.groupBy("batch_week").agg(F.count(F.lit(1)).alias("rows")).select(
        "batch_week", dates.batch_end("batch_week").alias("batch_end"), "rows")


def rows_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each current batch per boarding day; unreadable dates share a null day."""
    cur = common.current_raw(spark, base_dir)
    return cur.groupBy("batch_week", dates.parse_yyyymmdd("femb").alias("boarding")).agg(
        F.count(F.lit(1)).alias("rows"))


def parse_boarding_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw boarding value with its parsed date, year and row count."""
    cur = common.current_raw(spark, base_dir)
    per_value = cur.groupBy("femb").agg(F.count(F.lit(1)).alias("rows"))
    boarding = dates.parse_yyyymmdd("femb")
    return per_value.select("femb", boarding.alias("boarding"),
                            F.year(boarding).alias("year"), "rows")


def batch_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct batch code decoded into its Monday and Sunday."""
    codes = tables.export_records(spark, base_dir).select("batch_week").distinct()
    end = dates.batch_end("batch_week")
    start = F.date_sub(end, 6)
    return codes.select(
        "batch_week", start.alias("batch_start"), end.alias("batch_end"),
        F.when(end.isNotNull(),
               F.substring("batch_week", 1, 2) == F.date_format(start, "dd")).alias("consistent"))


def batch_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed load: rows, unreadable boarding dates and whether it is current."""
    return raw.load_report(tables.export_records(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every value of the code, unit, country and description columns."""
    return profiling.value_counts(common.current_raw(spark, base_dir))


def heading_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many in-scope product codes have how many current shipments, in bins of 50,000,
    of 1,000 (codes under 50,000) and of 50 (codes under 1,000)."""
    rows = common.current_raw(spark, base_dir, codes.chapter_predicate("part_nandi"))
    counts = rows.groupBy(codes.normalize_code("part_nandi").alias("heading")).agg(F.count("*").alias("n"))
    views = F.array(*(F.struct(F.lit(w).alias("width"), F.lit(below).alias("below"))
                      for w, below in ((50_000, None), (1_000, 50_000), (50, 1_000))))
    binned = counts.select("n", F.explode(views).alias("v")).where(F.col("v.below").isNull() | (F.col("n") < F.col("v.below")))
    return binned.groupBy(F.col("v.width").alias("width"), (F.col("n") - F.col("n") % F.col("v.width")).alias("bin_start")).agg(
        F.count("*").alias("headings"))


def value_histogram(spark: SparkSession, base_dir: str, column: str = "vpesnet",
                    width: float = 100, limit: float | None = 5000) -> DataFrame:
    """Fixed-width histogram of a raw numeric column with shares of all rows."""
    return profiling.value_histogram(common.current_raw(spark, base_dir), column, width, limit)


def quantity_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose declared quantity differs from their net weight."""
    return profiling.quantity_mismatch(common.current_raw(spark, base_dir))


def ambiguous_exporter_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exporter ids that appear under more than one name."""
    return profiling.ambiguous_ids(common.current_raw(spark, base_dir))


def anonymous_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments with the undisclosed-exporter sentinel and their share."""
    return profiling.anonymous_share(common.current_raw(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of the raw zone and of every batch."""
    return profiling.table_profile(common.current_raw(spark, base_dir))


def missing_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose exporter id or name is null or the text ``NaN``."""
    return common.current_raw(spark, base_dir).where(profiling.missing_identity_predicate())


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: regular, outdated and unreadable boarding dates."""
    return profiling.late_rows(common.current_raw(spark, base_dir))


def raw_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One data-quality line per current batch."""
    return profiling.raw_quality_report(common.current_raw(spark, base_dir))


def latest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the most recent weekly batch, judged by decoded end date."""
    return profiling.latest_batch(common.current_raw(spark, base_dir))


# --- expected-result SQL ------------------------------------------------------------------------

RAW_COLUMNS_SQL = ", ".join(tables.RAW_COLUMN_NAMES)

ROWS_PER_BATCH_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT batch_week, """ + BATCH_END_SQL.format(c="batch_week") + """ AS batch_end, count(*) AS rows
FROM current_rows GROUP BY batch_week"""

ROWS_PER_DAY_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT batch_week, """ + DATE8_SQL.format(c="femb") + """ AS boarding, count(*) AS rows
FROM current_rows GROUP BY ALL"""

PARSE_BOARDING_DATE_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT femb, """ + DATE8_SQL.format(c="femb") + """ AS boarding,
       CAST(year(""" + DATE8_SQL.format(c="femb") + """) AS INTEGER) AS year, count(*) AS rows
FROM current_rows GROUP BY femb"""

BATCH_BOUNDS_SQL = """
WITH codes AS (SELECT DISTINCT batch_week FROM export_records),
d AS (SELECT batch_week, """ + BATCH_END_SQL.format(c="batch_week") + """ AS batch_end FROM codes)
SELECT batch_week, CAST(batch_end - INTERVAL 6 DAY AS DATE) AS batch_start, batch_end,
       CASE WHEN batch_end IS NOT NULL
            THEN substr(batch_week, 1, 2) = strftime(batch_end - INTERVAL 6 DAY, '%d') END AS consistent
FROM d"""

BATCH_INGEST_REPORT_SQL = """
SELECT batch_week, load_date, """ + BATCH_END_SQL.format(c="batch_week") + """ AS batch_end,
       count(*) AS rows,
       count(*) FILTER (WHERE """ + DATE8_SQL.format(c="femb") + """ IS NULL) AS bad_dates,
       load_date = max(load_date) OVER (PARTITION BY batch_week) AS current
FROM export_records GROUP BY batch_week, load_date"""

VALUE_COUNTS_SQL = "WITH " + CURRENT_ROWS_CTE + """,
long AS (
    SELECT 'part_nandi' AS column_name, CAST(part_nandi AS VARCHAR) AS value FROM current_rows
    UNION ALL SELECT 'tunifis', tunifis FROM current_rows
    UNION ALL SELECT 'cpaides', cpaides FROM current_rows
    UNION ALL SELECT 'dcom', dcom FROM current_rows
)
SELECT column_name, value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY ALL"""

VALUE_HISTOGRAM_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT CAST(floor(vpesnet / 100) * 100 AS DOUBLE) AS bin_start, count(*) AS rows,
       count(*) / (SELECT count(*) FROM current_rows) AS share
FROM current_rows WHERE vpesnet >= 0 AND vpesnet < 5000 GROUP BY 1"""

QUANTITY_MISMATCH_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(vpesnet = qunifis, false)) AS mismatches,
       count(*) FILTER (WHERE NOT coalesce(vpesnet = qunifis, false)) / count(*) AS fraction
FROM current_rows"""

AMBIGUOUS_EXPORTER_IDS_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT ndoc, count(DISTINCT dnombre) AS names,
       (SELECT count(DISTINCT ndoc) FROM current_rows) AS ids_total
FROM current_rows WHERE ndoc IS NOT NULL AND dnombre IS NOT NULL
GROUP BY ndoc HAVING count(DISTINCT dnombre) >= 2"""

ANONYMOUS_SHARE_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT count(*) AS rows, count(*) FILTER (WHERE ndoc = 'No Disponib') AS anonymous,
       count(*) FILTER (WHERE ndoc = 'No Disponib') / count(*) AS fraction
FROM current_rows"""

TABLE_PROFILE_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT 'all' AS scope, count(*) AS rows, 18 AS columns FROM current_rows
UNION ALL
SELECT batch_week, count(*), 18 FROM current_rows GROUP BY batch_week"""

MISSING_IDENTITY_SQL = "WITH " + CURRENT_ROWS_CTE + """
SELECT """ + RAW_COLUMNS_SQL + """ FROM current_rows
WHERE ndoc IS NULL OR ndoc = 'NaN' OR dnombre IS NULL OR dnombre = 'NaN'"""

_BATCH_CHECKS_CTE = CURRENT_ROWS_CTE + """,
checked AS (
    SELECT *, """ + DATE8_SQL.format(c="femb") + """ AS boarding,
           """ + BATCH_END_SQL.format(c="batch_week") + """ AS b_end,
           """ + PAD_SQL.format(c="part_nandi") + """ AS heading
    FROM current_rows
)"""

LATE_ROWS_SQL = "WITH " + _BATCH_CHECKS_CTE + """
SELECT batch_week, CAST(any_value(b_end) - INTERVAL 6 DAY AS DATE) AS batch_start,
       any_value(b_end) AS batch_end,
       count(*) FILTER (WHERE boarding BETWEEN b_end - INTERVAL 6 DAY AND b_end) AS regular,
       count(*) FILTER (WHERE boarding IS NOT NULL
                        AND NOT coalesce(boarding BETWEEN b_end - INTERVAL 6 DAY AND b_end, false))
           AS outdated,
       count(*) FILTER (WHERE boarding IS NULL) AS unreadable
FROM checked GROUP BY batch_week"""

RAW_QUALITY_REPORT_SQL = "WITH " + _BATCH_CHECKS_CTE + """
SELECT batch_week, count(*) AS rows,
       count(*) FILTER (WHERE ndoc = 'No Disponib') AS anonymous,
       count(*) FILTER (WHERE ndoc IS NULL OR ndoc = 'NaN' OR dnombre IS NULL OR dnombre = 'NaN')
           AS missing_identity,
       count(*) FILTER (WHERE boarding IS NULL) AS unreadable_date,
       count(*) FILTER (WHERE boarding IS NOT NULL
                        AND NOT coalesce(boarding BETWEEN b_end - INTERVAL 6 DAY AND b_end, false))
           AS outdated,
       count(*) FILTER (WHERE NOT coalesce(vpesnet = qunifis, false)) AS quantity_mismatch,
       count(*) FILTER (WHERE vpesnet = 0) AS zero_weight,
       count(*) FILTER (WHERE part_nandi IS NULL OR NOT (heading LIKE '07%' OR heading LIKE '08%'))
           AS out_of_scope
FROM checked GROUP BY batch_week"""

LATEST_BATCH_SQL = "WITH " + CURRENT_ROWS_CTE + """,
ends AS (SELECT DISTINCT batch_week, """ + BATCH_END_SQL.format(c="batch_week") + """ AS e
         FROM current_rows),
top AS (SELECT batch_week FROM ends ORDER BY e DESC NULLS LAST, batch_week DESC LIMIT 1)
SELECT """ + RAW_COLUMNS_SQL + """ FROM current_rows WHERE batch_week IN (SELECT batch_week FROM top)"""

HEADING_COUNT_HISTOGRAM_SQL = "WITH " + common.CURRENT_ROWS_CTE + """,
headings AS (SELECT """ + common.PAD_SQL.format(c="part_nandi") + """ AS heading, count(*) AS n FROM current_rows GROUP BY 1),
scoped AS (SELECT n FROM headings WHERE heading LIKE '07%' OR heading LIKE '08%'),
views AS (SELECT 50000 AS width, n FROM scoped UNION ALL SELECT 1000, n FROM scoped WHERE n < 50000
          UNION ALL SELECT 50, n FROM scoped WHERE n < 1000)
SELECT CAST(width AS INTEGER) AS width, n // width * width AS bin_start, count(*) AS headings FROM views GROUP BY 1, 2"""
