"""Jobs on product codes: the nomenclature, the curation sheet and the heading dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.functions import codes
from cosecha.operators import curation, formatting, links
from cosecha.plans import common
from cosecha.session import materialize, path_exists, work_path
from cosecha.sources import sheets, tables

log = logging.getLogger(__name__)

NOMENCLATURE_FILE = "headings.parquet"


def ingest_nomenclature(spark: SparkSession, base_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Parse the raw nomenclature lines into named fields, write them as a table and
    append a load-log row; returns the written table."""
    out_dir = out_dir or work_path(spark, "nomenclature")
    parsed = curation.parse_nomenclature(tables.tariff_lines(spark, base_dir))
    parsed.write.mode("overwrite").parquet(f"{out_dir}/table")
    entry = spark.range(1).select(
        F.lit(NOMENCLATURE_FILE).alias("filename"), F.lit("historical").alias("context"),
        F.current_date().alias("date"), F.lit(f"{out_dir}/table").alias("folder"))
    entry.write.mode("append").parquet(f"{out_dir}/load_log")
    return spark.read.schema(parsed.schema).parquet(f"{out_dir}/table")


def nomenclature_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many codes occur once, twice, ... in the parsed nomenclature."""
    parsed = curation.parse_nomenclature(tables.tariff_lines(spark, base_dir))
    per_code = parsed.where(F.col("partida").isNotNull()).groupBy("partida").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return per_code.groupBy("occurrences").agg(F.count(F.lit(1)).alias("codes"))


def in_scope_headings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct zero-padded in-scope headings of the current raw rows."""
    cur = formatting.in_scope(common.current_raw(spark, base_dir))
    return cur.select(codes.normalize_code("part_nandi").alias("heading")).distinct()


def distinct_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct zero-padded in-scope tariff codes of the current raw rows, each with the
    number of distinct codes (the same on every row)."""
    headings = in_scope_headings(spark, base_dir)
    total = headings.select(F.count(F.lit(1))).scalar()
    return headings.select("heading", total.alias("codes"))


def build_heading_candidates(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             incremental: bool = False) -> DataFrame | None:
    """Write the curation sheet of in-scope headings with their merged labels.

    In incremental mode only headings absent from the current dimension are listed, and
    nothing is written when there are none (``None`` is returned). Otherwise the written
    sheet is read back and returned.
    """
    out_dir = out_dir or work_path(spark, "curation_sheet")
    headings = in_scope_headings(spark, base_dir)
    if incremental:
        headings = curation.unseen_headings(headings, common.dimension(spark, base_dir))
    nomenclature = curation.parse_nomenclature(tables.tariff_lines(spark, base_dir))
    sheet = curation.heading_candidates(headings, nomenclature)
    if incremental and sheet.isEmpty():
        log.info("no new headings; curation sheet not written")
        return None
    sheets.write_sheet(sheet, out_dir)
    return sheets.read_curation_sheet(spark, out_dir)


def import_heading_dimension(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             sheet_path: str | None = None) -> DataFrame:
    """Conform the curated sheet into the heading dimension, quarantining rows that break
    the key or the description length; both are written and the dimension is returned.

    ``sheet_path`` names the multi-line CSV sheet as edited; without it the sheet comes from
    the table ``curation_sheet``. The rows loaded and quarantined are logged.
    """
    out_dir = out_dir or work_path(spark, "dimension")
    dim, quarantine = curation.conform_dimension(
        tables.curation_sheet(spark, base_dir) if sheet_path is None
        else sheets.read_curation_sheet(spark, sheet_path))
    dim.write.mode("overwrite").parquet(f"{out_dir}/dimension")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    written = spark.read.schema(dim.schema).parquet(f"{out_dir}/dimension")
    log.info("heading dimension: %d rows loaded, %d quarantined", written.count(),
             spark.read.schema(quarantine.schema).parquet(f"{out_dir}/quarantine").count())
    return written


def heading_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each curated product code ends up when its mappings are followed to the end, to
    find codes mapped in circles or to codes that were never curated."""
    return links.follow_mappings(common.dimension(spark, base_dir))


def new_heading_sheet(spark: SparkSession, base_dir: str, dimension: DataFrame, out_dir: str) -> DataFrame:
    """Product codes not yet in ``dimension`` with their merged labels, also written to
    ``out_dir`` as the CSV sheet a person edits; nothing is written if there are none."""
    nomenclature = curation.parse_nomenclature(tables.tariff_lines(spark, base_dir))
    unseen = curation.unseen_headings(in_scope_headings(spark, base_dir), dimension)
    sheet = materialize(curation.heading_candidates(unseen, nomenclature), spark, "new-headings")
    if not sheet.isEmpty():
        sheets.write_sheet(sheet, out_dir)
    return sheet


def append_curated_headings(spark: SparkSession, proposed: DataFrame, edited_dir: str, dimension_dir: str) -> DataFrame:
    """Append the valid rows of an edited CSV sheet to the heading dimension.

    Reads and writes ``dimension_dir/dimension``; rejected rows go to
    ``dimension_dir/quarantine`` with the reason. Codes that the dimension holds already are
    left alone, as are rows in quarantine, so a second run appends nothing. Returns for every ``proposed`` code whether
    it was ``loaded``, ``quarantined`` or ``uncurated`` (missing from the edited sheet).
    """
    valid, rejected = curation.conform_dimension(sheets.read_curation_sheet(spark, edited_dir))
    held = spark.read.schema(valid.schema).parquet(f"{dimension_dir}/dimension").select("heading")
    valid = materialize(valid.join(held, "heading", "left_anti"), spark, "curated")
    rejected = materialize(rejected.join(held, "heading", "left_anti"), spark, "rejected")
    unlisted = rejected
    if path_exists(spark, f"{dimension_dir}/quarantine"):
        # Each row counts, so one rejected twice is listed twice, but not again by the next run.
        listed = spark.read.schema(rejected.schema).parquet(f"{dimension_dir}/quarantine")
        unlisted = materialize(rejected.exceptAll(listed), spark, "unlisted")
    for rows, name in ((valid, "dimension"), (unlisted, "quarantine")):
        if not rows.isEmpty():
            rows.write.mode("append").parquet(f"{dimension_dir}/{name}")
    log.info("new headings: %d rows loaded, %d quarantined", valid.count(), rejected.count())
    outcome = valid.withColumn("status", F.lit("loaded")).unionByName(
        rejected.select("heading").distinct().withColumn("status", F.lit("quarantined")), allowMissingColumns=True)
    return proposed.select("heading", "merged_description").join(outcome, "heading", "left").select(
        "heading", "merged_description", F.coalesce("status", F.lit("uncurated")).alias("status"), "description", "mapped_to")


# --- expected-result SQL ------------------------------------------------------------------------

_PARSED_CTE = """
parsed AS (
    SELECT line_no, list_filter(string_split(regexp_replace(line, '[\\t\\n]+$', ''), chr(9)),
                                lambda x: regexp_matches(x, '[^\\s\\p{Z}\\x{1c}-\\x{1f}\\x{85}]')) AS f
    FROM tariff_lines WHERE line_no <> 1
),
nomenclature AS (
    SELECT line_no, f[1] AS partida, f[2] AS descrip, f[3] AS adval, f[4] AS igv, f[5] AS isc,
           f[6] AS seguro, f[7] AS cuode, f[8] AS ciiu, f[9] AS finicio, f[10] AS ffinal
    FROM parsed
)"""

INGEST_NOMENCLATURE_SQL = "WITH " + _PARSED_CTE + "\nSELECT * FROM nomenclature"

NOMENCLATURE_KEY_PROFILE_SQL = "WITH " + _PARSED_CTE + """,
per_code AS (SELECT partida, count(*) AS occurrences FROM nomenclature
             WHERE partida IS NOT NULL GROUP BY partida)
SELECT occurrences, count(*) AS codes FROM per_code GROUP BY occurrences"""

BUILD_HEADING_CANDIDATES_SQL = "WITH " + common.CURRENT_ROWS_CTE + "," + _PARSED_CTE + """,
headings AS (
    SELECT DISTINCT """ + common.PAD_SQL.format(c="part_nandi") + """ AS heading FROM current_rows
),
scoped AS (SELECT heading FROM headings WHERE heading LIKE '07%' OR heading LIKE '08%'),
pairs AS (SELECT DISTINCT partida, descrip FROM nomenclature WHERE descrip IS NOT NULL),
cleaned AS (
    SELECT partida AS heading,
           regexp_replace(regexp_replace(descrip, '[\\s\\p{Z}\\x{1c}-\\x{1f}\\x{85}]+', ' ', 'g'),
                          '^[-\\s\\p{Z}]+', '') AS c
    FROM pairs
),
labels AS (
    SELECT heading, CASE WHEN ends_with(c, '.') THEN c ELSE c || '.' END AS label FROM cleaned
),
merged AS (
    SELECT heading, string_agg(label, ' ' ORDER BY label COLLATE "C") AS merged_description
    FROM labels GROUP BY heading
)
SELECT s.heading, m.merged_description, CAST(NULL AS VARCHAR) AS curated_description,
       CAST(NULL AS VARCHAR) AS mapped_to
FROM scoped s LEFT JOIN merged m ON s.heading = m.heading"""

DISTINCT_CODES_SQL = "WITH " + common.CURRENT_ROWS_CTE + """,
headings AS (
    SELECT DISTINCT """ + common.PAD_SQL.format(c="part_nandi") + """ AS heading FROM current_rows
),
scoped AS (SELECT heading FROM headings WHERE heading LIKE '07%' OR heading LIKE '08%')
SELECT heading, (SELECT count(*) FROM scoped) AS codes FROM scoped"""

IMPORT_HEADING_DIMENSION_SQL = "WITH " + common.DIMENSION_CTE + "\nSELECT * FROM dimension"
