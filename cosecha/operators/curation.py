"""Product-code curation: nomenclature parsing, candidate labels and the heading dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cosecha.functions import codes

# Field names of the tariff nomenclature, in file order.
NOMENCLATURE_FIELDS = [
    "partida", "descrip", "adval", "igv", "isc", "seguro", "cuode", "ciiu", "finicio", "ffinal",
]

# Longest description the heading dimension stores.
DESCRIPTION_MAX_LENGTH = 150


def parse_nomenclature(lines: DataFrame) -> DataFrame:
    """Split raw nomenclature lines ``(line_no, line)`` into the ten named fields.

    The header (line 1) is skipped. Trailing tabs and newlines are removed, the line is
    split on tabs and blank fields are dropped, so later fields shift left; missing
    fields are null and extra fields are ignored. Kept fields are not trimmed.
    """
    body = lines.where(F.col("line_no") != 1)
    stripped = F.regexp_replace("line", "[\\t\\n]+$", "")
    fields = F.filter(F.split(stripped, "\\t"), lambda x: ~codes.is_blank(x))
    return body.select(
        "line_no",
        *[F.get(fields, i).alias(name) for i, name in enumerate(NOMENCLATURE_FIELDS)],
    )


def code_labels(nomenclature: DataFrame) -> DataFrame:
    """Distinct ``(heading, label)`` pairs of the nomenclature with a cleaned label."""
    return (nomenclature.where(F.col("descrip").isNotNull())
            .select(F.col("partida").alias("heading"), "descrip").distinct()
            .select("heading", codes.clean_label("descrip").alias("label")))


def merge_labels(labels: DataFrame) -> DataFrame:
    """One row per heading: its cleaned labels sorted by code point and joined by spaces.

    Labels that are equal after cleaning are all kept. A heading has at most a few
    labels (one per validity period), so the collected list stays small.
    """
    return labels.groupBy("heading").agg(
        F.array_join(F.array_sort(F.collect_list("label")), " ").alias("merged_description"))


def heading_candidates(in_scope_headings: DataFrame, nomenclature: DataFrame) -> DataFrame:
    """The curation sheet: each observed heading with its merged labels (null if none)
    and empty ``curated_description`` and ``mapped_to`` columns for a person to fill."""
    merged = merge_labels(code_labels(nomenclature))
    return (in_scope_headings.join(merged, "heading", "left")
            .select("heading", "merged_description",
                    F.lit(None).cast("string").alias("curated_description"),
                    F.lit(None).cast("string").alias("mapped_to")))


def conform_dimension(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn a curated sheet into the heading dimension and a quarantine table.

    Codes are trimmed and zero-padded to ten characters (never truncated). A heading that
    occurs in more than one row breaks the key and all its rows are quarantined; so is a
    description over 150 characters. ``mapped_to`` targets are kept as given.
    Returns ``(dimension, quarantine)``; the quarantine has a ``reason`` column.
    """
    padded = sheet.select(
        codes.normalize_code(F.trim("heading")).alias("heading"),
        F.col("curated_description").alias("description"),
        F.when(F.col("mapped_to").isNotNull(),
               codes.normalize_code(F.trim("mapped_to"))).alias("mapped_to"),
    )
    reason = (F.when(F.count(F.lit(1)).over(Window.partitionBy("heading")) > 1,
                     F.lit("duplicate_key"))
              .when(F.length("description") > DESCRIPTION_MAX_LENGTH,
                    F.lit("description_too_long")))
    checked = padded.withColumn("reason", reason)
    dimension = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull())
    return dimension, quarantine


def unseen_headings(headings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Headings not yet in the dimension, for the incremental curation sheet."""
    return headings.join(dimension.select("heading"), "heading", "left_anti")
