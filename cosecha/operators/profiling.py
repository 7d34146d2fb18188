"""Data-quality and distribution profiles of the raw zone and the fact table.

Every profile is one aggregation pass; shares divide by totals added up from its grouped
rows, whose shuffle Spark reuses, so the table is scanned once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosecha.functions import codes, dates
from cosecha.operators import sandbox as sandbox_ops
from cosecha.session import bounded_join

DEFAULT_FREQUENCY_THRESHOLDS = (10, 100, 1000, 10000)
VALUE_COUNT_COLUMNS = ("part_nandi", "tunifis", "cpaides", "dcom")


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


# --- fact-level profiles ------------------------------------------------------------------

def year_distribution(corrected: DataFrame) -> DataFrame:
    """Rows per boarding year (null year for unreadable dates) and percent of all rows,
    rounded to 4 decimals with halves away from zero."""
    per_year = corrected.groupBy(F.year("boarding_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = per_year.select(F.sum("rows")).scalar()
    return per_year.select("year", "rows", F.round(_share(F.col("rows"), total) * 100, 4)
                           .alias("percent"))


def threshold_retention(corrected: DataFrame, kg: float = sandbox_ops.DEFAULT_KG,
                        usd: float = sandbox_ops.DEFAULT_USD,
                        year: int = sandbox_ops.DEFAULT_YEAR) -> DataFrame:
    """Share of rows each inclusive bound keeps on its own; nulls fail but are counted."""
    n = F.count(F.lit(1))
    return corrected.agg(
        n.alias("rows"),
        _share(F.count_if(F.col("net_weight") >= kg), n).alias("net_weight_fraction"),
        _share(F.count_if(F.col("value_usd") >= usd), n).alias("value_usd_fraction"),
        _share(F.count_if(F.col("boarding_date") >= F.lit(dt.date(year, 1, 1))), n)
        .alias("year_fraction"),
    )


def frequency_retention(corrected: DataFrame,
                        thresholds: Sequence[int] = DEFAULT_FREQUENCY_THRESHOLDS) -> DataFrame:
    """For each minimum rows per heading: share of all rows kept, headings kept and
    headings in total. Works on per-heading counts, one row per product."""
    counts = corrected.groupBy("heading").agg(F.count(F.lit(1)).alias("rows"))
    named = F.col("heading").isNotNull()
    each = [F.struct(F.lit(int(t)).cast("long").alias("min_count"), F.coalesce(F.sum(F.when(kept, F.col("rows"))), F.lit(0)).alias("kept"),
                     F.count_if(kept).alias("headings_kept")) for t in thresholds for kept in [named & (F.col("rows") >= t)]]
    total = counts.agg(F.explode(F.array(*each)).alias("t"), F.sum("rows").alias("rows"), F.count_if(named).alias("headings_total"))
    return total.select("t.min_count", _share(F.col("t.kept"), F.col("rows")).alias("fraction"), "t.headings_kept", "headings_total")


def combined_retention(fact: DataFrame, box: DataFrame) -> DataFrame:
    """Fact rows, sandbox rows and their ratio, counted in one union pass."""
    tagged = fact.select(F.lit(1).alias("f"), F.lit(0).alias("s")).unionByName(
        box.select(F.lit(0).alias("f"), F.lit(1).alias("s")))
    agg = tagged.agg(F.sum("f").cast("long").alias("fact_rows"),
                     F.sum("s").cast("long").alias("sandbox_rows"))
    return agg.select(
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("sandbox_rows", F.lit(0)).alias("sandbox_rows"),
        _share(F.col("sandbox_rows"), F.nullif(F.col("fact_rows"), F.lit(0))).alias("fraction"),
    )


# --- raw-zone profiles --------------------------------------------------------------------

def value_counts(raw: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Rows per distinct non-null value of each column, values as text."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])).alias("p")
    long = raw.select(pairs).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def value_histogram(raw: DataFrame, column: str = "vpesnet", width: float = 100,
                    limit: float | None = 5000) -> DataFrame:
    """Fixed-width bins from zero over non-negative values below ``limit``; shares are of
    all rows, including nulls and values at or above the limit."""
    v = F.col(column)
    inside = v.isNotNull() & (v >= 0)
    if limit is not None:
        inside = inside & (v < limit)
    binned = raw.select(F.when(inside, F.floor(v / width)).alias("bin"))
    per_bin = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    total = per_bin.select(F.sum("rows")).scalar()
    return per_bin.select(
        "bin", (F.col("bin") * F.lit(float(width))).cast("double").alias("bin_start"), "rows",
        _share(F.col("rows"), total).alias("share"),
    ).where(F.col("bin").isNotNull()).drop("bin")


def _mismatch() -> Column:
    return ~F.coalesce(F.col("vpesnet") == F.col("qunifis"), F.lit(False))


def quantity_mismatch(raw: DataFrame) -> DataFrame:
    """Rows whose quantity differs from net weight (a null on either side differs)."""
    n = F.count(F.lit(1))
    m = F.count_if(_mismatch())
    return raw.agg(n.alias("rows"), m.alias("mismatches"), _share(m, n).alias("fraction"))


def ambiguous_ids(raw: DataFrame) -> DataFrame:
    """Exporter ids seen under more than one exact name, with the number of distinct ids.

    Distinct ``(id, name)`` pairs are aggregated first, so a large exporter's rows are
    combined map-side before the shuffle.
    """
    named = raw.where(F.col("ndoc").isNotNull())
    per_id = named.groupBy("ndoc").agg(F.count_distinct("dnombre").alias("names"))
    # Reading ``names`` keeps both aggregates alike, so Spark shuffles the ids once for both.
    ids_total = per_id.select(F.count_if(F.col("names") >= 0)).scalar()
    return per_id.where(F.col("names") >= 2).select(
        "ndoc", F.col("names").cast("long").alias("names"), ids_total.alias("ids_total"))


def anonymous_share(raw: DataFrame) -> DataFrame:
    """Shipments whose exporter id is the undisclosed sentinel, and their share."""
    n = F.count(F.lit(1))
    a = F.count_if(F.col("ndoc") == codes.UNDISCLOSED_EXPORTER)
    return raw.agg(n.alias("rows"), a.alias("anonymous"), _share(a, n).alias("fraction"))


def missing_identity_predicate() -> Column:
    """Exporter id or name null or the literal text ``NaN`` (the sentinel is not missing)."""
    return (F.col("ndoc").isNull() | (F.col("ndoc") == "NaN")
            | F.col("dnombre").isNull() | (F.col("dnombre") == "NaN"))


def table_profile(raw: DataFrame) -> DataFrame:
    """Rows and columns of the whole table (scope ``all``) and of every batch."""
    ncols = len(raw.columns)
    per_batch = raw.groupBy("batch_week").agg(F.count(F.lit(1)).alias("rows"))
    rolled = per_batch.select(
        F.explode(F.array(F.struct(F.col("batch_week").alias("scope"), F.col("rows")),
                          F.struct(F.lit("all").alias("scope"), F.col("rows")))).alias("s"))
    # The whole table has a row even if it is empty.
    rolled = rolled.unionByName(raw.sparkSession.range(1).select(
        F.struct(F.lit("all").alias("scope"), F.lit(0).cast("long").alias("rows")).alias("s")))
    return rolled.groupBy("s.scope").agg(F.sum("s.rows").cast("long").alias("rows")).select(
        "scope", "rows", F.lit(ncols).alias("columns"))


def batch_checks(raw: DataFrame) -> DataFrame:
    """One row per batch with the counts behind the late-row and quality reports."""
    boarding = dates.parse_yyyymmdd("femb")
    end = dates.batch_end("batch_week")
    start = F.date_sub(end, 6)
    regular = boarding.isNotNull() & boarding.between(start, end)
    outdated = boarding.isNotNull() & ~F.coalesce(boarding.between(start, end), F.lit(False))
    return raw.groupBy("batch_week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(regular, F.lit(False))).alias("regular"),
        F.count_if(outdated).alias("outdated"),
        F.count_if(boarding.isNull()).alias("unreadable_date"),
        F.count_if(F.col("ndoc") == codes.UNDISCLOSED_EXPORTER).alias("anonymous"),
        F.count_if(missing_identity_predicate()).alias("missing_identity"),
        F.count_if(_mismatch()).alias("quantity_mismatch"),
        F.count_if(F.col("vpesnet") == 0).alias("zero_weight"),
        F.count_if(~F.coalesce(codes.chapter_predicate("part_nandi"), F.lit(False)))
        .alias("out_of_scope"),
    )


def late_rows(raw: DataFrame) -> DataFrame:
    """Per batch: rows boarded within its week, outside it, and with unreadable dates."""
    checks = batch_checks(raw)
    end = dates.batch_end("batch_week")
    return checks.select(
        "batch_week", F.date_sub(end, 6).alias("batch_start"), end.alias("batch_end"),
        "regular", "outdated", F.col("unreadable_date").alias("unreadable"))


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """One data-quality line per batch combining all raw checks."""
    return batch_checks(raw).select(
        "batch_week", "rows", "anonymous", "missing_identity", "unreadable_date", "outdated",
        "quantity_mismatch", "zero_weight", "out_of_scope")


def latest_batch(raw: DataFrame) -> DataFrame:
    """Rows of the batch with the greatest decoded end date (ties: greatest code)."""
    batches = raw.select("batch_week").distinct().withColumn("end", dates.batch_end("batch_week"))
    top = batches.agg(F.max_by("batch_week", F.struct("end", "batch_week")).alias("batch_week"))
    return bounded_join(raw, top, "batch_week", "left_semi")
