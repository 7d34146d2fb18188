"""Raw-zone, fact and sandbox jobs compared with their expected-result SQL at sf0.01."""

from __future__ import annotations

import pytest

from cosecha import session
from cosecha.operators import formatting, raw, sandbox
from cosecha.operators.series import SHIPMENT_COLUMNS
from cosecha.plans import common, facts, raw_zone, series
from tests.oracle import assert_matches

CASES = [
    (raw_zone.rows_per_batch, raw_zone.ROWS_PER_BATCH_SQL),
    (raw_zone.rows_per_day, raw_zone.ROWS_PER_DAY_SQL),
    (raw_zone.parse_boarding_date, raw_zone.PARSE_BOARDING_DATE_SQL),
    (raw_zone.batch_bounds, raw_zone.BATCH_BOUNDS_SQL),
    (raw_zone.batch_ingest_report, raw_zone.BATCH_INGEST_REPORT_SQL),
    (raw_zone.value_counts, raw_zone.VALUE_COUNTS_SQL),
    (raw_zone.value_histogram, raw_zone.VALUE_HISTOGRAM_SQL),
    (raw_zone.quantity_mismatch, raw_zone.QUANTITY_MISMATCH_SQL),
    (raw_zone.ambiguous_exporter_ids, raw_zone.AMBIGUOUS_EXPORTER_IDS_SQL),
    (raw_zone.anonymous_share, raw_zone.ANONYMOUS_SHARE_SQL),
    (raw_zone.table_profile, raw_zone.TABLE_PROFILE_SQL),
    (raw_zone.missing_identity, raw_zone.MISSING_IDENTITY_SQL),
    (raw_zone.late_rows, raw_zone.LATE_ROWS_SQL),
    (raw_zone.raw_quality_report, raw_zone.RAW_QUALITY_REPORT_SQL),
    (raw_zone.latest_batch, raw_zone.LATEST_BATCH_SQL),
    (facts.format_exports_historical, facts.FORMAT_EXPORTS_HISTORICAL_SQL),
    (facts.fact_violations, facts.FACT_VIOLATIONS_SQL),
    (facts.corrected_exports, facts.CORRECTED_EXPORTS_SQL),
    (facts.build_sandbox, facts.BUILD_SANDBOX_SQL),
    (facts.year_distribution, facts.YEAR_DISTRIBUTION_SQL),
    (facts.threshold_retention, facts.THRESHOLD_RETENTION_SQL),
    (facts.frequency_retention, facts.FREQUENCY_RETENTION_SQL),
    (facts.combined_retention, facts.COMBINED_RETENTION_SQL),
    (series.daily_series, series.DAILY_SERIES_SQL),
    (series.heading_rows, series.HEADING_ROWS_SQL),
    (series.available_headings, series.AVAILABLE_HEADINGS_SQL),
    (series.series_catalog, series.SERIES_CATALOG_SQL),
    (series.weekly_rollup, series.WEEKLY_ROLLUP_SQL),
    (series.keyword_series, series.KEYWORD_SERIES_SQL),
    (series.keyword_daily_series, series.KEYWORD_DAILY_SERIES_SQL),
    (raw_zone.heading_count_histogram, raw_zone.HEADING_COUNT_HISTOGRAM_SQL),
    (series.shipment_unit_price, series.SHIPMENT_UNIT_PRICE_SQL),
    (series.iqr_filter_series, series.IQR_FILTER_SERIES_SQL),
    (series.difference_series, series.DIFFERENCE_SERIES_SQL),
    (series.integrate_series, series.INTEGRATE_SERIES_SQL),
    (series.horizon_shift, series.HORIZON_SHIFT_SQL),
    (series.chrono_split, series.CHRONO_SPLIT_SQL),
    (series.signed_log_transform, series.SIGNED_LOG_TRANSFORM_SQL),
    (series.autocorrelation, series.AUTOCORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001, rel=1e-7, abs_=1e-6)


@pytest.mark.parametrize("job", [facts.year_distribution, raw_zone.value_histogram, raw_zone.ambiguous_exporter_ids])
def test_profiles_shuffle_their_rows_once_for_the_total(spark, sf0001, job):
    profile = job(spark, sf0001)
    profile.collect()
    assert "ReusedExchange" in profile._jdf.queryExecution().executedPlan().toString()


def test_series_are_built_without_the_texts_of_shipments(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(sandbox, "materialize", lambda df, *rest: written.append(df.columns) or session.materialize(df, *rest))
    assert common.daily(spark, sf0001, min_count=100).count() > 0
    assert written == [list(SHIPMENT_COLUMNS)]


def test_latest_loads_are_found_without_sorting_all_rows(spark):
    rows = [("a", "20230102"), ("a", "20230101"), ("a", None), ("a", "20230102"), ("b", None), (None, "20230103")]
    loads = raw.current_loads(spark.createDataFrame(rows, "batch_week string, load_date string"))
    assert sorted(loads.collect(), key=str) == sorted([("a", "20230102"), ("b", None), (None, "20230103")], key=str)
    assert "SortAggregate" not in loads._jdf.queryExecution().executedPlan().toString()


def test_rules_of_the_fact_table_are_checked_by_compiled_conditions(spark):
    columns = ("part_nandi long, ndoc string, vpesnet double, vpesbru double, vfobserdol double, cpaides string, femb long, "
               "dcom string, dmer2 string, dmer3 string, dmer4 string, dmer5 string, batch_week string")
    values = [(1.0, 1.0, 1.0, "US"), (None, None, None, None), (1e11, 1.0, 1.0, "US"), (1.0, 1e11, 1.0, "US"),
              (1.0, 1.0, 1e8, "US"), (1.0, 1.0, 1.0, "USAX")]
    rows = [(710190000, str(i), *v, 20200101, "x", *["NaN"] * 4, "w") for i, v in enumerate(values)]
    fact = formatting.format_exports(spark.createDataFrame(rows, columns))
    assert sorted(r["exp_id"] for r in fact.collect()) == ["0", "1"]
    assert "lambda" not in fact._jdf.queryExecution().executedPlan().toString()
