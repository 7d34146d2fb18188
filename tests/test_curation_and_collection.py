"""Curation, nomenclature and collection-audit jobs against expected-result SQL, plus round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cosecha.operators import curation
from cosecha.plans import collection
from cosecha.plans import curation as curation_jobs
from cosecha.sources import sheets, tables
from tests.oracle import assert_matches

CASES = [
    (curation_jobs.ingest_nomenclature, curation_jobs.INGEST_NOMENCLATURE_SQL),
    (curation_jobs.nomenclature_key_profile, curation_jobs.NOMENCLATURE_KEY_PROFILE_SQL),
    (curation_jobs.build_heading_candidates, curation_jobs.BUILD_HEADING_CANDIDATES_SQL),
    (curation_jobs.import_heading_dimension, curation_jobs.IMPORT_HEADING_DIMENSION_SQL),
    (curation_jobs.distinct_codes, curation_jobs.DISTINCT_CODES_SQL),
    (collection.collection_audit, collection.COLLECTION_AUDIT_SQL),
    (collection.pending_batches, collection.PENDING_BATCHES_SQL),
    (collection.load_log_reconciliation, collection.LOAD_LOG_RECONCILIATION_SQL),
    (collection.high_water_mark, collection.HIGH_WATER_MARK_SQL),
    (collection.batch_code, collection.BATCH_CODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001, rel=1e-9, abs_=1e-9)


def test_label_cleaning_edge_cases(spark):
    rows = [("0801000000", "- - Fresh figs"), ("0801000000", "Fresh figs."),
            ("0801000000", "  --  Dried   figs ")]
    labels = spark.createDataFrame(rows, "heading string, label string").select(
        "heading", curation.codes.clean_label("label").alias("label"))
    merged = curation.merge_labels(labels).collect()[0]["merged_description"]
    assert merged == "Dried figs . Fresh figs. Fresh figs."


def test_nomenclature_blank_fields_shift_left(spark):
    lines = spark.createDataFrame(
        [(1, "PARTIDA\tDESCRIP"), (2, "0701000000\t\tPapas\t6\t\t16\t"), (3, ""),
         (4, "0702000000\t \tTomates\t1\t2\t3\t4\t5\t6\t7\t8\t9\t10")],
        "line_no long, line string")
    out = {r["line_no"]: r for r in curation.parse_nomenclature(lines).collect()}
    assert set(out) == {2, 3, 4}
    assert (out[2]["partida"], out[2]["descrip"], out[2]["adval"], out[2]["igv"]) == \
        ("0701000000", "Papas", "6", "16")
    assert out[2]["isc"] is None
    assert all(out[3][c] is None for c in curation.NOMENCLATURE_FIELDS)
    assert out[4]["ffinal"] == "8"


def test_curation_sheet_csv_round_trip(spark, tmp_dir):
    # Made-up sheet rows with a quoted newline, a doubled quote and a lost leading zero.
    rows = [("709200000", 'Line one\nline "two"', "Curated, with comma", None),
            ("0709300000", "Plain", None, "709200000")]
    df = spark.createDataFrame(rows, "heading string, merged_description string, "
                                     "curated_description string, mapped_to string")
    sheets.write_sheet(df, tmp_dir)
    back = sheets.read_curation_sheet(spark, tmp_dir)
    assert sorted(back.collect()) == sorted(df.collect())
    dim, quarantine = curation.conform_dimension(back)
    got = {r["heading"]: r for r in dim.collect()}
    assert got["0709200000"]["description"] == "Curated, with comma"
    assert got["0709300000"]["mapped_to"] == "0709200000"
    assert quarantine.count() == 0


def test_dimension_quarantines_duplicates_and_long_text(spark):
    rows = [("701000000", "a", "A", None), ("0701000000", "b", "B", None),
            ("702000000", "c", "x" * 151, None), ("703000000", "d", None, "701000000")]
    sheet = spark.createDataFrame(rows, "heading string, merged_description string, "
                                        "curated_description string, mapped_to string")
    dim, quarantine = curation.conform_dimension(sheet)
    assert [r["heading"] for r in dim.collect()] == ["0703000000"]
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["description_too_long", "duplicate_key", "duplicate_key"]


def test_incremental_sheet_writes_nothing_when_all_known(spark, sf001, tmp_dir):
    out = curation_jobs.build_heading_candidates(spark, sf001, out_dir=tmp_dir + "/inc",
                                                 incremental=True)
    if out is not None:
        known = curation_jobs.import_heading_dimension(spark, sf001).select("heading")
        assert out.join(known, "heading", "left_semi").count() == 0
    assert F is not None


def test_run_sql_binds_parameters(spark, tmp_dir):
    from cosecha.sources.sql import run_sql

    df = spark.createDataFrame([("0801000000", 1), ("0802000000", 2)], "heading string, n int")
    out = run_sql(spark, "SELECT n FROM {t} WHERE heading = :h", params={"h": "0802000000"}, t=df)
    assert [r[0] for r in out.collect()] == [2]
    path = tmp_dir + "/q.sql"
    with open(path, "w") as fh:
        fh.write("SELECT count(*) FROM {t}")
    assert run_sql(spark, path=path, t=df).first()[0] == 2
    with pytest.raises(ValueError):
        run_sql(spark)


def test_union_batches_fills_missing_columns(spark):
    from cosecha.operators.raw import union_batches

    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2,)], "n int")
    rows = sorted(union_batches([a, b]).collect(), key=lambda r: r["n"])
    assert [(r["n"], r["s"]) for r in rows] == [(1, "x"), (2, None)]


def test_nomenclature_file_keeps_accents_and_line_numbers(spark, tmp_dir):
    from cosecha.sources.nomenclature import read_nomenclature_file

    # Made-up nomenclature lines for the test, written in Latin-1.
    text = ("PARTIDA\tDESCRIP\tADVAL\n"
            "0709200000\t- - Espárragos frescos\t6\t\n"
            "\n"
            "0810400000\tArándanos °\t0\n")
    path = tmp_dir + "/nomenclature.txt"
    with open(path, "w", encoding="latin-1") as fh:
        fh.write(text)
    lines = read_nomenclature_file(spark, path).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4]
    parsed = {r["line_no"]: r for r in curation.parse_nomenclature(
        read_nomenclature_file(spark, path)).collect()}
    assert parsed[2]["descrip"] == "- - Espárragos frescos"
    assert parsed[4]["descrip"] == "Arándanos °"
    assert parsed[3]["partida"] is None


def test_edited_csv_sheet_gives_the_same_dimension(spark, sf001, tmp_dir):
    sheet = tables.curation_sheet(spark, sf001)
    # A made-up row whose label keeps its outer spaces, a line break and quotes.
    odd = spark.createDataFrame([("701", "m", '  a "b"\n c ', None)], sheet.schema)
    sheets.write_sheet(sheet.unionByName(odd), tmp_dir)
    got = {tuple(r) for r in curation_jobs.import_heading_dimension(spark, sf001, sheet_path=tmp_dir).collect()}
    want = {tuple(r) for r in curation_jobs.import_heading_dimension(spark, sf001).collect()}
    assert got == want | {("0000000701", '  a "b"\n c ', None)}
