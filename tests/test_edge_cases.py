"""Edge cases of formatting, remapping, bounds, prices, gaps and dates on small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cosecha.functions import codes, dates
from cosecha.operators import formatting, raw, sandbox, series
from cosecha.sources.tables import EXPORT_RECORDS


def _raw_rows(spark, rows):
    """Raw records from partial dicts; unspecified columns are null. All rows in this
    module are made up for the tests."""
    names = [f.name for f in EXPORT_RECORDS.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, EXPORT_RECORDS)


def test_codes_are_padded_never_truncated(spark):
    df = spark.createDataFrame([(709200000,), (12345678901,), (None,)], "c long")
    got = [r[0] for r in df.select(codes.normalize_code("c")).collect()]
    assert got == ["0709200000", "12345678901", None]
    as_double = spark.createDataFrame([(709200000.0,)], "c double").select(
        codes.normalize_code(F.col("c").cast("long"))).first()[0]
    assert as_double == "0709200000"


def test_nan_is_deleted_even_inside_words(spark):
    df = spark.createDataFrame([("A", "NaN", None, "BaNaNa", None)],
                               "a string, b string, c string, d string, e string")
    assert df.select(codes.merge_description("a", "b", "c", "d", "e")).first()[0] == "A  Baa"
    empty = spark.createDataFrame([(None, None)], "a string, b string")
    assert empty.select(codes.merge_description("a", "b")).first()[0] == ""


def test_chapter_filter_and_sentinel(spark):
    rows = [
        {"part_nandi": 709200000, "ndoc": "No Disponib", "batch_week": "04100116",
         "load_date": "20230520", "femb": 20160105},
        {"part_nandi": 7092000001, "ndoc": "2020", "batch_week": "04100116",
         "load_date": "20230520"},
        {"part_nandi": 901000000, "batch_week": "04100116", "load_date": "20230520"},
        {"part_nandi": None, "batch_week": "04100116", "load_date": "20230520"},
    ]
    fact = formatting.format_exports(_raw_rows(spark, rows)).collect()
    assert [(r["heading"], r["exp_id"]) for r in fact] == [("0709200000", "unknown")]


def test_overflowing_values_are_quarantined(spark):
    rows = [{"part_nandi": 801000000, "vfobserdol": 1e9, "cpaides": "XXXX",
             "batch_week": "04100116", "load_date": "20230520"}]
    df = _raw_rows(spark, rows)
    assert formatting.format_exports(df).count() == 0
    reasons = sorted(r["reason"] for r in formatting.fact_violations(df).collect())
    assert reasons == ["country_too_long", "value_usd_overflow"]


def test_latest_load_replaces_earlier_and_keeps_repeats(spark):
    base = {"part_nandi": 801000000, "batch_week": "04100116"}
    rows = [dict(base, load_date="20230101"), dict(base, load_date="20230301"),
            dict(base, load_date="20230301")]
    cur = raw.current_rows(_raw_rows(spark, rows)).collect()
    assert [r["load_date"] for r in cur] == ["20230301", "20230301"]


def test_remap_is_one_hop_and_unknown_codes_get_null(spark):
    dim = spark.createDataFrame(
        [("A", "desc A", "B"), ("B", "desc B", "C"), ("C", "desc C", None)],
        "heading string, description string, mapped_to string")
    fact = spark.createDataFrame(
        [("A", "x", Decimal("1.000"), None, Decimal("1.000"), "US", "20200101", "d", "w"),
         ("D", "x", Decimal("1.000"), None, Decimal("1.000"), "US", "20200230", "d", "w")],
        formatting.FACT_SCHEMA)
    out = {r["details"] + r["heading"] if r["heading"] else "none": r
           for r in sandbox.remap_headings(fact, dim).collect()}
    row = out["dB"]
    assert row["description"] == "desc A"
    assert out["none"]["boarding_date"] is None


def test_bounds_are_inclusive(spark):
    df = spark.createDataFrame(
        [(dt.date(2017, 1, 1), Decimal("200.000"), Decimal("100.000")),
         (dt.date(2016, 12, 31), Decimal("200.000"), Decimal("100.000")),
         (dt.date(2017, 1, 1), Decimal("199.999"), Decimal("100.000")),
         (dt.date(2017, 1, 1), None, Decimal("100.000"))],
        "boarding_date date, value_usd decimal(11,3), net_weight decimal(14,3)")
    assert sandbox.threshold_filter(df).count() == 1


def test_daily_price_is_unweighted_and_gaps_fill(spark):
    rows = [("0801000000", dt.date(2020, 1, 1), Decimal("100.000"), Decimal("200.000")),
            ("0801000000", dt.date(2020, 1, 1), Decimal("1000.000"), Decimal("4000.000")),
            ("0801000000", dt.date(2020, 1, 4), Decimal("100.000"), Decimal("150.000"))]
    box = spark.createDataFrame(rows, "heading string, boarding_date date, "
                                      "net_weight decimal(14,3), value_usd decimal(11,3)")
    got = {(r["measure"], r["ds"]): r["y"] for r in series.daily_series(box).collect()}
    assert got[("usd_kg", dt.date(2020, 1, 1))] == 3.0
    assert got[("usd_kg", dt.date(2020, 1, 3))] == 3.0
    assert got[("net_weight", dt.date(2020, 1, 2))] == 0.0
    assert got[("net_weight", dt.date(2020, 1, 1))] == 1100.0
    assert got[("usd_kg", dt.date(2020, 1, 4))] == 1.5
    assert len(got) == 8


def test_price_rounding_is_half_even_on_thousandths(spark):
    df = spark.createDataFrame([(Decimal("0.5015"), Decimal("1.000"))],
                               "v decimal(11,4), w decimal(14,3)")
    assert df.select(series.unit_price(F.col("v"), F.col("w"))).first()[0] == 0.501


def test_batch_codes_and_bounds(spark):
    df = spark.createDataFrame([(dt.date(2023, 5, 31), "29040623"), (dt.date(2017, 1, 1), "26010117"),
                                (dt.date(2017, 1, 1), "99999999")], "d date, code string")
    out = df.select(dates.batch_code("d").alias("c"), dates.batch_start("code").alias("s"),
                    dates.batch_end("code").alias("e")).collect()
    assert [r["c"] for r in out[:2]] == ["29040623", "26010117"]
    assert (out[0]["s"], out[0]["e"]) == (dt.date(2023, 5, 29), dt.date(2023, 6, 4))
    assert (out[1]["s"], out[1]["e"]) == (dt.date(2016, 12, 26), dt.date(2017, 1, 1))
    assert out[2]["e"] is None


def test_unreadable_boarding_dates_are_null(spark):
    df = spark.createDataFrame([(20160229,), (20170229,), (20160431,), (20160100,), (2016011,),
                                (None,)], "femb long")
    got = [r[0] for r in df.select(dates.parse_yyyymmdd("femb")).collect()]
    assert got == [dt.date(2016, 2, 29), None, None, None, None, None]


def _box(spark, counts):
    rows = [(h, dt.date(2020, 1, 1) + dt.timedelta(days=i % 30), Decimal("100.000"),
             Decimal("300.000")) for h, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "heading string, boarding_date date, "
                                       "net_weight decimal(14,3), value_usd decimal(11,3)")


def test_sample_heading_is_stable_across_partitionings(spark):
    box = _box(spark, {"A": 30, "B": 10, "C": 60})
    for seed in (1, 2, 3):
        a = {r["heading"] for r in series.sample_heading(box, seed).collect()}
        b = {r["heading"] for r in series.sample_heading(box.repartition(7), seed).collect()}
        assert a == b and len(a) == 1


def test_sample_heading_follows_row_shares(spark):
    counts = spark.createDataFrame([("A", 30), ("B", 10), ("C", 60)], "heading string, rows long")
    draws = 2000
    keyed = counts.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(draws - 1)))).select(
        "seed", "heading", series.draw_key(F.col("seed")).alias("key"))
    picks = keyed.groupBy("seed").agg(F.max_by("heading", "key").alias("h")).groupBy("h").count()
    share = {r["h"]: r["count"] / draws for r in picks.collect()}
    for h, n in {"A": 30, "B": 10, "C": 60}.items():
        assert abs(share.get(h, 0) - n / 100) < 0.04
