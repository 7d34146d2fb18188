"""Landing, incremental append and streaming: idempotence, order and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cosecha.operators import formatting, raw
from cosecha.sources import raw_zone, tables
from cosecha.streaming import loads


def test_stream_restart_neither_loses_nor_duplicates(spark, sf0001, tmp_dir):
    records = tables.export_records(spark, sf0001)
    landing = os.path.join(tmp_dir, "landing")
    out_dir = os.path.join(tmp_dir, "out")
    ckpt = os.path.join(tmp_dir, "ckpt")
    middle = records.agg(F.percentile_approx("load_date", 0.5)).first()[0]

    def land(df):
        (df.withColumn("ld", F.col("load_date")).withColumn("bw", F.col("batch_week"))
         .write.mode("append").partitionBy("ld", "bw").parquet(landing))

    land(records.where(F.col("load_date") <= middle))
    loads.stream_format_exports(spark, landing, out_dir, ckpt, max_files_per_trigger=20)
    land(records.where(F.col("load_date") > middle))
    first = loads.stream_format_exports(spark, landing, out_dir, ckpt, max_files_per_trigger=20)
    expected = formatting.format_exports(raw.current_rows(records))
    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    assert sorted(first.collect(), key=key) == sorted(expected.collect(), key=key)
    replay = loads.stream_format_exports(spark, landing, out_dir, ckpt)
    assert replay.count() == expected.count()


def test_stream_totals_replace_reloads_and_update_past_days(spark, tmp_dir):
    import datetime as dt
    from decimal import Decimal

    from cosecha.sources.tables import EXPORT_RECORDS

    names = [f.name for f in EXPORT_RECORDS.fields]

    def rows(items):
        # Made-up shipment lines for the test.
        out = []
        for batch, load, femb, kg in items:
            r = dict.fromkeys(names)
            r.update(part_nandi=801000000, batch_week=batch, load_date=load, femb=femb,
                     vpesnet=kg)
            out.append(tuple(r[n] for n in names))
        return spark.createDataFrame(out, EXPORT_RECORDS)

    landing = os.path.join(tmp_dir, "landing")

    def land(df):
        (df.withColumn("ld", F.col("load_date")).withColumn("bw", F.col("batch_week"))
         .write.mode("append").partitionBy("ld", "bw").parquet(landing))

    out_dir, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    land(rows([("04100116", "20230101", 20160105, 10.0), ("04100116", "20230101", 20160106, 5.0)]))
    loads.stream_daily_totals(spark, landing, out_dir, ckpt)
    # The batch is loaded again later with other rows, and a late row of the next batch
    # belongs to a day of the first batch's week.
    land(rows([("04100116", "20230301", 20160107, 7.0),
               ("11170116", "20230302", 20160105, 1.0), ("11170116", "20230302", 20160112, 2.0)]))
    final = loads.stream_daily_totals(spark, landing, out_dir, ckpt)
    got = {r["boarding"]: (r["shipments"], r["net_weight"]) for r in final.collect()}
    assert got == {dt.date(2016, 1, 5): (1, Decimal("1.000")),
                   dt.date(2016, 1, 7): (1, Decimal("7.000")),
                   dt.date(2016, 1, 12): (1, Decimal("2.000"))}


def _shipments(spark, items):
    """Made-up shipment lines ``(batch_week, load_date, part_nandi, femb, kilograms)``."""
    names = [f.name for f in tables.EXPORT_RECORDS.fields]
    out = []
    for batch, load, code, day, weight in items:
        row = dict.fromkeys(names)
        row.update(part_nandi=code, batch_week=batch, load_date=load, femb=day, vpesnet=weight)
        out.append(tuple(row[n] for n in names))
    return spark.createDataFrame(out, tables.EXPORT_RECORDS)


def test_batches_that_land_during_a_session_are_seen(spark, tmp_dir):
    path = os.path.join(tmp_dir, "export_records.parquet")
    _shipments(spark, [("04100116", "20230101", 801000000, 20160105, 1.0)]).write.parquet(path)
    assert raw.current_rows(tables.export_records(spark, tmp_dir)).count() == 1
    _shipments(spark, [("11170116", "20230102", 801000000, 20160112, 2.0)]).toPandas().to_parquet(
        os.path.join(path, "part-new.parquet"))
    assert raw.current_rows(tables.export_records(spark, tmp_dir)).count() == 2


def test_load_spread_over_micro_batches_keeps_every_row(spark, tmp_dir):
    landing, out_dir, ckpt = (os.path.join(tmp_dir, n) for n in ("landing", "out", "ckpt"))
    for turn in range(3):  # the stream stops and restarts between the files of one load
        for file in range(2):
            _shipments(spark, [("04100116", "20230101", 801000000, 20160105, float(10 * turn + file))]).coalesce(1).write.mode("append").parquet(landing)
        found = loads.stream_format_exports(spark, landing, out_dir, ckpt, max_files_per_trigger=1)
        assert found.count() == 2 * (turn + 1)


def test_every_landing_is_reported_and_logged_once(spark, tmp_dir):
    zone, log = os.path.join(tmp_dir, "zone"), os.path.join(tmp_dir, "log")
    first = [("04100116", "20230101", 801000000, 20160105, 1.0)]
    second = [("11170116", "20230102", 801000000, 20169999, 2.0), ("04100116", "20230103", 801000000, 20160105, 3.0)]
    assert raw_zone.land_batches(_shipments(spark, first), zone).count() == 1  # not logged, as after a crash
    report = raw_zone.land_batches(_shipments(spark, first + second), zone, log)
    assert {(r["batch_week"], r["rows"], r["bad_dates"]) for r in report.collect()} == {("11170116", 1, 1), ("04100116", 1, 0)}
    assert raw_zone.land_batches(_shipments(spark, first + second), zone, log).isEmpty()
    logged = spark.read.schema(tables.LOAD_LOG).parquet(log)
    assert sorted(r["filename"] for r in logged.collect()) == ["x04100116.parquet", "x11170116.parquet"]
